"""Synthetic training data for the license classifier, generated from English phrase templates.

In a template, ``{a|b|}`` expands to one of its alternatives and ``@`` to a license name.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

from firstlook.llm.license_templates import LicenseFamily

# Indices of the two labels after the per-family labels. MENTIONS: the paragraph negates or only
# refers to the license it names. GRANTS: it grants a license or states custom terms.
MENTIONS, GRANTS = -2, -1

_WORK_SUBJECTS = (
    "{This|The|Our|} {work|file|software|program|library|code|source code|project|package|module"
    "|article|text|content|data|dataset|document|documentation|photo|font}"
)
_GRANT_VERBS = (
    "{licensed|licensed|released|distributed|published|available|made available|provided|offered"
    "|shared|dual-licensed}"
)
_NEGATIONS = "{is not|is not|are not|was never|is no longer|isn't|cannot be}"
_UNDER_PHRASES = "under {the|the|a||the terms of the|the terms and conditions of the}"
_USAGE_VERBS = "{use|copy|distribute|redistribute|use, copy, modify and distribute|copy and/or modify}"
_USAGE_NOUNS = "{Use|Copying|Redistribution|Reproduction|Commercial use|Copying and distribution|Resale}"
_USAGE_PARTICIPLES = (
    "{used|copied|distributed|redistributed|reproduced|modified and distributed|sold}"
)
_WORK_OBJECTS = "{it|this software|this file|this document|this package|the data|verbatim copies of the work}"
_CONDITION_CLAUSES = (
    "{|for any purpose|without fee|in any medium} {|provided that|as long as|so long as}"
    " {|this notice is preserved|the copyright notice appears in all copies|you credit the author}"
)


@dataclass(frozen=True)
class PhraseTemplates:
    """Templates for license grants, license mentions, custom terms and hard negatives."""

    grants: tuple[str, ...]
    mentions: tuple[str, ...]
    terms: tuple[str, ...]
    lookalikes: tuple[str, ...]

    def most(self) -> PhraseTemplates:
        """Return a copy with every fourth template in each group held out."""
        groups = astuple(self)
        return PhraseTemplates(
            *(
                tuple(template for i, template in enumerate(group) if i % 4 < 3)
                for group in groups
            )
        )


PHRASE_TEMPLATES = PhraseTemplates(
    grants=(
        f"{_GRANT_VERBS} {_UNDER_PHRASES} @.",
        f"{_WORK_SUBJECTS} {{is|are|is hereby}} {_GRANT_VERBS} {_UNDER_PHRASES} @{{|; additional terms may apply}}.",
        "{SPDX-License-Identifier|License|Licence|Licensing}: @",
        f"{_WORK_SUBJECTS} {{comes|falls|is|is placed}} {_UNDER_PHRASES} @.",
        "{|It is|The code is} @{ |-}licensed.",
        f"Use of {_WORK_SUBJECTS} is {{governed by|subject to}} the @ {{|that can be found in LICENSE}}.",
        f"{{|{_WORK_SUBJECTS} is free software;}} you {{may|can}} {_USAGE_VERBS} {_WORK_OBJECTS} {_UNDER_PHRASES} @.",
        f"{{We|I|The authors}} {{release|license|publish}} {_WORK_OBJECTS} {_UNDER_PHRASES} @.",
        f"{_WORK_SUBJECTS} {{may|can}} be {_USAGE_PARTICIPLES} {_UNDER_PHRASES} @.",
        "The contents of this file are subject to the {|terms of the} @ {|(the License)}.",
        f"Permission is granted to {_USAGE_VERBS} {_WORK_OBJECTS} {_UNDER_PHRASES} @ {{|or any later version}}.",
        f"{_WORK_SUBJECTS} {{uses|carries|is covered by}} the @.",
        "{Choose|Use|You may use it under} either the @ or{| at your option}",
        f"Permission to {_USAGE_VERBS} {_WORK_OBJECTS} {{|and its documentation}} {_UNDER_PHRASES} @ is hereby granted.",
    ),
    mentions=(
        f"{_WORK_SUBJECTS} {_NEGATIONS} {_GRANT_VERBS} {_UNDER_PHRASES} @.",
        f"{{Not|It is not|Never}} {_GRANT_VERBS} {_UNDER_PHRASES} @.",
        f"{_WORK_SUBJECTS} {_NEGATIONS} {{under|covered by|subject to|governed by}} the @.",
        f"{_WORK_SUBJECTS} is {{compatible with|incompatible with|similar to|stricter than}} the @.",
        "The @ {does not apply|was written by|was drafted in|is popular|is often criticised}.",
        "{Unlike|In contrast to|By contrast,|Compared with} the @, {it is short|ours has more}.",
        "{Use|Apply the terms of} the {|ordinary} @ {instead of|rather than} this License.",
        "You have permission to {link|combine} any covered work with a work licensed under the @.",
        "{What is|Can I use|Should we choose|A history of|Use with|Exception to} the @{?|.}",
        "{The court|The talk|The book|A lawyer} {discussed|explains|examined|compared} the @.",
        "{Most|Other|Some} {software|projects} {is covered by|prefer|avoid} the ordinary @.",
        "{The special requirements|Section 3|The conditions|A newer version} of the @.",
        "{The term|That name} {means|means either|refers to|complements} the @.",
        "@ means the @ {|published by its authors}.",
        "We {recommend|considered|decided against|might switch to} {a license such as|} the @.",
    ),
    terms=(
        f"Permission is {{|hereby}} granted {{|to anyone}} to {_USAGE_VERBS} {_WORK_OBJECTS} {_CONDITION_CLAUSES}.",
        f"{_USAGE_NOUNS} {{|of {_WORK_OBJECTS}}} {{is|are}} {{permitted|not permitted|prohibited|forbidden}}.",
        f"{{You|Anyone}} {{may|may not|must not|is permitted to}} {_USAGE_VERBS} {_WORK_OBJECTS} {_CONDITION_CLAUSES}.",
        f"The author gives unlimited permission to {_USAGE_VERBS} {_WORK_OBJECTS} {_CONDITION_CLAUSES}.",
        f"{_WORK_SUBJECTS} {{may|can|may not}} be {{|freely}} {_USAGE_PARTICIPLES} {{{_CONDITION_CLAUSES}|without permission}}.",
        f"The licensor hereby grants you a {{non-exclusive|free}} license to {_USAGE_VERBS} {_WORK_OBJECTS}.",
        f"Permission to {_USAGE_VERBS} {_WORK_OBJECTS} {{|and its documentation}} is hereby granted {_CONDITION_CLAUSES}.",
        f"You may {{|otherwise}} {{{_USAGE_VERBS}|modify}} {{your copy|copies}}, provided that you ask.",
        f"{{You are|Everyone is|Feel}} free to {_USAGE_VERBS} {_WORK_OBJECTS} {_CONDITION_CLAUSES}.",
    ),
    lookalikes=(
        "{She|The driver} {lost|renewed|was granted} a {driving|fishing} license last year.",
        "The {bar|bank} is licensed {to sell wine|by the state|under the Act|under state law}.",
        "He studied physics at MIT and then moved abroad.",
        "Wir gehen mit den Kindern mit.",
        "The {Apache web server|BSD kernel|ISC name server} {answers on port 80|is available}.",
        "The {prisoner|money} was released under {|the terms of} {an amnesty|the agreement}.",
        "The museum is open to the general public.",
        "All seats are reserved, and all rights come with duties.",
        "Version 2.0 of the software is faster than version 3.0 or 4.0.",
        "The House of Commons debated the creative industries.",
        "This work is under way and is published by the foundation.",
        "The gnu is a large antelope.",
        "Permission to {land|build|leave|use the hall} {was|is} granted {|free of charge}.",
        "The {food|book} was {distributed|published} under the {eyes of all|name of a friend}.",
        "{Smoking|Parking|Swimming|Use of phones} is {prohibited|not permitted|allowed} {|here}.",
        "This article is available in the source file.",
        f"{_WORK_SUBJECTS} {_NEGATIONS} {{in|dedicated to}} the public domain.",
        "You {may|can|may not} {use|copy} {it|this file|this software|the stairs} {at home|}.",
        "{The facts|The rumours|Old songs} {entered|came into|were already in} the public domain.",
        "{The facts are|The names are|That news is} in the public domain {now|already}.",
        "Mozilla and Eclipse released new versions of their software.",
        "{Personal|Non-commercial} {use of cars|radio|research} {is growing|has only begun}.",
    ),
)

# Neutral sentences that appear alongside any kind of notice and do not affect the labels.
_CONTEXT_TEMPLATES = (
    "Copyright {|(c)} {1998|2004|2019} {the authors|Example, Inc.|Free Software Foundation, Inc.}",
    f"{_WORK_SUBJECTS} is provided as is, without {{warranty of any kind|express or implied warranty}}.",
    f"{_WORK_SUBJECTS} is distributed in the hope that it will be useful, but without any warranty.",
    "In no event shall the authors be liable for any damages arising from its use.",
    "See {the file LICENSE|COPYING|the License|our website} for {details|more information}.",
    "You should have received a copy along with this program; if not, write to us.",
    f"{_WORK_SUBJECTS} {{distributed|made available}} under {{the|this}} License comes on an as is basis.",
)
_CHOICE_PATTERN = re.compile(r"\{([^{}]*)\}")


def _expand_template(template: str, rng: random.Random) -> str:
    while "{" in template:
        template = _CHOICE_PATTERN.sub(
            lambda match: rng.choice(match[1].split("|")), template
        )
    return template


def _generate_fake_title(rng: random.Random) -> str:
    name = "{b|d|f|k|l|m|n|p|r|s|t|v|z}{a|e|i|o|u}" * 3
    qualifier = (
        f"{{||{name}|{name}|Public|Software|Open Data|Research|Free Documentation}}"
    )
    return _expand_template(
        f"{name} {qualifier} License{{||| 1.0|, Version 2.0|, version 3| 4.0}}", rng
    )


def generate_examples(
    families: Sequence[LicenseFamily],
    phrases: PhraseTemplates,
    background_texts: Sequence[str],
    rounds: int,
) -> Iterator[tuple[str, set[int]]]:
    """Yield ``(paragraph, labels)`` examples, some with context from ``background_texts``."""
    rng = random.Random(rounds)

    def sample_phrase(templates: Sequence[str], name: str = "") -> str:
        return _expand_template(rng.choice(templates), rng).replace("@", name)

    def sample_grant(family: LicenseFamily) -> str:
        if family.notices and (not family.titles or rng.random() < 0.3):
            return " ".join(rng.choices(family.notices, k=rng.choice([1, 1, 2])))
        if rng.random() < 0.25:
            name = rng.choice([*family.titles, *family.short_notices])
            return sample_phrase([f"{{|the|{_WORK_SUBJECTS} is}} @"], name)
        return sample_phrase(phrases.grants, rng.choice(family.titles))

    # Template words in random order train the model to rely on phrases rather than single words.
    legal_words = " ".join(
        sample_phrase(group) for group in astuple(phrases) for _ in range(200)
    ).split()
    legal_words = [word for word in legal_words if word.islower()]
    background_words = " ".join(background_texts).split() or legal_words

    def sample_span(length: int) -> str:
        start = rng.randrange(len(background_words))
        return " ".join(background_words[start : start + length])

    def sample_filler() -> str:
        length = rng.choice([3, 10, 25])
        random_words = " ".join(rng.choices(legal_words, k=length))
        return rng.choice(
            [sample_span(length), random_words, sample_phrase(_CONTEXT_TEMPLATES)]
        )

    # Reuse each filler across many labels so the model cannot overfit to it.
    fillers = [sample_filler() for _ in range(5 * rounds)]

    def add_context(sentence: str) -> str:
        before, after = (
            rng.choices(fillers, k=rng.choice([0, 0, 0, 1, 2])) for _ in "ab"
        )
        return " ".join([*before, sentence, *after])

    # Background words mostly co-occur with grants below, so also emit each filler as a negative.
    yield from ((filler, set()) for filler in fillers)
    for round_idx in range(rounds):
        for family_idx, family in enumerate(families):
            yield family.templates[round_idx % len(family.templates)], {
                family_idx,
                GRANTS,
            }
            yield add_context(sample_grant(family)), {family_idx, GRANTS}
            if family.titles:
                mention = sample_phrase(phrases.mentions, rng.choice(family.titles))
                yield add_context(mention), {family_idx, MENTIONS}
        for _ in range(3):
            family_pair = rng.choices(range(len(families)), k=2)
            yield add_context(
                " ".join(sample_grant(families[i]) for i in family_pair)
            ), {*family_pair, GRANTS}
            for _ in range(2):
                yield add_context(
                    sample_phrase(phrases.grants, _generate_fake_title(rng))
                ), {GRANTS}
                yield add_context(sample_phrase(phrases.terms)), {GRANTS}
            yield add_context(
                sample_phrase(phrases.mentions, _generate_fake_title(rng))
            ), {MENTIONS}
            yield add_context(sample_phrase(phrases.lookalikes)), set()
            yield sample_phrase(phrases.lookalikes), set()
            yield add_context(rng.choice(fillers)), set()
            yield rng.choice(rng.choice(fillers).split()), set()
            yield sample_span(rng.choice([10, 25, 60])), set()
