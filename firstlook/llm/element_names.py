"""Classify HTML elements as boilerplate or content from their class, id and role attributes."""

from __future__ import annotations

import re
from typing import NamedTuple

# Words that unambiguously indicate page boilerplate.
BOILERPLATE_TERMS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alertdialog breadcrumb breadcrumbs comment
    commentlist comments contentinfo disqus footer masthead menubar nav navbar newsletter pager
    pagination popup promo sidebar signup sponsored toolbar topbar""".split()
)
# Words that can indicate boilerplate or a topic, as in "side-effects" or "related-work".
AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """advertising alert aside banner complementary consent cookie cookies copyright dialog foot
    gdpr login menu modal navigation notice related replies reply responses search share sharing
    side social sponsor subscribe""".split()
)
# Words that describe an element's position or layout rather than a topic.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons col column container form global icons
    inner item items left links list media outer page panel posts primary right secondary site slot
    stories this tools top widget wrap wrapper""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
PASSAGE_WORDS = frozenset("chapter paragraph part section text".split())

_BOILERPLATE_WORDS = BOILERPLATE_TERMS | AMBIGUOUS_BOILERPLATE_WORDS
_KNOWN_WORDS = _BOILERPLATE_WORDS | LAYOUT_WORDS | CONTENT_WORDS | PASSAGE_WORDS
# Modifier classes such as "has-sidebar", "tag-cookies" or "comments-open" describe page state.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?i)\A(?:has|with|no|is|tag|category|author)[-_]|[-_](?:open|closed|enabled|disabled)\Z"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class NameClassification(NamedTuple):
    """Signals derived from an element's class, id and role names.

    ``classes`` is the element's selector in a DOM path, without digits or modifier classes.
    ``furniture`` flags boilerplate, and ``hints_at_furniture`` flags possible boilerplate.
    """

    classes: str = ""
    furniture: bool = False
    hints_at_furniture: bool = False
    content: bool = False
    passage: bool = False
    header: bool = False


def _words(name: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(name)]


def classify_element_names(
    classes: str | None, ids: str | None, roles: str | None
) -> NameClassification:
    """Classify an element, evaluating each class, id and role name independently.

    Ids often repeat heading text, so an id only marks boilerplate if all of its words are known.
    """
    classes = [
        _words(name)
        for name in (classes or "").split()
        if not _MODIFIER_NAME_PATTERN.search(name)
    ]
    ids, roles = (
        [_words(name) for name in (names or "").split()] for names in (ids, roles)
    )
    names = [*classes, *ids, *roles]
    boilerplate_hints = [
        name for name in names if not _BOILERPLATE_WORDS.isdisjoint(name)
    ]
    normalised_names = {"-".join(name) for name in classes or ids if name}
    return NameClassification(
        classes="".join(f".{name}" for name in sorted(normalised_names)),
        furniture=any(map(_KNOWN_WORDS.issuperset, boilerplate_hints))
        or not all(map(BOILERPLATE_TERMS.isdisjoint, classes)),
        hints_at_furniture=bool(boilerplate_hints),
        content=any(
            name not in boilerplate_hints and not CONTENT_WORDS.isdisjoint(name)
            for name in names
        ),
        passage=not all(map(PASSAGE_WORDS.isdisjoint, names)),
        header=any("header" in name for name in names),
    )
