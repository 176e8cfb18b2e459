"""Paragraph-level licence detection in documents.

A multi-label logistic regression over a paragraph's hashed word 1- to 3-grams has one output per
licence family, so a dual licence gets both labels. Two extra outputs predict whether the licence is
only negated or mentioned, and whether the paragraph grants any licence at all. The model is trained
on licence paragraphs and generated phrases, embedded in background text sampled from the corpus;
any of their n-grams can become a feature. An initial fit holds out a quarter of the phrase
templates. New examples from all templates, with unseen licence names, calibrate the probability of
each family and of the unknown class (a licence that matches no family). A prediction is confirmed
if the paragraph contains nearly all of one of the family's templates.

The model is small and is broadcast. Every paragraph is classified in one scan without a shuffle.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col
from firstlook.functions.randomness import uniform
from firstlook.llm.arrays import distinct
from firstlook.llm.batches import (
    Kernel,
    get_passthrough_columns,
    map_column,
    get_text_buffers,
    sanitize_text,
)
from firstlook.llm.license_templates import (
    LICENSE_FAMILIES,
    OPERATIVE_PHRASES,
    LICENSE_CATEGORIES,
    LicenseFamily,
)
from firstlook.llm.license_wordings import (
    GRANTS,
    MENTIONS,
    PHRASE_TEMPLATES,
    PhraseTemplates,
    generate_examples,
)
from firstlook.llm.logistic import fit_calibration, sigmoid
from firstlook.llm.ngrams import WordSpans
from firstlook.llm.samples import sample_bottom_k

UNKNOWN = "Unknown"
MAX_NGRAM_SIZE = 3
# A line break ends a paragraph unless it merely wraps a sentence.
PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?][\"') \r]\n)|[ \t\r]*\n)\s*"
# Sampled paragraphs with these words may be real notices, so exclude them from the background text.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|public domain|permission|proprietary|redistribut"
)
_FINDING_TYPE = (
    "struct<start: long, stop: long, family: string, terms: string, probability: double,"
    " similarity: double, confirmed: boolean, overridden: boolean>"
)
# Findings at most this many characters apart are grouped into one notice.
NOTICE_GAP = 600
_NAMED_LICENSE_PATTERN = re.compile(
    r"under\s+(?:the\s+terms\s+of\s+)?(?:the\s+)?(?:[A-Z]\w+\s+){1,6}Licen[cs]e(?!\s*[a-z(])"
)
# A full licence text has a self-reference ("this License") at least once in this many characters.
_SELF_REFERENCE_GAP = 3000
_SELF_REFERENCE_PATTERN = re.compile(r"[Tt]his\s+(?:[A-Z]\w+\s+){0,3}[Ll]icen[cs]e")
_EXAMPLES_PER_FAMILY = 120
_EPOCHS = 6
_BATCH = 32
_LEARNING_RATE = 0.5
_DECAY = 1e-4
# Prune n-grams below either threshold so that long paragraphs do not accumulate noise.
_MIN_OCCURRENCES, _MIN_WEIGHT = 3, 0.1

# Lowercases ASCII letters and digits, maps other ASCII to 0 and leaves non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()
# UTF-8 for the spaces, punctuation and symbols from U+0080 to U+00BF and from U+2000 to U+303F,
# and for the byte order mark.
_UNICODE_PUNCTUATION_PATTERN = re.compile(rb"\xc2.|\xe2..|\xe3\x80.|\xef\xbb\xbf")


def _hash_ngrams(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of each word n-gram; ``offsets`` delimits paragraphs."""
    cleaned = _UNICODE_PUNCTUATION_PATTERN.sub(lambda match: bytes(len(match[0])), data)
    normalized = cleaned.translate(_CASE_FOLD_TABLE).replace(b"licenc", b"licens")
    words = WordSpans.find(np.frombuffer(normalized, np.uint8) > 0, offsets)
    paragraph_ids, hashes = zip(*words.ngrams(words.hashes(normalized), MAX_NGRAM_SIZE))
    return np.concatenate(paragraph_ids), np.concatenate(hashes)


def _extract_binary_features(
    data: bytes, offsets: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ``(paragraph index, index in the sorted vocabulary)`` pairs, ascending."""
    paragraph_ids, hashes = _hash_ngrams(data, offsets)
    # Prefiltering on the leading hash bits rejects nearly all n-grams faster than a binary search.
    shift = np.uint64(44)
    prefix_filter = np.zeros(2**20, bool)
    prefix_filter[vocabulary >> shift] = True
    is_candidate = prefix_filter[(hashes >> shift).view(np.int64)]
    paragraph_ids = paragraph_ids[is_candidate]
    hashes = hashes[is_candidate]
    feature_ids = np.searchsorted(vocabulary, hashes) % len(vocabulary)
    in_vocab = vocabulary[feature_ids] == hashes
    return np.divmod(
        distinct(paragraph_ids[in_vocab] * len(vocabulary) + feature_ids[in_vocab]),
        len(vocabulary),
    )


def _build_feature_lists(
    paragraphs: Sequence[str], vocabulary: np.ndarray
) -> list[np.ndarray]:
    paragraph_ids, features = _extract_binary_features(
        *get_text_buffers(pa.array(paragraphs, pa.string())), vocabulary
    )
    return np.split(
        features, np.searchsorted(paragraph_ids, np.arange(len(paragraphs)))
    )[1:]


def _template_containment(
    templates: Sequence[np.ndarray], feature_mask: np.ndarray
) -> float:
    """Return the highest fraction of any template's n-grams present in ``feature_mask``."""
    return float(
        max((feature_mask[template].mean() for template in templates), default=0)
    )


@dataclass(frozen=True)
class LicenseModel:
    """A classifier with one weight column per family, followed by ``MENTIONS`` and ``GRANTS``."""

    names: list[str]
    terms: list[str]
    yields: list[bool]
    templates: list[list[np.ndarray]]
    notices: list[list[np.ndarray]]
    vocabulary: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    family_calibration: np.ndarray
    unknown_calibration: np.ndarray

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        """Return each paragraph's calibrated family probabilities, with the unknown class last."""
        log_odds, (slope, intercept) = (
            _compute_grant_log_odds(logits),
            self.family_calibration,
        )
        unknown_log_odds = np.polyval(self.unknown_calibration, log_odds[:, -1])
        return sigmoid(
            np.column_stack([slope * log_odds[:, :-1] + intercept, unknown_log_odds])
        )

    def _verdicts(
        self,
        features: np.ndarray,
        probs: np.ndarray,
        min_probability: float,
        min_similarity: float,
    ) -> Iterator[dict]:
        """Yield a paragraph's predicted families, plus the unknown class if none is confirmed."""
        feature_mask = np.zeros(len(self.vocabulary), bool)
        feature_mask[features] = True
        predicted = np.flatnonzero(probs[:-1] >= min_probability).tolist()
        similarities = {
            i: _template_containment(self.templates[i], feature_mask) for i in predicted
        }
        if max(similarities.values(), default=0.0) < min_similarity:
            similarities[-1] = _template_containment(self.templates[-1], feature_mask)
        for family, similarity in similarities.items():
            yield {
                "family": self.names[family],
                "terms": self.terms[family],
                "probability": float(probs[family]),
                "similarity": similarity,
                "confirmed": similarity >= min_similarity,
                "overridden": self.yields[family],
                "by_name": _template_containment(self.notices[family], feature_mask)
                < min_similarity,
            }

    def findings(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> list[list[dict]]:
        """Return the licence findings for each text, in order of appearance."""
        data, offsets = get_text_buffers(texts)
        paragraph_end = re.compile(PARAGRAPH_END_PATTERN.encode())
        spans = itertools.pairwise(offsets.tolist())
        boundaries = [
            match.end()
            for span in spans
            for match in paragraph_end.finditer(data, *span)
        ]
        boundaries = distinct(np.concatenate([offsets, np.array(boundaries, np.int64)]))
        paragraph_ids, features = _extract_binary_features(
            data, boundaries, self.vocabulary
        )
        row_offsets = np.flatnonzero(
            np.diff(paragraph_ids, prepend=-1, append=len(boundaries))
        )
        logits = np.add.reduceat(self.weights[features], row_offsets[:-1]) + self.biases
        probs = self.probabilities(logits)

        continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(probs.max(axis=1) >= min_probability):
            paragraph_id = paragraph_ids[row_offsets[row]]
            row_features = features[row_offsets[row] : row_offsets[row + 1]]
            text_id = (
                np.searchsorted(offsets, boundaries[paragraph_id], side="right") - 1
            )
            byte_offsets = np.array(
                [
                    offsets[text_id],
                    boundaries[paragraph_id],
                    boundaries[paragraph_id + 1],
                ]
            )
            text_start, start, stop = (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
            predictions = self._verdicts(
                row_features, probs[row], min_probability, min_similarity
            )
            results[text_id] += [
                {"start": start - text_start, "stop": stop - text_start, **p}
                for p in predictions
            ]
        return [
            findings and _resolve_overrides(findings, text.as_py())
            for findings, text in zip(results, texts)
        ]


def _is_cross_reference(finding: dict, text: str) -> bool:
    """Check whether a finding is inside a full licence text, based on nearby self-references."""
    start, stop = finding["start"], finding["stop"]
    windows = (max(start - _SELF_REFERENCE_GAP, 0), stop), (
        start,
        stop + _SELF_REFERENCE_GAP,
    )
    return all(_SELF_REFERENCE_PATTERN.search(text, *window) for window in windows)


def _resolve_overrides(findings: list[dict], text: str) -> list[dict]:
    """Mark findings as ``overridden`` if they are only part of another licence in the text.

    "All rights reserved" is overridden only by a grant in the same notice. Unnamed terms may be any
    clause of a long licence, so a grant anywhere in the text overrides them. The same applies to a
    licence that another one only references by name.
    """
    notices: list[list[dict]] = []
    for finding in findings:
        start = finding["start"]
        stop = finding["stop"]
        by_name = finding.pop("by_name")
        if finding["family"] == UNKNOWN:
            by_name, finding["overridden"] = True, not _NAMED_LICENSE_PATTERN.search(
                text, start, stop
            )
        finding["overridden"] |= by_name and _is_cross_reference(finding, text)
        if not notices or start - notices[-1][-1]["stop"] > NOTICE_GAP:
            notices.append([])
        notices[-1].append(finding)

    def is_grant(finding: dict) -> bool:
        return finding["confirmed"] and finding["terms"] != "reserved"

    text_has_grant = any(
        is_grant(finding) and not finding["overridden"] for finding in findings
    )
    for notice in notices:
        notice_has_grant = any(map(is_grant, notice))
        for finding in notice:
            finding["overridden"] &= (
                notice_has_grant if finding["terms"] == "reserved" else text_has_grant
            )
    return findings


def _compute_grant_log_odds(logits: np.ndarray) -> np.ndarray:
    """Return each paragraph's log-odds of a grant per family, with the unknown class last."""
    family_logits = logits[:, :MENTIONS]
    unknown_logits = np.minimum(logits[:, GRANTS], -family_logits.max(axis=1))
    return np.minimum(
        np.column_stack([family_logits, unknown_logits]), -logits[:, [MENTIONS]]
    )


def _fit_logistic_regression(
    rows: list[np.ndarray], labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per label with sparse AdaGrad; return the weights and biases."""
    rows = [np.append(row, num_features) for row in rows]
    weights = np.zeros((num_features + 1, labels.shape[1]), np.float32)
    # Start with negative biases, since nearly all paragraphs in a corpus grant no licence.
    weights[num_features], weights[num_features, MENTIONS] = -6.0, 0.0
    # Train the last two outputs only on paragraphs where no licence name leaks the label.
    loss_mask = np.ones(labels.shape, np.float32)
    loss_mask[:, MENTIONS], loss_mask[:, GRANTS] = labels.any(axis=1), ~labels[
        :, :GRANTS
    ].any(axis=1)
    squared_grad_sum = np.full_like(weights, 1.0)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for batch in np.array_split(
            rng.permutation(len(rows)), len(rows) // _BATCH + 1
        ):
            batch_rows = [rows[row] for row in batch]
            feature_ids, col_indices = np.unique(
                np.concatenate(batch_rows), return_inverse=True
            )
            inputs = np.zeros((len(batch), len(feature_ids)), np.float32)
            inputs[
                np.repeat(np.arange(len(batch)), list(map(len, batch_rows))),
                col_indices,
            ] = 1
            errors = (
                sigmoid(inputs @ weights[feature_ids]) - labels[batch]
            ) * loss_mask[batch]
            gradient = inputs.T @ errors + _DECAY * weights[feature_ids]
            squared_grad_sum[feature_ids] += gradient**2
            weights[feature_ids] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[feature_ids])
            )
    return weights[:num_features], weights[num_features]


def _train_model(
    families: Sequence[LicenseFamily], background_texts: Sequence[str]
) -> LicenseModel:
    def build_dataset(
        phrases: PhraseTemplates, texts: Sequence[str], rounds: int
    ) -> tuple[tuple, np.ndarray]:
        paragraphs, label_sets = zip(
            *generate_examples(families, phrases, texts, rounds)
        )
        labels = np.zeros((len(label_sets), len(families) + 2), bool)
        for row, label_set in enumerate(label_sets):
            labels[row, list(label_set)] = True
        return paragraphs, labels

    def get_ngram_hashes(paragraphs: Sequence[str]) -> np.ndarray:
        return _hash_ngrams(*get_text_buffers(pa.array(paragraphs)))[1]

    templates = [*(family.templates for family in families), OPERATIVE_PHRASES]
    template_hashes = distinct(
        get_ngram_hashes([template for group in templates for template in group])
    )

    def fit(
        phrases: PhraseTemplates, texts: Sequence[str], rounds: int
    ) -> tuple[np.ndarray, ...]:
        paragraphs, labels = build_dataset(phrases, texts, rounds)
        hashes, counts = np.unique(get_ngram_hashes(paragraphs), return_counts=True)
        vocabulary = np.union1d(hashes[counts >= _MIN_OCCURRENCES], template_hashes)
        rows = _build_feature_lists(paragraphs, vocabulary)
        weights, biases = _fit_logistic_regression(rows, labels, len(vocabulary))
        keep_mask = (np.abs(weights).max(axis=1) >= _MIN_WEIGHT) | np.isin(
            vocabulary, template_hashes
        )
        return vocabulary[keep_mask], weights[keep_mask], biases

    vocabulary, weights, biases = fit(
        PHRASE_TEMPLATES.most(), background_texts[::2], _EXAMPLES_PER_FAMILY // 2
    )
    paragraphs, labels = build_dataset(
        PHRASE_TEMPLATES, background_texts[1::2], _EXAMPLES_PER_FAMILY // 4
    )
    logits = np.array(
        [
            weights[row].sum(axis=0)
            for row in _build_feature_lists(paragraphs, vocabulary)
        ]
    )
    log_odds, labels = (
        _compute_grant_log_odds(logits + biases),
        _compute_grant_log_odds(np.where(labels, 1, -1)) > 0,
    )
    vocabulary, weights, biases = fit(
        PHRASE_TEMPLATES, background_texts, _EXAMPLES_PER_FAMILY
    )
    return LicenseModel(
        names=[*(family.name for family in families), UNKNOWN],
        terms=[*(family.terms for family in families), "unknown"],
        yields=[*(family.yields for family in families), False],
        templates=[_build_feature_lists(group, vocabulary) for group in templates],
        notices=[
            *(_build_feature_lists(family.notices, vocabulary) for family in families),
            [],
        ],
        vocabulary=vocabulary,
        weights=weights,
        biases=biases,
        family_calibration=fit_calibration(
            log_odds[:, :-1].ravel(), labels[:, :-1].ravel()
        ),
        unknown_calibration=fit_calibration(log_odds[:, -1], labels[:, -1]),
    )


def fit_license_model(
    docs: DataFrame,
    text: str = "text",
    families: Sequence[LicenseFamily] = LICENSE_FAMILIES,
    max_paragraphs: int = 1000,
    max_paragraph_chars: int = 2000,
) -> LicenseModel:
    """Train the classifier for ``families``, using a sample of the corpus as background text.

    The sample has up to ``max_paragraphs`` distinct first lines of at most ``max_paragraph_chars``
    characters. It may be empty, since some background sentences are built in.
    """
    line = F.col("line")
    first_lines = docs.select(
        F.substring_index(sanitize_text(text), "\n", 1).alias("line"),
        uniform(quoted_col(text), 0, "ordinary").alias("draw"),
    )
    first_lines = first_lines.filter(
        F.length(line).between(1, max_paragraph_chars)
        & ~line.rlike(_LEGAL_KEYWORD_PATTERN)
    )
    sample = sample_bottom_k(first_lines, F.col("draw"), docs.count(), max_paragraphs)
    return _train_model(
        families, sorted(row.line for row in sample.select(line).distinct().collect())
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus ``findings``, ``licenses`` and ``terms``.

    A finding has the paragraph's character span ``[start, stop)``, the family and its terms, the
    probability, the fraction of the closest template's n-grams found in the paragraph, and whether
    that confirms the family. It is ``overridden`` if it is only part of another licence in the
    text, as boilerplate, a clause or a cross-reference. ``licenses`` lists the sorted names of the
    remaining confirmed families, including ``Unknown``. ``terms`` is the most restrictive of their
    terms, or null if there are none.

    Null and empty texts have no findings, and a very large text is scanned whole by one task. All
    rows are preserved, and the new columns replace input columns of the same name. Empty input
    gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_kernel() -> Kernel:
        local_model = LicenseModel(**broadcast_model.value)
        return lambda texts: [
            local_model.findings(texts, min_probability, min_similarity)
        ]

    keep = get_passthrough_columns(docs, keep, ["licenses", "terms"])
    scanned = map_column(
        docs, sanitize_text(text), keep, f"findings array<{_FINDING_TYPE}>", make_kernel
    )
    confirmed = F.filter(
        "findings", lambda finding: finding["confirmed"] & ~finding["overridden"]
    )
    strictest_first = F.array_intersect(
        F.lit(LICENSE_CATEGORIES[::-1]), confirmed["terms"]
    )
    licenses = F.sort_array(F.array_distinct(confirmed["family"]))
    return scanned.withColumns(
        {"licenses": licenses, "terms": F.get(strictest_first, 0)}
    )
