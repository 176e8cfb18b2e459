"""Document quality classifier: a support vector machine over naive Bayes features (NBSVM).

Each text is represented as a set of hashed word n-grams and word shape n-grams. Shapes encode case,
digits, punctuation and consecutive repeats, so they generalise to unseen words and languages. Each
shape n-gram has a second indicator for high frequency, so that a single clean line in a junk page,
or a single table row in an article, does not flip the prediction. Each indicator is scaled by its
log-count ratio between good and bad documents (Wang and Manning, "Baselines and Bigrams", 2012). A
linear model with hinge loss is fitted to the scaled indicators by dual coordinate descent (Hsieh et
al., 2008), and its scores are calibrated on cross-validated margins.

Feature extraction runs on the executors for both training and scoring. The model has a fixed size
and is broadcast, so scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col
from firstlook.functions.randomness import uniform
from firstlook.llm.arrays import mix_hash64
from firstlook.llm.batches import (
    SLICE_BYTES,
    Kernel,
    map_column,
    get_text_buffers,
    sanitize_text,
)
from firstlook.llm.logistic import fit_calibration, sigmoid
from firstlook.llm.ngrams import WordSpans, chunk_text
from firstlook.llm.samples import sample_bottom_k
from firstlook.scratch import materialize

LONGEST_WORD_NGRAM, LONGEST_SHAPE_NGRAM = 2, 3
# An n-gram is frequent if it repeats and occurs, on average, at least once per this many words.
FREQUENT_WORD_MODULUS = 16
# Features form three blocks: word n-grams, shape n-grams and frequent shape n-grams. A text has few
# features in the last block, so the other two would dominate it at equal weights.
BLOCK_WEIGHTS = (0.3, 0.3, 1.0)
_BLOCK_BITS = 18
NUM_FEATURES = len(BLOCK_WEIGHTS) << _BLOCK_BITS
_NUM_FOLDS = 4
_MAX_PASSES = 50
_TOLERANCE = 0.05

# Bit flags for the byte classes in a word. Whitespace sets no bit.
_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SYMBOL = 8
_NOT_ASCII = 16
_BYTE_CLASSES = bytes(
    (
        _NOT_ASCII
        if not byte.isascii()
        else (
            _SPACE
            if byte.isspace()
            else (
                _LOWER
                if byte.islower()
                else _UPPER if byte.isupper() else _DIGIT if byte.isdigit() else _SYMBOL
            )
        )
    )
    for byte in (bytes([code]) for code in range(256))
)


def _hash_word_shapes(
    data: bytes, byte_classes: np.ndarray, words: WordSpans, hashes: np.ndarray
) -> np.ndarray:
    """Hash each word's byte classes and trailing symbol. All consecutive repeats share one hash."""
    last_indices = words.stops - 1
    trailing_symbol = np.where(
        byte_classes[last_indices] == _SYMBOL,
        np.frombuffer(data, np.uint8)[last_indices],
        0,
    )
    shapes = np.bitwise_or.reduceat(
        byte_classes, words.starts
    ) + 256 * trailing_symbol.astype(np.int64)
    shapes[1:][(hashes[1:] == hashes[:-1]) & (words.texts[1:] == words.texts[:-1])] = -1
    return mix_hash64(shapes.view(np.uint64))


def _count_ngrams(
    data: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct ``text_index * NUM_FEATURES + feature`` keys, their counts and words per text."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    words = WordSpans.find(byte_classes != _SPACE, offsets)
    hashes = words.hashes(data)

    def build_keys(tokens: np.ndarray, max_n: int, block: int) -> np.ndarray:
        text_indices, ngrams = map(np.concatenate, zip(*words.ngrams(tokens, max_n)))
        buckets = (ngrams >> np.uint64(64 - _BLOCK_BITS)).view(np.int64)
        return text_indices * NUM_FEATURES + (block << _BLOCK_BITS) + buckets

    word_keys = build_keys(hashes, LONGEST_WORD_NGRAM, 0)
    shape_keys = build_keys(
        _hash_word_shapes(data, byte_classes, words, hashes), LONGEST_SHAPE_NGRAM, 1
    )
    keys, counts = np.unique(
        np.concatenate([word_keys, shape_keys]), return_counts=True
    )
    return keys, counts, np.bincount(words.texts, minlength=len(offsets) - 1)


def _count_ngrams_chunked(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``_count_ngrams`` on one text in chunks that overlap to capture boundary n-grams."""
    totals = np.zeros(NUM_FEATURES, np.int64)
    total_words = np.zeros(1, np.int64)
    overlap = b""
    for chunk in chunk_text(text, SLICE_BYTES):
        for segment, sign in ((overlap, -1), (overlap + chunk, 1)):
            keys, counts, word_counts = _count_ngrams(
                segment, np.array([0, len(segment)])
            )
            totals[keys] += sign * counts
            total_words += sign * word_counts
        overlap = (
            b" ".join(segment.rsplit(None, LONGEST_SHAPE_NGRAM)[-LONGEST_SHAPE_NGRAM:])
            + b" "
        )
    return np.flatnonzero(totals), totals[totals > 0], total_words


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(text_index, feature)`` pairs as two arrays, sorted by text index."""
    data, offsets = get_text_buffers(texts)
    is_oversized = len(texts) == 1 and len(data) > SLICE_BYTES
    keys, counts, word_counts = (
        _count_ngrams_chunked(data) if is_oversized else _count_ngrams(data, offsets)
    )
    repeated_keys = keys[counts > 1]
    counts = counts[counts > 1]
    text_indices, features = np.divmod(repeated_keys, NUM_FEATURES)
    is_frequent = (features >> _BLOCK_BITS == 1) & (
        counts * FREQUENT_WORD_MODULUS >= word_counts[text_indices]
    )
    keys = np.concatenate([keys, repeated_keys[is_frequent] + (1 << _BLOCK_BITS)])
    return np.divmod(np.sort(keys, kind="stable"), NUM_FEATURES)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, with a linear margin-to-log-odds calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good, shrunk towards 0.5 if evidence is weak."""
        text_indices, features = extract_text_features(texts)
        scaled = self.ratios[features]
        squared_norms = np.bincount(text_indices, scaled * scaled, len(texts))
        margins = np.bincount(text_indices, scaled * self.weights[features], len(texts))
        log_odds = self.slope * margins / np.sqrt(squared_norms + 1) + self.intercept
        # The bias is fitted on texts with informative features and does not apply to those without.
        return sigmoid(log_odds * -np.expm1(-squared_norms) if self.slope else log_odds)


def log_count_ratios(examples: Sequence[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed frequency in good versus bad examples.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of 0.
    """
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for features, label in zip(examples, good):
        counts[int(label), features] += 1
    class_sizes = np.maximum(np.bincount(good, minlength=2), 1).astype(np.float32)
    frequencies = counts / class_sizes[:, None] + 1 / class_sizes.min()
    return np.log(frequencies[1] / frequencies[0]) * np.repeat(
        np.float32(BLOCK_WEIGHTS), 1 << _BLOCK_BITS
    )


def _scaled(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / np.sqrt(values @ values + 1)


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    good: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Example i is a sparse vector with indices ``examples[i]`` and values ``values[i]``. Examples
    stuck at a bound are dropped from the active set (shrinking), and a full pass confirms
    convergence.
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    signs = np.where(good, 1.0, -1.0).tolist()
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    all_indices = list(range(len(examples)))
    active = all_indices
    for epoch in range(1, _MAX_PASSES + 1):
        updated, max_violation = [], 0.0
        for i in rng.permutation(active).tolist():
            gradient = signs[i] * (float(weights[examples[i]] @ values[i]) + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[examples[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
                updated.append(i)
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < _TOLERANCE and active is all_indices:
            break
        active = (
            all_indices if max_violation < _TOLERANCE or epoch % 10 == 0 else updated
        )
    return weights, bias


def _fit_nbsvm(
    examples: list[np.ndarray], good: np.ndarray, cost: float
) -> QualityModel:
    def train(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        train_examples = [examples[row] for row in rows]
        ratios = log_count_ratios(train_examples, good[rows])
        values = [_scaled(features, ratios) for features in train_examples]
        return ratios, *dual_coordinate_descent(
            train_examples, values, good[rows], cost
        )

    positives = int(good.sum())
    negatives = int((~good).sum())
    if not positives or not negatives:
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, 0.0, np.log((positives + 1) / (negatives + 1))
        )

    slope, intercept = 2.0, 0.0
    if min(positives, negatives) >= _NUM_FOLDS:
        folds = np.where(good, np.cumsum(good), np.cumsum(~good)) % _NUM_FOLDS
        margins = np.zeros(len(good))
        for fold in range(_NUM_FOLDS):
            ratios, weights, bias = train(np.flatnonzero(folds != fold))
            for row in np.flatnonzero(folds == fold):
                margins[row] = (
                    weights[examples[row]] @ _scaled(examples[row], ratios) + bias
                )
        slope, intercept = fit_calibration(margins, good)
    ratios, weights, bias = train(np.arange(len(good)))
    return QualityModel(ratios, weights, slope, intercept + slope * bias)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    cost: float = 10.0,
    max_examples: int = 10_000,
    max_indicators: int = 8_000_000,
) -> QualityModel:
    """Train on the documents whose ``key`` has a ``label`` of 1 (good) or 0 (bad) in ``labels``.

    Training uses a reproducible random sample of whole documents, capped at ``max_examples``
    documents and ``max_indicators`` features in total. Other label values, null keys and keys with
    conflicting labels are ignored, and rows are deduplicated. If either class is missing, the model
    scores every text with the smoothed fraction of good examples, or 0.5 if there are no examples.
    """
    labels_df = labels.select(
        quoted_col(key).alias("id"), quoted_col(label).try_cast("double").alias("mark")
    )
    texts_df = docs.select(quoted_col(key).alias("id"), quoted_col(text).alias("text"))
    valid_labels = materialize(
        labels_df.filter(F.col("mark").isin(0, 1))
        .groupBy("id")
        .agg(
            (F.min("mark") == 1).alias("good"),
            (F.min("mark") == F.max("mark")).alias("agreed"),
        )
        .filter("agreed")
        .join(texts_df, "id", "left_semi")
        .select("id", "good", uniform(F.col("id"), 0, "examples").alias("draw"))
    )
    sampled_labels = F.broadcast(
        sample_bottom_k(valid_labels, F.col("draw"), valid_labels.count(), max_examples)
    )

    def kernel(batch: pa.Array) -> list[pa.Array]:
        text_indices, features = extract_text_features(batch)
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        return [
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), features.astype(np.int32)
            )
        ]

    joined = texts_df.join(sampled_labels, "id")
    output_schema = "features array<int>"
    sample = map_column(
        joined, sanitize_text("text"), ["draw", "good"], output_schema, lambda: kernel
    )
    sample = materialize(
        sample.groupBy("draw", "good").agg(F.max("features").alias("features"))
    )
    sizes = (
        sample.select("draw", F.size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit_draws = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_indicators
    ]
    if len(over_limit_draws):
        sample = sample.filter(F.col("draw") < float(over_limit_draws[0]))
    table = sample.toArrow()
    order = np.argsort(table["draw"].to_numpy())
    examples = [table["features"][row].values.to_numpy() for row in order]
    return _fit_nbsvm(examples, table["good"].to_numpy()[order].astype(bool), cost)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``score`` (0 to 1) and ``predicted``.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. The score depends only
    on the full text, so identical texts get identical scores. Null is treated as an empty string,
    which has no features and scores 0.5. Very large texts are processed in chunks. All rows are
    preserved, output columns replace input columns of the same name, and empty input returns an
    empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_kernel() -> Kernel:
        local_model = QualityModel(**broadcast_model.value)

        def kernel(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            scores = local_model.scores(texts)
            return scores, (scores >= threshold).astype(np.int32)

        return kernel

    return map_column(
        docs, sanitize_text(text), keep, "score double, predicted int", make_kernel
    )


def filter_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as good, preserving the input schema."""
    temp_cols = [f"_{i}" for i in range(len(docs.columns))]
    scored = score_quality(
        docs.toDF(*temp_cols), model, threshold, temp_cols[docs.columns.index(text)]
    )
    return scored.filter(F.col("predicted") == 1).select(*temp_cols).toDF(*docs.columns)
