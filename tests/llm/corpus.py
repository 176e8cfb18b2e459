"""Small synthetic test corpora and reference implementations of the operators."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from firstlook.scratch import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE Straße İ \x1c\x85 \x00",
    "漢字かな 😀𐍈 <|endoftext|> <s>",
]


def prose(words: int, seed: int) -> str:
    """Generate reproducible synthetic text with the given number of words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vel or in é qui the and".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[i : i + 9]).capitalize() for i in range(0, words, 9))
    return "".join(
        sentence + rng.choice([". ", ".\n", ", "]) for sentence in sentences
    ).strip()


def make_documents_df(spark, texts, source="web"):
    """Create a DataFrame with one document per text and sequential IDs."""
    return create_literal_table(
        spark,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_embeddings_df(spark, vectors, element_type=pa.float32()):
    """Create a DataFrame with one ``embedding`` per vector and sequential IDs."""
    embeddings = pa.array(
        [None if vector is None else list(vector) for vector in vectors],
        pa.list_(element_type),
    )
    ids = pa.array(range(len(vectors)), pa.int64())
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text: str | None) -> int:
    """Compute the SimHash fingerprint of four-word shingles, one bit at a time."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency = {node: [] for node in nodes}
    component_ids = {}
    for left, right in edges:
        adjacency[left].append(right)
        adjacency[right].append(left)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def reference_periodic_runs(
    words: list, min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Find the ``(start, length, period)`` of every periodic run by brute force."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.r_[True, word_ids[period:] != word_ids[:-period], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, 2 * period)):
            period_by_span.setdefault((int(boundaries[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def reference_collapse_runs(words: list[str], runs) -> str:
    """Collapse each periodic run to its first period and join the remaining words."""
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)
