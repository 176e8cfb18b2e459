"""Near-duplicate document detection using SimHash (Charikar, 2002) and vantage-point trees.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so any number of
exact duplicates enters the search as one point. A forest of vantage-point trees, built from a
small sample, partitions the points into shards that overlap at their boundaries. Each shard finds
its close pairs with local trees and emits only the edges needed to connect its components.
The sample affects only shard balance: the groups match those of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, columns
from firstlook.functions.randomness import uniform
from firstlook.llm.batches import map_column, rebatch, sanitize_text
from firstlook.llm.components import DisjointSets, connected_components
from firstlook.llm.ngrams import chunk_text
from firstlook.llm.tiling import NO_CLIQUE, TILE_KEYS, replicate_to_tiles
from firstlook.llm.vantage_trees import VantageForest, find_close_pairs
from firstlook.lookups import LookupTable
from firstlook.scratch import materialize

HASH_SEED = 42
MAX_SAMPLE = 500_000
MAX_BLOCK_POINTS = 1_000_000
_SAMPLE_PER_SHARD = 64
# Keep chunks small enough that their per-bit vote counts fit in 16 bits.
_STRETCH_BYTES = 2**16
_ROUTING_BATCH_SIZE = 2**16


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of a UTF-8 text.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    words, or the whole sequence if it is shorter, is joined with spaces and hashed with XXH64.
    A bit is set if it is set in more than half the hashes. Returns 0 for a text with no words.
    """
    votes, count, words = np.zeros(64, np.int64), 0, []
    for chunk in chunk_text(text, _STRETCH_BYTES):
        words += chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        count, words = count + len(hashes), words[len(hashes) :]
    if words and not count:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "little")


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = 4,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus ``fingerprint``, the ``simhash`` bits as a signed long."""

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        utf8_texts = texts.cast(pa.large_binary()).to_pylist()
        return [
            np.array([simhash(doc, shingle_words) for doc in utf8_texts], "u8").view(
                np.int64
            )
        ]

    return map_column(
        docs, sanitize_text(text), keep, "fingerprint long", lambda: fingerprint_batch
    )


def _fingerprints_as_uint64(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return points["fingerprint"].to_numpy().view(np.uint64)


def _replicate_to_shards(
    points: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Replicate each ``(id, fingerprint)`` row to every shard (``group``) it belongs to."""
    fraction = min(
        _SAMPLE_PER_SHARD / shard_points, MAX_SAMPLE / max(points.count(), 1)
    )
    sample = points.select("fingerprint").filter(
        uniform(F.col("fingerprint"), 0, "vantage") < fraction
    )
    forest = VantageForest(
        np.sort(_fingerprints_as_uint64(sample.toArrow())),
        max_distance,
        _SAMPLE_PER_SHARD,
        0,
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _ROUTING_BATCH_SIZE):
            shard_ids, row_indices = zip(*forest.leaves(_fingerprints_as_uint64(batch)))
            group_ids = pa.array(np.repeat(shard_ids, list(map(len, row_indices))))
            yield batch.take(np.concatenate(row_indices)).append_column(
                "group", group_ids
            )

    return points.select("id", "fingerprint").mapInArrow(
        route_to_shards, "id long, fingerprint long, group long"
    )


def link_fingerprints(
    points: DataFrame, max_distance: int = 4, shard_points: int = 8192
) -> DataFrame:
    """Return ``(id, component_id)`` for each ``(id, fingerprint)`` point with a close neighbour.

    The target shard size is ``shard_points``, but shards grow larger once the sample reaches
    ``MAX_SAMPLE``. Shards exceeding ``MAX_BLOCK_POINTS`` are tiled and searched by multiple tasks.
    """

    def find_spanning_edges(shard: pa.Table) -> pa.Table:
        ids = shard["id"].to_numpy()
        disjoint_sets = DisjointSets(shard.num_rows)
        for left, right in find_close_pairs(
            _fingerprints_as_uint64(shard), max_distance
        ):
            disjoint_sets.join(left, right)
        roots = ids[disjoint_sets.find()]
        return pa.table({"node": ids, "parent": roots}).filter(ids != roots)

    sharded_df = materialize(_replicate_to_shards(points, max_distance, shard_points))
    tiled_df = replicate_to_tiles(
        sharded_df.withColumn("clique", F.lit(NO_CLIQUE)), MAX_BLOCK_POINTS
    )
    edges = tiled_df.groupBy(*TILE_KEYS).applyInArrow(
        find_spanning_edges, "node long, parent long"
    )
    return connected_components(edges).toDF("id", "component_id")


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest integer ``key`` in the connected component. Null texts and
    texts with no words have fingerprint 0 and are linked as usual. Duplicate rows are preserved.
    Rows with a null key are excluded from matching and get a null component. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    texts_df = docs.select(
        quoted_col(key).cast("long").alias("doc_id"), quoted_col(text).alias("text")
    )
    fingerprints = materialize(
        with_fingerprints(texts_df, "text", shingle_words, ["doc_id"])
    )
    has_key = F.col("doc_id").isNotNull()
    by_fingerprint = fingerprints.filter(has_key).groupBy("fingerprint")
    points = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    duplicate_groups = (
        points.join(link_fingerprints(points, max_distance), "id", "left")
        .filter(F.col("component_id").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint", "copies", F.coalesce("component_id", "id").alias("leader")
        )
    )
    labelled_df = LookupTable(
        duplicate_groups, ["fingerprint"], F.col("copies")
    ).attach(fingerprints, F.col("doc_id"))
    component_id = F.when(has_key, F.coalesce("leader", "doc_id"))
    return labelled_df.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep the row with the smallest key in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Rows with the same key and fingerprint are deduplicated. Rows with
    a null key are always kept.
    """
    groups = find_near_duplicate_groups(docs, key, text, shingle_words, max_distance)
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_keys = (
        groups.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.bool_or(is_canonical).alias("leads"))
        .filter((F.col("rows") > 1) | ~F.col("leads"))
    )
    duplicate_keys = LookupTable(duplicate_keys, ["doc_id"], F.col("rows"))
    row_struct = F.struct(*columns(docs.columns)).alias("row")
    keyed_df = docs.select(quoted_col(key).cast("long").alias("doc_id"), row_struct)
    flagged_df = duplicate_keys.attach(keyed_df, F.col("row")[text])
    retained_df = flagged_df.filter(F.col("rows").isNull()).select("row.*")
    if duplicate_keys.table.filter("leads").isEmpty():
        return retained_df
    # A duplicate key does not identify a single row, so disambiguate by fingerprint.
    candidates_df = flagged_df.filter("leads").select(
        "doc_id", "row", F.col("row")[text].alias("text")
    )
    join_keys = ["doc_id", "fingerprint"]
    deduplicated = with_fingerprints(candidates_df, "text", shingle_words).groupBy(
        *join_keys
    )
    deduplicated = deduplicated.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return retained_df.union(
        deduplicated.join(groups.filter(is_canonical), join_keys, "left_semi").select(
            "row.*"
        )
    )
