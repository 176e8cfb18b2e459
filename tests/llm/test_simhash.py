"""Test SimHash grouping, vantage-point trees and connected components against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firstlook import lookups
from firstlook.llm import queries, simhash
from firstlook.llm.components import connected_components
from firstlook.llm.vantage_trees import VantageForest, find_close_pairs
from firstlook.scratch import create_literal_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_simhash,
    prose,
    reference_connected_components,
)
from tests.support import assert_rows, rows, read_table_rows


def make_clustered_fingerprints(count: int, seed: int) -> np.ndarray:
    """Generate random fingerprints, near-duplicate chains and a dense cluster, about 1/3 each."""
    rng = np.random.default_rng(seed)
    points = rng.integers(2**64, size=count // 3, dtype=np.uint64).tolist()
    while len(points) < count:
        in_cluster = len(points) % 2
        flipped_bits = rng.choice(
            14 if in_cluster else 64, rng.integers(1, 7), replace=False
        )
        base = points[0 if in_cluster else rng.integers(len(points))]
        points.append(base ^ sum(1 << int(bit) for bit in flipped_bits))
    return rng.permutation(np.unique(np.array(points, np.uint64)))


def brute_force_close_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    return set(map(tuple, np.argwhere(is_close).tolist()))


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d", "a b c d e " * 3, prose(300, 1)]
)
@pytest.mark.parametrize("stretch_bytes", [2, 2**16])
def test_simhash_matches_reference(monkeypatch, text, stretch_bytes):
    monkeypatch.setattr(simhash, "_STRETCH_BYTES", stretch_bytes)
    assert simhash.simhash((text or "").encode()) == reference_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.simhash(b"w " * 200_000) == reference_simhash("w " * 4)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_find_close_pairs_matches_brute_force(distance):
    points = make_clustered_fingerprints(2500, distance)
    batches = find_close_pairs(points, distance, leaf_size=24)
    actual = {
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == brute_force_close_pairs(points, distance)


def test_vantage_forest_prunes_most_candidate_pairs():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    leaves = VantageForest(points, 4, leaf_size=64, seed=0).leaves(points)
    assert sum(len(members) ** 2 for _, members in leaves) < 0.04 * len(points) ** 2


def test_sharding_and_tiling_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BLOCK_POINTS", 100)
    points = make_clustered_fingerprints(3000, 9)
    table = pa.table(
        {"id": np.arange(len(points)), "fingerprint": points.view(np.int64)}
    )
    result_df = simhash.link_fingerprints(
        spark.createDataFrame(table), 4, shard_points=200
    )
    edges = brute_force_close_pairs(points, 4)
    assert dict(rows(result_df)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_connected_components_across_partitions(spark):
    nodes = np.random.default_rng(1).permutation(np.arange(-150, 150)).tolist()
    edges = [
        *zip(nodes, nodes[1:]),
        *((1000, n) for n in range(900, 1200)),
        (5000, 5000),
    ] * 2
    edges_df = create_literal_table(spark, edges, "node long, parent long").repartition(
        7
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        connected_components(edges_df, edges_per_part=200), list(expected.items())
    )


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    fingerprints = np.array(
        [simhash.simhash(row["text"].encode()) for row in docs], np.uint64
    )
    ids = [row["doc_id"] for row in docs]
    groups = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_close_pairs(fingerprints, 4)]
    )
    expected = [
        (n, f"{bits:016x}", groups[n]) for n, bits in zip(ids, fingerprints.tolist())
    ]
    assert len(set(groups.values())) < len(set(fingerprints.tolist()))
    assert_rows(queries.simhash_groups(spark, data_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.BROADCAST_BYTES])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    long_text = prose(20_000, 1)
    short_text = prose(50, 2)
    retained = [
        (1, None, "a"),
        (3, long_text, "a"),
        (5, short_text, None),
        (None, short_text, "a"),
        (7, "x", "a"),
    ]
    duplicates = [
        (2, " ", "a"),
        (4, f"{long_text} more", "a"),
        (5, short_text, None),
        (7, short_text, "a"),
    ]
    duplicates += [(n, short_text.replace("a", "A"), "a") for n in range(100, 400)]
    df = create_literal_table(spark, duplicates + retained, DOCUMENT_SCHEMA)
    df = df.withColumns({name: F.lit(0) for name in ("fingerprint", "rows", "row")})
    assert_rows(simhash.drop_near_duplicates(df), [(*row, 0, 0, 0) for row in retained])


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.find_near_duplicate_groups(make_documents_df(spark, []))) == []
