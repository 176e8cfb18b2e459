"""Test embedding deduplication and top-k search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firstlook import lookups, query_blocks, scratch
from firstlook.llm import embedding_dedup, queries, top_k
from firstlook.llm.embedding_dedup import measure_recall, find_near_duplicate_vectors
from firstlook.llm.tiling import replicate_to_tiles
from tests.llm.corpus import reference_connected_components, make_embeddings_df
from tests.support import assert_rows, rows, run_sql, read_table_rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Sample a random unit vector at the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("width", [6, 16, 64])
def test_high_recall_and_no_false_positives_near_threshold(spark, width):
    rng = np.random.default_rng(width)
    bases = l2_normalize(rng.normal(size=(2000, width)))
    near = sample_at_cosine(bases[:1000], 0.901, rng)
    far = sample_at_cosine(bases[1000:], 0.899, rng)
    vectors = np.vstack([bases, near * 7, far])
    df = make_embeddings_df(spark, vectors)
    result_df = find_near_duplicate_vectors(df)
    actual = np.array([degree for _, degree, *_ in sorted(rows(result_df))])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()
    assert measure_recall(df, result_df, probes=4000) == pytest.approx(
        actual.sum() / expected.sum()
    )


def test_duplicate_cluster_counts_are_exact_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VALUES", 40 * 32)
    rng = np.random.default_rng(0)
    bases = l2_normalize(rng.normal(size=(700, 32)))
    centres = np.repeat(bases[:1], 600, axis=0)
    border_points = sample_at_cosine(centres[:40], 0.95, rng)
    exact_duplicates = np.repeat(bases[1:2], 300, axis=0)
    small_clusters = sample_at_cosine(np.repeat(bases[2:30], 3, axis=0), 0.99, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                bases,
                sample_at_cosine(centres, 0.99, rng),
                border_points,
                exact_duplicates,
                small_clusters,
            ]
        )
    )
    adjacency = brute_force_adjacency(vectors)
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), groups[n], groups[n] == n)
        for n in range(len(vectors))
    ]
    assert_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, vectors)), expected
    )


def test_loose_cluster_is_verified_by_matrix_multiplication(spark):
    rng = np.random.default_rng(1)
    centres = np.repeat(l2_normalize(rng.normal(size=(1, 64))), 6000, axis=0)
    vectors = np.vstack(
        [sample_at_cosine(centres, 0.95, rng), rng.normal(size=(3000, 64))]
    )
    actual = np.array(
        sorted(rows(find_near_duplicate_vectors(make_embeddings_df(spark, vectors))))
    )
    expected = brute_force_adjacency(vectors[:6000]).sum(axis=1)
    assert (actual[:6000, 1] <= expected).all() and actual[
        :, 1
    ].sum() >= 0.99 * expected.sum()
    assert actual[:, 2].tolist() == [0] * 6000 + [*range(6000, 9000)]


def test_splitting_inverted_lists_by_second_pivot_preserves_matches(spark):
    rng = np.random.default_rng(2)
    bases = l2_normalize(rng.normal(size=(1500, 64)))
    df = make_embeddings_df(
        spark, np.vstack([bases, sample_at_cosine(bases[:500], 0.93, rng)])
    )
    settings = embedding_dedup.IndexSettings(
        described=4, posted=2, min_shared=3, max_sample=24
    )
    _, valid_df, count, dim = embedding_dedup._prepare_vectors(
        df, "vec_id", "embedding"
    )
    signatures = embedding_dedup._compute_signatures(
        valid_df, count, dim, 0.9, settings
    )
    results = []
    for block_rows in (1000, 30):
        postings_df = embedding_dedup._build_inverted_lists(
            signatures, block_rows, settings
        )
        is_split = F.col("group") >= embedding_dedup.MAX_PIVOTS
        assert "vector" not in postings_df.columns
        assert postings_df.filter(is_split).isEmpty() == (block_rows > 30)
        postings_df = replicate_to_tiles(postings_df, block_rows)
        matches_df = embedding_dedup._verify_candidates(
            postings_df, valid_df, dim, 0.9, settings
        )
        results.append(sorted(rows(matches_df)))
    assert results[0] == results[1] and len(results[0]) > 500


def test_embedding_groups_query_finds_injected_pairs_and_chains(
    spark, data_dir, tmp_path
):
    rng = np.random.default_rng(3)
    bases = l2_normalize(
        np.array([row["embedding"] for row in read_table_rows(data_dir, "embeddings")])
    )
    near = sample_at_cosine(bases[:100], 0.94, rng)
    vectors = np.vstack(
        [bases, near, sample_at_cosine(near[:30], 0.94, rng), bases[:5]]
    )
    make_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    adjacency = brute_force_adjacency(vectors)
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), groups[n], groups[n] == n)
        for n in range(len(vectors))
    ]
    assert_rows(queries.embedding_groups(spark, str(tmp_path)), expected)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [math.inf, 1],
    ]
    df = make_embeddings_df(
        spark, [[1e300, 0], [1e-300], [-1, 0], *invalid_vectors], pa.float64()
    )
    first_row_df = df.filter("vec_id = 0")
    df = df.union(first_row_df).union(first_row_df.withColumn("vec_id", F.lit(None)))
    df = df.withColumn("id", F.lit("clash"))
    singletons = [(n, 0, n, True) for n in [*range(2, 11), None]]
    assert_rows(
        find_near_duplicate_vectors(df),
        [(0, 1, 0, True), (1, 1, 0, False), *singletons],
    )


def test_empty_input_returns_no_groups_or_search_results(spark):
    empty_df = make_embeddings_df(spark, [])
    assert rows(find_near_duplicate_vectors(empty_df)) == []
    assert rows(top_k.search_top_k(empty_df, empty_df, vector="embedding")) == []


def brute_force_top_k(vectors: list, query_ids: list[int], k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        candidate_ids = [
            n
            for n, vector in enumerate(vectors)
            if vector is not None and n != query_id
        ]
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], vectors[n]))
            for n in candidate_ids
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        hits += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return hits


@pytest.mark.parametrize("spread, slices", [(2, 2), (300, 3), (2**29, 2)])
def test_search_is_exact_with_ties_duplicates_and_multiple_query_blocks(
    spark, monkeypatch, spread, slices
):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 20 if spread == 300 else 500)
    if spread == 300:
        monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(query_blocks, "BLOCK_BYTES", 20_000)
    vectors = np.random.default_rng(slices).integers(-spread, spread, (1500, 7))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors, pa.int64())
    result_df = top_k.search_top_k(
        df.filter("vec_id % 25 = 0"), df, 5, "vec_id", "embedding", True, slices
    )
    assert_rows(
        result_df, brute_force_top_k(vectors.tolist(), list(range(0, 1500, 25)), 5)
    )


def test_search_handles_fewer_than_k_candidates_and_skips_invalid_vectors(spark):
    vectors = [
        [1.0, -0.001],
        [-0.5, -2.0],
        [0.0],
        None,
        [math.nan, 1.0],
        [None, 1.0],
        [math.inf],
    ]
    df = make_embeddings_df(spark, vectors).withColumn(
        "vector", top_k.quantize(F.col("embedding"))
    )
    df = df.union(df).union(df.withColumn("vec_id", F.lit(None)))
    df = df.withColumn("score", F.lit("clash"))
    expected = brute_force_top_k([[256, -1], [-128, -512], [0]], [0, 1, 2], 5)
    assert_rows(top_k.search_top_k(df, df), expected)


def test_search_accepts_large_values_unless_a_returned_score_overflows(spark):
    def assert_top_k(vectors: list, query_ids: list[int], k: int):
        quantized_col = top_k.quantize(F.col("embedding"))
        df = make_embeddings_df(spark, vectors).withColumn("vector", quantized_col)
        quantized_vectors = [
            [math.floor(256 * float(np.float32(x))) for x in vector]
            for vector in vectors
        ]
        result_df = top_k.search_top_k(
            df.filter(F.col("vec_id").isin(query_ids)), df, k
        )
        assert_rows(result_df, brute_force_top_k(quantized_vectors, query_ids, k))

    assert_top_k([[1, 0], [1e7, 0], [0.5, 0], [0, 1e7]], [0, 3], 5)
    overflow_vectors = [
        [1, 1, 1],
        [3e38, 0.5, -3e38],
        [-3e38, 0, 0],
        [1e13, 1, 0],
        [0, 0, -1],
    ]
    assert_top_k(overflow_vectors, [0], 3)
    with pytest.raises(Exception, match="query 0 does not fit a long"):
        assert_top_k(overflow_vectors, [0], 4)


def test_later_search_phases_prune_most_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 50)
    vectors = np.random.default_rng(4).integers(-99, 99, (6000, 16))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors, pa.int64()).withColumnRenamed(
        "embedding", "vector"
    )
    pair_counts = {phase: spark.sparkContext.accumulator(0) for phase in (1, 2, 3)}
    result_df = top_k.search_top_k(df.filter("vec_id < 20"), df, pairs=pair_counts)
    assert_rows(result_df, brute_force_top_k(vectors.tolist(), list(range(20)), 5))
    assert (
        pair_counts[1].value == 20 * 6000
        and pair_counts[3].value < pair_counts[2].value <= 0.05 * pair_counts[1].value
    )


def test_nearest_vectors_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries.NEAREST_VECTORS_SQL)
    assert_rows(queries.nearest_vectors(spark, data_dir), expected)
