"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector's signature is the ordered list of its nearest pivots, and the vector is added to the
inverted lists of the first few. Two vectors in a list are a candidate pair if their signatures
share enough pivots, and are linked if their exact cosine similarity meets the threshold. See
Tellez, Chavez and Navarro, "Succinct nearest neighbor search", 2013. There are no false positives,
but links can be missed; ``measure_recall`` estimates the recall.

The inverted lists store only signatures and a short sketch that prunes pairs far beyond the
threshold angle. Full vectors are fetched only for rows that still have a candidate. A list that
spans many blocks is split by a second shared pivot, which yields the same candidates from much
shorter lists.

A large cluster of near-duplicates appears in the pivot sample and gets a single pivot at its
centroid. By the triangle inequality, vectors within half the threshold angle of that pivot form a
clique, so their links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col
from firstlook.functions.randomness import uniform
from firstlook.llm.batches import slice_by_size, rebatch
from firstlook.llm.components import DisjointSets, connected_components
from firstlook.llm.samples import sample_bottom_k
from firstlook.llm.tiling import NO_CLIQUE, TILE_KEYS, replicate_to_tiles
from firstlook.llm.vectors import as_matrix, is_finite, deduplicate_vectors
from firstlook.lookups import LookupTable
from firstlook.partitioning import shuffle_partitions
from firstlook.scratch import materialize

# Maximum elements per array for the pivot matrix, an inverted-list block and a processing batch.
_MAX_PIVOT_VALUES = 2**24
_BLOCK_VALUES = 2**22
_VALUES_PER_BATCH = 2**20
_ROUNDING_TOLERANCE = 1e-9
# Pivot IDs must fit in 15 bits.
MAX_PIVOTS = 2**15
# Sketches have one bit per random hyperplane. A pair is pruned if its Hamming distance is this many
# standard deviations above the mean at the threshold angle, losing about 1 in 20,000 links there.
_SKETCH_BITS, _SKETCH_DEVIATIONS = 256, 4
_ROWS_AT_ONCE, _MAX_BLOCK_ROWS = 256, 4096


@dataclass(frozen=True)
class IndexSettings:
    """Index tuning parameters. Increase ``posted`` or decrease ``min_shared`` to improve recall."""

    described: int = 16
    posted: int = 8
    min_shared: int = 3
    # Upper bound on the pivot sample, which otherwise has about 8 * sqrt(rows) vectors.
    max_sample: int = MAX_PIVOTS
    # Minimum estimated size at which a near-duplicate cluster is treated as a clique.
    clique_rows: int = 128
    # Rows per comparison block, raised to eight times the mean list size if that is larger and
    # fits in a task. Blocks spread a skewed list across tasks.
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if not (
            1 <= self.posted <= self.described
            and 2 <= self.min_shared <= self.described
        ):
            raise ValueError(
                "need 1 <= posted <= described and 2 <= min_shared <= described"
            )
        if max(self.max_sample, self.described) > MAX_PIVOTS:
            raise ValueError(f"there can be {MAX_PIVOTS} pivots at most")


def _scaled(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms after exact power-of-two scaling to prevent overflow."""
    matrix = as_matrix(vectors, width, np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix, norms = _scaled(vectors, width)
    return matrix / norms[:, None]


def _prepare_vectors(
    df: DataFrame, key: str, vector: str
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return all IDs, the valid ``(id, vector)`` rows, their count and their maximum dimension."""
    vector_col = quoted_col(vector)
    is_valid = is_finite(vector_col) & F.exists(vector_col, lambda value: value != 0)
    deduped_df = materialize(deduplicate_vectors(df, key, F.when(is_valid, vector_col)))
    valid_df = deduped_df.dropna()
    count, width = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return deduped_df.select("id"), valid_df, count, width or 1


def _sample_size(count: int, width: int, settings: IndexSettings) -> int:
    return max(
        1, min(8 * math.isqrt(count), settings.max_sample, _MAX_PIVOT_VALUES // width)
    )


def _sample_vectors(
    valid_df: DataFrame, count: int, size: int, stream: str
) -> pa.Table:
    return sample_bottom_k(
        valid_df, uniform(F.col("id"), 0, stream), count, size
    ).toArrow()


def _choose_pivots(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the sample by similarity and return the normalized centroids and cluster sizes.

    Each cluster gets a single pivot, because its members would rank several pivots inconsistently.
    """
    leaders = np.full(len(sample), -1)
    for chunk in slice_by_size(np.full(len(sample), len(sample)), _BLOCK_VALUES):
        for row, linked in enumerate(
            sample[chunk] @ sample.T >= threshold, chunk.start
        ):
            if leaders[row] < 0:
                leaders[linked & (leaders < 0)] = leaders[row] = row
    _, cluster_ids, sizes = np.unique(leaders, return_inverse=True, return_counts=True)
    centroids = np.zeros((len(sizes), sample.shape[1]))
    np.add.at(centroids, cluster_ids, sample)
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True), sizes


def _compute_signatures(
    valid_df: DataFrame,
    count: int,
    width: int,
    threshold: float,
    settings: IndexSettings,
) -> DataFrame:
    """Return ``(id, pivots, sketch, clique)`` for each valid row, with the nearest pivot first."""
    size = _sample_size(count, width, settings)
    sample = _normalize_vectors(
        _sample_vectors(valid_df, count, size, "pivots")["vector"], width
    )
    pivots, sizes = _choose_pivots(sample, threshold)
    is_clique = (sizes > 1) & (sizes * count >= settings.clique_rows * len(sample))
    # Pad with zero pivots so signatures are full length even with very few distinct vectors.
    padding = max(settings.described - len(pivots), 0)
    index = (np.pad(pivots, ((0, padding), (0, 0))), np.pad(is_clique, (0, padding)))
    index = valid_df.sparkSession.sparkContext.broadcast(index)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, is_clique = index.value
        planes = np.random.default_rng(0).normal(size=(width, _SKETCH_BITS))
        for batch in rebatch(batches, max(_VALUES_PER_BATCH // max(pivots.shape), 64)):
            normalized = _normalize_vectors(batch["vector"], width)
            cosines = normalized @ pivots.T
            sketches = np.packbits(normalized @ planes > 0, axis=1)
            nearest = np.argpartition(cosines, -settings.described)[
                :, -settings.described :
            ]
            cosines = np.take_along_axis(cosines, nearest, 1)
            nearest = np.take_along_axis(nearest, np.argsort(-cosines), 1).astype(
                np.int16
            )
            in_clique = is_clique[nearest[:, 0]] & (
                cosines.max(axis=1) >= half_angle_cosine
            )
            signatures = pa.FixedSizeListArray.from_arrays(
                nearest.ravel(), settings.described
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "pivots": signatures.cast(pa.list_(pa.int16())),
                    "sketch": list(map(bytes, sketches)),
                    "clique": np.where(in_clique, nearest[:, 0], NO_CLIQUE),
                }
            )

    schema = "id long, pivots array<short>, sketch binary, clique short"
    return materialize(valid_df.mapInArrow(encode_batches, schema))


def _build_inverted_lists(
    described: DataFrame, block_rows: int, settings: IndexSettings
) -> DataFrame:
    """Explode each signature into one row per inverted list it belongs to, keyed by ``group``.

    ``group`` is the list's pivot, plus ``MAX_PIVOTS * (second_pivot + 1)`` for a split list.
    A list is split only if that reduces block replication, which it does not for a dense cluster.
    """
    group, size = F.col("group"), F.col("count")
    list_pivot = F.explode(F.slice("pivots", 1, settings.posted))
    postings = described.withColumn("group", list_pivot)
    # Prefix filter: a pair's lowest other shared pivot cannot be among either row's highest.
    other_pivots = F.sort_array(F.array_remove("pivots", group))
    prefix = F.slice(other_pivots, 1, settings.described - settings.min_shared + 1)
    replication_cost = size * F.ceil(size / block_rows)
    split_threshold = (settings.described - settings.min_shared + 1) * block_rows
    unsplit_costs = dict(
        postings.groupBy(group)
        .count()
        .filter(size > split_threshold)
        .select(group, replication_cost)
        .collect()
    )
    split_pivots = []
    if unsplit_costs:
        sublists = postings.filter(group.isin(list(unsplit_costs))).withColumn(
            "second", F.explode(prefix)
        )
        split_costs = (
            sublists.groupBy(group, "second")
            .count()
            .groupBy(group)
            .agg(F.sum(replication_cost))
        )
        split_pivots = [
            pivot
            for pivot, cost in split_costs.collect()
            if cost < unsplit_costs[pivot]
        ]
    second_pivot = F.explode(
        F.when(group.isin(split_pivots), prefix).otherwise(F.array(F.lit(-1)))
    )
    postings = postings.withColumn("second", second_pivot)
    return postings.withColumn(
        "group", group + MAX_PIVOTS * (F.col("second") + 1)
    ).drop("second")


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, pivot_ids: np.ndarray
) -> np.ndarray:
    """Count the ``pivot_ids`` shared by each pair of left and right signatures."""
    pivot_to_column = np.full(MAX_PIVOTS, len(pivot_ids), np.int32)
    pivot_to_column[pivot_ids] = np.arange(len(pivot_ids))
    indicators = [
        np.zeros((len(side), len(pivot_ids) + 1), np.float32) for side in (left, right)
    ]
    for has_pivot, pivots in zip(indicators, (left, right)):
        np.put_along_axis(has_pivot, pivot_to_column[pivots], 1, axis=1)
    return indicators[0][:, :-1] @ indicators[1][:, :-1].T


def _generate_candidates(
    tile: pa.Table, threshold: float, settings: IndexSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's candidate pairs in batches of (left indices, right indices, pair mask).

    A pair that occurs in several inverted lists is assigned to the one with the lowest pivot IDs.
    """
    group, low_block, high_block = (tile[name][0].as_py() for name in TILE_KEYS)
    second_pivot = group // MAX_PIVOTS - 1
    pivot = group % MAX_PIVOTS
    blocks = tile["block"].to_numpy()
    pivots = as_matrix(tile["pivots"], settings.described, int)
    low_rows = np.flatnonzero(blocks == low_block)
    high_rows = np.flatnonzero(blocks == high_block)
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    mismatch_prob = math.acos(threshold) / math.pi
    margin = _SKETCH_DEVIATIONS * math.sqrt(
        _SKETCH_BITS * mismatch_prob * (1 - mismatch_prob)
    )
    for start in range(0, len(low_rows), _ROWS_AT_ONCE):
        rows = low_rows[start : start + _ROWS_AT_ONCE]
        hamming_distances = np.zeros((len(rows), len(high_rows)), np.uint16)
        for word in sketches.T:
            hamming_distances += np.bitwise_count(word[rows, None] ^ word[high_rows])
        mask = hamming_distances <= math.ceil(_SKETCH_BITS * mismatch_prob + margin)
        mask &= (rows[:, None] < high_rows) | (low_block != high_block)
        if not mask.any():
            continue
        row_mask = mask.any(axis=1)
        col_mask = mask.any(axis=0)
        rows = rows[row_mask]
        cols = high_rows[col_mask]
        mask = mask[row_mask][:, col_mask]
        left, right = pivots[rows], pivots[cols]
        common = np.intersect1d(left, right)
        mask &= _count_shared_pivots(left, right, common) >= settings.min_shared
        mask &= (
            _count_shared_pivots(
                left, right, common[(common < second_pivot) & (common != pivot)]
            )
            == 0
        )
        left = left[:, : settings.posted]
        right = right[:, : settings.posted]
        yield rows, cols, mask & (
            _count_shared_pivots(left, right, common[common < pivot]) == 0
        )


def _verify_candidates(
    postings: DataFrame,
    valid_df: DataFrame,
    width: int,
    threshold: float,
    settings: IndexSettings,
) -> DataFrame:
    """Return ``(id, links, parent)``: a vector's verified link count and union-find root per tile."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for rows, cols, is_candidate in _generate_candidates(tile, threshold, settings):
            has_candidate[rows] |= is_candidate.any(axis=1)
            has_candidate[cols] |= is_candidate.any(axis=0)
        return tile.filter(has_candidate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, (vectors, norms) = tile["id"].to_numpy(), _scaled(tile["vector"], width)
        links = np.zeros(len(ids), np.int64)
        sets = DisjointSets(len(ids))
        for rows, cols, is_candidate in _generate_candidates(tile, threshold, settings):
            dot_products = vectors[rows] @ vectors[cols].T
            linked = is_candidate & (
                dot_products / np.outer(norms[rows], norms[cols]) >= threshold
            )
            links[rows] += linked.sum(axis=1)
            links[cols] += linked.sum(axis=0)
            # Union one link per vector first: that merges most of a dense cluster, so few remain.
            sets.join(
                rows[linked.argmax(axis=0)][linked.any(axis=0)],
                cols[linked.any(axis=0)],
            )
            left, right = np.nonzero(
                linked & (sets.find(rows)[:, None] != sets.find(cols))
            )
            sets.join(rows[left], cols[right])
        return pa.table({"id": ids, "links": links, "parent": ids[sets.find()]}).filter(
            links > 0
        )

    candidates = postings.groupBy(*TILE_KEYS).applyInArrow(
        prune_tile, postings.schema.toNullable()
    )
    tile_assignments = F.collect_list(F.struct(*TILE_KEYS, "block")).alias("seats")
    lookup = LookupTable(
        candidates.groupBy("id", "pivots", "sketch").agg(tile_assignments),
        ["id"],
        F.lit(1),
    )
    vectors_df = (
        lookup.attach(valid_df, F.col("id"))
        .select("*", F.inline("seats"))
        .drop("seats")
    )
    by_tile = vectors_df.repartition(
        shuffle_partitions(vectors_df), *TILE_KEYS
    ).groupBy(*TILE_KEYS)
    return by_tile.applyInArrow(verify_tile, "id long, links long, parent long")


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each integer ``key``.

    ``n_links`` counts the other vectors found with a cosine similarity of at least ``threshold``,
    computed in double precision. ``component_id`` is the smallest key in the connected component,
    and that vector is marked ``kept``. Vectors that are null, empty or zero, contain a null or
    non-finite element, or have a null key get no links and are kept. Shorter vectors are
    zero-padded. Rows are deduplicated by key, other columns are ignored, and empty input returns
    an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ids, valid_df, count, width = _prepare_vectors(df, key, vector)
    signatures = _compute_signatures(valid_df, count, width, threshold, settings)
    members = signatures.filter(F.col("clique") != NO_CLIQUE).select("id", "clique")
    cliques = members.groupBy("clique").agg(
        (F.count("*") - 1).alias("links"), F.min("id").alias("parent")
    )
    # Safe to broadcast: there is at most one clique per pivot.
    clique_links = members.join(F.broadcast(cliques), "clique").drop("clique")
    mean_list_size = count * settings.posted // _sample_size(count, width, settings)
    block_rows = min(max(settings.block_rows, 8 * mean_list_size), _MAX_BLOCK_ROWS)
    block_rows = min(block_rows, _BLOCK_VALUES // width + 1)
    postings = replicate_to_tiles(
        _build_inverted_lists(signatures, block_rows, settings), block_rows
    )
    verified_links = _verify_candidates(postings, valid_df, width, threshold, settings)
    all_links = materialize(verified_links.unionByName(clique_links))
    components = connected_components(all_links.withColumnRenamed("id", "node"))
    link_counts = all_links.groupBy("id").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "id")
    return (
        ids.join(link_counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def measure_recall(
    df: DataFrame,
    result_df: DataFrame,
    threshold: float = 0.9,
    key: str = "vec_id",
    vector: str = "embedding",
    probes: int = 2000,
) -> float:
    """Estimate the fraction of true links found in ``result_df``, or return 1 if there are none.

    Ground truth is a brute-force comparison of ``probes`` randomly sampled vectors with all rows.
    """
    _, valid_df, count, width = _prepare_vectors(df, key, vector)
    sample = _sample_vectors(
        valid_df, count, max(1, min(probes, _MAX_PIVOT_VALUES // width)), "probes"
    )
    probe_ids = sample["id"].to_numpy()
    probe_vectors = _normalize_vectors(sample["vector"], width)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, max(_VALUES_PER_BATCH // probes, 1)):
            linked = (
                _normalize_vectors(batch["vector"], width) @ probe_vectors.T
                >= threshold
            )
            linked &= batch["id"].to_numpy()[:, None] != probe_ids
            yield pa.record_batch({"links": [int(linked.sum())]})

    true_links = (
        valid_df.mapInArrow(count_links, "links long").agg(F.sum("links")).first()[0]
    )
    probe_results = result_df.filter(F.col("vec_id").isin(probe_ids.tolist()))
    return (
        (probe_results.agg(F.sum("n_links")).first()[0] or 0) / true_links
        if true_links
        else 1.0
    )
