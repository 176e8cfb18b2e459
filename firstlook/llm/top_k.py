"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Vector components are split into a few slices, so an inner product is a sum of partial scores. Each
slice of each vector block forms one score list. See Cao and Wang, "Efficient top-k query
calculation in distributed networks", 2004.

1. Gather the top entries of each list. Their k-th highest total is a lower bound (``floor``) on
   the true k-th score. Each block also reports its top-scoring vector (``leader``); only the k
   blocks with the highest top scores can contain a result.
2. A total can only reach the lower bound if some partial score is at least floor / slices. Send
   half of that to those blocks as the cutoff, since scanning deeper tightens the upper bounds on
   unreported scores. Collect the entries that reach the cutoff, pruning any whose upper bound is
   below the lower bound. Vectors reported by every slice have exact totals, which raise the lower
   bound.
3. Fetch the candidates whose upper bound still reaches the lower bound and score them exactly.

Scores are integers, so rounding cannot affect the ranking. Only phase 1 scans every vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType

from firstlook.functions.columns import quoted_col
from firstlook.llm.batches import rebatch
from firstlook.llm.vectors import as_matrix, is_finite, deduplicate_vectors
from firstlook.lookups import LookupTable
from firstlook.observing import write_with_metrics
from firstlook.operators.ranking import top_per_group
from firstlook.query_blocks import compare_in_blocks
from firstlook.scratch import materialize_lookup_table, materialize

BLOCK_VECTORS = 2048
_BLOCK_VALUES = 2**19
_QUERIES_PER_BATCH = 128
# If a block has more candidates than this for one query (e.g. due to many duplicate vectors), it
# ranks them locally and reports only its top k.
_CROWD = 128
# Scores that overflow 64 bits are clipped to +/-``_OVERFLOW``, so ``_LOWEST`` is below any score.
_OVERFLOW, _LOWEST = 2**63 - 1, -(2**63)
_BLOCK_HEAD_SCHEMA = (
    "query_id long, block long, best long, leader long, totals array<long>"
)
_ENTRY_COLUMNS = ["query_id", "block", "place", "vec_id", "bound", "exact"]
_ENTRY_SCHEMA = (
    "query_id long, block long, place long, vec_id long, bound long, exact boolean"
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to ``floor(scale * x)``. Return null unless all are finite.

    The results remain doubles, which represent them exactly at any magnitude.
    """

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled)).otherwise(scaled)

    return F.when(is_finite(vector), F.transform(vector, quantize_component))


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return valid, deduplicated ``(key, vector)`` rows with components cast to 64 bits."""
    is_integral = isinstance(df.schema[vector].dataType.elementType, IntegralType)
    values = quoted_col(vector).cast("array<long>" if is_integral else "array<double>")
    return (
        deduplicate_vectors(df, key, F.when(is_finite(values), values))
        .dropna()
        .toDF("key", "vector")
    )


def _group_into_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Materialize ``(key, members)`` blocks, each holding up to ``size`` vectors sorted by key."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, size):
            members = batch.sort_by("key").to_struct_array()
            yield pa.record_batch(
                {"members": pa.ListArray.from_arrays([0, len(members)], members)}
            )

    blocks = vectors.mapInArrow(
        pack_blocks, StructType().add("members", ArrayType(vectors.schema))
    )
    return materialize(
        blocks.select(F.monotonically_increasing_id().alias("key"), "members")
    )


def _exact_inner_products(
    queries: np.ndarray, vectors: np.ndarray, score_bound: float
) -> np.ndarray:
    """Compute inner products in integer arithmetic to avoid rounding, clipped to ``_OVERFLOW``."""
    if score_bound < 2**62:
        return queries.astype(np.int64) @ vectors.astype(np.int64).T
    to_python_ints = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_ints(queries) @ to_python_ints(vectors).T, -_OVERFLOW, _OVERFLOW
    )


@dataclass(frozen=True)
class _BlockScorer:
    """Executor-side block scoring. ``pairs`` counts the query-vector pairs scored in each phase."""

    k: int
    slices: int
    width: int
    pairs: Mapping[int, Accumulator]

    def _matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, self.width, vectors.type.value_type.to_pandas_dtype())

    def _scores(
        self, queries: np.ndarray, vectors: np.ndarray, phase: int
    ) -> np.ndarray:
        """Compute partial scores with shape ``(slices, queries, vectors)``."""
        if phase in self.pairs:
            self.pairs[phase].add(len(queries) * len(vectors))
        left = queries.astype(float)
        right = vectors.astype(float)
        with np.errstate(over="ignore", invalid="ignore"):
            slice_pairs = zip(
                *(np.array_split(side, self.slices, axis=1) for side in (left, right))
            )
            scores = np.array([lhs @ rhs.T for lhs, rhs in slice_pairs]).astype(
                np.int64
            )
            norms = np.abs(left).sum(axis=1), np.abs(right).max(axis=1)
            score_bound = norms[0].max() * norms[1].max()
            rows = norms[0] * norms[1].max() >= 2**52
            cols = norms[1] * norms[0].max() >= 2**52
        if rows.any():
            # Doubles are exact only below 2**53. Recompute larger totals and split them evenly
            # across the slices, so that no partial score overflows unless the total does.
            totals = _exact_inner_products(queries[rows], vectors[cols], score_bound)
            for slice_idx, slice_scores in enumerate(scores):
                slice_scores[np.ix_(rows, cols)] = (totals + slice_idx) // self.slices
        return scores

    def _runs(
        self, query_matrix: np.ndarray, members: pa.StructArray, phase: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        block_matrix = self._matrix(members.field("vector"))
        for start in range(0, len(query_matrix), _QUERIES_PER_BATCH):
            rows = slice(start, start + _QUERIES_PER_BATCH)
            yield rows, self._scores(query_matrix[rows], block_matrix, phase)

    def heads(
        self, queries: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Phase 1: yield each block's top scores per query as ``_BLOCK_HEAD_SCHEMA`` rows.

        A block emits no row for a query if k earlier blocks in the same task outscore it.
        """
        query_ids = queries["key"].to_numpy()
        query_matrix = self._matrix(queries["vector"])
        top_scores = np.full((len(query_matrix), self.k), _LOWEST)
        for block in rebatch(batches, 1):
            members = block["members"].flatten()
            depth = min(self.k, len(members))
            for rows, scores in self._runs(query_matrix, members, 1):
                totals = scores.sum(axis=0)
                max_scores = totals.max(axis=1)
                query_idx = np.flatnonzero(max_scores >= top_scores[rows, 0])
                top_scores[rows] = np.sort(
                    np.column_stack([top_scores[rows], max_scores])
                )[:, 1:]
                top_idx = np.argpartition(scores[:, query_idx], -depth)[:, :, -depth:]
                top_idx = np.sort(np.hstack(top_idx))
                # Partial scores can be negative, so only complete totals are safe lower bounds.
                top_totals = totals[query_idx[:, None], top_idx]
                top_totals[:, 1:][top_idx[:, 1:] == top_idx[:, :-1]] = _LOWEST
                offsets = np.arange(len(query_idx) + 1) * depth
                top_totals = np.sort(top_totals)[:, -depth:]
                yield pa.record_batch(
                    {
                        "query_id": query_ids[rows][query_idx],
                        "block": np.full(len(query_idx), block["key"][0].as_py()),
                        "best": max_scores[query_idx],
                        "leader": members.field("key").take(
                            totals[query_idx].argmax(axis=1)
                        ),
                        "totals": pa.ListArray.from_arrays(offsets, top_totals.ravel()),
                    }
                )

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase 2: yield candidates and their score upper bounds as ``_ENTRY_SCHEMA`` rows.

        A ``bound`` is ``exact`` if every slice reported its partial score.
        """
        for block in rebatch(batches, 1):
            members, requests = block["members"].flatten(), block["requests"].flatten()
            query_ids, lower_bounds, cutoffs = (
                requests.field(name).to_numpy()[:, None]
                for name in ("query_id", "floor", "cutoff")
            )
            for rows, scores in self._runs(
                self._matrix(requests.field("vector")), members, 2
            ):
                reported = scores >= cutoffs[rows]
                reported &= (
                    np.where(reported, scores, cutoffs[rows] - 1).sum(axis=0)
                    >= lower_bounds[rows]
                )
                for query in np.flatnonzero(
                    reported.any(axis=0).sum(axis=1) > max(_CROWD, self.k)
                ):
                    top_idx = np.argsort(-scores[:, query].sum(axis=0), kind="stable")[
                        : self.k
                    ]
                    reported[:, query] = False
                    reported[:, query, top_idx] = True
                query_idx, vector_idx = np.nonzero(reported.any(axis=0))
                is_known = reported[:, query_idx, vector_idx]
                slice_bounds = cutoffs[rows][query_idx, 0] - 1
                columns = [
                    query_ids[rows][query_idx, 0],
                    np.full(len(vector_idx), block["block"][0].as_py()),
                    vector_idx,
                    members.field("key").take(vector_idx),
                    np.where(
                        is_known, scores[:, query_idx, vector_idx], slice_bounds
                    ).sum(axis=0),
                    is_known.all(axis=0),
                ]
                yield pa.record_batch(columns, _ENTRY_COLUMNS)

    def resolve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase 3: yield exact ``(query_id, vec_id, score)`` rows for the requested candidates."""
        for block in rebatch(batches, 1):
            members, requests = block["members"].flatten(), block["requests"].flatten()
            queries, vectors = (
                self._matrix(side.field("vector")) for side in (requests, members)
            )
            positions = requests.field("places")
            scores = [
                self._scores(query[None], vectors[vector_idx.values.to_numpy()], 3).sum(
                    axis=(0, 1)
                )
                for query, vector_idx in zip(queries, positions)
            ]
            query_ids = requests.field("query_id").take(
                positions.value_parent_indices()
            )
            columns = [
                query_ids,
                members.field("key").take(positions.flatten()),
                np.concatenate(scores),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _route_requests_to_blocks(
    requests: DataFrame, queries: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Join ``(query_id, block, ...)`` requests to their query vectors and target blocks.

    Returns ``(block, members, requests)`` rows. Requests are grouped into batches of bounded size
    (``lot``) and broadcast if small enough. Otherwise each block is replicated per batch, which
    avoids skew when most queries target the same block.
    """
    request = F.struct(*requests.drop("block").columns, "vector")
    batches = requests.join(queries, "query_id").groupBy("block", "lot")
    batches = LookupTable(
        batches.agg(F.collect_list(request).alias("requests")),
        ["block", "lot"],
        F.lit(1),
    )
    batch_ids = materialize_lookup_table(
        batches.table.groupBy("block").agg(F.collect_list("lot").alias("lots"))
    )
    target_blocks = blocks.toDF("block", "members").join(batch_ids, "block")
    return batches.attach(
        target_blocks.select("block", "members", F.explode("lots").alias("lot")),
        F.lit(0),
    )


def _kth_highest(values: Column, k: int) -> Column:
    return F.coalesce(F.get(F.sort_array(values, asc=False), k - 1), F.lit(_LOWEST))


def _compute_cutoffs(block_heads: DataFrame, k: int, slices: int) -> DataFrame:
    """Return ``(query_id, block, floor, cutoff)`` for each query's top ``k`` blocks."""
    top_blocks = top_per_group(
        block_heads, ["query_id"], [F.desc("best"), F.col("leader")], k
    )
    totals = F.flatten(F.collect_list("totals").over(Window.partitionBy("query_id")))
    threshold = F.expr(f"(floor - pmod(floor, {slices})) div {slices}")
    cutoff = F.when(
        F.col("floor") > _LOWEST // 2, threshold - F.shiftright(F.abs(threshold), 1)
    )
    return (
        top_blocks.withColumn("floor", _kth_highest(totals, k))
        .where("best >= floor")
        .select("query_id", "block", "floor", cutoff.otherwise(_LOWEST).alias("cutoff"))
    )


def _best(scores: DataFrame, k: int) -> DataFrame:
    return top_per_group(scores, ["query_id"], [F.desc("score"), F.col("vec_id")], k)


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "vector",
    exclude_self: bool = True,
    slices: int = 2,
    pairs: Mapping[int, Accumulator] | None = None,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need an integer ``key`` and an integer-valued ``vector`` of any magnitude; see
    ``quantize``. Ranks start at 1, and ties are broken by ascending key. With ``exclude_self``, a
    query never matches its own key. An error is raised if a returned score overflows a long.
    Rows with a null key or vector, or a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by key, other columns are ignored, and the result is
    empty if either input is. ``pairs[phase]`` counts the inner products computed in that phase.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    metrics = {
        "rows": F.count("*"),
        "width": F.coalesce(F.max(F.size("vector")), F.lit(0)),
    }
    # Materialize sequentially: two views of the same in-memory table share lambda variables, which
    # Spark evaluates during planning, so planning both concurrently can mix up vector components.
    queries, query_stats = write_with_metrics(
        _prepare_vectors(queries, key, vector), materialize, metrics
    )
    vectors, vector_stats = write_with_metrics(
        _prepare_vectors(vectors, key, vector), materialize, metrics
    )
    width = max(query_stats["width"], vector_stats["width"], 1)
    block_size = max(min(BLOCK_VECTORS, _BLOCK_VALUES // width), 1)
    scorer = _BlockScorer(k + exclude_self, slices, width, pairs or {})
    blocks = _group_into_blocks(vectors, block_size)
    row_bytes = (
        F.lit(8 * (width + scorer.k)),
        F.size("members").cast("long") * 8 * width,
    )
    block_heads = compare_in_blocks(
        queries,
        blocks,
        scorer.heads,
        StructType.fromDDL(_BLOCK_HEAD_SCHEMA),
        *row_bytes,
    )

    batch_id = F.pmod(
        F.xxhash64("key"), math.ceil(query_stats["rows"] / block_size) or 1
    ).alias("lot")
    queries = queries.select(F.col("key").alias("query_id"), "vector", batch_id)
    requests = _route_requests_to_blocks(
        _compute_cutoffs(block_heads, scorer.k, slices), queries, blocks
    )
    entries = materialize(requests.mapInArrow(scorer.entries, _ENTRY_SCHEMA))

    exact_scores = entries.where("exact").select(
        "query_id", "vec_id", F.col("bound").alias("score")
    )
    lower_bounds = (
        _best(exact_scores, scorer.k)
        .where(F.col("rank") == scorer.k)
        .select("query_id", "score")
    )
    candidates = entries.where("NOT exact").join(lower_bounds, "query_id", "left")
    candidates = candidates.where("score IS NULL OR bound >= score").groupBy(
        "query_id", "block"
    )
    candidates = candidates.agg(F.collect_list("place").alias("places"))
    requests = _route_requests_to_blocks(candidates, queries, blocks)
    matches = exact_scores.union(
        requests.mapInArrow(scorer.resolve, exact_scores.schema)
    )
    if exclude_self:
        matches = matches.where("query_id != vec_id")
    overflow = F.raise_error(
        F.format_string("a score of query %s does not fit a long", "query_id")
    )
    score = F.when(F.abs("score") < _OVERFLOW, F.col("score")).otherwise(overflow)
    return _best(matches, k).select("query_id", "rank", "vec_id", score.alias("score"))
