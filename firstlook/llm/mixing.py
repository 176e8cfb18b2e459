"""Mix sources to target weights, in shards that are each an unbiased sample of the whole mix.

Each source's documents are hashed into blocks of roughly equal size, and its target is converted to
an exact quota of blocks. A binary tree over the shards splits the quotas recursively by
multivariate hypergeometric sampling, so quotas are met exactly and blocks are spread evenly across
shards. Each shard then takes its own range of every source's permuted blocks and shuffles its rows
locally. Planning uses only sizes and runs entirely in Spark SQL; texts are shuffled only to reach
their shard. All randomness comes from hashing the seed, so reruns and task retries are
deterministic.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, columns
from firstlook.functions.randomness import random_bits, uniform
from firstlook.llm.batches import get_passthrough_columns
from firstlook.lookups import LookupTable, null_safe_left_join
from firstlook.partitioning import shuffle_partitions
from firstlook.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHARD_SIZE = 4_000_000
MIN_SHARDS, MAX_SHARDS = 16, 8192
BLOCKS_PER_SHARD = 64
# Approximate maximum number of quotas in a node of the shard tree; see ``split_quotas``.
QUOTAS_PER_NODE = 256
# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_STRIDE = 2_147_483_647
_LEVELS_PER_STAGE = 6
# Half the minimum gap between two distinct uniform random values.
_POSITION_EPSILON = 2.0**-53


@dataclass(frozen=True)
class Mix:
    """The mixed documents in ``rows``, and the two materialized tables used to plan the mix.

    ``targets`` has ``(source, documents, source_size, target)``, and ``sizes`` has
    ``(key, source, size)`` for every input row, whether or not it was sampled.
    """

    rows: DataFrame
    targets: DataFrame
    sizes: DataFrame


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _solve_size_per_weight(sources: DataFrame, total: float, cap: Column) -> float:
    """Find the scale where ``least(cap, scale * weight)`` sums to ``total``, or all are capped."""
    scale = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (cap <= scale * F.col("weight"))
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_scale = (
            (total - (capped_size or 0)) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale


def _block_index() -> Column:
    return F.floor(F.col("place") * F.col("blocks"))


def _find_cutoff_parts(parts: DataFrame, position: str) -> DataFrame:
    """Return the part of each source where the cumulative size reaches ``missing``.

    ``missing`` is updated to the size still needed from that part.
    """
    size, remaining = F.col("size"), F.col("missing")
    preceding_size = (
        F.sum(size).over(Window.partitionBy("source").orderBy(position)) - size
    )
    return parts.withColumn("missing", remaining - preceding_size).filter(
        (remaining > 0) & (remaining <= size)
    )


def _find_epoch_cutoffs(doc_sizes: DataFrame, plan: LookupTable) -> DataFrame:
    """Return ``(source, last_block, last_place)``, the cutoff of each source's partial last epoch.

    The search narrows from spans of blocks to blocks to documents, so only one block of documents
    per source is ranked. The document that straddles the target is included if that brings the
    total closer to it.
    """
    size = F.col("size")
    position = F.col("place")
    total = F.sum("size").alias("size")
    doc_blocks = plan.attach(doc_sizes.filter(size > 0), position).withColumn(
        "block", _block_index()
    )
    blocks = doc_blocks.groupBy("source", F.col("rest").alias("missing"), "block").agg(
        total
    )
    spans = blocks.groupBy(
        "source", "missing", F.expr(f"block div {BLOCKS_PER_SHARD} AS span")
    )
    spans = spans.agg(total, F.collect_list(F.struct("block", size)).alias("blocks"))
    blocks = _find_cutoff_parts(spans, "span").select(
        "source", "missing", F.inline("blocks")
    )
    cutoff_blocks = LookupTable(
        _find_cutoff_parts(blocks, "block").drop("size"), ["source", "block"], F.lit(1)
    )
    candidates = cutoff_blocks.attach(doc_blocks, position).filter(
        F.col("missing").isNotNull()
    )
    documents = candidates.groupBy("source", "missing", "block", position).agg(total)
    cutoff = F.when(2 * F.col("missing") >= size, position).otherwise(
        position - _POSITION_EPSILON
    )
    return _find_cutoff_parts(documents, "place").select(
        "source", F.col("block").alias("last_block"), cutoff.alias("last_place")
    )


def sample_hypergeometric(
    good: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of ``good`` items in ``draws`` draws without replacement from ``total``.

    A single pass over the plausible counts accumulates the ratios of consecutive probabilities and
    selects one with the Gumbel-max trick. Counts over ten standard deviations from the mean have a
    probability below 2**-64.
    """
    mean = draws * F.try_divide(good, total)
    margin = 10 * F.sqrt(F.least(mean, good - mean)) + 20
    min_count = F.greatest(F.lit(0), draws + good - total, F.floor(mean - margin))
    max_count = F.least(good, draws, F.ceil(mean + margin))

    def step(state: Column, count: Column) -> Column:
        score = state["log_odds"] - F.log(-F.log(uniform(F.xxhash64(seed, count), 0)))
        numerator = (good - count).cast("double") * (draws - count)
        denominator = (count + 1.0) * (total - good - draws + count + 1)
        return F.struct(
            (state["log_odds"] + F.log(numerator / denominator)).alias("log_odds"),
            F.greatest(state["best"], score).alias("best"),
            F.when(score > state["best"], count)
            .otherwise(state["count"])
            .alias("count"),
        )

    initial_state = F.struct(
        F.lit(0.0).alias("log_odds"),
        F.lit(-math.inf).alias("best"),
        min_count.alias("count"),
    )
    return F.aggregate(F.sequence(min_count, max_count), initial_state, step)["count"]


def _make_bisection_step(seed: int) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that splits each node ``(low, high, total, room, quotas)`` in two.

    ``room`` lists each shard's capacity: how many of the node's ``total`` blocks it must receive.
    """
    low, high, total, quotas = map(F.col, ["low", "high", "total", "quotas"])
    mid = F.shiftright(low + high + 1, 1)
    left_total = F.col("to_left")

    def get_capacities(start: Column, stop: Column) -> Column:
        return F.filter(
            "room", lambda entry: (entry["shard"] >= start) & (entry["shard"] < stop)
        )

    def sample_quota(state: Column, quota: Column) -> Column:
        quota_seed = random_bits(F.xxhash64(low, high, quota["colour"]), seed, "split")
        sampled_count = sample_hypergeometric(
            quota["count"], state["total"], state["draws"], quota_seed
        )

        def update_state(count: Column) -> Column:
            return F.struct(
                (state["total"] - quota["count"]).alias("total"),
                (state["draws"] - count).alias("draws"),
                F.concat(state["counts"], F.array(count)).alias("counts"),
            )

        return F.transform(F.array(sampled_count), update_state)[0]

    def make_left_quota(quota: Column, count: Column) -> Column:
        return quota.withField("count", count)

    def make_right_quota(quota: Column, count: Column) -> Column:
        shifted = quota.withField("first", quota["first"] + count)
        return shifted.withField("count", quota["count"] - count)

    def make_child(start: Column, stop: Column, size: Column, parts: Column) -> Column:
        nonzero_quotas = F.filter(parts, lambda quota: quota["count"] > 0).alias(
            "quotas"
        )
        bounds = start.alias("low"), stop.alias("high")
        return F.struct(
            *bounds,
            size.alias("total"),
            get_capacities(start, stop).alias("room"),
            nonzero_quotas,
        )

    empty_counts = F.array().cast("array<long>").alias("counts")
    final_state = F.aggregate(
        quotas, F.struct(total, left_total.alias("draws"), empty_counts), sample_quota
    )
    children = F.array(
        make_child(low, mid, left_total, F.zip_with(quotas, "counts", make_left_quota)),
        make_child(
            mid,
            high,
            total - left_total,
            F.zip_with(quotas, "counts", make_right_quota),
        ),
    )
    left_capacity = F.aggregate(
        get_capacities(low, mid)["count"], F.lit(0).cast("long"), lambda a, b: a + b
    )

    def bisect_nodes(nodes: DataFrame) -> DataFrame:
        sampled = nodes.withColumn("to_left", left_capacity).withColumn(
            "counts", final_state["counts"]
        )
        return sampled.select(F.inline(children)).filter(total > 0)

    return bisect_nodes


def _allocate_shard_quotas(roots: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each shard a range of each quota, as ``(shard, colour, quota, first, count)``."""
    nodes = roots.withColumns({"low": F.lit(0), "high": F.lit(shards)})
    bisect_nodes = _make_bisection_step(seed)
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                2**_LEVELS_PER_STAGE, "low", F.col("quotas")[0]["colour"]
            )
        nodes = bisect_nodes(nodes)
    return nodes.select(F.col("low").alias("shard"), F.inline("quotas"))


def split_quotas(
    quotas: DataFrame, num_categories: int, shards: int, seed: int
) -> DataFrame:
    """Expand each ``(colour, quota)`` into ``(colour, draw, shard)`` for draws in ``[0, quota)``.

    ``colour`` is a category id. Categories also form a tree, grouped by the low-order digits of
    their ids. The top level is split across equal-sized shards. Each group then splits its members'
    quotas across the slots allocated to it, which gives the same distribution as sampling all
    categories at once.
    """
    quota = F.col("quota")
    total = F.col("total")
    leaves = None
    entry = F.struct(
        "colour", quota, F.lit(0).cast("long").alias("first"), quota.alias("count")
    )
    quotas = quotas.filter(quota > 0)

    def get_balanced_capacity(shard: Column) -> Column:
        low, high = (
            F.call_function("div", total * n, F.lit(shards)) for n in (shard, shard + 1)
        )
        return F.struct(shard.alias("shard"), (high - low).alias("count"))

    for level in itertools.count():
        num_groups = QUOTAS_PER_NODE**level
        num_subgroups = QUOTAS_PER_NODE ** (level + 1)
        subgroup = (
            F.col("colour")
            if num_subgroups >= num_categories
            else F.pmod("colour", num_subgroups)
        )
        roots = (
            quotas.groupBy(subgroup.alias("colour"))
            .agg(F.sum(quota).alias("quota"))
            .groupBy(F.pmod("colour", num_groups).alias("group"))
            .agg(
                F.sum(quota).alias("total"),
                F.sort_array(F.collect_list(entry)).alias("quotas"),
            )
        )
        if leaves is None:
            shard_ids = F.sequence(F.lit(0), F.lit(shards - 1))
            roots = roots.withColumn(
                "room", F.transform(shard_ids, get_balanced_capacity)
            )
        else:
            capacities = materialize(leaves).groupBy(F.col("colour").alias("group"))
            capacities = capacities.agg(
                F.collect_list(F.struct("shard", "count")).alias("room")
            )
            roots = roots.join(capacities, "group").repartition(
                shuffle_partitions(roots), "group"
            )
        leaves = _allocate_shard_quotas(roots, shards, seed + level)
        if num_subgroups >= num_categories:
            break
    slots = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    shift = F.pmod(random_bits(F.col("colour"), seed, "shift"), quota)
    draw = (F.col("slot") * _STRIDE + shift) % quota
    return leaves.withColumn("slot", slots).select(
        "colour", draw.alias("draw"), "shard"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    shards: int | None = None,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> Mix:
    """Sample and repeat documents so that the sources match the ``(source, weight)`` proportions.

    The budget is the fraction ``share`` of the total ``size``, by default the word count of
    ``text``. Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed by weight. Each source ends within half a document of its target, and the repeat
    counts of its documents differ by at most one. Rows keep their columns and gain ``doc_size``,
    ``shard`` and ``epoch`` (0 for the first copy), which replace input columns of the same name.
    Each shard is one partition, in shuffled order. Shards default to ``SHARD_SIZE`` and grow once
    their number reaches ``MAX_SHARDS``, the limit up to which the draws table can be broadcast.

    A null source is treated like any other. A source with no positive weight or no words produces
    no rows, and null texts have size 0. Rows with the same key and size, including null keys, are
    sampled together as one larger document. Very large documents are never split. Empty input
    gives empty output.
    """
    if share < 0 or max_repeats < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "share must not be negative, and max_repeats and shards must be positive"
        )
    size = F.coalesce(
        word_count(F.col("text")) if size is None else size, F.lit(0)
    ).cast("long")
    rows = docs.select(
        quoted_col(source).alias("source"),
        quoted_col(key).alias("key"),
        size.alias("size"),
        F.struct(
            *columns(
                get_passthrough_columns(docs, None, ["doc_size", "shard", "epoch"])
            )
        ).alias("row"),
    ).withColumn("place", uniform(F.xxhash64("key", "size"), seed, "place"))
    doc_sizes = materialize(rows.drop("row"))

    source_size = F.col("source_size")
    target = F.col("target")
    sources = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = null_safe_left_join(sources, weights, ["source"])
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    source_count, corpus_size = sources.agg(F.count("*"), F.sum(source_size)).first()
    total = share * (corpus_size or 0)
    shards = shards or min(max(math.ceil(total / SHARD_SIZE), MIN_SHARDS), MAX_SHARDS)
    block_size = max(total / (shards * BLOCKS_PER_SHARD), 1.0)

    cap = source_size * float(max_repeats)
    size_per_weight = _solve_size_per_weight(sources, total, cap)
    targets = (
        sources.withColumn("target", F.least(cap, size_per_weight * F.col("weight")))
        .withColumn("blocks", F.ceil(source_size / block_size))
        .withColumn("epochs", F.floor(target / F.greatest(source_size, F.lit(1))))
        .withColumn("rest", target - F.col("epochs") * source_size)
    )
    targets = LookupTable(targets, ["source"], F.col("documents"))

    blocks = F.col("blocks")
    epochs = F.col("epochs")
    last_block = F.col("last_block")
    # Sources whose hashes collide get consecutive, non-overlapping ranges of draws.
    collision_window = Window.partitionBy("colour").orderBy("source")
    plan = (
        null_safe_left_join(
            targets.table, _find_epoch_cutoffs(doc_sizes, targets), ["source"]
        )
        .fillna({"last_block": -1, "last_place": -1.0})
        .withColumn("quota", epochs * blocks + last_block + 1)
        .withColumn("colour", F.xxhash64("source"))
        .withColumn(
            "first_draw", F.sum("quota").over(collision_window) - F.col("quota")
        )
    )
    plan = LookupTable(plan, ["source"], F.col("documents"))
    draws = split_quotas(plan.table, source_count, shards, seed)
    draws = LookupTable(draws, ["colour", "draw"], F.lit(1))

    in_partial_epoch = (_block_index() < last_block) | (
        F.col("place") <= F.col("last_place")
    )
    copies = F.array_repeat(
        F.lit(0), (epochs + in_partial_epoch.cast("long")).cast("int")
    )
    sampled = plan.attach(rows, F.col("place")).select(
        "*", F.posexplode(copies).alias("epoch", "_")
    )
    sampled = sampled.withColumn(
        "draw", F.col("first_draw") + F.col("epoch") * blocks + _block_index()
    )
    mixed = (
        draws.attach(sampled, F.col("place"))
        .select("row", "size", "shard", "epoch", "place")
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions(F.xxhash64("place", "epoch"))
        .select("row.*", F.col("size").alias("doc_size"), "shard", "epoch")
    )
    source_targets = targets.table.select(
        "source", "documents", "source_size", "target"
    )
    return Mix(mixed, source_targets, doc_sizes.select("key", "source", "size"))
