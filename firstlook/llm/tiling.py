"""Tile pairwise comparisons within groups to keep tasks balanced when group sizes are skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstlook.lookups import LookupTable
from firstlook.partitioning import shuffle_partitions

TILE_KEYS = ["group", "low_block", "high_block"]
NO_CLIQUE = -1


def replicate_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each group's members to tiles so that every pair shares a tile.

    ``members`` has the columns ``group``, ``id`` and ``clique``. Each group is split into blocks of
    about ``block_rows`` rows. A tile, identified by ``TILE_KEYS``, holds one or two blocks, and the
    ``block`` column gives each row's block. Members of a clique are already known to be linked, so
    they get dedicated blocks that are never paired with each other, which keeps the cost of a large
    clique linear in its size. The result is partitioned by tile.
    """
    in_clique = F.col("clique") != NO_CLIQUE
    group_window = Window.partitionBy("group")
    block_layout = (
        members.groupBy("group", "clique")
        .agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
        .withColumn(
            "first",
            F.sum("blocks").over(group_window.orderBy("clique")) - F.col("blocks"),
        )
        .withColumn("total", F.sum("blocks").over(group_window))
        .filter(in_clique | (F.col("total") > 1))
    )
    joined_df = LookupTable(block_layout, ["group", "clique"], F.col("blocks")).attach(
        members, F.col("id")
    )
    joined_df = joined_df.fillna({"first": 0, "blocks": 1, "total": 1})
    first_block = F.col("first")
    num_blocks = F.col("blocks")
    num_skipped = F.when(in_clique, num_blocks).otherwise(0)
    partner_blocks = F.transform(
        F.array_repeat(F.lit(0), (F.col("total") - num_skipped).cast("int")),
        lambda _, i: F.when(i < first_block, i).otherwise(i + num_skipped),
    )
    block_id = first_block + F.pmod(F.xxhash64("id"), num_blocks)
    return (
        joined_df.select(
            *members.columns,
            block_id.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("partner", "clique")
        .repartition(shuffle_partitions(members), *TILE_KEYS)
    )
