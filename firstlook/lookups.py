"""Skew-resistant joins between large tables and per-key lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.partitioning import shuffle_partitions
from firstlook.scratch import BROADCAST_BYTES, materialize


def null_safe_left_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on the ``on`` columns using null-safe equality."""
    key_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, "left").drop(
        *key_aliases.values()
    )


class LookupTable:
    """A materialized table with one row per join key, whose size determines the join strategy.

    ``weight`` is proportional to the number of rows with each key in the large table.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        weight: Column,
        work_dir: str | None = None,
    ) -> None:
        self.table = materialize(table, work_dir)
        self.on = list(on)
        self.weight = weight
        row_bytes = F.octet_length(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        )
        self.bytes, self.total_weight = self.table.agg(
            F.sum(row_bytes), F.sum(weight)
        ).first()

    def attach(self, rows: DataFrame, spread: Column) -> DataFrame:
        """Left join the lookup columns onto ``rows``, with nulls for unmatched keys.

        A small lookup table is broadcast. Otherwise, hot keys that would fill more than one
        partition are salted with a hash of ``spread``. There are always fewer hot keys than
        partitions.
        """
        if (self.bytes or 0) <= BROADCAST_BYTES:
            return null_safe_left_join(rows, F.broadcast(self.table), self.on)
        key_hash = F.xxhash64(*self.on)
        salts_per_key = F.ceil(
            self.weight / max(self.total_weight or 0, 1) * shuffle_partitions(rows)
        )
        hot_keys = self.table.filter(salts_per_key > 1).groupBy(
            key_hash.alias("_digest")
        )
        hot_keys = F.broadcast(hot_keys.agg(F.max(salts_per_key).alias("_lanes")))

        def with_salt_count(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("_digest", key_hash)
                .join(hot_keys, "_digest", "left")
                .drop("_digest")
            )

        salt_count = F.coalesce("_lanes", F.lit(1))
        salted_rows = with_salt_count(rows).withColumn(
            "_lane", F.pmod(F.xxhash64(spread), salt_count)
        )
        all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
        salted_lookup = (
            with_salt_count(self.table).withColumn("_lane", all_salts).drop("_lanes")
        )
        return null_safe_left_join(
            salted_rows.drop("_lanes"), salted_lookup, [*self.on, "_lane"]
        ).drop("_lane")
