"""Map-side pre-aggregation of narrow rows into lists before a shuffle.

After 128 groups in a task, ``collect_list`` falls back to sorting the remaining input, keys
included. This module uses Arrow to group a few batches at a time, so a scan task holds only those
in memory, and the subsequent shuffle and sort carry one key per list instead of one per value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from firstlook.functions.columns import quoted_col, columns
from firstlook.partitioning import partition_by_size

BATCHES_PER_GROUP = 16


def group_into_lists(df: DataFrame, *keys: str) -> DataFrame:
    """Partially aggregate ``df`` by ``keys``, collecting each remaining column into a list.

    Lists in a row are aligned by index and preserve nulls. A key may span several output rows, all
    in one partition: few if its values are clustered in the input, more if they are scattered.
    """
    value_cols = [name for name in df.columns if name not in keys]
    array_exprs = [F.array(quoted_col(name)).alias(name) for name in value_cols]
    schema = df.select(*columns(keys), *array_exprs).schema.toNullable()

    def aggregate_batches(arrays: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batches = (pa.record_batch(list(batch), schema.names) for batch in arrays)
        while chunk := list(islice(batches, BATCHES_PER_GROUP)):
            table = pa.Table.from_batches(chunk)
            groups = table.group_by(keys, use_threads=False)
            aggregated = groups.aggregate([(name, "list") for name in value_cols])
            aggregated = (
                aggregated.rename_columns(schema.names)
                .to_struct_array()
                .combine_chunks()
            )
            # The UDF must return one value per input row: all groups in the first, empty lists in the rest.
            yield pa.ListArray.from_arrays(
                np.r_[0, np.full(len(table), len(aggregated))], aggregated
            )

    # ``mapInArrow`` would wrap each row in a struct, which triples Spark's work on narrow rows.
    aggregate_udf = F.arrow_udf(
        aggregate_batches, ArrayType(schema)
    ).asNondeterministic()
    return partition_by_size(
        df.select(F.inline(aggregate_udf(*columns(schema.names)))), *keys
    )
