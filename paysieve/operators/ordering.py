"""Running totals and row numbers over tables and groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the rows into similarly
sized shuffle partitions, process each independently, and offset the results by the total of the preceding partitions.
The partitions are materialized in `scratch` if provided, and otherwise kept until the application ends.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from paysieve.functions.literals import look_up
from paysieve.sources.workspace import ScratchSpace

_RANGE_ID = "_range"

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order: Sequence[str], scratch: ScratchSpace | None = None
) -> DataFrame:
    """Add `position`, a zero-based global row number sorted by `order`. The sort key must be unique."""
    local_position = monotonically_increasing_id() % 2**_ROW_BITS
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = _stored(sorted_df.withColumn("position", local_position), scratch)
    partition_sizes = dict(partitioned.groupBy(_RANGE_ID).count().collect())
    return partitioned.withColumn(
        "position", col("position") + _range_offset(partition_sizes)
    ).drop(_RANGE_ID)


def with_running_total(
    df: DataFrame, order: Sequence[Column | str], column: str
) -> DataFrame:
    """Add `running_<column>`, the cumulative sum of the integer `column` in `order`, including tied rows."""
    partitioned = _stored(df.repartitionByRange(*order))
    partition_totals = dict(partitioned.groupBy(_RANGE_ID).sum(column).collect())
    local_sum = F.sum(column).over(Window.partitionBy(_RANGE_ID).orderBy(*order))
    return partitioned.withColumn(
        f"running_{column}", local_sum + _range_offset(partition_totals)
    ).drop(_RANGE_ID)


def with_running_totals_by_group(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    columns: Sequence[str],
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Add running totals as in `with_running_total` for each non-null group, plus group sums as `total_<column>`."""
    partitioned = _stored(df.repartitionByRange(group_col, *order), scratch)
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy(_RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned.groupBy(group_col, _RANGE_ID).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets = partition_totals.select(
        group_col,
        _RANGE_ID,
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in columns
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in columns],
    )
    local_window = Window.partitionBy(group_col, _RANGE_ID).orderBy(*order)
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(local_window)
        for name in columns
    }
    return (
        partitioned.join(offsets, [group_col, _RANGE_ID])
        .withColumns(running_totals)
        .drop(_RANGE_ID)
    )


def _stored(partitioned: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    # Spark resamples the range boundaries on every evaluation, so materialize the rows to keep them stable.
    return (scratch or ScratchSpace()).store(
        partitioned.withColumn(_RANGE_ID, spark_partition_id())
    )


def _range_offset(totals: Mapping[int, int]) -> Column:
    offsets = accumulate(
        (totals.get(range_id, 0) for range_id in range(max(totals, default=0))),
        initial=0,
    )
    return look_up(_RANGE_ID, list(offsets), "bigint")
