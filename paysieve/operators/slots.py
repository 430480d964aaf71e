"""Trailing windows per account, without sorting all of an account's rows in a single partition.

Time is divided into slots, and each slot of an account is processed independently, with copies of the rows just before
it. This takes one shuffle, with a partition count that scales with the row count. If a single slot is too large for a
task, its rows are pre-aggregated by timestamp and then split into subpartitions, which bounds task size by timestamp
resolution rather than by data volume.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
    xxhash64,
)

from paysieve.functions.clock import MICROS_PER_SECOND, floor_to_multiple
from paysieve.operators.skew import HotKeys, salted_join

# Window partition columns. Account IDs share a common prefix, which defeats the sorter's prefix comparison;
# leading with `cell`, a hash of the other two columns, restores it.
PARTITION = ("cell", "account_id", "slot")

# The number of subpartitions (lanes) per hot slot. It must divide MICROS_PER_SECOND evenly.
_LANES = 32

# A task buffers its rows once per sort order that its windows need. Spark sizes tasks by compressed bytes, which
# greatly underestimates this, and never creates more tasks than the session has shuffle partitions.
ROWS_PER_TASK = 400_000


def assign_slots(rows: DataFrame, slot_seconds: int, reach_seconds: int) -> DataFrame:
    """Assign each row to its time slot, and copy it to the next if a lookback of `reach_seconds` there can include it.

    Adds the `PARTITION` columns and `micros`, the arrival time. `slot` is the slot's start in epoch microseconds.
    """
    micros = unix_micros("arrival_ts")
    slot_micros = slot_seconds * MICROS_PER_SECOND
    slots = sequence(
        floor_to_multiple(micros, slot_micros),
        micros + reach_seconds * MICROS_PER_SECOND,
        lit(slot_micros),
    )
    return with_cell(
        rows.select("*", micros.alias("micros"), explode(slots).alias("slot"))
    )


def with_cell(rows: DataFrame) -> DataFrame:
    """Add `cell`, the hash of `account_id` and `slot`."""
    return rows.withColumn("cell", xxhash64("account_id", "slot"))


def is_original_row() -> Column:
    """Return whether a row is in its original slot rather than copied from an earlier one."""
    return col("slot") <= col("micros")


def apply_slot_windows(
    slotted: DataFrame,
    add_windows: Callable[[DataFrame], DataFrame],
    period_seconds: int,
    merge: Mapping[str, Callable[[str], Column]],
    keep_apart: Sequence[str] = (),
    markers: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Apply `add_windows` to the output of `assign_slots` and return each original row once, with the new columns.

    Args:
        add_windows: Adds window functions over `PARTITION` that look back from each row's `micros`.
        period_seconds: A common divisor of all window lengths.
        merge: The columns that `add_windows` reads, each mapped to the function used to pre-aggregate it.
        keep_apart: Other columns that it reads, used as additional grouping keys during pre-aggregation.
        markers: At most one extra row per slot, from before the slot starts, to include in the windows.
        row_count: See `HotKeys.find`.
    """
    hot_keys = HotKeys.find(slotted, ["cell"], row_count, ROWS_PER_TASK)

    def compute_windows(rows: DataFrame) -> DataFrame:
        return (
            add_windows(_repartition_by_slot(rows, hot_keys.table_rows))
            .filter(is_original_row())
            .drop("cell", "slot")
        )

    if markers is not None:
        slotted = slotted.unionByName(markers, allowMissingColumns=True)
    if not hot_keys:
        return compute_windows(slotted).drop("micros")

    hot_rows = slotted.filter(hot_keys.matches())
    keys = [*PARTITION, *keep_apart]
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in merge.items()]
    subpartitions = _split_into_subpartitions(
        hot_rows.groupBy(*keys, "micros").agg(*agg_exprs),
        keys,
        agg_exprs,
        period_seconds,
    )
    per_timestamp = (
        compute_windows(subpartitions).filter("in_own_lane").drop("in_own_lane", *merge)
    )
    original_rows = hot_rows.filter(is_original_row()).drop("cell", "slot")
    hot_results = salted_join(
        original_rows,
        per_timestamp,
        ["micros", "account_id", *keep_apart],
        spread_by="row_id",
    )
    return (
        compute_windows(slotted.filter(~hot_keys.matches()))
        .unionByName(hot_results)
        .drop("micros")
    )


def _repartition_by_slot(slotted: DataFrame, row_count: float) -> DataFrame:
    """Repartition so that all windows share one shuffle, including those partitioned more finely than `PARTITION`."""
    if row_count <= ROWS_PER_TASK:
        return slotted.repartition(*PARTITION)
    cores = slotted.sparkSession.sparkContext.defaultParallelism
    return slotted.repartition(
        cores * math.ceil(row_count / ROWS_PER_TASK / cores), *PARTITION
    )


def _split_into_subpartitions(
    per_timestamp: DataFrame,
    keys: list[str],
    agg_exprs: list[Column],
    period_seconds: int,
) -> DataFrame:
    """Split each slot into subpartitions, each of which covers one interval of every period.

    A window starts and ends in the same subpartition, so the intervals of other subpartitions lie entirely inside or
    outside it. A subpartition therefore needs only one aggregated row for each of those intervals.
    """
    period_micros = period_seconds * MICROS_PER_SECOND
    interval_micros = period_micros // _LANES
    source_index = expr(f"pmod(micros, {period_micros}) DIV {interval_micros}")
    interval_summaries = (
        per_timestamp.groupBy(*keys, floor_to_multiple(col("micros"), interval_micros))
        .agg(F.max("micros").alias("micros"), *agg_exprs)
        .select(
            *per_timestamp.columns, expr(f"explode(sequence(0, {_LANES - 1})) AS lane")
        )
        .filter(col("lane") != source_index)
    )
    subpartitions = per_timestamp.withColumn("lane", source_index).unionByName(
        interval_summaries
    )
    index = col("lane")
    return subpartitions.withColumns(
        {"cell": col("cell").bitwiseXOR(index), "in_own_lane": index == source_index}
    ).drop("lane")
