"""Velocity check: count each account's transactions in a trailing window of arrival time.

All functions expect transactions whose nulls have been replaced (`screening.normalize`).
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)

from paysieve.functions.clock import MICROS_PER_SECOND, MINUTE, bucket_start
from paysieve.operators.ordering import with_running_totals_by_group
from paysieve.operators.slots import PARTITION, assign_slots, apply_slot_windows
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.workspace import ScratchSpace

# Required input columns and the output column of the velocity count.
INPUT_COLUMNS = ("row_id", "arrival_ts", "transaction_id", "account_id", "amount")
COUNT_COLUMN = "tx_count_window"

# Row weight: the number of transactions that a row represents.
ARRIVALS_COLUMN = "arrivals"

# Longer slots mean fewer copied rows (here one in sixteen), but more rows per account in a single task.
_WINDOWS_PER_SLOT = 16


def is_eligible() -> Column:
    """Return whether a transaction counts towards velocity: it has both IDs and a positive amount."""
    return expr("transaction_id <> '' AND account_id <> '' AND amount > 0D")


def exceeds_limit(
    settings: Settings = DEFAULTS, count_col: str = COUNT_COLUMN
) -> Column:
    """Return whether the count in `count_col` exceeds the velocity limit."""
    return col(count_col) > settings.velocity_limit


def with_count(
    df: DataFrame,
    settings: Settings = DEFAULTS,
    history: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add the count for the configured window as `COUNT_COLUMN`. See `with_counts`."""
    return with_counts(
        df,
        {COUNT_COLUMN: settings.velocity_window_seconds},
        history,
        row_count=row_count,
    )


def with_counts(
    df: DataFrame,
    windows: Mapping[str, int],
    history: DataFrame | None = None,
    eligible: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add per-account counts of eligible transactions over trailing windows, using a single shuffle.

    Window bounds are inclusive, so the current row and all rows with the same timestamp count. Ineligible rows get 0.

    Args:
        windows: Maps each output column name to its window length in seconds.
        history: Earlier transactions, as returned by `arrivals`, that are counted but excluded from the output.
        eligible: A predicate for the rows to count. Defaults to `is_eligible`.
        row_count: The number of rows in `df`, if known. Hot key detection is skipped if it is small.
    """
    weighted = df.withColumn(
        ARRIVALS_COLUMN, (is_eligible() if eligible is None else eligible).cast("long")
    )
    if history is not None:
        weighted = weighted.unionByName(history, allowMissingColumns=True)
    max_window_seconds = max(windows.values())
    counted = apply_slot_windows(
        assign_slots(
            weighted,
            slot_seconds=_WINDOWS_PER_SLOT * max_window_seconds,
            reach_seconds=max_window_seconds,
        ),
        lambda slotted: slotted.withColumns(
            {name: _trailing_count(seconds) for name, seconds in windows.items()}
        ),
        period_seconds=math.gcd(*windows.values()),
        merge={ARRIVALS_COLUMN: F.sum},
        row_count=row_count,
    )
    if history is not None:
        counted = counted.filter(col("row_id").isNotNull())
    count_exprs = [
        f"IF({ARRIVALS_COLUMN} > 0, {name}, 0L) AS {name}" for name in windows
    ]
    return counted.selectExpr(*[f"`{name}`" for name in df.columns], *count_exprs)


def subtract_later_ties(counted: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Subtract from `COUNT_COLUMN` the account's transactions with the same timestamp and a greater `row_id`."""
    weighted = counted.withColumns(
        {
            "tie": struct("account_id", "arrival_ts"),
            ARRIVALS_COLUMN: is_eligible().cast("long"),
        }
    )
    totals = with_running_totals_by_group(
        weighted, "tie", ["row_id"], [ARRIVALS_COLUMN], scratch
    )
    later_ties = col(f"total_{ARRIVALS_COLUMN}") - col(f"running_{ARRIVALS_COLUMN}")
    return totals.withColumn(
        COUNT_COLUMN, col(COUNT_COLUMN) - col(ARRIVALS_COLUMN) * later_ties
    ).select(*counted.columns)


def arrivals(df: DataFrame) -> DataFrame:
    """Select the account, arrival time and weight of eligible transactions, which is all that later windows need."""
    return df.filter(is_eligible()).select(
        "account_id", "arrival_ts", lit(1).cast("long").alias(ARRIVALS_COLUMN)
    )


def sessionize_alerts(
    counted: DataFrame, settings: Settings = DEFAULTS, max_gap_seconds: int = MINUTE
) -> DataFrame:
    """Aggregate each account's velocity alerts into one row per session, split at gaps above `max_gap_seconds`."""
    alerts = counted.filter(exceeds_limit(settings)).select(
        "account_id",
        col("arrival_ts").alias("started_at"),
        col("arrival_ts").alias("ended_at"),
        lit(1).alias("alerts"),
        col(COUNT_COLUMN).alias("peak_count"),
        col("amount").alias("total_amount"),
    )
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("alerts").alias("alerts"),
        F.max("peak_count").alias("peak_count"),
        F.sum("total_amount").alias("total_amount"),
    ]
    # A bucket no longer than the maximum gap can't span sessions, so pre-aggregate each bucket before the window.
    buckets = alerts.groupBy(
        "account_id", bucket_start("started_at", max_gap_seconds)
    ).agg(*agg_exprs)
    account_window = Window.partitionBy("account_id").orderBy("started_at")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(account_window)
    )
    return (
        buckets.withColumn(
            "after_break", gap_micros > max_gap_seconds * MICROS_PER_SECOND
        )
        .withColumn("episode", count_if("after_break").over(account_window))
        .groupBy("account_id", "episode")
        .agg(*agg_exprs)
        .drop("episode")
    )


def _trailing_count(seconds: int) -> Column:
    # Spark recomputes a sliding frame's sum for every row. Subtracting two cumulative sums takes linear time.
    slot_window = Window.partitionBy(*PARTITION).orderBy("micros")
    cumulative_frame = slot_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = slot_window.rangeBetween(
        Window.unboundedPreceding, -seconds * MICROS_PER_SECOND - 1
    )
    return F.sum(ARRIVALS_COLUMN).over(cumulative_frame) - zeroifnull(
        F.sum(ARRIVALS_COLUMN).over(expired_frame)
    )
