"""Trailing-hour account activity features for validating and scoring transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from paysieve.functions.clock import HOUR, MICROS_PER_SECOND, floor_to_multiple
from paysieve.operators.slots import (
    PARTITION,
    assign_slots,
    is_original_row,
    apply_slot_windows,
    with_cell,
)
from paysieve.operators.velocity import ARRIVALS_COLUMN, is_eligible

_HOUR_MICROS = HOUR * MICROS_PER_SECOND


def add_trailing_hour_metrics(transactions: DataFrame) -> DataFrame:
    """Compute the account's trailing-hour transaction count, total amount and country count for each eligible row.

    Also computes the gap since the account's previous transaction. Nulls in `transactions` must already have been
    replaced (`screening.normalize`).
    """
    eligible = transactions.filter(is_eligible()).selectExpr(
        "row_id",
        "account_id",
        "arrival_ts",
        "location_country",
        "amount",
        f"1 AS {ARRIVALS_COLUMN}",
        "row_id AS first_row_id",
    )
    with_metrics = apply_slot_windows(
        assign_slots(eligible, slot_seconds=HOUR, reach_seconds=HOUR),
        _add_window_metrics,
        period_seconds=HOUR,
        merge={ARRIVALS_COLUMN: F.sum, "amount": F.sum, "first_row_id": F.min},
        keep_apart=["location_country"],
        markers=_build_gap_placeholder_rows(eligible),
    )
    return with_metrics.selectExpr(
        "row_id",
        "account_id",
        "tx_count_hour",
        "amount_hour",
        "countries_hour",
        "IF(row_id > first_tied_row_id, 0L, gap_micros DIV 1000) AS gap_ms",
    )


def _build_gap_placeholder_rows(df: DataFrame) -> DataFrame:
    """Build a placeholder row at the account's previous arrival time for each slot that follows an empty slot.

    Placeholders don't contribute to counts or totals.
    """
    micros = unix_micros("arrival_ts")
    slots = df.groupBy(
        "account_id", floor_to_multiple(micros, _HOUR_MICROS).alias("slot")
    ).agg(F.max(micros).alias("last"))
    # There is at most one row per account and hour here, so hot accounts don't skew the window.
    prev_arrival = lag("last").over(
        Window.partitionBy(xxhash64("account_id"), "account_id").orderBy("slot")
    )
    placeholders = slots.select("account_id", "slot", prev_arrival.alias("micros"))
    return with_cell(placeholders.filter(col("micros") < col("slot") - _HOUR_MICROS))


def _add_window_metrics(slotted: DataFrame) -> DataFrame:
    """Add trailing-hour metrics by combining the end of the previous clock hour with the start of the current one.

    Both hours are split at the same offset. Each part is a running total, so amounts are never subtracted and one
    very large amount can't cause precision loss in later sums.
    """
    is_original = is_original_row()
    micros = col("micros")
    by_offset = Window.partitionBy(*PARTITION).orderBy("hand")
    current_hour = by_offset.rangeBetween(Window.unboundedPreceding, 0)
    prev_hour = (
        Window.partitionBy(*PARTITION)
        .orderBy(desc("hand"))
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    whole_slot = by_offset.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_trailing_hour(name: str) -> Column:
        prev_hour_sum = F.sum(when(~is_original, col(name))).over(prev_hour)
        return zeroifnull(prev_hour_sum) + F.sum(when(is_original, col(name))).over(
            current_hour
        )

    entries = count_if("enters").over(current_hour)
    pending_exits = count_if("leaves").over(prev_hour)
    prev_arrival = coalesce(
        F.max(when(is_original, micros)).over(
            by_offset.rangeBetween(Window.unboundedPreceding, -1)
        ),
        F.max(when(~is_original, micros)).over(whole_slot),
    )
    metrics = {
        "tx_count_hour": sum_trailing_hour(ARRIVALS_COLUMN),
        "amount_hour": sum_trailing_hour("amount"),
        "countries_hour": entries + pending_exits + count_if("stays").over(whole_slot),
        "first_tied_row_id": F.min(when(is_original, col("first_row_id"))).over(
            by_offset.rangeBetween(0, 0)
        ),
        "gap_micros": micros - prev_arrival,
    }
    with_deltas = slotted.withColumns(
        {**_country_count_deltas(), "hand": pmod(micros, _HOUR_MICROS)}
    )
    return with_deltas.withColumns(metrics).select(*slotted.columns, *metrics)


def _country_count_deltas() -> dict[str, Column]:
    """Return flags for whether a country enters, leaves or stays in the trailing window as it slides through a slot.

    A country can both leave and enter within the same slot.
    """
    is_original = is_original_row()
    micros = col("micros")
    by_country = Window.partitionBy(*PARTITION, "location_country").orderBy("micros")
    prev_within_hour = coalesce(
        micros - lag(micros).over(by_country) <= _HOUR_MICROS, lit(False)
    )
    next_within_hour = coalesce(
        lead(micros).over(by_country) - micros <= _HOUR_MICROS, lit(False)
    )
    has_country = col("location_country") != ""
    return {
        "enters": has_country & is_original & ~prev_within_hour,
        "leaves": has_country & ~is_original & ~next_within_hour,
        "stays": has_country
        & ~is_original
        & next_within_hour
        & lead(is_original).over(by_country),
    }
