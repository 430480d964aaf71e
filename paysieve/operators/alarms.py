"""Find the periods, over the full history, when dashboard metrics were at the yellow or red alarm level."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    unix_micros,
    unix_seconds,
    when,
)

from paysieve.functions.clock import DAY, MICROS_PER_SECOND, MINUTE, bucket_start
from paysieve.operators import metrics
from paysieve.operators.metrics import STEP_SECONDS

# Inclusive (yellow, red) thresholds for each panel.
ALARM_THRESHOLDS = {"tps": (500, 2_000), "anomaly_pct": (15, 30), "avg_risk": (50, 80)}

_STEP_MICROS = STEP_SECONDS * MICROS_PER_SECOND


def compute_panel_metrics(sends: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the metric value (`figure`) of each `panel` for every non-empty sliding window."""
    tps = metrics.compute_throughput_by_class(sends).selectExpr(
        "'tps' AS panel", "window_start", "total_tps AS figure"
    )
    anomalies = metrics.anomaly_rate(sends).selectExpr(
        "'anomaly_pct'", "window_start", "anomaly_pct"
    )
    step_start = bucket_start("created_at", STEP_SECONDS).alias("step_start")
    scored_by_step = alerts.filter("risk_score IS NOT NULL").groupBy(step_start)
    step_totals = scored_by_step.agg(
        F.sum("risk_score").alias("total"), count("*").alias("scores")
    )
    risk = metrics.sum_over_sliding_windows(
        step_totals, ["total", "scores"], 5 * MINUTE
    )
    return tps.union(anomalies).union(
        risk.selectExpr("'avg_risk'", "window_start", "round(total / scores, 1)")
    )


def find_alarm_periods(
    readings: DataFrame,
    thresholds: Mapping[str, tuple[float, float]] = ALARM_THRESHOLDS,
) -> DataFrame:
    """Return one row per run of a panel's consecutive windows at the same `level`, with its length and `peak`.

    Runs are first found within each day. Only those that touch midnight, at most two per day, are merged across days.
    """
    value = col("figure")
    levels = [
        when(
            col("panel") == panel,
            when(value >= red, "red").when(value >= yellow, "yellow"),
        )
        for panel, (yellow, red) in thresholds.items()
    ]
    periods = readings.select(
        "panel",
        col("window_start").alias("first_window"),
        col("window_start").alias("last_window"),
        coalesce(*levels).alias("level"),
        lit(1).alias("windows"),
        value.alias("peak"),
    )
    daily = _merge_adjacent_periods(
        periods.filter("level IS NOT NULL"), within=bucket_start("first_window", DAY)
    )
    start = unix_seconds("first_window")
    end = unix_seconds("last_window") + STEP_SECONDS
    at_day_boundary = (start % DAY == 0) | (end % DAY == 0)
    return _merge_adjacent_periods(
        daily, within=when(~at_day_boundary, col("first_window"))
    )


def _merge_adjacent_periods(periods: DataFrame, within: Column) -> DataFrame:
    # Gaps and islands: the timestamp minus the cumulative duration is constant within a run of consecutive windows.
    cumsum = F.sum("windows").over(
        Window.partitionBy("panel", "level", "part").orderBy("first_window")
    )
    runs = periods.withColumn("part", within).withColumn(
        "run", unix_micros("last_window") - cumsum * _STEP_MICROS
    )
    aggs = {
        "first_window": F.min,
        "last_window": F.max,
        "windows": F.sum,
        "peak": F.max,
    }
    merged = runs.groupBy("panel", "level", "part", "run").agg(
        *[func(name).alias(name) for name, func in aggs.items()]
    )
    return merged.select(*periods.columns)
