"""Time series metrics over the producer log, which has one row per send.

Windows and steps are epoch-aligned, start-inclusive and end-exclusive, and produce no row when empty. Sliding windows
are built from pre-aggregated step counts, so raw log rows are never duplicated across overlapping windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from paysieve.functions.clock import MICROS_PER_SECOND, MINUTE, bucket_start
from paysieve.operators.ordering import with_running_total
from paysieve.schemas import ARRIVAL_ORDER, NORMAL

STEP_SECONDS = 5

# The inclusive upper bounds of the latency histogram's buckets, in seconds.
LATENCY_BOUNDS = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0)


def step_counts(
    sends: DataFrame,
    step_seconds: int = STEP_SECONDS,
    bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Compute send, latency sample and cumulative histogram counts per step and traffic type. Supports streaming."""
    buckets = [
        count_if(col("latency_s") <= bound).alias(f"up_to_{index}")
        for index, bound in enumerate(bounds)
    ]
    steps = sends.groupBy(
        bucket_start("arrival_ts", step_seconds).alias("step_start"), "tx_type"
    )
    return steps.agg(
        F.count("*").alias("sends"), F.count("latency_s").alias("samples"), *buckets
    )


def compute_throughput_by_type(
    sends: DataFrame, window_seconds: int = 30, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Compute the send count and sends per second for each traffic type over a sliding window."""
    return _compute_throughput(
        step_counts(sends, step_seconds), window_seconds, step_seconds
    )


def compute_throughput_by_class(
    sends: DataFrame, window_seconds: int = 30, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Compute normal, anomalous and total sends per second over a sliding window."""
    return anomaly_rate(sends, window_seconds, step_seconds).select(
        "window_start",
        ((col("sends") - col("anomalies")) / window_seconds).alias("normal_tps"),
        (col("anomalies") / window_seconds).alias("anomalous_tps"),
        (col("sends") / window_seconds).alias("total_tps"),
    )


def anomaly_rate(
    sends: DataFrame, window_seconds: int = MINUTE, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Compute the percentage of anomalous sends over a sliding window."""
    return _compute_anomaly_rate(
        step_counts(sends, step_seconds), window_seconds, step_seconds
    )


def compute_latency_quantiles(
    sends: DataFrame,
    percentiles: Sequence[int] = (50, 99),
    bounds: Sequence[float] = LATENCY_BOUNDS,
    window_seconds: int = MINUTE,
    step_seconds: int = STEP_SECONDS,
) -> DataFrame:
    """Estimate sliding-window latency percentiles by interpolating within a fixed histogram, capped at its last bound."""
    return _compute_latency_quantiles(
        step_counts(sends, step_seconds, bounds),
        percentiles,
        bounds,
        window_seconds,
        step_seconds,
    )


def sender_panels(steps: DataFrame) -> DataFrame:
    """Build a long-format table of throughput by type, anomaly rate and latency percentiles from `step_counts` output."""
    throughput = _compute_throughput(steps, 30, STEP_SECONDS).selectExpr(
        "'throughput' AS panel",
        "window_start",
        "tx_type AS series",
        "sends AS samples",
        "tps AS value",
    )
    anomalies = _compute_anomaly_rate(steps, MINUTE, STEP_SECONDS)
    latency = _compute_latency_quantiles(
        steps, (50, 99), LATENCY_BOUNDS, MINUTE, STEP_SECONDS
    )
    unpivot_expr = "stack(2, 'p50', p50_s, 'p99', p99_s) AS (series, value)"
    latency = latency.selectExpr(
        "'latency' AS panel", "window_start", "samples", unpivot_expr
    )
    anomalies = anomalies.selectExpr(
        "'anomaly_rate'", "window_start", "'all'", "sends", "anomaly_pct"
    )
    return throughput.union(anomalies).unionByName(latency)


def ingest_steps(sends: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Compute send count, throughput, error count and last reported queue size per step. Supports streaming."""
    reported_at = when(col("queue_size").isNotNull(), struct(*ARRIVAL_ORDER))
    return sends.groupBy(
        bucket_start("arrival_ts", step_seconds).alias("step_start")
    ).agg(
        F.count("*").alias("sends"),
        (F.count("*") / step_seconds).alias("tps"),
        count_if("is_error").alias("errors"),
        max_by("queue_size", reported_at).alias("queue_size"),
    )


def count_produce_errors(
    sends: DataFrame, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Count failed sends per step, with a running total since the start of the log."""
    steps = ingest_steps(sends, step_seconds).select("step_start", "errors")
    totals = with_running_total(steps, ["step_start"], "errors")
    return totals.select(
        "step_start", "errors", col("running_errors").alias("total_errors")
    )


def sliding_window_starts(
    step_start_col: str, window_seconds: int, step_seconds: int = STEP_SECONDS
) -> Column:
    """Return an array of the start times, in epoch microseconds, of all sliding windows containing a step."""
    if window_seconds % step_seconds:
        raise ValueError("the window must be a whole number of steps")
    step_start_micros = unix_micros(step_start_col)
    earliest_start = (
        step_start_micros - (window_seconds - step_seconds) * MICROS_PER_SECOND
    )
    return sequence(
        earliest_start, step_start_micros, lit(step_seconds * MICROS_PER_SECOND)
    )


def sum_over_sliding_windows(
    steps: DataFrame,
    count_cols: Sequence[str],
    window_seconds: int,
    step_seconds: int = STEP_SECONDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum `count_cols` per `window_start` and `by` columns. The input must have a `step_start` column."""
    return (
        steps.withColumn(
            "start",
            explode(sliding_window_starts("step_start", window_seconds, step_seconds)),
        )
        .groupBy(timestamp_micros("start").alias("window_start"), *by)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def _compute_throughput(
    steps: DataFrame, window_seconds: int, step_seconds: int
) -> DataFrame:
    windows = sum_over_sliding_windows(
        steps, ["sends"], window_seconds, step_seconds, by=["tx_type"]
    )
    return windows.withColumn("tps", col("sends") / window_seconds)


def _compute_anomaly_rate(
    steps: DataFrame, window_seconds: int, step_seconds: int
) -> DataFrame:
    labelled = steps.withColumn(
        "anomalies", when(col("tx_type") != NORMAL, col("sends")).otherwise(0)
    )
    windows = sum_over_sliding_windows(
        labelled, ["sends", "anomalies"], window_seconds, step_seconds
    )
    return windows.withColumn("anomaly_pct", 100 * col("anomalies") / col("sends"))


def _compute_latency_quantiles(
    steps: DataFrame,
    percentiles: Sequence[int],
    bounds: Sequence[float],
    window_seconds: int,
    step_seconds: int,
) -> DataFrame:
    bucket_cols = [f"up_to_{index}" for index in range(len(bounds))]
    windows = sum_over_sliding_windows(
        steps.filter("samples > 0"),
        ["samples", *bucket_cols],
        window_seconds,
        step_seconds,
    )
    quantiles = [
        _histogram_quantile(percentile, bounds, bucket_cols).alias(f"p{percentile}_s")
        for percentile in percentiles
    ]
    return windows.select("window_start", "samples", *quantiles)


def _histogram_quantile(
    percentile: int, bounds: Sequence[float], cumulative_cols: Sequence[str]
) -> Column:
    # Scale ranks by 100 so that bucket selection uses exact integer arithmetic.
    rank = f"{percentile} * samples"
    when_clauses = [
        f"WHEN 100 * {count} >= {rank} "
        f"THEN {lower}D + ({upper}D - {lower}D) * (({rank} - 100 * {prev_count}) / (100 * ({count} - {prev_count})))"
        for lower, upper, prev_count, count in zip(
            (0, *bounds), bounds, ("0", *cumulative_cols), cumulative_cols
        )
    ]
    return expr(f"CASE {' '.join(when_clauses)} ELSE {bounds[-1]}D END")
