"""Producer metrics: throughput, errors, latency and queue depth."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import alarms, metrics
from paysieve.sources.tables import read_table


def throughput_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sends per second by traffic type over a 30-second sliding window."""
    return metrics.compute_throughput_by_type(_read_sends(spark, data_dir))


def throughput_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal, anomalous and total sends per second over a 30-second sliding window."""
    return metrics.compute_throughput_by_class(_read_sends(spark, data_dir))


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of anomalous sends over a one-minute sliding window."""
    return metrics.anomaly_rate(_read_sends(spark, data_dir))


def produce_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed sends per five-second interval, with a running total."""
    return metrics.count_produce_errors(_read_sends(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50 and p99 send latency over a one-minute sliding window from a fixed-bucket histogram."""
    return metrics.compute_latency_quantiles(_read_sends(spark, data_dir))


def queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last reported queue size for each non-empty five-second interval."""
    return metrics.ingest_steps(_read_sends(spark, data_dir)).select(
        "step_start", "queue_size"
    )


def current_tps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sends per second across all traffic types for each non-empty five-second interval."""
    return metrics.ingest_steps(_read_sends(spark, data_dir)).select(
        "step_start", "sends", "tps"
    )


def dashboard_alarm_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yellow and red alarm periods for throughput, anomaly rate and mean risk, for use in incident reviews."""
    alerts = read_table(spark, data_dir, "fraud_records")
    return alarms.find_alarm_periods(
        alarms.compute_panel_metrics(_read_sends(spark, data_dir), alerts)
    )


def _read_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "produce_log")
