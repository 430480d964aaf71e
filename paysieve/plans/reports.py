"""Reports and dashboard panels over the `fraud_records` and `valid_transactions` tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.dashboard import DEFAULT_RANGE, HEADLINE_PANEL, Dashboard
from paysieve.operators import reports
from paysieve.sources.tables import read_table
from paysieve.sources.workspace import create_output_folder

# Default as-of timestamp, fixed so that reports are reproducible.
AS_OF = datetime(2024, 1, 2, 12, tzinfo=UTC)


def fraud_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count, risk scores, blocked amount and first and last seen times per fraud type."""
    return reports.fraud_summary_by_type(_read_alerts(spark, data_dir))


def fraud_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count, maximum risk score, flagged amount, fraud types and latest alert time per account."""
    return reports.fraud_by_account(_read_alerts(spark, data_dir))


def hourly_fraud_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the last 24 hours of alerts by minute."""
    return reports.hourly_fraud_stats(_read_alerts(spark, data_dir), as_of)


def transaction_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a single-row health summary of the last hour's alerts and accepted transactions."""
    return reports.transaction_health(
        _read_alerts(spark, data_dir), _read_accepted(spark, data_dir), as_of
    )


def total_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored alerts."""
    return reports.row_count(_read_alerts(spark, data_dir))


def total_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted transactions."""
    return reports.row_count(_read_accepted(spark, data_dir))


def recent_avg_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean risk score of alerts from the last five minutes."""
    return reports.recent_avg_risk(_read_alerts(spark, data_dir), as_of)


def fraud_per_minute_by_type(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count alerts per minute and fraud type over the last 30 minutes."""
    return reports.fraud_per_minute_by_type(
        _read_alerts(spark, data_dir), as_of - DEFAULT_RANGE, as_of
    )


def fraud_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored alerts by fraud type."""
    return reports.fraud_type_distribution(_read_alerts(spark, data_dir))


def fraud_by_type_last_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the last hour's alerts by fraud type."""
    return reports.fraud_by_type_last_hour(_read_alerts(spark, data_dir), as_of)


def risk_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean, maximum and minimum risk score per minute over the last 30 minutes."""
    return reports.risk_timeline(
        _read_alerts(spark, data_dir), as_of - DEFAULT_RANGE, as_of
    )


def fraud_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count and flagged amount per currency code."""
    return reports.fraud_by_currency(_read_alerts(spark, data_dir))


def fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count and mean risk score per fraud type."""
    return reports.fraud_stats(_read_alerts(spark, data_dir))


def valid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean amount and latest insert time of accepted transactions."""
    return reports.valid_stats(_read_accepted(spark, data_dir))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent alerts with their reasons."""
    return reports.latest_alerts(_read_alerts(spark, data_dir))


def recent_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary columns for the 20 most recent alerts."""
    return reports.recent_frauds(_read_alerts(spark, data_dir))


def top_fraud_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 accounts by alert count."""
    return reports.top_fraud_accounts(_read_alerts(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write a snapshot of all dashboard panels for `as_of`, and return the three headline metrics."""
    dashboard = Dashboard(spark, output_dir or create_output_folder(spark, "dashboard"))
    dashboard.refresh(
        _read_alerts(spark, data_dir), _read_accepted(spark, data_dir), as_of
    )
    return dashboard.panel(HEADLINE_PANEL)


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_records")


def _read_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "valid_transactions")
