"""Reconciliation and data quality audits between the topics and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.loads import quarantine_oversized_records
from paysieve.operators import audits
from paysieve.sources.tables import read_table
from paysieve.sources.workspace import create_output_folder, store


def reconcile_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per hour by outcome: dropped, alerted, inserted or upserted into an existing row."""
    return audits.reconcile_screening(read_table(spark, data_dir, "tx_messages"))


def reconcile_send_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed or lost sends, and transactions missing from the producer log."""
    sends = read_table(spark, data_dir, "produce_log")
    return audits.reconcile_send_log(
        sends, read_table(spark, data_dir, "card_transactions")
    )


def reconcile_alert_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the alert topic and the alert table."""
    messages = read_table(spark, data_dir, "alert_messages")
    return audits.reconcile_alert_topic(
        messages, read_table(spark, data_dir, "fraud_records")
    )


def remove_replayed_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate alerts that were replayed under new IDs, then write and return the resulting table."""
    folder = output_dir or create_output_folder(spark, "remove_replayed_alerts")
    deduplicated = audits.deduplicate_alerts(
        read_table(spark, data_dir, "fraud_records")
    )
    return store(deduplicated, f"{folder}/fraud_records.parquet")


def reused_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and classify each as an identical resend or a conflicting reuse."""
    return audits.find_duplicate_transaction_ids(
        read_table(spark, data_dir, "card_transactions")
    )


def flagged_yet_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are stored as valid but also have alerts."""
    accepted = read_table(spark, data_dir, "valid_transactions")
    return audits.find_accepted_with_alerts(
        accepted, read_table(spark, data_dir, "fraud_records")
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly distribution of delays between producer event time and arrival time."""
    return audits.profile_arrival_delays(
        read_table(spark, data_dir, "card_transactions")
    )


def alert_store_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics for the lag between detecting an alert and writing it to the table."""
    return audits.compute_alert_write_lag(read_table(spark, data_dir, "fraud_records"))


def validate_store_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine transactions that exceed the database's column length limits, and return the offending fields."""
    folder = output_dir or create_output_folder(spark, "validate_store_limits")
    transactions = read_table(spark, data_dir, "card_transactions")
    return quarantine_oversized_records(
        transactions, f"{folder}/quarantine", f"{folder}/loadable"
    )
