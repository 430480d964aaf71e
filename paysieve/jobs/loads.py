"""Bulk loads into the result tables, and pre-load validation for database targets."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from paysieve.functions.clock import within
from paysieve.jobs.screening import Outputs, compact_results, write_results
from paysieve.operators import audits, screening, upsert, velocity
from paysieve.operators.messages import decode_alerts
from paysieve.schemas import FRAUD_RECORDS, VALID_TRANSACTIONS
from paysieve.session import run_concurrently
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.keyed_table import KeyedTable
from paysieve.sources.workspace import store


def merge_alert_messages(messages: DataFrame, target: KeyedTable) -> None:
    """Decode `messages` and upsert the valid ones into the alert table. Idempotent."""
    target.upsert(upsert.to_upsert_rows(decode_alerts(messages), FRAUD_RECORDS))


def merge_clean_transactions(
    transactions: DataFrame, target: KeyedTable, settings: Settings = DEFAULTS
) -> None:
    """Upsert the `transactions` that pass all rules into the valid transactions table. Idempotent."""
    clean_df = screening.clean_rows(screening.flag(transactions, settings))
    target.upsert(upsert.to_upsert_rows(clean_df, VALID_TRANSACTIONS))


def load_period(
    archive: DataFrame,
    path: str,
    start: datetime | None,
    end: datetime | None,
    settings: Settings = DEFAULTS,
) -> None:
    """Screen transactions that arrived in [`start`, `end`] into the date-partitioned result tables under `path`.

    Velocity counts look back one window before `start`, so results do not depend on how a period is split into loads.
    """
    spark = archive.sparkSession
    arrival_ts = col("arrival_ts")
    lookback_start = (
        start - timedelta(seconds=settings.velocity_window_seconds) if start else None
    )
    flagged_df = screening.flag(
        archive.filter(within(arrival_ts, lookback_start, end)), settings
    )
    in_period = within(arrival_ts, start, None)
    velocity_df = velocity.with_count(flagged_df, settings)
    write_results(
        flagged_df.filter(in_period),
        Outputs.in_folder(spark, path),
        settings,
        velocity_df.filter(in_period),
    )
    compact_results(spark, path)


def quarantine_oversized_records(
    transactions: DataFrame,
    quarantine_path: str,
    loadable_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split transactions by the database's column length limits into quarantined and loadable rows, written unmodified.

    Returns:
        One row per quarantined transaction and oversized field.
    """
    flagged_df = screening.flag(
        transactions.withColumn("as_received", struct("*")), settings
    )
    is_oversized = audits.exceeds_column_limits()
    quarantined_df, _ = run_concurrently(
        transactions.sparkSession,
        lambda: store(
            flagged_df.filter(is_oversized).select("as_received.*"), quarantine_path
        ),
        lambda: store(
            flagged_df.filter(~is_oversized).select("as_received.*"), loadable_path
        ),
    )
    return audits.find_column_limit_violations(screening.flag(quarantined_df, settings))
