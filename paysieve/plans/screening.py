"""Batch screening of archived transactions: individual and combined rules, velocity checks, and table load jobs."""

import math
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions import rules
from paysieve.functions.registry import register_sql_functions
from paysieve.jobs import loads
from paysieve.jobs.screening import (
    RESULT_LAYOUTS,
    Outputs,
    backfill,
    summarize_messages,
)
from paysieve.operators import activity, audits, blacklist, screening, velocity
from paysieve.operators.messages import decode_alerts
from paysieve.schemas import FRAUD_RECORDS, VALID_TRANSACTIONS, TableLayout
from paysieve.session import run_concurrently
from paysieve.sources.keyed_table import ParquetTable
from paysieve.sources.replay import find_slice_boundaries
from paysieve.sources.tables import read_table
from paysieve.sources.workspace import create_output_folder

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)

_PAYMENT_COLUMNS = ("transaction_id", "account_id", "amount", "currency", "merchant")
_VERDICT_COLUMNS = ("fraud_type", "fraud_reason", "risk_score")
_ALERT_COLUMNS = (
    *_PAYMENT_COLUMNS,
    "original_ts AS ts",
    *_VERDICT_COLUMNS,
    "detected_at AS stamped_at",
)
_CLEAN_COLUMNS = (*_PAYMENT_COLUMNS, "ts", "processed_at AS stamped_at")

_CHECKS_FROM_SQL = """
SELECT row_id,
       is_blacklisted(account_id) AS is_blacklisted,
       is_valid_currency(currency) AS is_valid_currency,
       is_suspicious_merchant(merchant) AS is_suspicious_merchant,
       is_late_transaction(ts, arrival_ts) AS is_late_transaction,
       is_future_timestamp(ts, arrival_ts) AS is_future_timestamp,
       is_round_amount(amount) AS is_round_amount,
       is_invalid_account_format(account_id) AS is_invalid_account_format,
       risk_score(
           flag_missing_fields => (transaction_id <> '' AND account_id <> '') IS NOT TRUE,
           flag_blacklisted => is_blacklisted(account_id),
           flag_negative_amount => (amount > 0 AND NOT isnan(amount)) IS NOT TRUE,
           flag_invalid_account_fmt => is_invalid_account_format(account_id),
           flag_structuring => amount >= 9000 AND amount <= 9999.99,
           flag_high_amount => amount > 10000 AND NOT isnan(amount),
           flag_invalid_currency => NOT is_valid_currency(currency),
           flag_suspicious_merchant => is_suspicious_merchant(merchant),
           flag_future_timestamp => is_future_timestamp(ts, arrival_ts),
           flag_round_online => is_online AND is_round_amount(amount),
           flag_late_transaction => is_late_transaction(ts, arrival_ts)
       ) AS risk_score
FROM {transactions}
"""


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with nulls replaced by '', 0 or false."""
    return screening.normalize(read_table(spark, data_dir, "card_transactions"))


def flag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with nulls replaced and a flag column for each of the eleven rules."""
    return screening.flag(read_table(spark, data_dir, "card_transactions"))


def rule_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions with a missing transaction ID or account ID."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "transaction_id", "account_id", "flag_missing_fields"
    )


def rule_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions from blacklisted accounts."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "account_id", "flag_blacklisted"
    )


def rule_invalid_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose amount is missing, zero or negative."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "amount", "flag_negative_amount"
    )


def rule_invalid_account_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose account ID is too short or contains invalid characters."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "account_id", "flag_invalid_account_fmt"
    )


def rule_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose amount is just below the reporting threshold of 10,000."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "amount", "flag_structuring"
    )


def rule_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose amount exceeds the high-amount threshold."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "amount", "flag_high_amount"
    )


def rule_invalid_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions with an unsupported currency."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "currency", "flag_invalid_currency"
    )


def rule_suspicious_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose merchant name is blank or contains a suspicious keyword."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "merchant", "flag_suspicious_merchant"
    )


def rule_future_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose event time is more than five minutes after their arrival time."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "arrival_ts", "ts", "flag_future_timestamp"
    )


def rule_round_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag online transactions with a suspicious round amount."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "amount", "is_online", "flag_round_online"
    )


def rule_late_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose event time is missing or more than an hour before their arrival time."""
    return flag_transactions(spark, data_dir).select(
        "row_id", "arrival_ts", "ts", "flag_late_transaction"
    )


def classify_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's fraud type from its first matching rule, or null if no rule matches."""
    return flag_transactions(spark, data_dir).select(
        "row_id", rules.fraud_type().alias("fraud_type")
    )


def fraud_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's fraud reason from its first matching rule, or null if no rule matches."""
    flagged = screening.with_amount_text(flag_transactions(spark, data_dir))
    return flagged.select("row_id", rules.fraud_reason().alias("fraud_reason"))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's risk score: the minimum score of its matching rules, or 0 if no rule matches."""
    return flag_transactions(spark, data_dir).select(
        "row_id", rules.risk_score().alias("risk_score")
    )


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert, with fraud type, reason and risk score, per transaction that matches a rule."""
    return screening.rule_alerts(flag_transactions(spark, data_dir)).drop("arrival_ts")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that match no rule, without the city, IP address and device columns."""
    return screening.clean_rows(flag_transactions(spark, data_dir)).drop("arrival_ts")


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule predicates and risk score on raw transactions using the registered SQL functions."""
    register_sql_functions(spark)
    return spark.sql(
        _CHECKS_FROM_SQL, transactions=read_table(spark, data_dir, "card_transactions")
    )


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each eligible transaction, count its account's transactions in the trailing 60 seconds by arrival time."""
    columns = ["transaction_id", "account_id", "amount", "currency", "merchant", "ts"]
    return _compute_velocity_counts(spark, data_dir).select(
        "row_id", *columns, velocity.COUNT_COLUMN
    )


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per transaction that exceeds the per-account limit of five transactions in 60 seconds."""
    return screening.velocity_alerts(_compute_velocity_counts(spark, data_dir)).drop(
        "arrival_ts"
    )


def velocity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's velocity alerts into episodes, so that each burst is reviewed only once."""
    return velocity.sessionize_alerts(_compute_velocity_counts(spark, data_dir))


def velocity_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each eligible transaction, compute account activity metrics over the trailing hour by arrival time."""
    return activity.add_trailing_hour_metrics(normalize_transactions(spark, data_dir))


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of rule alerts and velocity alerts; a transaction can have one of each."""
    return screening.all_alerts(
        screening.screen(read_table(spark, data_dir, "card_transactions"))
    ).drop("arrival_ts")


def rescreen_blocked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously accepted transactions from accounts that are now blacklisted."""
    accepted = read_table(spark, data_dir, "valid_transactions")
    return blacklist.find_accepted_from_blacklisted_accounts(
        accepted, read_table(spark, data_dir, "blocked_accounts")
    )


def screen_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill both result tables by screening the full archive, and return the stored rows."""
    outputs = Outputs.in_folder(
        spark, output_dir or create_output_folder(spark, "screen_backfill")
    )
    backfill(read_table(spark, data_dir, "card_transactions"), outputs)
    return read_output_rows(outputs)


def messages_to_fraud_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen raw messages, write the result tables, and return the summary by fraud type."""
    outputs = Outputs.in_folder(
        spark, output_dir or create_output_folder(spark, "messages_to_fraud_summary")
    )
    return summarize_messages(read_table(spark, data_dir, "tx_messages"), outputs)


def upsert_fraud_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert alert messages by alert ID into a copy of `fraud_records`, and return the updated table."""
    target = stored_copy(
        spark,
        data_dir,
        FRAUD_RECORDS,
        output_dir or create_output_folder(spark, "upsert_fraud_records"),
    )
    loads.merge_alert_messages(read_table(spark, data_dir, "alert_messages"), target)
    return target.read()


def upsert_valid_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archive's clean rows into a copy of `valid_transactions`, and return the updated table."""
    folder = output_dir or create_output_folder(spark, "upsert_valid_transactions")
    target = stored_copy(spark, data_dir, VALID_TRANSACTIONS, folder)
    loads.merge_clean_transactions(
        read_table(spark, data_dir, "card_transactions"), target
    )
    return target.read()


def load_results_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, parts: int = 2
) -> DataFrame:
    """Incrementally screen and load the archive into copies of the result tables, and return audit counts per date."""
    folder = output_dir or create_output_folder(spark, "load_results_by_date")
    archive = _read_archive(spark, data_dir)
    copy_tasks = [
        partial(stored_copy, spark, data_dir, layout, folder)
        for layout in RESULT_LAYOUTS
    ]
    alerts, accepted = run_concurrently(spark, *copy_tasks)
    # Each load rewrites the date partitions it touches, so scaling the load count with archive size would be quadratic.
    cutoffs = [
        _EPOCH + micros * _MICROSECOND
        for micros in find_slice_boundaries([archive], parts, slice_rows=math.inf)
    ]
    for start, end in zip(
        [None, *(cutoff + _MICROSECOND for cutoff in cutoffs)], [*cutoffs, None]
    ):
        loads.load_period(archive, folder, start, end)

    old_alerts, old_accepted = (
        read_table(spark, data_dir, layout.name) for layout in RESULT_LAYOUTS
    )
    alert_changes = audits.count_changes_by_date(
        alerts.read(), old_alerts, old_alerts.limit(0), FRAUD_RECORDS
    )
    clean = clean_transactions(spark, data_dir)
    return alert_changes.union(
        audits.count_changes_by_date(
            accepted.read(), old_accepted, clean, VALID_TRANSACTIONS
        )
    )


def stored_copy(
    spark: SparkSession, tables_dir: str, layout: TableLayout, folder: str
) -> ParquetTable:
    """Open the result table for `layout` under `folder`, seeding it from `tables_dir` if it is new."""
    table = ParquetTable(spark, f"{folder}/{layout.name}", layout)
    if table.is_new():
        table.upsert(read_table(spark, tables_dir, layout.name))
    return table


def read_output_rows(outputs: Outputs) -> DataFrame:
    """Read the result tables and the alert topic, if set, into a common schema with a `sink` column."""
    spark = SparkSession.active()
    readers = (outputs.fraud_records.read, outputs.valid_transactions.read)
    if outputs.alert_topic is None:
        return union_result_tables(*run_concurrently(spark, *readers))
    *tables, alerts = run_concurrently(
        spark, *readers, lambda: decode_alerts(outputs.alert_topic.read())
    )
    published_alerts = alerts.selectExpr("'alert_topic' AS sink", *_ALERT_COLUMNS)
    return union_result_tables(*tables).unionByName(
        published_alerts, allowMissingColumns=True
    )


def union_result_tables(
    alerts: DataFrame, accepted: DataFrame, *leading_columns: str
) -> DataFrame:
    """Union both result tables into a common schema that starts with `leading_columns` and a `sink` column."""
    alerts = alerts.selectExpr(
        *leading_columns, "'fraud_records' AS sink", *_ALERT_COLUMNS, "created_at"
    )
    accepted = accepted.selectExpr(
        *leading_columns, "'valid_transactions' AS sink", *_CLEAN_COLUMNS, "created_at"
    )
    return alerts.unionByName(accepted, allowMissingColumns=True)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def _compute_velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.with_count(
        normalize_transactions(spark, data_dir).filter(velocity.is_eligible())
    )
