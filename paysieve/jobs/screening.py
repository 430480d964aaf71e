"""Batch jobs that screen transactions or messages and write to the result tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve import schemas
from paysieve.functions.rules import RULE_INPUT_FIELDS
from paysieve.operators import reports, screening, upsert, velocity
from paysieve.operators.messages import decode_transactions, encode_alerts
from paysieve.schemas import FRAUD_RECORDS, VALID_TRANSACTIONS
from paysieve.session import cached, run_concurrently
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.jdbc import JdbcTable
from paysieve.sources.keyed_table import KeyedTable, ParquetTable
from paysieve.sources.topics import Topic
from paysieve.sources.workspace import ScratchSpace

RESULT_LAYOUTS = (FRAUD_RECORDS, VALID_TRANSACTIONS)


@dataclass(frozen=True)
class Outputs:
    """Screening sinks: an alert table, a valid transactions table and an optional alert topic."""

    fraud_records: KeyedTable
    valid_transactions: KeyedTable
    alert_topic: Topic | None = None

    @classmethod
    def in_folder(
        cls, spark: SparkSession, path: str, alert_topic: Topic | None = None
    ) -> "Outputs":
        """Create outputs backed by Parquet tables under `path`."""
        return cls(*get_parquet_tables(spark, path), alert_topic)

    @classmethod
    def in_database(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        rejects_path: str | None = None,
        alert_topic: Topic | None = None,
    ) -> "Outputs":
        """Create outputs backed by database tables at the JDBC `url`; see `JdbcTable`."""
        return cls(
            *[
                JdbcTable(spark, url, layout, properties, rejects_path)
                for layout in RESULT_LAYOUTS
            ],
            alert_topic,
        )


def compact_results(spark: SparkSession, path: str) -> None:
    """Compact both Parquet result tables under `path`, merging pending changes into the affected date partitions."""
    run_concurrently(
        spark, *[table.compact for table in get_parquet_tables(spark, path)]
    )


def backfill(
    transactions: DataFrame, outputs: Outputs, settings: Settings = DEFAULTS
) -> None:
    """Screen archived transactions and write the results to `outputs`. Writes to both tables are idempotent."""
    write_results(screening.flag(transactions, settings), outputs, settings)


def summarize_messages(
    messages: DataFrame, outputs: Outputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Screen raw messages into `outputs`, register the report views, and return the fraud summary by type."""
    with ScratchSpace() as scratch:
        write_results(
            scratch.store(decode_for_screening(messages, settings)), outputs, settings
        )
    reports.register_views(
        outputs.fraud_records.read(), outputs.valid_transactions.read()
    )
    return messages.sparkSession.table("fraud_summary_by_type")


def decode_for_screening(
    messages: DataFrame, settings: Settings = DEFAULTS, now: Column | None = None
) -> DataFrame:
    """Decode and flag the transactions in `messages`, omitting PII fields that screening does not need."""
    required_fields = {*RULE_INPUT_FIELDS, *schemas.CLEAN_FIELDS.names}
    pruned_schema = StructType(
        [field for field in schemas.TRANSACTION_FIELDS if field.name in required_fields]
    )
    return screening.flag(decode_transactions(messages, pruned_schema), settings, now)


def write_results(
    flagged_df: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    velocity_df: DataFrame | None = None,
) -> None:
    """Write the alerts and valid transactions from `flagged_df`, which is evaluated more than once.

    Args:
        velocity_df: The same rows with precomputed velocity counts, if the counts depend on rows outside `flagged_df`.
    """

    def count_and_write_alerts() -> None:
        write_alerts(
            (
                velocity.with_count(flagged_df, settings)
                if velocity_df is None
                else velocity_df
            ),
            outputs,
            settings,
        )

    run_concurrently(
        flagged_df.sparkSession,
        count_and_write_alerts,
        lambda: write_valid_transactions(flagged_df, outputs),
    )


def write_alerts(
    velocity_df: DataFrame, outputs: Outputs, settings: Settings = DEFAULTS
) -> None:
    """Write rule and velocity alerts for flagged transactions that already have velocity counts."""
    alerts_df = screening.all_alerts(velocity_df, settings)
    if outputs.alert_topic is None:
        outputs.fraud_records.upsert(upsert.to_insert_rows(alerts_df, FRAUD_RECORDS))
        return
    with cached(alerts_df):
        run_concurrently(
            velocity_df.sparkSession,
            lambda: outputs.fraud_records.upsert(
                upsert.to_insert_rows(alerts_df, FRAUD_RECORDS)
            ),
            lambda: outputs.alert_topic.publish(encode_alerts(alerts_df)),
        )


def write_valid_transactions(flagged_df: DataFrame, outputs: Outputs) -> None:
    """Upsert the transactions that pass all rules. Velocity is not a factor, so this can run before counts are ready."""
    outputs.valid_transactions.upsert(
        upsert.to_upsert_rows(screening.clean_rows(flagged_df), VALID_TRANSACTIONS)
    )


def get_parquet_tables(spark: SparkSession, path: str) -> list[ParquetTable]:
    """Return the alert table and the valid transactions table under `path`."""
    return [
        ParquetTable(spark, f"{path}/{layout.name}", layout)
        for layout in RESULT_LAYOUTS
    ]
