"""Queries that decode, validate and publish JSON messages."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import messages, screening
from paysieve.sources.tables import read_table
from paysieve.sources.topics import FolderTopic
from paysieve.sources.workspace import create_output_folder


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed transactions. Invalid fields become null, and malformed messages are skipped."""
    return messages.decode_transactions(read_table(spark, data_dir, "tx_messages"))


def dead_letter_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write undecodable messages and their rejection reasons to a dead-letter folder, and return them."""
    rejected = messages.dead_letters(read_table(spark, data_dir, "tx_messages"))
    return _publish(rejected, output_dir or create_output_folder(spark, "dead_letters"))


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in which each transaction field is conforming, missing, null or of the wrong type."""
    return messages.schema_conformance(read_table(spark, data_dir, "tx_messages"))


def publish_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish archived transactions to a folder topic as JSON keyed by account, and return the written messages."""
    encoded = messages.encode_transactions(
        read_table(spark, data_dir, "card_transactions")
    )
    return _publish(
        encoded, output_dir or create_output_folder(spark, "transaction_topic")
    ).drop("arrival_ts")


def publish_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archive's rule and velocity alerts to a folder topic as JSON, and return the written messages."""
    alerts = screening.all_alerts(
        screening.screen(read_table(spark, data_dir, "card_transactions"))
    )
    encoded = messages.encode_alerts(alerts)
    return _publish(
        encoded, output_dir or create_output_folder(spark, "alert_topic")
    ).drop("arrival_ts")


def _publish(rows: DataFrame, path: str) -> DataFrame:
    topic = FolderTopic(rows.sparkSession, path, rows.schema)
    topic.publish(rows)
    return topic.read()
