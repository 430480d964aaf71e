"""Run the streaming jobs over a data folder until all available input is processed, and return their stored output.

Order-independent jobs stream directly from the table's files. The others read a replay in arrival order: they stop
after each slice, leaving the rest unread, and restart from their checkpoint. Either kind of job resumes from its
checkpoint when called again with the same `output_dir`.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from paysieve import schemas
from paysieve.functions.rules import RULE_INPUT_FIELDS
from paysieve.jobs.screening import RESULT_LAYOUTS, Outputs
from paysieve.plans.screening import read_output_rows, stored_copy
from paysieve.session import run_concurrently
from paysieve.sources.keyed_table import ParquetTable
from paysieve.sources.replay import replay
from paysieve.sources.tables import read_table, stream_table
from paysieve.sources.topics import FolderTopic, open_topic
from paysieve.sources.workspace import create_output_folder
from paysieve.streaming import alerts, ingest, processing_time, screening
from paysieve.streaming.outputs import AppendOnlyTable, RunningTable
from paysieve.streaming.runner import RunConfig

# Summary tables are small, so frequent compaction is cheap.
_BATCHES_PER_COMPACTION = 32


def screen_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full streaming detection job, writing alerts to a topic and a table, and clean rows to another table."""
    output, run_config = _prepare_output_and_run(spark, output_dir, "screen_stream")
    return read_output_rows(
        _screen_replay(read_table(spark, data_dir, "tx_messages"), output, run_config)
    )


def screen_stream_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the detection job on copies of the result tables, stopping mid-stream and resuming from the checkpoint."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "screen_stream_resume"
    )
    run_concurrently(
        spark,
        *[
            partial(stored_copy, spark, data_dir, layout, output)
            for layout in RESULT_LAYOUTS
        ],
    )
    _screen_replay(read_table(spark, data_dir, "tx_messages"), output, run_config)
    return read_output_rows(Outputs.in_folder(spark, output))


def screen_live_broker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transaction_topic: str | None = None,
    alert_topic: str | None = None,
    database_url: str | None = None,
) -> DataFrame:
    """Smoke-test a deployment: publish messages to a topic, screen them by wall-clock time, and count the output rows.

    Uses Kafka and a database when given `kafka://` addresses and a JDBC URL, and falls back to folders for any omitted.
    """
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "screen_live_broker"
    )
    source = open_topic(spark, transaction_topic or f"{output}/transaction_topic")
    sink = open_topic(spark, alert_topic or f"{output}/alert_topic")
    if database_url:
        outputs = Outputs.in_database(
            spark, database_url, rejects_path=f"{output}/rejects", alert_topic=sink
        )
    else:
        outputs = Outputs.in_folder(spark, output, sink)
    # The first run checkpoints the topic's latest offsets, and the second run resumes from them.
    screening.screen_messages(
        source.follow(), outputs, run_config, wall_clock=True
    ).awaitTermination()
    source.publish(read_table(spark, data_dir, "tx_messages"))
    screening.screen_messages(
        source.follow(), outputs, run_config, wall_clock=True
    ).awaitTermination()
    return (
        read_output_rows(outputs)
        .groupBy("sink", "fraud_type")
        .agg(count("*").alias("delivered"))
    )


def stream_rule_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit rule alerts from the message stream as messages arrive."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_rule_alerts"
    )
    screening.emit_rule_alerts(
        stream_table(spark, data_dir, "tx_messages"), output, run_config
    ).awaitTermination()
    return spark.read.schema(screening.ALERT).parquet(output).drop("arrival_ts")


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit velocity alerts from the transaction stream, keeping state across micro-batches and restarts."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_velocity_alerts"
    )
    sink = AppendOnlyTable(spark, output, screening.ALERT)
    archive = read_table(spark, data_dir, "card_transactions").select(
        *screening.VELOCITY_FIELDS
    )
    for (transactions,) in _replay(run_config, archive):
        screening.emit_velocity_alerts(
            transactions, sink, run_config
        ).awaitTermination()
    return sink.read().drop("arrival_ts")


def stream_processing_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each message's processing time, and evaluate lateness and velocity against it."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_processing_time"
    )
    sink = AppendOnlyTable(spark, output, processing_time.VERDICT)
    for (messages,) in _replay(run_config, read_table(spark, data_dir, "tx_messages")):
        processing_time.screen_at_processing_time(
            messages, sink, run_config
        ).awaitTermination()
    return sink.read()


def stream_blocked_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit messages whose account was in the blacklist table at arrival time or has the blacklist prefix."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_blocked_accounts"
    )
    sink = AppendOnlyTable(spark, output, screening.BLOCKED_TRANSACTION)
    messages = stream_table(spark, data_dir, "tx_messages")
    blacklist = read_table(spark, data_dir, "blocked_accounts")
    screening.emit_blocked_transactions(
        messages, blacklist, sink, run_config
    ).awaitTermination()
    return sink.read()


def stream_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the message stream into typed transactions and archive them."""
    output, run_config = _prepare_output_and_run(spark, output_dir, "stream_source")
    ingest.archive_transactions(
        stream_table(spark, data_dir, "tx_messages"), output, run_config
    ).awaitTermination()
    return spark.read.schema(schemas.TRANSACTION).parquet(output)


def stream_archive_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the raw message stream, partitioned by arrival date."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_archive_messages"
    )
    ingest.archive_messages(
        stream_table(spark, data_dir, "tx_messages"), output, run_config
    ).awaitTermination()
    return spark.read.schema(ingest.ARCHIVED_MESSAGE).parquet(output)


def ingest_monitor_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a time series of throughput, failed sends and queue depth from the producer log."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "ingest_monitor_stream"
    )
    sink = ParquetTable(spark, output, ingest.INGEST_STEPS, _BATCHES_PER_COMPACTION)
    ingest.monitor_sends(
        stream_table(spark, data_dir, "produce_log"), sink, run_config
    ).awaitTermination()
    return sink.read()


def stream_sender_panels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain sliding-window panels for throughput by type, anomaly rate and send latency from the producer log."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_sender_panels"
    )
    sink = ParquetTable(spark, output, ingest.SENDER_PANELS, _BATCHES_PER_COMPACTION)
    ingest.update_sender_panels(
        stream_table(spark, data_dir, "produce_log"), sink, run_config
    ).awaitTermination()
    return sink.read()


def stream_distinct_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered messages from the alert topic."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_distinct_alerts"
    )
    sink = AppendOnlyTable(spark, output, schemas.ALERT_FIELDS)
    alerts.deduplicate_alerts(
        stream_table(spark, data_dir, "alert_messages"), sink, run_config
    ).awaitTermination()
    return sink.read()


def stream_alerts_per_minute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the alert count and maximum risk score per minute and fraud type from the alert topic."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_alerts_per_minute"
    )
    sink = RunningTable(spark, output, alerts.ALERTS_PER_MINUTE)
    alerts.count_alerts_per_minute(
        stream_table(spark, data_dir, "alert_messages"), sink, run_config
    ).awaitTermination()
    return sink.read()


def stream_fraud_by_account(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the per-account alert summary without rereading old alerts."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_fraud_by_account"
    )
    sink = ParquetTable(
        spark, output, alerts.ACCOUNT_SUMMARIES, _BATCHES_PER_COMPACTION
    )
    alerts.summarize_accounts(
        stream_table(spark, data_dir, "fraud_records"), sink, run_config
    ).awaitTermination()
    return sink.read()


def stream_detection_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the rules' hourly precision and recall by joining the transaction and label streams."""
    output, run_config = _prepare_output_and_run(
        spark, output_dir, "stream_detection_quality"
    )
    sink = RunningTable(spark, output, alerts.DETECTION_QUALITY)
    archive = read_table(spark, data_dir, "card_transactions").select(
        *schemas.ENVELOPE.names, *RULE_INPUT_FIELDS
    )
    producer_log = read_table(spark, data_dir, "produce_log").select(
        *schemas.ENVELOPE.names, "tx_type"
    )
    for transactions, labels in _replay(run_config, archive, producer_log):
        alerts.track_detection_quality(
            transactions, labels, sink, run_config
        ).awaitTermination()
    return sink.read()


def _screen_replay(archive: DataFrame, output: str, run_config: RunConfig) -> Outputs:
    spark = archive.sparkSession
    outputs = Outputs.in_folder(
        spark, output, FolderTopic(spark, f"{output}/alert_topic")
    )
    for (messages,) in _replay(run_config, archive):
        screening.screen_messages(messages, outputs, run_config).awaitTermination()
    return outputs


def _replay(run_config: RunConfig, *tables: DataFrame) -> Iterator[list[DataFrame]]:
    return replay(tables, f"{run_config.checkpoint}/replay")


def _prepare_output_and_run(
    spark: SparkSession, output_dir: str | None, label: str
) -> tuple[str, RunConfig]:
    """Return a job's output path and a run config that checkpoints to a sibling folder."""
    folder = output_dir or create_output_folder(spark, label)
    return f"{folder}/output", RunConfig(f"{folder}/checkpoint")
