"""Streaming jobs downstream of detection: alert deduplication, alert summaries and detection quality metrics."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, expr, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from paysieve import schemas
from paysieve.functions import rules
from paysieve.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    parse_timestamp,
)
from paysieve.operators import reports, screening
from paysieve.operators.messages import decode_alerts
from paysieve.operators.tuning import is_anomalous
from paysieve.schemas import BOOLEAN, DOUBLE, TIMESTAMP, INT, LONG, TEXT, TableLayout
from paysieve.session import cached, run_concurrently
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.keyed_table import KeyedTable
from paysieve.streaming.history import Watermark, approx_median
from paysieve.streaming.outputs import AppendOnlyTable, RunningTable
from paysieve.streaming.runner import RunConfig

log = logging.getLogger(__name__)

ALERTS_PER_MINUTE = schemas.build_schema(
    minute_start=TIMESTAMP, fraud_type=TEXT, alerts=LONG, max_risk=INT
)

ACCOUNT_SUMMARIES = TableLayout(
    name="fraud_by_account",
    schema=schemas.build_schema(
        account_id=TEXT,
        fraud_count=LONG,
        max_risk=INT,
        total_flagged_amount=DOUBLE,
        fraud_types=ArrayType(TEXT),
        last_fraud_at=TIMESTAMP,
    ),
    keys=("account_id",),
)

DETECTION_QUALITY = schemas.build_schema(
    hour_start=TIMESTAMP,
    caught=LONG,
    false_alarms=LONG,
    missed=LONG,
    passed=LONG,
    alert_precision=DOUBLE,
    alert_recall=DOUBLE,
)

# A transaction with no matching label, or a label with no matching transaction.
UNMATCHED_ROW = schemas.build_schema(
    schemas.ENVELOPE, alerted=BOOLEAN, sent_ts=TIMESTAMP, anomalous=BOOLEAN
)


def deduplicate_alerts(
    messages: DataFrame, output: AppendOnlyTable, run: RunConfig
) -> StreamingQuery:
    """Append each distinct alert once, no matter how late it is redelivered. A corrected alert counts as new.

    Deduplication has no time limit, so the state is unbounded: it holds every alert ever emitted.
    """
    updates = _aggregate_with_new_key_flag(
        decode_alerts(messages), schemas.ALERT_FIELDS.names
    )
    return run.for_each_batch(
        updates,
        lambda batch, batch_id: output.append(batch.filter("is_new"), batch_id),
        "update",
    )


def count_alerts_per_minute(
    messages: DataFrame, output: RunningTable, run: RunConfig
) -> StreamingQuery:
    """Maintain the distinct alert count and maximum risk per detection minute in `output` (`ALERTS_PER_MINUTE`)."""
    keys = ["minute_start", "fraud_type"]
    alerts = decode_alerts(messages).withColumn(
        "minute_start", bucket_start(parse_timestamp("detected_at"), MINUTE)
    )
    valid_alerts = alerts.filter(col("minute_start").isNotNull())
    updates = _aggregate_with_new_key_flag(
        valid_alerts, [*keys, "fraud_id"], F.max("risk_score").alias("max_risk")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = batch.select(
            *keys, col("is_new").cast("long").alias("alerts"), "max_risk"
        )
        by_minute = increments.unionByName(output.before(batch_id)).groupBy(*keys)
        output.update(
            by_minute.agg(
                F.sum("alerts").alias("alerts"), F.max("max_risk").alias("max_risk")
            ),
            batch_id,
        )

    return run.for_each_batch(updates, process_batch, "update")


def summarize_accounts(
    alerts: DataFrame, output: KeyedTable, run: RunConfig
) -> StreamingQuery:
    """Aggregate a stream of stored alerts by account and upsert changed rows into `output` (`ACCOUNT_SUMMARIES`)."""
    return run.for_each_batch(
        reports.account_summaries(alerts),
        lambda updates, _: output.upsert(updates),
        "update",
    )


def track_detection_quality(
    transactions: DataFrame,
    labels: DataFrame,
    output: RunningTable,
    run: RunConfig,
    settings: Settings = DEFAULTS,
    max_gap_seconds: int = 10 * MINUTE,
    max_delay_seconds: int = 3 * HOUR,
) -> StreamingQuery:
    """Maintain the rules' hourly precision and recall against the senders' labels in `output` (`DETECTION_QUALITY`).

    Nearly all rows match within one micro-batch, so only unmatched rows are buffered, in a table in the checkpoint
    folder. A stream-stream join would put every row into the state store, at ten times the cost.

    Args:
        max_gap_seconds: Maximum arrival time difference for a transaction to match the label with its `row_id`.
        max_delay_seconds: How far a row may lag behind stream time (see `Watermark`) and still be matched.
            Rows that expire without a match are available from `get_unmatched_rows`.
    """
    flagged = screening.flag(transactions, settings)
    predictions = flagged.select(
        "row_id", "arrival_ts", rules.any_rule_fired().alias("alerted")
    )
    ground_truth = labels.select(
        "row_id", col("arrival_ts").alias("sent_ts"), is_anomalous().alias("anomalous")
    )
    combined = predictions.unionByName(ground_truth, allowMissingColumns=True)
    pending = RunningTable(
        combined.sparkSession, f"{run.checkpoint}/waiting", UNMATCHED_ROW
    )
    expired = get_unmatched_rows(combined.sparkSession, run)
    watermark = Watermark(
        combined.sparkSession, run, max_gap_seconds + max_delay_seconds
    )
    arrival_micros = unix_micros("arrival_ts")
    sent_micros = unix_micros("sent_ts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        by_id = batch.unionByName(pending.before(batch_id)).groupBy("row_id")
        with cached(
            by_id.agg(
                *[F.max(name).alias(name) for name in batch.drop("row_id").columns]
            )
        ) as joined:
            matched = joined.filter(
                F.abs(arrival_micros - sent_micros)
                <= max_gap_seconds * MICROS_PER_SECOND
            )
            unmatched = joined.filter(arrival_micros.isNull() | sent_micros.isNull())
            medians = list(
                batch.agg(
                    approx_median(arrival_micros), approx_median(sent_micros)
                ).first()
            )
            # The slower stream drives the watermark that expires unmatched rows.
            is_pending = coalesce(arrival_micros, sent_micros) >= watermark.advance(
                batch_id, None if None in medians else min(medians)
            )

            def record_expired_rows() -> None:
                if expired_count := unmatched.filter(~is_pending).count():
                    expired.append(unmatched.filter(~is_pending), batch_id)
                    log.info(
                        "%d rows found no partner in time; see %s",
                        expired_count,
                        expired.path,
                    )

            run_concurrently(
                batch.sparkSession,
                lambda: output.update(
                    _update_hourly_quality(output.before(batch_id), matched), batch_id
                ),
                lambda: pending.update(unmatched.filter(is_pending), batch_id),
                record_expired_rows,
            )

    return run.for_each_batch(combined, process_batch)


def get_unmatched_rows(spark: SparkSession, run: RunConfig) -> AppendOnlyTable:
    """Return the table of transactions and labels (`UNMATCHED_ROW`) that expired in `track_detection_quality`."""
    return AppendOnlyTable(spark, f"{run.checkpoint}/unpaired", UNMATCHED_ROW)


def _update_hourly_quality(hourly_quality: DataFrame, matched: DataFrame) -> DataFrame:
    outcomes = {
        "caught": "alerted AND anomalous",
        "false_alarms": "alerted AND NOT anomalous",
        "missed": "anomalous AND NOT alerted",
        "passed": "NOT alerted AND NOT anomalous",
    }
    indicators = [
        expr(f"bigint({condition}) AS {name}") for name, condition in outcomes.items()
    ]
    return (
        matched.select(
            bucket_start("arrival_ts", HOUR).alias("hour_start"), *indicators
        )
        .unionByName(hourly_quality.select("hour_start", *outcomes))
        .groupBy("hour_start")
        .agg(*[F.sum(name).alias(name) for name in outcomes])
        .withColumn(
            "alert_precision", expr("try_divide(caught, caught + false_alarms)")
        )
        .withColumn("alert_recall", expr("try_divide(caught, caught + missed)"))
    )


def _aggregate_with_new_key_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit one row per key per micro-batch, with `is_new` set if no earlier batch had the key.

    `dropDuplicates` would shuffle every duplicate of a hot key to one task; an aggregation combines them map-side.
    `current_timestamp` is constant within a micro-batch, even across retries, so it identifies the batch.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    return timestamped.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"), *aggregates
    )
