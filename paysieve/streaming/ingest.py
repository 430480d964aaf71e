"""Streaming ingestion jobs: the raw message archive, the decoded transaction archive and sender health metrics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, unix_micros, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from paysieve import schemas
from paysieve.functions.clock import MINUTE, utc_date
from paysieve.operators import metrics
from paysieve.operators.messages import decode_transactions
from paysieve.schemas import DATE, DOUBLE, TIMESTAMP, LONG, TEXT, TableLayout
from paysieve.session import cached
from paysieve.sources.keyed_table import KeyedTable, ParquetTable
from paysieve.streaming.runner import RunConfig

ARCHIVED_MESSAGE = schemas.build_schema(schemas.MESSAGE, arrival_date=DATE)

INGEST_STEPS = TableLayout(
    name="ingest_steps",
    schema=schemas.build_schema(
        step_start=TIMESTAMP, sends=LONG, tps=DOUBLE, errors=LONG, queue_size=LONG
    ),
    keys=("step_start",),
    dated_by="step_start",
)

SENDER_PANELS = TableLayout(
    name="sender_panels",
    schema=schemas.build_schema(
        panel=TEXT, window_start=TIMESTAMP, series=TEXT, samples=LONG, value=DOUBLE
    ),
    keys=("panel", "window_start", "series"),
    dated_by="window_start",
)


def archive_messages(messages: DataFrame, path: str, run: RunConfig) -> StreamingQuery:
    """Archive every raw message exactly once, partitioned by UTC arrival date."""
    with_date = messages.withColumn("arrival_date", utc_date("arrival_ts"))
    return run.append_to(with_date, path, partition_by=["arrival_date"])


def archive_transactions(
    messages: DataFrame, path: str, run: RunConfig
) -> StreamingQuery:
    """Decode messages and archive the unscreened transactions for backfills and backtests."""
    return run.append_to(decode_transactions(messages), path)


def monitor_sends(
    sends: DataFrame, output: KeyedTable, run: RunConfig
) -> StreamingQuery:
    """Aggregate the sender log by time step and upsert the metrics into `output` (`INGEST_STEPS`).

    There is no watermark, so late events are always counted. The state is one small row per step.
    """
    return run.for_each_batch(
        metrics.ingest_steps(sends), lambda updates, _: output.upsert(updates), "update"
    )


def update_sender_panels(
    sends: DataFrame, panels: KeyedTable, run: RunConfig
) -> StreamingQuery:
    """Maintain sliding-window throughput by type, anomaly rate and p50/p99 latency in `panels` (`SENDER_PANELS`).

    Sends are counted by step, type and latency bucket, however late they are logged. Each batch upserts changed counts
    into a table in the checkpoint folder and recomputes the affected windows from it, so no send is read twice.
    """
    counts = metrics.step_counts(sends)
    layout = TableLayout(
        "step_counts",
        counts.schema,
        keys=("step_start", "tx_type"),
        dated_by="step_start",
    )
    counts_table = ParquetTable(
        sends.sparkSession, f"{run.checkpoint}/{layout.name}", layout
    )

    def process_batch(updates: DataFrame, _: int) -> None:
        with cached(updates):
            seconds = unix_seconds("step_start")
            time_range = updates.agg(
                F.min(seconds) - MINUTE, F.max(seconds) + MINUTE
            ).first()
            if time_range[0] is None:
                return
            counts_table.upsert(updates)
            counts_in_range = counts_table.read(
                *(datetime.fromtimestamp(bound, UTC) for bound in time_range)
            )
            window_starts = updates.select(
                explode(metrics.sliding_window_starts("step_start", MINUTE)).alias(
                    "start"
                )
            ).distinct()
            join_condition = unix_micros("window_start") == col("start")
            panels.upsert(
                metrics.sender_panels(counts_in_range).join(
                    window_starts, join_condition, "left_semi"
                )
            )

    return run.for_each_batch(counts, process_batch, "update")
