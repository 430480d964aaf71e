"""Stream screening based on processing time rather than on the senders' clocks."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nullifzero, timestamp_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paysieve import schemas
from paysieve.functions import rules
from paysieve.functions.clock import MICROS_PER_SECOND
from paysieve.operators import screening, velocity
from paysieve.operators.messages import decode_transactions
from paysieve.operators.ordering import with_position
from paysieve.schemas import BOOLEAN, TIMESTAMP, INT, LONG, TEXT
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.workspace import ScratchSpace
from paysieve.streaming.history import RecentArrivals
from paysieve.streaming.outputs import AppendOnlyTable, BatchMetadata
from paysieve.streaming.runner import RunConfig

VERDICT = schemas.build_schema(
    row_id=LONG,
    account_id=TEXT,
    ts=LONG,
    processed_ts=TIMESTAMP,
    fraud_type=TEXT,
    risk_score=INT,
    tx_count_window=LONG,
    velocity_alert=BOOLEAN,
)


def screen_at_processing_time(
    messages: DataFrame,
    output: AppendOnlyTable,
    run: RunConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Screen each decodable message at its processing time and append the result (`VERDICT`) to `output`.

    Messages are timestamped one microsecond apart, in arrival order, starting at the time of the batch's first
    attempt. The start time is committed before any output is written, so a retried batch gets the same timestamps.
    """
    clock = BatchMetadata(
        messages.sparkSession, f"{run.checkpoint}/clock", start=0, end=0
    )
    state = RecentArrivals(messages.sparkSession, run, settings, max_lag_seconds=0)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace() as scratch:
            start = max(time.time_ns() // 1_000, clock.before(batch_id)["end"])
            decoded, count = scratch.store_counted(batch)
            time_range = clock.settle(batch_id, start=start, end=start + count)
            indexed = with_position(decoded, schemas.ARRIVAL_ORDER, scratch)
            timestamped = indexed.withColumn(
                "arrival_ts", timestamp_micros(time_range["start"] + col("position"))
            )
            flagged = screening.flag(timestamped, settings)
            # Above a million messages per second, the assigned timestamps would otherwise be in the future.
            time.sleep(max(time_range["end"] / MICROS_PER_SECOND - time.time(), 0))
            state.take_in(
                flagged,
                batch_id,
                lambda df: output.append(_build_verdicts(df, settings), batch_id),
            )

    rule_schema = StructType(
        [
            field
            for field in schemas.TRANSACTION_FIELDS
            if field.name in rules.RULE_INPUT_FIELDS
        ]
    )
    return run.for_each_batch(decode_transactions(messages, rule_schema), process_batch)


def _build_verdicts(with_counts: DataFrame, settings: Settings) -> DataFrame:
    return with_counts.withColumns(
        {
            "processed_ts": col("arrival_ts"),
            "fraud_type": rules.fraud_type(),
            "risk_score": when(
                rules.any_rule_fired(), rules.risk_score(settings.score_mode)
            ),
            velocity.COUNT_COLUMN: nullifzero(velocity.COUNT_COLUMN),
            "velocity_alert": velocity.exceeds_limit(settings),
        }
    )
