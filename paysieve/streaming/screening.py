"""Streaming transaction screening: the full detection job and standalone jobs for individual checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from paysieve import schemas
from paysieve.jobs.screening import (
    Outputs,
    decode_for_screening,
    write_alerts,
    write_valid_transactions,
)
from paysieve.operators import blacklist, screening, velocity
from paysieve.operators.messages import decode_transactions
from paysieve.session import cached, run_concurrently
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.workspace import ScratchSpace
from paysieve.streaming.history import MAX_LAG_SECONDS, RecentArrivals
from paysieve.streaming.outputs import AppendOnlyTable
from paysieve.streaming.runner import RunConfig

ALERT = schemas.build_schema(schemas.ENVELOPE, schemas.ALERT_FIELDS)

# Columns required to compute velocity counts and build velocity alerts.
VELOCITY_FIELDS = (*velocity.INPUT_COLUMNS, "currency", "merchant", "ts")

_BLOCKED_FIELDS = schemas.build_schema(
    transaction_id=schemas.TEXT, account_id=schemas.TEXT, amount=schemas.DOUBLE
)
BLOCKED_TRANSACTION = schemas.build_schema(
    schemas.ENVELOPE, _BLOCKED_FIELDS, matched_by=schemas.TEXT
)


def screen_messages(
    messages: DataFrame,
    outputs: Outputs,
    run: RunConfig,
    settings: Settings = DEFAULTS,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Start the detection job, which decodes messages and writes alerts and valid transactions to `outputs`.

    Malformed messages are skipped. Alert ids are deterministic, so a retried batch leaves the tables unchanged, but
    it produces duplicates on the alert topic. For `max_lag_seconds`, see `RecentArrivals`.

    With `wall_clock`, the sender's timestamp is compared with the micro-batch time instead of the arrival time, and
    messages count towards velocity sequentially, even if their arrival times are equal. The window still uses
    arrival time, so velocity alerts don't depend on batch boundaries.
    """
    state = RecentArrivals(messages.sparkSession, run, settings, max_lag_seconds)

    def process_batch(flagged: DataFrame, batch_id: int) -> None:
        def emit_alerts(with_counts: DataFrame) -> None:
            adjusted = (
                velocity.subtract_later_ties(with_counts, scratch)
                if wall_clock
                else with_counts
            )
            write_alerts(adjusted, outputs, settings)

        with cached(flagged), ScratchSpace() as scratch:
            run_concurrently(
                flagged.sparkSession,
                lambda: state.take_in(flagged, batch_id, emit_alerts),
                lambda: write_valid_transactions(flagged, outputs),
            )

    now = current_timestamp() if wall_clock else None
    return run.for_each_batch(
        decode_for_screening(messages, settings, now), process_batch
    )


def emit_rule_alerts(
    messages: DataFrame, path: str, run: RunConfig, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append an alert (`ALERT`) to the Parquet folder `path` for each message that triggers a rule."""
    return run.append_to(
        screening.rule_alerts(decode_for_screening(messages, settings), settings), path
    )


def emit_velocity_alerts(
    transactions: DataFrame,
    output: AppendOnlyTable,
    run: RunConfig,
    settings: Settings = DEFAULTS,
    max_lag_seconds: int = MAX_LAG_SECONDS,
) -> StreamingQuery:
    """Append an alert (`ALERT`) for each transaction that puts its account over the velocity limit."""
    state = RecentArrivals(transactions.sparkSession, run, settings, max_lag_seconds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def emit_alerts(with_counts: DataFrame) -> None:
            output.append(screening.velocity_alerts(with_counts, settings), batch_id)

        with cached(batch):
            state.take_in(batch, batch_id, emit_alerts)

    eligible = screening.normalize(transactions.select(*VELOCITY_FIELDS)).filter(
        velocity.is_eligible()
    )
    return run.for_each_batch(eligible, process_batch)


def emit_blocked_transactions(
    messages: DataFrame,
    blacklist_df: DataFrame,
    output: AppendOnlyTable,
    run: RunConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Append a row (`BLOCKED_TRANSACTION`) for each message whose account is blocked by prefix or by `blacklist_df`."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            output.append(
                blacklist.find_blocked_transactions(batch, blacklist_df, settings),
                batch_id,
            )

    return run.for_each_batch(
        decode_transactions(messages, _BLOCKED_FIELDS), process_batch
    )
