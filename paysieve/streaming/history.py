"""State that streaming jobs keep across micro-batches, and the watermark used to evict it."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, unix_micros, when

from paysieve import schemas
from paysieve.functions.clock import MICROS_PER_SECOND, MINUTE
from paysieve.operators import velocity
from paysieve.operators.skew import salted_join
from paysieve.session import run_concurrently
from paysieve.settings import Settings
from paysieve.streaming.outputs import AppendOnlyTable, BatchMetadata, RunningTable
from paysieve.streaming.runner import RunConfig

log = logging.getLogger(__name__)

MAX_LAG_SECONDS = 5 * MINUTE

LATE_ARRIVAL = schemas.build_schema(
    schemas.ENVELOPE, account_id=schemas.TEXT, reason=schemas.TEXT
)

_ARRIVALS = schemas.build_schema(
    account_id=schemas.TEXT,
    arrival_ts=schemas.TIMESTAMP,
    **{velocity.ARRIVALS_COLUMN: schemas.LONG},
)
_MIN_EPOCH_MICROS = -(2**62)


class Watermark:
    """Tracks the timestamp, in epoch microseconds, before which a job's state is evicted.

    It trails stream time by `delay_seconds`. Stream time is the lower of the median arrival times of two consecutive
    batches, so future timestamps in a minority of rows, or even in one whole batch, cannot advance it.
    """

    def __init__(self, spark: SparkSession, run: RunConfig, delay_seconds: int):
        self._notes = BatchMetadata(
            spark,
            f"{run.checkpoint}/horizon",
            median=_MIN_EPOCH_MICROS,
            horizon=_MIN_EPOCH_MICROS,
        )
        self._patience = delay_seconds * MICROS_PER_SECOND

    def before(self, batch_id: int) -> int:
        """Return the watermark as of the batch before `batch_id`."""
        return self._notes.before(batch_id)["horizon"]

    def advance(self, batch_id: int, median: int | None) -> int:
        """Update and return the watermark given the batch's `median` arrival time (None for an empty batch)."""
        state = self._notes.before(batch_id)
        if median is not None:
            state = {
                "median": median,
                "horizon": max(
                    state["horizon"], min(median, state["median"]) - self._patience
                ),
            }
        return self._notes.settle(batch_id, **state)["horizon"]


def approx_median(micros: Column) -> Column:
    """Return an approximate median aggregate that is accurate enough to track stream time."""
    return percentile_approx(micros, 0.5, 100)


class RecentArrivals:
    """Velocity check state kept across micro-batches: a transaction count per account and timestamp.

    It is a table in the checkpoint folder, because state keyed by account would send all rows of a hot account through
    one Python task. Micro-batches therefore use the same counting operator as archives, including its skew handling.
    The trade-off is that every batch rewrites the table, so a long lag makes short batches less efficient.

    Counts are exact if each account's transactions come in arrival order, with equal timestamps in the same batch. An
    account may lag behind the others, as topic partitions do, by up to `max_lag_seconds`. Transactions that violate
    either condition are still screened, but nearby counts may be too low, so they are recorded in `late_arrivals`.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: RunConfig,
        settings: Settings,
        max_lag_seconds: int,
    ):
        self._table = RunningTable(
            spark, f"{run.checkpoint}/recent_arrivals", _ARRIVALS
        )
        self._late = late_arrivals(spark, run)
        self._horizon = Watermark(
            spark, run, settings.velocity_window_seconds + max_lag_seconds
        )
        self._settings = settings

    def take_in(
        self,
        transactions: DataFrame,
        batch_id: int,
        callback: Callable[[DataFrame], None],
    ) -> None:
        """Add a batch to the state and pass it to `callback` with velocity counts. The batch is read more than once."""
        micros = unix_micros("arrival_ts")
        eligible = transactions.filter(velocity.is_eligible())
        eligible_micros = when(velocity.is_eligible(), micros)
        stats = transactions.agg(
            F.min(eligible_micros),
            approx_median(eligible_micros),
            F.max(eligible_micros),
            F.count("*"),
        )
        min_ts, median, max_ts, count = stats.first()
        window = self._settings.velocity_window_seconds * MICROS_PER_SECOND
        history = self._table.before(batch_id)
        window_history = (
            history.limit(0)
            if min_ts is None
            else history.filter(micros.between(min_ts - window, max_ts + window))
        )

        def emit_counts() -> None:
            callback(
                velocity.with_count(
                    transactions, self._settings, window_history, row_count=count
                )
            )

        def update_state() -> None:
            arrivals = velocity.arrivals(transactions).unionByName(history)
            retained = arrivals.filter(
                micros >= self._horizon.advance(batch_id, median)
            ).groupBy("account_id", "arrival_ts")
            self._table.update(
                retained.agg(
                    F.sum(velocity.ARRIVALS_COLUMN).alias(velocity.ARRIVALS_COLUMN)
                ),
                batch_id,
            )

        def record_late_arrivals() -> None:
            if not batch_id or min_ts is None:
                return
            overlapping = window_history.filter(micros >= min_ts)
            complete_from = self._horizon.before(batch_id) + window
            if min_ts >= complete_from and overlapping.isEmpty():
                return
            latest_per_account = overlapping.groupBy("account_id").agg(
                F.max(micros).alias("newest")
            )
            reason = when(micros < complete_from, "behind_horizon").when(
                micros <= col("newest"), "out_of_order"
            )
            joined = salted_join(
                eligible,
                latest_per_account,
                ["account_id"],
                "row_id",
                how="left",
                row_count=count,
            )
            late = joined.withColumn("reason", reason).filter("reason IS NOT NULL")
            if late_count := late.count():
                self._late.append(late, batch_id)
                log.warning(
                    "%d transactions came too late for exact velocity counts; see %s",
                    late_count,
                    self._late.path,
                )

        run_concurrently(
            transactions.sparkSession, emit_counts, update_state, record_late_arrivals
        )


def late_arrivals(spark: SparkSession, run: RunConfig) -> AppendOnlyTable:
    """Return a run's late transactions (`LATE_ARRIVAL`): 'behind_horizon', or 'out_of_order' within their account."""
    return AppendOnlyTable(spark, f"{run.checkpoint}/late_arrivals", LATE_ARRIVAL)
