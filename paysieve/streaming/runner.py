"""Helpers for configuring and starting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysieve.sources.replay import replay

# Use the RocksDB state store unless the session overrides it, so that state is limited by disk rather than heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint and trigger configuration for a streaming job.

    Attributes:
        checkpoint: Shared folder for the job's progress and state. A job restarted with it resumes where it stopped.
        every_seconds: Trigger interval. If None, the job processes all available data and stops.
    """

    checkpoint: str
    every_seconds: int | None = None

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its id. The last batch is retried after a failure."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode(output_mode).foreachBatch(handler),
        )

    def append_to(
        self, stream: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append every row of `stream` to the Parquet folder `path`, exactly once."""
        writer = (
            stream.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self._start(stream.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        # A query copies the session config when it starts, so the caller's config can be restored afterwards.
        defaults = {
            name: value
            for name, value in _STATE_DEFAULTS.items()
            if spark.conf.get(name, None) is None
        }
        try:
            for name, value in defaults.items():
                spark.conf.set(name, value)
            return writer.option("checkpointLocation", self.checkpoint).start()
        finally:
            for name in defaults:
                spark.conf.unset(name)


def run_in_time_slices(
    stream: DataFrame,
    start_job: Callable[[DataFrame, RunConfig], StreamingQuery],
    run: RunConfig,
    slice_rows: int | None = None,
) -> StreamingQuery:
    """Run a job on a `stream` whose micro-batches are unordered and arbitrarily large, such as a file backlog.

    Each batch is split by `arrival_ts` into slices of about `slice_rows` rows. The job processes them sequentially and
    checkpoints after each one.
    """
    job_config = RunConfig(run.checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for (time_slice,) in replay(
            [batch],
            f"{run.checkpoint}/backlog/{batch_id}",
            slices=1,
            slice_rows=slice_rows,
        ):
            start_job(time_slice, job_config).awaitTermination()

    return RunConfig(f"{run.checkpoint}/intake", run.every_seconds).for_each_batch(
        stream, process_batch
    )
