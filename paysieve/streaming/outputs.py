"""Idempotent sinks versioned by micro-batch id, so that a retried batch leaves them unchanged.

Batch ids restart from 0 with every new checkpoint, so each sink must be used by only one job and one checkpoint.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.sources import files
from paysieve.sources.versions import VersionStore, read_versions


class _BatchOutput:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self.path = path
        self._schema = schema
        self._versions = VersionStore(spark, path)

    def _write_once(self, df: DataFrame, batch_id: int) -> None:
        if self._versions.get(batch_id + 1):
            raise RuntimeError(
                f"{self.path} is ahead of batch {batch_id}, so it belongs to another checkpoint"
            )
        if self._versions.get(batch_id):
            # The batch is already written, but stateful operators only commit their state when it is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            self._versions.write(batch_id, df.select(*self._schema.names))


class AppendOnlyTable(_BatchOutput):
    """A table to which each micro-batch is appended exactly once."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of batch `batch_id`."""
        self._write_once(df, batch_id)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return read_versions(self._spark, self._schema, *self._versions.newest_first())


class RunningTable(_BatchOutput):
    """A table that each micro-batch rebuilds from the previous snapshot. It should stay small relative to a batch."""

    def before(self, batch_id: int) -> DataFrame:
        """Read the snapshot written by the batch before `batch_id`."""
        previous = self._versions.get(batch_id - 1)
        if batch_id and not previous:
            raise RuntimeError(
                f"{self.path} lacks batch {batch_id - 1}, so it belongs to another checkpoint"
            )
        return read_versions(self._spark, self._schema, previous)

    def update(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the snapshot for batch `batch_id`."""
        self._write_once(df, batch_id)
        self._versions.discard_before(batch_id - 1)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return read_versions(self._spark, self._schema, self._versions.latest())


class BatchMetadata:
    """Named integers that each micro-batch commits once for the next batch to read, starting from `initial`."""

    def __init__(self, spark: SparkSession, path: str, **initial: int):
        self._spark = spark
        self._initial = initial
        self._versions = VersionStore(spark, path)

    def before(self, batch_id: int) -> dict[str, int]:
        """Return the values committed by the batch before `batch_id`, or the initial values if there are none."""
        return self._read(batch_id - 1) or self._initial

    def settle(self, batch_id: int, **values: int) -> dict[str, int]:
        """Commit and return `values`. For a retried batch, return the values already committed instead."""
        if committed := self._read(batch_id):
            return committed
        with self._versions.writing(batch_id) as folder:
            files.write_bytes(
                self._spark, f"{folder}/note.json", json.dumps(values).encode()
            )
        self._versions.discard_before(batch_id - 1)
        return values

    def _read(self, batch_id: int) -> dict[str, int] | None:
        version = self._versions.get(batch_id)
        return (
            json.loads(files.read_bytes(self._spark, f"{version.path}/note.json"))
            if version
            else None
        )
