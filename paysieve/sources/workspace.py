"""The shared folder for intermediate results, which the cluster names in `spark.checkpoint.dir`.

What is written there outlives any executor, so a job that loses one doesn't have to start over.
"""

import logging
import re
from typing import Self

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from paysieve.sources.files import ManagedFolder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the path of the session's shared folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    # In local mode every task can access local folders. Spark deletes this one when the session stops.
    return SparkFiles.getRootDirectory()


def create_output_folder(spark: SparkSession, label: str) -> str:
    """Create a persistent folder under the shared folder for a job with no configured output path."""
    path = ManagedFolder(spark, get_shared_folder(spark), label).path
    log.info("outputs go to %s", path)
    return path


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a temporary folder under the shared folder, to be deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), label)
    folder.remove_at_exit()
    return folder


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage, giving Spark accurate size statistics for join planning.

    The data is kept until the application exits. Use `ScratchSpace` if no returned result depends on it.
    """
    return ScratchSpace().store(df)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count without an extra pass."""
    return ScratchSpace().store_counted(df)


class ScratchSpace:
    """Context manager that stores intermediate tables in the shared folder and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release_all_but()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and truncate its lineage."""
        folder = create_scratch_folder(df.sparkSession, "scratch")
        stored_df = store(df, f"{folder.path}/rows")
        self._folders[stored_df] = folder
        return stored_df

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like `store`, but also return the row count."""
        return self.store_measured(df, count("*"))

    def store_measured(self, df: DataFrame, *aggregates: Column) -> tuple:
        """Materialize `df` and return it followed by the values of `aggregates`, computed in the same pass."""
        observation = Observation()
        names = [f"measure_{index}" for index in range(len(aggregates))]
        stored_df = self.store(
            df.observe(
                observation,
                *[expr.alias(name) for expr, name in zip(aggregates, names)],
            )
        )
        return stored_df, *[observation.get[name] for name in names]

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()

    def release_all_but(self, *tables: DataFrame) -> None:
        """Delete all stored tables except `tables`, e.g. at the end of a loop iteration."""
        self.release(*self._folders.keys() - set(tables))
