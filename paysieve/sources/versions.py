"""Immutable, versioned directories for replacing or appending to outputs without modifying existing data."""

from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.functions.literals import create_empty_df
from paysieve.sources import files

_COMPLETE = "_COMPLETE"


class Version(NamedTuple):
    """A committed version directory."""

    number: int
    path: str


class VersionStore:
    """Versioned directories under `root`, supporting a single writer and any number of readers.

    A version becomes visible only once its commit marker is written, so readers never see partial writes and retries
    need no cleanup.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._written: dict[int, files.ManagedFolder] = {}

    def newest_first(self) -> list[Version]:
        """List the committed versions, newest first."""
        return self._find("*")

    def latest(self) -> Version | None:
        """Return the committed version with the highest number, if any."""
        return max(self._find("*"), default=None)

    def get(self, number: int) -> Version | None:
        """Return version `number`, or None if it is not committed."""
        return max(self._find(_format_version(number)), default=None)

    def newest_partitions(
        self, versions: Iterable[Version], column: str
    ) -> dict[str, Version]:
        """Map each value of the partition `column` to its directory in the latest of `versions` that contains it."""
        versions_by_name = {
            PurePosixPath(version.path).name: version for version in versions
        }
        return {
            partition_dir.name.partition("=")[2]: Version(
                version.number, f"{version.path}/{partition_dir.name}"
            )
            for partition_dir in sorted(
                files.glob_paths(self._spark, f"{self._root}/*/{column}=*")
            )
            if (version := versions_by_name.get(partition_dir.parent.name))
        }

    @contextmanager
    def writing(self, number: int) -> Iterator[str]:
        """Yield an empty directory, and commit it as version `number` if the block exits without an error."""
        version_dir = files.ManagedFolder(
            self._spark, self._root, _format_version(number)
        )
        yield version_dir.path
        files.touch(self._spark, f"{version_dir.path}/{_COMPLETE}")
        self._written[number] = version_dir

    def write(self, number: int, rows: DataFrame) -> None:
        """Write `rows` as version `number`."""
        with self.writing(number) as path:
            rows.write.mode("append").parquet(path)

    def discard_before(self, number: int, keep: Container[int] = ()) -> None:
        """Delete versions below `number` that this instance wrote, except `keep`. Earlier runs' versions are retained."""
        for expired in [
            version
            for version in self._written
            if version < number and version not in keep
        ]:
            self._written.pop(expired).remove()

    def _find(self, pattern: str) -> list[Version]:
        markers = sorted(
            files.glob_paths(self._spark, f"{self._root}/{pattern}-*/{_COMPLETE}")
        )
        dir_names = {
            int(marker.parent.name.partition("-")[0]): marker.parent.name
            for marker in markers
        }
        return [
            Version(number, f"{self._root}/{name}")
            for number, name in reversed(dir_names.items())
        ]


def read_versions(
    spark: SparkSession, schema: StructType, *versions: Version | None
) -> DataFrame:
    """Read `versions`, skipping any that are None. Return an empty DataFrame if there is nothing to read."""
    paths = [version.path for version in versions if version]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def _format_version(number: int) -> str:
    return f"{number:012d}"
