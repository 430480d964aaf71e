"""Replay archived tables as streams in arrival order, for stateful jobs."""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, unix_micros

from paysieve.session import run_concurrently
from paysieve.sources import files
from paysieve.sources.versions import VersionStore

_ROWS_PER_SLICE_AND_CORE = 2_000_000
_END_OF_TIME = 2**63 - 1

# A time-ordered table produces few files per slice. Small row groups let many tasks read them in parallel.
_ROW_GROUP_BYTES = 8 * 2**20

# With an unsorted table, every task writes to every slice. Above this many slices, the rows are repartitioned first.
_MAX_FILES_PER_TASK = 8


def replay(
    tables: Sequence[DataFrame],
    path: str,
    slices: int = 2,
    slice_rows: int | None = None,
) -> Iterator[list[DataFrame]]:
    """Split `tables` into slices at shared `arrival_ts` boundaries, and yield each slice as one stream per table.

    Run the job over each slice until it has caught up, always with the same checkpoint. Rows are unchanged and equal
    timestamps stay in the same slice, which a limit on files per micro-batch could not guarantee.

    Args:
        path: Staging directory for the slices until the replay completes. Existing slices are reused and the job's
            checkpoint skips those already processed, so an interrupted replay resumes where it stopped.
        slices: Minimum number of slices.
        slice_rows: Approximate maximum number of rows per slice. Defaults to two million per core.
    """
    spark = tables[0].sparkSession
    slice_store = VersionStore(spark, path)
    if not slice_store.latest():
        boundaries = find_slice_boundaries(tables, slices, slice_rows)
        with slice_store.writing(0) as version_dir:
            writes = [
                partial(_write_slices, table, boundaries, f"{version_dir}/{i}")
                for i, table in enumerate(tables)
            ]
            run_concurrently(spark, *writes)
    version_dir = slice_store.latest().path
    for slice_name in sorted(
        {
            slice_dir.name
            for slice_dir in files.glob_paths(spark, f"{version_dir}/*/slice=*")
        }
    ):
        # With a glob pattern, a slice may be missing from a table, and the checkpoint accepts a new path each time.
        patterns = [f"{version_dir}/{i}/{slice_name}*" for i in range(len(tables))]
        yield [
            spark.readStream.schema(table.schema).parquet(pattern)
            for table, pattern in zip(tables, patterns)
        ]
    # Commit a newer, empty version to mark the replay as complete.
    with slice_store.writing(1):
        pass
    slice_store.discard_before(1)


def find_slice_boundaries(
    tables: Sequence[DataFrame], slices: int, slice_rows: float | None = None
) -> list[int]:
    """Return the inclusive end, in epoch microseconds, of every slice but the last. Slices have similar row counts."""
    arrivals = reduce(
        DataFrame.union,
        [table.select(unix_micros("arrival_ts").alias("micros")) for table in tables],
    )
    slices = max(
        slices,
        math.ceil(
            arrivals.count()
            / (
                slice_rows
                or _ROWS_PER_SLICE_AND_CORE * _get_default_parallelism(arrivals)
            )
        ),
    )
    if slices == 1:
        return []
    quantiles = [i / slices for i in range(1, slices)]
    return sorted(
        {
            int(bound)
            for bound in arrivals.approxQuantile(
                "micros", quantiles, relativeError=0.1 / slices
            )
        }
    )


def _write_slices(table: DataFrame, cuts: list[int], path: str) -> None:
    """Write one partition per slice, with directory names that sort chronologically."""
    upper_bounds = enumerate([*cuts, _END_OF_TIME])
    when_clauses = " ".join(
        f"WHEN unix_micros(arrival_ts) <= {bound}L THEN '{i:06d}'"
        for i, bound in upper_bounds
    )
    df = table.withColumn("slice", expr(f"CASE {when_clauses} END"))
    if len(cuts) >= _MAX_FILES_PER_TASK:
        df = df.repartition(
            "slice", pmod(F.hash("row_id"), lit(_get_default_parallelism(table)))
        )
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "slice"
    ).parquet(path)


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
