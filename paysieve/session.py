"""Spark session setup and helpers for jobs with multiple outputs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike Spark's default encoding, this one has Parquet statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so Spark should split up a stage before it reaches this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A micro-batch generates more classes than the default cache holds, which would force recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression costs more than planning a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library; `config` overrides the defaults.

    Results don't depend on these settings, so any other session works too.
    """
    builder = SparkSession.builder.appName("paysieve").config(
        map={**_SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them and return their results.

    The actions inherit the caller's session and job group, so cancelling the caller cancels them too.
    """

    def run_in_session(action: Callable[[], object]) -> object:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
