"""Query plan helpers that avoid repeated evaluation and low parallelism for expensive expressions.

The optimizer pushes a predicate below a projection by inlining each referenced column's expression, once per
reference. With JSON parsing or eleven rules, this multiplies the work and can push the generated method past the JVM's
compilation size limit. A generator acts as a barrier, because predicates on its output are never pushed below it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

_KEEP = "_keep"

# Spark's default minimum file split size. Decoding this much compressed JSON still takes seconds on one core.
_SCAN_BYTES_PER_TASK = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that it is evaluated once per row, regardless of downstream use."""
    return explode(array(expr))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter `df` by `condition` without predicate pushdown. Unused columns are still pruned."""
    return (
        df.select("*", evaluate_once(condition).alias(_KEEP)).filter(_KEEP).drop(_KEEP)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` to increase parallelism if it is so small that its scan would leave most cores idle.

    Shuffles at most 2 MB per core, by Spark's size estimate. Larger tables and streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * (size_bytes // _SCAN_BYTES_PER_TASK + 1)
        else df
    )
