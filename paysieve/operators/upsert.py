"""Upsert semantics: for each key, keep the latest updatable values and the earliest insert-only values.

This is a plain aggregation, so even heavily repeated keys are reduced by partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from paysieve.schemas import ARRIVAL_ORDER, TableLayout


def get_latest_per_key(
    writes: DataFrame,
    layout: TableLayout,
    last: Sequence[str],
    first: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to one row per key, keeping both sets of ordering columns so that further writes can be merged.

    Args:
        last: Ordering columns. The write that sorts last supplies the updatable values.
        first: Ordering columns. The write that sorts first supplies the insert-only values, which also break ties.
    """
    deduplicated = writes.groupBy(*layout.keys).agg(
        F.max(struct(*last, *layout.updatable)).alias("last"),
        F.min(struct(*first, *layout.insert_only)).alias("first"),
    )
    return deduplicated.selectExpr(*layout.keys, "last.*", "first.*").selectExpr(
        *layout.schema.names, *last, *first
    )


def to_insert_rows(records: DataFrame, layout: TableLayout) -> DataFrame:
    """Convert records with unique keys to table rows with arrival order columns. `created_at` is the arrival time."""
    return _stamped(records).selectExpr(*layout.schema.names, *ARRIVAL_ORDER)


def to_upsert_rows(records: DataFrame, layout: TableLayout) -> DataFrame:
    """Deduplicate records to one table row per key, keeping the latest record's arrival order columns."""
    return get_latest_per_key(_stamped(records), layout, ARRIVAL_ORDER)


def _stamped(records: DataFrame) -> DataFrame:
    return records.withColumn("created_at", col("arrival_ts"))
