"""Document keys, plus join and deduplication helpers that minimise the amount of text shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, struct, xxhash64

from paysieve.operators.skew import salted_join

# Broadcast threshold for a table's estimated size (row count times a fixed row width). Larger tables are shuffled.
MAX_BROADCAST_BYTES = 32 * 2**20


def document_key() -> Column:
    """Build a join key from the document id and a text hash. Unlike the id alone, it is never null."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, key_count: int, keep: bool
) -> DataFrame:
    """Keep or drop `rows` whose `key` is in `keys`, a single column of at most `key_count` ids or document keys."""
    key_col = unique_column_name(rows, "listed_key")
    lookup_df = keys.toDF(key_col)
    if key_count * 64 <= MAX_BROADCAST_BYTES:
        lookup_df = broadcast(lookup_df)
    return rows.join(
        lookup_df, key == col(key_col), "left_semi" if keep else "left_anti"
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    lookup_bytes: int,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of at most `lookup_bytes`. Broadcast it if it is small enough; otherwise salt hot keys."""
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, spread_by, how)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per value of the `key` column. Rows are partially deduplicated before the shuffle."""
    row_number_col = unique_column_name(rows, "repeat")
    ranked_df = rows.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return ranked_df.filter(col(row_number_col) == 1).drop(row_number_col)
