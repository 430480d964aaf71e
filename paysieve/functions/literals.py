"""Helpers for embedding Python values in queries as literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, get, lit
from pyspark.sql.types import StructType


def literal(value: str | float) -> str:
    """Format `value` as a SQL string or double literal. Escapes `$` to prevent Spark's variable substitution."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{float(value)!r}D"


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from constant `columns`. It has a single row unless one of the columns is a generator."""
    return spark.sql("SELECT 1").select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        create_literal_df(spark, lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def look_up(index: Column | str, values: Sequence[float], sql_type: str) -> Column:
    """Return `values[index]` as a column of type `sql_type`."""
    # Spark constant-folds the parsed JSON, whereas `lit` would make one JVM call per element.
    return get(from_json(lit(json.dumps(list(values))), f"array<{sql_type}>"), index)
