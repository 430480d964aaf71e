"""Helpers for building test data and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from paysieve.sources.tables import SCHEMAS

START = datetime(2024, 1, 3, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def at(seconds):
    return START + timedelta(seconds=seconds)


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_transaction(row_id, seconds=0, **overrides):
    """Build a synthetic transaction that passes every rule, then apply `overrides`."""
    return {
        "row_id": row_id,
        "arrival_ts": at(seconds),
        "transaction_id": f"T{row_id}",
        "account_id": "ACC_000001",
        "amount": 42.5,
        "currency": "USD",
        "merchant": "Corner Shop",
        "merchant_category": "grocery",
        "ts": to_epoch_millis(at(seconds)),
        "location_country": "US",
        "location_city": "Springfield",
        "ip_address": "192.0.2.1",
        "device_id": "DEV_1",
        "card_type": "DEBIT",
        "is_online": False,
    } | overrides


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=SCHEMAS["card_transactions"]):
    """Create a DataFrame from dicts; missing keys become nulls."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def append_table_file(data_dir, name, rows):
    """Append `rows` as a new Parquet file to the table `name` in `data_dir`."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores files with a leading underscore, so a running stream never reads a partially written file.
    pq.write_table(to_arrow_table(rows, SCHEMAS[name]), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write each table as three Parquet files and return the data directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(3):
            append_table_file(data_dir, name, tables.get(name, [])[part::3])
    return str(data_dir)


def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Collect a DataFrame, Arrow table or iterable of dicts into a list of dicts with UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [
        {name: _with_utc_timezone(value) for name, value in row.items()} for row in rows
    ]


def to_relative_seconds(result):
    """Return the rows as tuples, converting timestamps to seconds since `START`."""
    return [
        tuple(
            (value - START).total_seconds() if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in collect_rows(result)
    ]


def index_by_key(result, key="row_id"):
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_rows_equal(actual, expected, ordered=False):
    """Assert that both results have the same rows, with a float tolerance for differences in summation order."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def _with_utc_timezone(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
