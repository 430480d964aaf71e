"""Test that each query with reference SQL matches its rows and schema on sample, edge-case and empty tables."""

from importlib import import_module

import pyarrow as pa
import pytest

from paysieve.plans import reports
from paysieve.plans.catalog import QUERIES
from tests.support import assert_rows_equal, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def columns(table):
    def normalize_type(arrow_type):
        if pa.types.is_list(arrow_type):
            return [normalize_type(arrow_type.value_type)]
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, name, data_dir):
    query = QUERIES[name]
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert columns(actual) == columns(expected)
    assert_rows_equal(actual, expected, ordered=query.__module__ == reports.__name__)
