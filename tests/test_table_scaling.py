"""Tests that updating a large keyed table shuffles only the rows with matching keys."""

from contextlib import contextmanager, suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    length,
    lit,
    sha2,
    timestamp_millis,
)

from paysieve.jobs import loads
from paysieve.jobs.repair import repair_outage
from paysieve.jobs.screening import Outputs, backfill, get_parquet_tables
from paysieve.operators import audits, overlap
from paysieve.plans import screening
from paysieve.schemas import VALID_TRANSACTIONS
from paysieve.sources import replay
from paysieve.sources.keyed_table import ParquetTable
from tests.support import at, create_df, to_relative_seconds, make_transaction

ROWS, TEXT_BYTES = 20_000, 256


@pytest.fixture
def shuffling_under(spark, session_settings):
    """Disable automatic broadcast joins and return a context manager that asserts shuffle bytes stay under a limit."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def iter_shuffle_file_sizes():
        for path in [
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        ]:
            with suppress(FileNotFoundError):
                yield path, path.stat().st_size

    @contextmanager
    def assert_shuffle_below(max_bytes):
        existing_files = dict(iter_shuffle_file_sizes())
        yield
        assert (
            sum(
                size
                for path, size in iter_shuffle_file_sizes()
                if path not in existing_files
            )
            < max_bytes
        )

    return assert_shuffle_below


def generate_transactions(spark, start_row_id, amount):
    """Generate valid transactions one second apart, with hashed IDs and merchant names that resist compression."""
    digests = [sha2(concat("row_id", lit(salt)), 512) for salt in "ab"]
    df = (
        create_df(spark, [make_transaction(0, amount=amount)])
        .drop("row_id")
        .hint("broadcast")
    )
    df = (
        spark.range(start_row_id, start_row_id + ROWS)
        .select(col("id").cast("string").alias("row_id"))
        .crossJoin(df)
    )
    df = df.withColumns(
        {"transaction_id": sha2("row_id", 512), "merchant": concat(*digests)}
    )
    df = df.withColumn("row_id", col("row_id").cast("long")).withColumn(
        "ts", expr("ts + 1000 * row_id")
    )
    return df.withColumn("arrival_ts", timestamp_millis("ts"))


def amounts(df):
    return dict(
        df.groupBy("amount").agg(count_if(length("merchant") == TEXT_BYTES)).collect()
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_changes_are_applied_without_shuffling_new_or_untouched_rows(
    spark, tmp_path, shuffling_under, compacted
):
    table = ParquetTable(spark, str(tmp_path), VALID_TRANSACTIONS)
    loads.merge_clean_transactions(generate_transactions(spark, 0, 1.5), table)
    loads.merge_clean_transactions(generate_transactions(spark, ROWS - 50, 2.5), table)
    with shuffling_under(ROWS * TEXT_BYTES / 2):
        if compacted:
            table.compact()
        assert amounts(table.read()) == {1.5: ROWS - 50, 2.5: ROWS}


def test_new_rows_are_counted_without_a_shuffle(spark, shuffling_under):
    df = generate_transactions(spark, 0, 1.5).withColumn(
        "created_at", col("arrival_ts")
    )
    with shuffling_under(ROWS * 8):
        counts_df = audits.count_changes_by_date(
            df, df.filter("row_id < 50"), df.filter("row_id > 9"), VALID_TRANSACTIONS
        )
        assert counts_df.select("row_count", "added", "overwritten").collect() == [
            (ROWS, ROWS - 50, 40)
        ]


def test_load_count_does_not_grow_with_archive_size(spark, odd_dir, monkeypatch):
    periods = []
    monkeypatch.setattr(replay, "_ROWS_PER_SLICE_AND_CORE", 2)
    monkeypatch.setattr(
        loads, "load_period", lambda archive_df, path, *period: periods.append(period)
    )
    screening.load_results_by_date(spark, odd_dir, parts=3)
    assert len(periods) == 3


@pytest.mark.parametrize(
    "words", [1, overlap.MAX_WORDS], ids=["full filter", "sparse filter"]
)
def test_null_and_duplicate_keys_are_merged_correctly(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(overlap, "MAX_WORDS", words)
    table = ParquetTable(spark, str(tmp_path), VALID_TRANSACTIONS)
    shared_keys = [None, *map(str, range(300))]
    for second, keys in enumerate(
        [[*shared_keys, "old", "old"], [*shared_keys, "new", "twice", "twice"]]
    ):
        rows = [
            {"transaction_id": key, "amount": float(second), "created_at": at(second)}
            for key in keys
        ]
        table.upsert(create_df(spark, rows, VALID_TRANSACTIONS.schema))
    expected = [
        *[(key, 1.0, 0.0) for key in shared_keys],
        *[("old", 0.0, 0.0)] * 2,
        ("new", 1.0, 1.0),
        ("twice", 1.0, 1.0),
    ]
    for _ in ("pending", "compacted"):
        actual = to_relative_seconds(
            table.read().select("transaction_id", "amount", "created_at")
        )
        assert sorted(actual, key=repr) == sorted(expected, key=repr)
        table.compact()


def test_repair_does_not_shuffle_unchanged_rows(spark, tmp_path, shuffling_under):
    archive_df = generate_transactions(spark, 0, 1.5)
    tables = get_parquet_tables(spark, str(tmp_path))
    backfill(archive_df.filter("row_id >= 50"), Outputs(*tables))
    with shuffling_under(ROWS * TEXT_BYTES / 2):
        change_dfs = repair_outage(archive_df, *tables, at(0), at(50))
    counts = [dict(df.groupBy("change").count().collect()) for df in change_dfs]
    assert counts == [{"added": 50, "corrected": 55}, {"added": 50}]
