"""Tests for keyed tables, the dashboard and the batch jobs that write to them."""

import os
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from paysieve.functions.clock import DAY
from paysieve.jobs import loads
from paysieve.jobs.dashboard import HEADLINE_PANEL, Dashboard
from paysieve.jobs.repair import repair_outage
from paysieve.jobs.screening import Outputs, backfill, get_parquet_tables
from paysieve.plans import audits, reports, reports_sql, screening
from paysieve.plans.screening_sql import (
    SCREEN_BACKFILL,
    UPSERT_FRAUD_RECORDS,
    UPSERT_VALID_TRANSACTIONS,
)
from paysieve.schemas import FRAUD_RECORDS, VALID_TRANSACTIONS
from paysieve.sources import files, keyed_table, workspace
from paysieve.sources.jdbc import JdbcTable
from paysieve.sources.keyed_table import ParquetTable
from paysieve.sources.tables import read_table, stream_table
from tests.support import (
    assert_rows_equal,
    at,
    index_by_key,
    create_df,
    collect_rows,
    run_sql,
    table_rows,
    make_transaction,
)


@pytest.fixture(params=["parquet", "compacting parquet", "database"])
def table(request, spark, tmp_path):
    if request.param == "database":
        return JdbcTable(
            spark, request.getfixturevalue("database_url"), VALID_TRANSACTIONS
        )
    return ParquetTable(
        spark,
        str(tmp_path),
        VALID_TRANSACTIONS,
        2 if request.param.startswith("compacting") else None,
    )


def accepted(spark, *rows):
    records = [
        {"transaction_id": key, "amount": amount, "created_at": at(seconds)}
        for key, amount, seconds in rows
    ]
    return create_df(spark, records, VALID_TRANSACTIONS.schema)


def content(table):
    rows = collect_rows(table.read())
    return sorted(
        (
            row["transaction_id"],
            row["amount"],
            (row["created_at"] - at(0)).total_seconds(),
        )
        for row in rows
    )


def test_upsert_overwrites_values_and_preserves_created_at(spark, table):
    assert content(table) == []
    table.upsert(accepted(spark, ("a", 1.0, 50), ("b", 2.0, 50), ("c", 3.0, 50)))
    table.upsert(accepted(spark, ("a", None, 10), ("A", 4.0, 60)))
    table.upsert(accepted(spark))
    for _ in range(2):
        table.upsert(accepted(spark, ("A", 5.0, 70), ("b", 6.0, 70)))
        assert content(table) == [
            ("A", 5.0, 60),
            ("a", None, 50),
            ("b", 6.0, 50),
            ("c", 3.0, 50),
        ]
    assert (table.read(at(60)).count(), table.read(at(0), at(50)).count()) == (1, 3)


def test_failed_upsert_commits_no_rows(spark, table):
    table.upsert(accepted(spark, ("a", 1.0, 0)))
    failing_amount = when(
        col("transaction_id") == "c", raise_error("lost on purpose")
    ).otherwise(col("amount"))
    updates_df = accepted(
        spark, ("a", 2.0, 1), ("b", 2.0, 1), ("c", 2.0, 1)
    ).repartition(3)
    with pytest.raises(PySparkException, match="lost on purpose"):
        table.upsert(updates_df.withColumn("amount", failing_amount))
    table.upsert(accepted(spark, ("d", 3.0, 2)))
    assert content(table) == [("a", 1.0, 0), ("d", 3.0, 2)]


def test_compaction_deletes_only_files_from_same_writer(spark, tmp_path):
    previous_writer = ParquetTable(spark, str(tmp_path), VALID_TRANSACTIONS)
    for i in range(2):
        previous_writer.upsert(accepted(spark, ("old", float(i), i)))
    existing_files = set(tmp_path.rglob("*"))
    table = ParquetTable(spark, str(tmp_path), VALID_TRANSACTIONS, compact_every=1)
    for i in range(4):
        table.upsert(accepted(spark, ("new", float(i), i)))
    assert content(table) == [("new", 3.0, 0), ("old", 1.0, 0)]
    assert existing_files <= set(tmp_path.rglob("*"))
    assert len(os.listdir(tmp_path / "snapshots")) == 3
    assert all("/snapshots/" in path for path in table.read().inputFiles())


def deliveries(spark, *rows):
    return accepted(spark, *rows).withColumns(
        {"arrival_ts": col("created_at"), "row_id": lit(0).cast("long")}
    )


def get_scanned_dates(df):
    return {
        path.split("created_date=")[1][:10]
        for path in df.inputFiles()
        if "/snapshots/" in path
    }


def test_upserts_apply_in_arrival_order_across_date_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), VALID_TRANSACTIONS)
    table.upsert(deliveries(spark, ("a", 2.0, DAY)))
    table.upsert(deliveries(spark, ("a", 1.0, 5)))
    for _ in ("pending", "compacted"):
        assert content(table) == [("a", 2.0, 5)]
        assert (table.read(at(DAY)).count(), table.read(end=at(5)).count()) == (0, 1)
        table.compact()


def test_only_relevant_date_partitions_are_scanned_or_rewritten(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), VALID_TRANSACTIONS)
    table.upsert(accepted(spark, *[(f"day {day}", 1.0, day * DAY) for day in range(4)]))
    assert get_scanned_dates(table.read(at(DAY), at(2 * DAY))) == {
        "2024-01-04",
        "2024-01-05",
    }
    for rewritten_dates in ({"2024-01-04", "2024-01-12"}, set()):
        existing_partitions = set(tmp_path.glob("snapshots/*/created_date=*"))
        table.upsert(deliveries(spark, ("day 1", 2.0, 9 * DAY), ("new", 2.0, 9 * DAY)))
        assert set(tmp_path.glob("snapshots/*/created_date=*")) == existing_partitions
        assert get_scanned_dates(table.read(at(3 * DAY))) <= {
            "2024-01-04",
            "2024-01-06",
            "2024-01-12",
        }
        table.compact()
        assert {
            path.name[-10:]
            for path in set(tmp_path.glob("snapshots/*/created_date=*"))
            - existing_partitions
        } == rewritten_dates
    assert ("day 1", 2.0, DAY) in content(table) and len(content(table)) == 5


def test_accumulated_change_sets_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "_FOLD", 2)
    monkeypatch.setattr(keyed_table, "_GRACE_REVISIONS", 1)
    table = ParquetTable(spark, str(tmp_path), VALID_TRANSACTIONS)
    for i in range(19):
        table.upsert(accepted(spark, (f"{i % 17:02}", float(i), i)))
    assert content(table) == [
        (f"{key:02}", key + 17.0 * (key < 2), key) for key in range(17)
    ]
    assert (
        len(
            {
                os.path.dirname(path)
                for path in table.read().inputFiles()
                if "/changes/" in path
            }
        )
        == 3
    )
    assert len(os.listdir(tmp_path / "changes")) == 3


def test_jdbc_table_does_not_truncate_long_strings(
    spark, odd_dir, database_url, tmp_path
):
    oversized_df = create_df(
        spark, [make_transaction(-77, transaction_id="T" * 5_000, merchant="M" * 5_000)]
    )
    # Unlike PostgreSQL, Derby does not support infinite values.
    transactions_df = read_table(spark, odd_dir, "card_transactions").filter(
        ~F.abs("amount").eqNullSafe(float("inf"))
    )
    jdbc_outputs = Outputs.in_database(spark, database_url)
    parquet_outputs = Outputs.in_folder(spark, str(tmp_path))
    for outputs in (jdbc_outputs, parquet_outputs):
        backfill(transactions_df.union(oversized_df), outputs)
    for name in ("fraud_records", "valid_transactions"):
        assert_rows_equal(
            getattr(jdbc_outputs, name).read(), getattr(parquet_outputs, name).read()
        )


def test_rows_exceeding_existing_column_limits_are_quarantined_once(
    spark, database_url, tmp_path
):
    writer = accepted(spark).write.option(
        "createTableColumnTypes", "transaction_id VARCHAR(3), merchant VARCHAR(9)"
    )
    writer.jdbc(database_url, '"valid_transactions"')
    df = accepted(spark, ("a", 1.0, 0), ("long", 2.0, 0))
    with pytest.raises(ValueError, match="does not fit"):
        JdbcTable(spark, database_url, VALID_TRANSACTIONS).upsert(df)
    table = JdbcTable(
        spark, database_url, VALID_TRANSACTIONS, rejects_path=str(tmp_path)
    )
    for _ in range(2):
        table.upsert(df)
    assert content(table) == [("a", 1.0, 0)]
    assert content(
        ParquetTable(spark, f"{tmp_path}/valid_transactions", VALID_TRANSACTIONS)
    ) == [("long", 2.0, 0)]


def test_jdbc_upsert_restages_rows_after_duplicate_write(
    spark, database_url, monkeypatch
):
    table = JdbcTable(spark, database_url, VALID_TRANSACTIONS)
    table.upsert(accepted(spark, ("a", 1.0, 0)))
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, *args, **options):
        monkeypatch.undo()
        original_jdbc(writer, *args, **options)
        original_jdbc(writer, *args, mode="append", **options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    table.upsert(accepted(spark, ("a", 2.0, 1), ("b", 3.0, 1)))
    assert DataFrameWriter.jdbc is original_jdbc
    assert content(table) == [("a", 2.0, 0), ("b", 3.0, 1)]
    catalog_df = spark.read.jdbc(
        database_url,
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') AS own",
    )
    assert [name for (name,) in catalog_df.collect()] == ["valid_transactions"]


def test_jdbc_upsert_quarantines_rows_with_nul_characters(
    spark, database_url, tmp_path
):
    table = JdbcTable(
        spark, database_url, VALID_TRANSACTIONS, rejects_path=str(tmp_path)
    )
    table.upsert(accepted(spark, ("a", 1.0, 0), ("b\x00", 2.0, 0)))
    assert content(table) == [("a", 1.0, 0)]
    assert content(
        ParquetTable(spark, f"{tmp_path}/valid_transactions", VALID_TRANSACTIONS)
    ) == [("b\x00", 2.0, 0)]


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    outputs = Outputs.in_folder(spark, str(tmp_path))
    snapshots = []
    for _ in range(2):
        screening.screen_backfill(spark, odd_dir, str(tmp_path))
        alerts_df = outputs.fraud_records.read()
        valid_df = outputs.valid_transactions.read()
        assert (alerts_df.schema, valid_df.schema) == (
            FRAUD_RECORDS.schema,
            VALID_TRANSACTIONS.schema,
        )
        snapshots.append(
            (
                index_by_key(alerts_df, "fraud_id"),
                index_by_key(valid_df, "transaction_id"),
            )
        )
    assert snapshots[0] == snapshots[1]


@pytest.mark.parametrize(
    ("merge", "source", "layout", "statement"),
    [
        (
            loads.merge_alert_messages,
            "alert_messages",
            FRAUD_RECORDS,
            UPSERT_FRAUD_RECORDS,
        ),
        (
            loads.merge_clean_transactions,
            "card_transactions",
            VALID_TRANSACTIONS,
            UPSERT_VALID_TRANSACTIONS,
        ),
    ],
    ids=["alerts", "clean"],
)
def test_incremental_and_repeated_merges_match_single_merge(
    spark, odd_dir, tmp_path, merge, source, layout, statement
):
    source_df = read_table(spark, odd_dir, source)
    table = ParquetTable(spark, str(tmp_path), layout)
    arrival_times = sorted(row["arrival_ts"] for row in table_rows(odd_dir, source))
    is_early = col("arrival_ts") < arrival_times[len(arrival_times) // 2]
    table.upsert(read_table(spark, odd_dir, layout.name))
    merge(source_df.filter(~is_early), table)
    for batch_df in (source_df.filter(is_early), source_df):
        merge(batch_df, table)
        assert_rows_equal(table.read(), run_sql(odd_dir, statement))


def test_repair_matches_full_backfill_and_is_idempotent(spark, odd_dir, tmp_path):
    archive_df = read_table(spark, odd_dir, "card_transactions")
    tables = get_parquet_tables(spark, str(tmp_path))
    backfill(
        archive_df.filter(
            (archive_df.arrival_ts < at(0)) | (archive_df.arrival_ts >= at(960))
        ),
        Outputs(*tables),
    )
    for expected in ({"added", "corrected"}, set()):
        for changes_df in repair_outage(archive_df, *tables, at(0), at(960)):
            assert {row["change"] for row in collect_rows(changes_df)} == expected
    assert_rows_equal(
        screening.read_output_rows(Outputs(*tables)), run_sql(odd_dir, SCREEN_BACKFILL)
    )


def test_oversized_transactions_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    invalid_ids = {
        row["row_id"]
        for row in collect_rows(
            audits.validate_store_limits(spark, odd_dir, str(tmp_path))
        )
    }
    rows = table_rows(odd_dir, "card_transactions")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [row for row in rows if row["row_id"] in invalid_ids],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/loadable"),
        [row for row in rows if row["row_id"] not in invalid_ids],
    )


def test_report_views_are_registered(spark, odd_dir):
    alert_count = sum(
        row["total_frauds"]
        for row in collect_rows(screening.messages_to_fraud_summary(spark, odd_dir))
    )
    assert (
        spark.sql("SELECT sum(fraud_count) FROM fraud_by_account").first()[0]
        == alert_count
    )
    assert spark.table("hourly_fraud_stats").isEmpty()
    assert spark.sql(
        "SELECT frauds_last_hour, year(last_fraud_detected) FROM transaction_health"
    ).first() == (0, 2024)


def test_dashboard_refresh_replaces_all_panels(spark, odd_dir, sample_dir, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))
    with pytest.raises(LookupError):
        dashboard.panel(HEADLINE_PANEL)
    stale_dfs = [
        read_table(spark, sample_dir, name)
        for name in ("fraud_records", "valid_transactions")
    ]
    for hours in (3, 2, 1):
        dashboard.refresh(*stale_dfs, as_of=reports.AS_OF - timedelta(hours=hours))
    assert len(os.listdir(tmp_path)) == 2

    reports.dashboard_refresh(spark, odd_dir, str(tmp_path))
    assert_rows_equal(
        dashboard.panel(HEADLINE_PANEL), run_sql(odd_dir, reports_sql.DASHBOARD_REFRESH)
    )
    charts = [
        "fraud_per_minute_by_type",
        "fraud_type_distribution",
        "fraud_by_type_last_hour",
        "risk_timeline",
    ]
    for name in [*charts, "latest_alerts", "top_fraud_accounts", "fraud_by_currency"]:
        assert_rows_equal(
            dashboard.panel(name), run_sql(odd_dir, getattr(reports_sql, name.upper()))
        )


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    materialized_df, count = workspace.materialize_with_count(spark.range(5))
    assert count == 5
    assert all(
        workspace.get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_tables_are_removed_when_released(spark):
    with workspace.ScratchSpace() as scratch:
        tables = [scratch.store(spark.range(5)) for _ in range(2)]
        paths = [table.inputFiles()[0] for table in tables]
        scratch.release_all_but(tables[1])
        assert [files.exists(spark, path) for path in paths] == [False, True]
    assert not files.exists(spark, paths[1])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "tx_messages")
