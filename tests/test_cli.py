"""End-to-end CLI tests, from archive ingestion to the dashboard."""

import pytest

from paysieve.cli import main
from paysieve.jobs.dashboard import HEADLINE_PANEL, Dashboard
from paysieve.jobs.screening import Outputs
from paysieve.plans.catalog import QUERIES
from paysieve.plans.reports_sql import FRAUD_STATS
from paysieve.plans.screening import read_output_rows
from paysieve.plans.screening_sql import SCREEN_BACKFILL
from tests.support import (
    assert_rows_equal,
    index_by_key,
    collect_rows,
    run_sql,
    make_transaction,
    write_tables,
)


@pytest.fixture
def run(spark):
    return lambda command, *extra_args: main([*command.split(), *extra_args], spark)


@pytest.fixture
def archive(tmp_path):
    rows = [
        make_transaction(index, index * 20, amount=100.0 * (index + 1))
        for index in range(4)
    ]
    return f"{write_tables(tmp_path / 'data', card_transactions=rows)}/card_transactions.parquet"


def test_stream_and_batch_outputs_match_with_custom_thresholds(
    spark, run, archive, tmp_path, monkeypatch, capsys
):
    def collect_output(name):
        return collect_rows(
            read_output_rows(Outputs.in_folder(spark, f"{tmp_path}/{name}"))
        )

    monkeypatch.setenv("HIGH_AMOUNT_THRESHOLD", "350")
    threshold_args = "--velocity-limit 2 --velocity-window-seconds 40 --late-hours 2"
    run(f"backfill --input {archive} --tables {tmp_path}/batch {threshold_args}")
    run(f"publish --input {archive} --topic {tmp_path}/topic")
    stream_args = f"--source {tmp_path}/topic --tables {tmp_path}/live {threshold_args}"
    run(f"stream {stream_args} --checkpoint {tmp_path}/progress --catch-up")
    assert_rows_equal(collect_output("live"), collect_output("batch"))
    run(f"summarize {stream_args} --alert-topic {tmp_path}/alerts")
    run(f"compact --tables {tmp_path}/live")
    assert "VELOCITY_FRAUD|2" in capsys.readouterr().out

    assert_rows_equal(collect_output("live"), collect_output("batch"))
    assert {row["fraud_reason"] for row in collect_output("batch")} == {
        None,
        "Amount 400.0 exceeds high-value threshold of 350",
        "Account ACC_000001 made 3 transactions within 40s (limit=2)",
    }

    run(
        f"dashboard --tables {tmp_path}/live --output {tmp_path}/panels --as-of 2024-01-03T00:06:00"
    )
    assert Dashboard(spark, f"{tmp_path}/panels").panel(HEADLINE_PANEL).first() == (
        3,
        3,
        80.0,
    )
    run(
        f"sql --tables {tmp_path}/live",
        "SELECT fraud_count, is_blacklisted(account_id) FROM fraud_by_account",
    )
    assert "|3|false|" in capsys.readouterr().out.replace(" ", "")


def test_streaming_out_of_order_backlog_matches_backfill(
    spark, run, sample_dir, tmp_path
):
    spark.read.parquet(f"{sample_dir}/card_transactions.parquet").repartition(
        6
    ).write.parquet(f"{tmp_path}/shuffled")
    run(f"publish --input {tmp_path}/shuffled --topic {tmp_path}/topic")
    path_args = f"--source {tmp_path}/topic --tables {tmp_path}/live --checkpoint {tmp_path}/progress"
    run(f"stream {path_args} --catch-up --slice-rows 3000")
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) >= 3
    assert_rows_equal(
        read_output_rows(Outputs.in_folder(spark, f"{tmp_path}/live")),
        run_sql(sample_dir, SCREEN_BACKFILL),
    )


def test_load_repair_and_sql_filter_by_time_range(run, archive, tmp_path, capsys):
    path_args = f"--input {archive} --tables {tmp_path}/tables"
    run(f"load {path_args} --start 2024-01-03T00:00:40")
    run(f"repair {path_args} --start 2024-01-03 --end 2024-01-03T00:00:40")
    assert "|added|2|" in capsys.readouterr().out.replace(" ", "")
    run(
        f"sql --tables {tmp_path}/tables --start 2024-01-03T00:00:20",
        "SELECT sum(amount) FROM valid_transactions",
    )
    assert "900.0" in capsys.readouterr().out


def test_published_burst_messages_have_unique_row_ids(spark, run, archive, tmp_path):
    run(
        f"publish --input {archive} --topic {tmp_path}/topic --anomaly-rate 0.01 --burst-rate 1"
    )
    assert len(index_by_key(spark.read.parquet(f"{tmp_path}/topic"))) >= 32


def test_lists_and_runs_catalog_queries(spark, run, sample_dir, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run(f"run fraud_stats --data {sample_dir} --save {tmp_path}/result")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"), run_sql(sample_dir, FRAUD_STATS)
    )
    with pytest.raises(SystemExit, match="takes no --as-of"):
        run(f"run fraud_stats --data {sample_dir} --as-of 2024-01-01")
