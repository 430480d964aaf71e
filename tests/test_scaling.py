"""Tests for query scalability: shuffle counts, scan pruning and distribution of hot keys across tasks."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from paysieve.operators import activity, ordering, slots, velocity
from paysieve.operators.planning import repartition_if_small
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.plans.catalog import QUERIES
from tests.support import assert_rows_equal


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_transactions", 0),
        ("rule_alerts", 0),
        ("clean_transactions", 0),
        ("sql_functions", 0),
        ("inject_velocity_bursts", 0),
        ("latest_alerts", 0),
        ("velocity_alerts", 1),
        ("all_alerts", 1),
        ("top_fraud_accounts", 1),
        ("approx_heavy_accounts", 1),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_dir, capsys, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir), capsys)
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, shuffles)
    assert "EvalPython" not in plan


@pytest.mark.parametrize(
    "name", ["all_alerts", "sql_functions", "inject_anomalies", "schema_conformance"]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, session_settings, capsys, name
):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, sample_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_payloads_are_parsed_and_rules_evaluated_once(spark, sample_dir, capsys):
    plan_lines = get_query_plan(
        QUERIES["parse_transactions"](spark, sample_dir), capsys
    ).splitlines()
    first_parse, fallback_parse = [line for line in plan_lines if "from_json" in line]
    assert first_parse.count("from_json") == 1
    assert (
        "CASE WHEN" in fallback_parse
        and "from_json" not in fallback_parse.partition(" THEN ")[0]
    )
    assert (
        get_query_plan(QUERIES["rule_alerts"](spark, sample_dir), capsys).count(
            "casino"
        )
        == 1
    )


def test_reports_prune_columns_and_push_down_time_filters(spark, sample_dir, capsys):
    plan = get_query_plan(QUERIES["risk_timeline"](spark, sample_dir), capsys)
    assert "ReadSchema: struct<risk_score:int,created_at:timestamp>" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at.*LessThanOrEqual\(created_at",
        plan,
    )


def test_review_sample_applies_group_limit_before_shuffle(spark, sample_dir, capsys):
    assert (
        steps(
            get_query_plan(QUERIES["review_sample"](spark, sample_dir), capsys),
            "WindowGroupLimit",
        )
        == 2
    )


@pytest.fixture
def lopsided(spark, session_settings):
    """Return a skewed DataFrame with a third of its rows on one key, and force shuffle joins in the session."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    return spark.range(150_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 1 WHEN id > 9 THEN id % 5000 END AS key"
    )


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(5_000).selectExpr("id AS key", "id * 2 AS value")
    assert len(HotKeys.find(lopsided, ["key"]).pieces) == 1
    assert not HotKeys.find(lopsided, ["id"])
    assert largest_partition_fraction(lopsided.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_partition_fraction(
            salted_join(lopsided, lookup_df, ["key"], spread_by="id")
        )
        < 1 / 5
    )


@pytest.mark.parametrize(
    "micros_apart", [0, 100], ids=["in one instant", "within a minute"]
)
def test_hot_account_counts_are_exact_and_distributed_across_partitions(
    lopsided, micros_apart
):
    df = lopsided.filter("key IS NOT NULL").selectExpr(
        "id AS row_id",
        "string(key) AS account_id",
        f"timestamp_micros(id * {micros_apart}) AS arrival_ts",
    )
    counts_df = velocity.with_counts(df, {"recent": 60}, eligible=lit(True)).filter(
        "recent > 0"
    )
    assert largest_partition_fraction(counts_df) < 1 / 5
    row_count, total = (
        counts_df.filter("account_id = '1'").agg(count("*"), F.sum("recent")).first()
    )
    assert total == (
        row_count * (row_count + 1) // 2 if micros_apart else row_count * row_count
    )


@pytest.mark.parametrize("size", [40_000, 120_000])
def test_trailing_hour_partition_size_stays_bounded_as_input_grows(
    spark, session_settings, monkeypatch, size
):
    session_settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    # With so few rows, AQE would coalesce the partitions that join the hot slot's rows to their metrics.
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(slots, "ROWS_PER_TASK", 20_000)
    df = spark.range(size).selectExpr(
        "id AS row_id",
        "string(id) AS transaction_id",
        "string(IF(id % 5 = 0, 0, id % 1000)) AS account_id",
        "timestamp_millis(id) AS arrival_ts",
        "'US' AS location_country",
        "1D AS amount",
    )
    by_partition = activity.add_trailing_hour_metrics(df).groupBy(spark_partition_id())
    _, partition_sizes, max_counts = zip(
        *by_partition.agg(count("*"), F.max("tx_count_hour")).collect()
    )
    assert max(partition_sizes) <= 20_000
    assert (sum(partition_sizes), max(max_counts)) == (size, size // 5)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(1, 5_000, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )
    salted_df = salted_join(lopsided, lookup_df, ["key"], "id", how)
    unsalted_df = lopsided.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and unsalted_df.exceptAll(salted_df).isEmpty()
    )


@pytest.mark.usefixtures("as_if_large")
def test_positions_and_running_totals_continue_across_range_partitions(spark):
    df = (
        spark.range(600)
        .selectExpr("id", "id % 7 - 2 AS n", "IF(id < 500, 0, id DIV 10) AS g")
        .repartition(5)
    )
    values = [row_id % 7 - 2 for row_id in range(600)]

    positions = ordering.with_position(df, ["g", "id"]).select("id", "position")
    assert_rows_equal(
        positions, [{"id": row_id, "position": row_id} for row_id in range(600)]
    )

    global_totals = ordering.with_running_total(df, ["id"], "n").select(
        "id", "running_n"
    )
    assert_rows_equal(
        global_totals,
        [
            {"id": row_id, "running_n": total}
            for row_id, total in enumerate(accumulate(values))
        ],
    )

    group_totals = ordering.with_running_totals_by_group(
        df, "g", [desc("id")], ["n"]
    ).select("id", "running_n", "total_n")
    groups = [range(500), *[range(start, start + 10) for start in range(500, 600, 10)]]
    expected = [
        {
            "id": row_id,
            "running_n": sum(values[row_id : group.stop]),
            "total_n": sum(values[group.start : group.stop]),
        }
        for group in groups
        for row_id in group
    ]
    assert_rows_equal(group_totals, expected)


def test_repartitions_small_inputs_but_not_tiny_or_large_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    tiny_df, small_df, large_df = (
        spark.range(0, size_bytes // 8, numPartitions=1)
        for size_bytes in (2**10, 2**20, cores * 2**22)
    )
    assert (
        repartition_if_small(tiny_df) is tiny_df
        and repartition_if_small(large_df) is large_df
    )
    assert repartition_if_small(small_df).select(
        spark_partition_id()
    ).distinct().count() == min(cores, 8)
    assert repartition_if_small(small_df).agg(count("*"), F.sum("id")).first() == (
        2**17,
        sum(range(2**17)),
    )
