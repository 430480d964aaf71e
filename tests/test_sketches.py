"""Tests that sketch estimates match the exact values within their error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from operator import itemgetter

import pytest

from paysieve.operators import sketches
from paysieve.plans import estimates
from paysieve.settings import ACCEPTED_CURRENCIES
from paysieve.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    at,
    index_by_key,
    collect_rows,
    table_rows,
    make_transaction,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables with per-group cardinality far above the sketches' exact capacity and account shares near 1%."""
    rng = random.Random(11)
    accounts = (
        ["ACC_HOT"] * 20_000 + ["ACC_ON_THE_LINE"] * 600 + ["ACC_UNDER_HALF"] * 299
    )
    accounts += [f"ACC_{number}" for number in range(60_000 - len(accounts))]
    rng.shuffle(accounts)
    rows = [
        make_transaction(index, account_id=account, amount=rng.lognormvariate(4, 2))
        for index, account in enumerate(accounts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        card_transactions=rows,
        produce_log=[
            row | {"arrival_ts": at(row["row_id"] / 5), "latency_s": row["amount"]}
            for row in rows
        ],
        fraud_records=[
            row
            | {
                "fraud_id": f"F{index}",
                "fraud_type": f"TYPE_{index % 40}",
                "created_at": at(index * 3),
            }
            for index, row in enumerate(rows)
        ]
        + [{"fraud_id": "F", "fraud_type": "ONLY_NULL_ACCOUNTS", "created_at": at(0)}],
    )


@pytest.fixture(params=["sample", "odd", "empty", "crowded"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def hour_of(row):
    return row["arrival_ts"].replace(minute=0, second=0, microsecond=0)


def assert_quantile(value, sorted_values, quantile, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_alerted_account_counts_are_within_error_bounds(spark, folder):
    groups = defaultdict(list, {(None, None): []})
    for row in table_rows(folder, "fraud_records"):
        for key in product([row["created_at"].date(), None], [row["fraud_type"], None]):
            groups[key].append(row["account_id"])
    for row in collect_rows(estimates.approx_alerted_accounts(spark, folder)):
        accounts = groups.pop((row["alert_date"], row["fraud_type"]))
        exact_count = len(set(accounts) - {None})
        assert row["alerts"] == len(accounts)
        assert abs(row["accounts"] - exact_count) <= 0.05 * exact_count
    assert not groups


def test_sketches_from_separate_runs_are_mergeable(spark, sample_dir):
    alerts = read_table(spark, sample_dir, "fraud_records")
    first_sketches, second_sketches = [
        sketches.build_alerted_account_sketches(alerts.filter(f"fraud_id {op} '8'"))
        for op in ("<", ">=")
    ]
    merged_estimates = sketches.estimate_alerted_accounts(
        first_sketches.union(second_sketches)
    )
    assert_rows_equal(
        merged_estimates, estimates.approx_alerted_accounts(spark, sample_dir)
    )


def test_amount_quantiles_are_within_error_bounds(spark, folder):
    amounts = defaultdict(list)
    for row in table_rows(folder, "card_transactions"):
        if (
            0 < (row["amount"] or 0) < math.inf
            and (row["currency"] or "").upper() in ACCEPTED_CURRENCIES
        ):
            amounts[row["currency"].upper()].append(row["amount"])
    actual = collect_rows(
        estimates.approx_amount_quantiles(spark, folder).orderBy(
            "currency", "amount", "per_mille"
        )
    )
    expected_keys = list(product(sorted(amounts), [500, 900, 990, 999]))
    assert [(row["currency"], row["per_mille"]) for row in actual] == expected_keys
    for row in actual:
        assert row["tx_count"] == len(amounts[row["currency"]])
        assert_quantile(
            row["amount"],
            sorted(amounts[row["currency"]]),
            row["per_mille"] / 1000,
            0.0005,
        )


def test_latency_quantiles_are_within_error_bounds(spark, folder):
    latencies = defaultdict(list, {None: []})
    for row in table_rows(folder, "produce_log"):
        if row["latency_s"] is not None:
            latencies[hour_of(row)].append(row["latency_s"])
            latencies[None].append(row["latency_s"])
    actual = index_by_key(
        estimates.approx_latency_quantiles(spark, folder), "hour_start"
    )
    assert actual.keys() == latencies.keys()
    for hour, row in actual.items():
        sorted_latencies = sorted(latencies[hour])
        assert (row["samples"], row["max_s"]) == (
            len(sorted_latencies),
            max(sorted_latencies, default=None),
        )
        if sorted_latencies:
            assert_quantile(row["p50_s"], sorted_latencies, 0.5, 0.001)
            assert_quantile(row["p99_s"], sorted_latencies, 0.99, 0.001)


def test_latency_quantiles_rank_nan_last(spark):
    def estimate_quantiles(latency_expr):
        sends = spark.range(150_000).selectExpr(
            "timestamp_seconds(0) AS arrival_ts", f"{latency_expr} AS latency_s"
        )
        return sketches.estimate_latency_quantiles(sends).first()

    few_nans_result = estimate_quantiles(
        "IF(id % 500 = 0, double('NaN'), id * 7919 % 150000)"
    )
    sorted_latencies = sorted(
        row_id * 7919 % 150_000 if row_id % 500 else math.inf
        for row_id in range(150_000)
    )
    assert_quantile(few_nans_result.p50_s, sorted_latencies, 0.5, 0.001)
    assert_quantile(few_nans_result.p99_s, sorted_latencies, 0.99, 0.001)
    many_nans_result = estimate_quantiles("double(IF(id % 10 = 0, 'NaN', 'Infinity'))")
    assert many_nans_result.p50_s == math.inf and math.isnan(many_nans_result.p99_s)


def test_heavy_hitter_accounts_are_detected_within_error_bounds(spark, folder):
    rows = [row for row in table_rows(folder, "card_transactions") if row["account_id"]]
    hourly_counts = Counter(map(hour_of, rows))
    exact_counts = Counter((hour_of(row), row["account_id"]) for row in rows)
    missing_keys = {
        key
        for key, count in exact_counts.items()
        if 100 * count >= hourly_counts[key[0]]
    }
    for row in collect_rows(estimates.approx_heavy_accounts(spark, folder)):
        key, total = (row["hour_start"], row["account_id"]), hourly_counts[
            row["hour_start"]
        ]
        missing_keys.discard(key)
        assert row["hour_count"] == total
        assert (
            exact_counts[key]
            >= 0.005 * total
            >= abs(row["tx_count"] - exact_counts.pop(key))
        )
    assert not missing_keys


def test_review_sample_is_stratified_unbiased_and_deterministic(spark, folder):
    alerts_by_type = defaultdict(list)
    for row in sorted(
        collect_rows(table_rows(folder, "fraud_records")),
        key=itemgetter("created_at", "fraud_id"),
    ):
        alerts_by_type[row["fraud_type"]].append(row)
    sample_by_id = index_by_key(estimates.review_sample(spark, folder), "fraud_id")
    older_count, expected_older_count = 0, 0
    for rows in alerts_by_type.values():
        sampled_rows = [row for row in rows if row["fraud_id"] in sample_by_id]
        assert len(sampled_rows) == min(25, len(rows))
        weighted_rows = [
            row | {"weight": len(rows) / len(sampled_rows)} for row in sampled_rows
        ]
        actual = [sample_by_id[row["fraud_id"]] for row in sampled_rows]
        assert_rows_equal(
            actual, [{name: row[name] for name in actual[0]} for row in weighted_rows]
        )
        older_count += sum(
            row["fraud_id"] in sample_by_id for row in rows[: len(rows) // 2]
        )
        expected_older_count += len(sampled_rows) * (len(rows) // 2) / len(rows)
    assert abs(older_count - expected_older_count) <= 5 * math.sqrt(
        len(sample_by_id) / 4
    )
    repartitioned_df = read_table(spark, folder, "fraud_records").repartition(5)
    assert (
        index_by_key(sketches.review_sample(repartitioned_df), "fraud_id").keys()
        == sample_by_id.keys()
    )
