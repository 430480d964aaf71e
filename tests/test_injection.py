"""Test that injected anomalies modify the expected fields, occur at the expected rates and are detected."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import pytest

from paysieve.operators import injection
from paysieve.plans import tuning
from paysieve.plans.screening_sql import CLEAN_TRANSACTIONS
from paysieve.settings import MERCHANT_KEYWORDS
from paysieve.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    index_by_key,
    create_df,
    to_epoch_millis,
    collect_rows,
    run_sql,
    table_rows,
    make_transaction,
)

RISKY_CATEGORIES = {"gambling", "crypto_exchange", "adult", "pawn_shop"}


def amount_in_range(low, high):
    return lambda row: low <= row["amount"] <= high and row["amount"] == round(
        row["amount"], 2
    )


def account_matches(pattern):
    return lambda row: re.fullmatch(pattern, row["account_id"])


def timestamp_shifted_by(unit_ms, low, high):
    return lambda row: (
        row["ts"] - to_epoch_millis(row["arrival_ts"])
    ) / unit_ms in range(low, high + 1)


# Maps each label to (weight, fields allowed to change, postcondition).
SCENARIOS = {
    "high_amount": (8, {"amount"}, amount_in_range(10_001, 500_000)),
    "negative_amount": (4, {"amount"}, amount_in_range(-10_000, -0.01)),
    "zero_amount": (2, {"amount"}, amount_in_range(0, 0)),
    "structuring": (4, {"amount"}, amount_in_range(9_000, 9_999.99)),
    "round_number": (
        2,
        {"amount", "is_online"},
        lambda row: row["is_online"]
        and row["amount"] in (500, 1000, 2000, 3000, 5000, 10000),
    ),
    "late_transaction": (6, {"ts"}, timestamp_shifted_by(-3_600_000, 2, 72)),
    "future_timestamp": (2, {"ts"}, timestamp_shifted_by(60_000, 5, 1440)),
    "invalid_currency": (
        4,
        {"currency"},
        lambda row: row["currency"] in injection.INVALID_CURRENCIES,
    ),
    "missing_fields": (
        3,
        {"transaction_id", "account_id", "merchant"},
        lambda row: "" in (row["transaction_id"], row["account_id"], row["merchant"]),
    ),
    "blacklisted_account": (
        3,
        {"account_id"},
        account_matches(r"ACC_BLACKLIST_0(0[1-9]|1\d|20)"),
    ),
    "invalid_account_fmt": (
        2,
        {"account_id"},
        account_matches(r"INVALID_ACCT_[!@#$%^&*()]{8}"),
    ),
    "duplicate": (2, {"transaction_id"}, lambda row: True),
    "suspicious_merchant": (
        3,
        {"merchant", "merchant_category"},
        lambda row: any(
            keyword in row["merchant"].lower() for keyword in MERCHANT_KEYWORDS
        )
        and row["merchant_category"] in RISKY_CATEGORIES,
    ),
    "schema_data_mismatch": (
        3,
        {"amount", "currency", "location_country", "merchant_category"},
        lambda row: (row["amount"], row["currency"], row["location_country"])
        == (0.01, "IRR", "US")
        and row["merchant_category"] in RISKY_CATEGORIES,
    ),
}


def changed_fields(before, after):
    return {name for name in before if repr(before[name]) != repr(after[name])}


def assert_binomial_count(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_injected_anomalies_match_scenarios_and_rates(spark, data_dir):
    source = sorted(
        collect_rows(table_rows(data_dir, "card_transactions")),
        key=itemgetter("arrival_ts", "row_id"),
    )
    injected = index_by_key(tuning.inject_anomalies(spark, data_dir))
    assert len(injected) == len(source)
    for position, before in enumerate(source):
        after = injected[before["row_id"]]
        if after["tx_type"] == "normal":
            assert not changed_fields(before, after)
            continue
        _, allowed_fields, postcondition = SCENARIOS[after["tx_type"]]
        assert changed_fields(before, after) <= allowed_fields and postcondition(
            after
        ), after
        if after["tx_type"] == "missing_fields":
            assert len(changed_fields(before, after)) <= 1
        if after["tx_type"] == "duplicate":
            lookback_rows = source[max(position - 200, 0) : position] or [before]
            assert after["transaction_id"] in [
                row["transaction_id"] for row in lookback_rows
            ]
    counts = Counter(row["tx_type"] for row in injected.values())
    assert_binomial_count(counts["normal"], len(source), 0.7)
    for label, (weight, _, _) in SCENARIOS.items():
        assert_binomial_count(counts[label], len(source), 0.3 * weight / 48)


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_ids_are_sampled_from_entire_lookback_window(spark):
    df = create_df(
        spark, [make_transaction(index, index // 7) for index in range(3_000)]
    ).repartition(4)
    injected = index_by_key(
        injection.inject_anomalies(df, rate=1, weights={"duplicate": 1})
    )
    lags = [
        index - int(injected[index]["transaction_id"][1:]) for index in range(3_000)
    ]
    assert lags[:2] == [0, 1]
    assert set(lags[1:]) == set(range(1, 201))


def test_rejects_unknown_scenarios(spark):
    with pytest.raises(ValueError):
        injection.inject_anomalies(create_df(spark, []), weights={"high_amonut": 1})


def test_velocity_bursts_have_expected_size_values_and_rate(spark, data_dir):
    source = index_by_key(table_rows(data_dir, "card_transactions"))
    injected = collect_rows(
        tuning.inject_velocity_bursts(spark, data_dir).orderBy("burst_index")
    )
    id_counts = Counter(row["transaction_id"] for row in injected)
    groups = defaultdict(list)
    for row in injected:
        groups[row["row_id"]].append(row)
    assert groups.keys() == source.keys()
    for row_id, group in groups.items():
        before = source[row_id]
        assert [row["burst_index"] for row in group] == list(range(len(group)))
        if len(group) == 1:
            assert group[0]["tx_type"] == "normal" and not changed_fields(
                before, group[0]
            )
            continue
        assert 8 <= len(group) <= 15
        for row in group:
            assert changed_fields(before, row) <= {
                "arrival_ts",
                "ts",
                "amount",
                "transaction_id",
            }
            assert row["arrival_ts"] == before["arrival_ts"] + timedelta(
                seconds=6 * row["burst_index"]
            )
            assert (row["tx_type"], row["ts"]) == (
                "velocity_burst",
                to_epoch_millis(row["arrival_ts"]),
            )
            assert (
                amount_in_range(10, 200)(row)
                and row["transaction_id"]
                and id_counts[row["transaction_id"]] == 1
            )
    assert_binomial_count(
        sum(len(group) > 1 for group in groups.values()), len(source), 0.01
    )


@pytest.mark.parametrize(
    "inject", [injection.inject_anomalies, injection.inject_velocity_bursts]
)
def test_injection_depends_on_seed_but_not_partitioning(spark, odd_dir, inject):
    df = read_table(spark, odd_dir, "card_transactions")
    assert_rows_equal(inject(df, seed=1), inject(df.repartition(7), seed=1))
    assert not inject(df, seed=1).exceptAll(inject(df, seed=2)).isEmpty()


def test_detects_injected_anomalies_end_to_end(spark, data_dir, tmp_path):
    clean_count = run_sql(data_dir, CLEAN_TRANSACTIONS).num_rows
    report = index_by_key(
        tuning.backtest_injected(spark, data_dir, str(tmp_path)), "tx_type"
    )
    messages = collect_rows(spark.read.parquet(f"{tmp_path}/tx_messages.parquet"))
    assert {label: row["tx_count"] for label, row in report.items()} == Counter(
        row["tx_type"] for row in messages
    )
    assert not any(
        "tx_type" in row["payload"] or "velocity_burst" in row["payload"]
        for row in messages
    )
    for label, row in report.items():
        if label in ("normal", "velocity_burst", "duplicate", "schema_data_mismatch"):
            assert row["rule_alerted"] == 0
        elif label == "future_timestamp":
            boundary_messages = [
                msg
                for msg in messages
                if f'"ts":{to_epoch_millis(msg["arrival_ts"]) + 300_000},'
                in msg["payload"]
            ]
            assert row["rule_alerted"] == row["tx_count"] - sum(
                msg["tx_type"] == label for msg in boundary_messages
            )
        else:
            assert row["rule_alerted"] == row["tx_count"]
        if label in SCENARIOS:
            assert_binomial_count(
                row["tx_count"], clean_count, 0.3 * SCENARIOS[label][0] / 48
            )
        if label in ("negative_amount", "zero_amount"):
            assert row["velocity_alerted"] == 0
        if label == "velocity_burst":
            assert row["velocity_alerted"] >= 3 / 8 * row["tx_count"]
