"""Tests for trailing-window aggregations against brute-force reference results."""

import math
import random
from datetime import timedelta

import pytest

from paysieve import Settings
from paysieve.operators import activity, screening, skew, velocity
from tests.support import (
    EPOCH,
    START,
    assert_rows_equal,
    create_df,
    collect_rows,
    make_transaction,
)


def alert_counts(spark, rows, settings=Settings()):
    flagged_df = screening.screen(create_df(spark, rows), settings).filter(
        velocity.exceeds_limit(settings)
    )
    return [
        row[velocity.COUNT_COLUMN] for row in collect_rows(flagged_df.orderBy("row_id"))
    ]


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        ([0, 1, 2, 3, 4, 5, 6], [6, 7]),
        ([0, 1, 2, 3, 4, 60], [6]),
        ([0, 1, 2, 3, 4, 60.000001], []),
        ([7] * 6, [6] * 6),
    ],
)
def test_window_includes_both_bounds_and_tied_timestamps(spark, seconds, expected):
    assert (
        alert_counts(
            spark,
            [make_transaction(index, second) for index, second in enumerate(seconds)],
        )
        == expected
    )


def test_velocity_count_excludes_only_missing_ids_and_invalid_amounts(spark):
    eligible = [
        make_transaction(index, index, currency="XYZ", ts=0) for index in range(5)
    ]
    ineligible = [
        make_transaction(5, amount=0.0),
        make_transaction(6, amount=math.nan),
        make_transaction(7, transaction_id=""),
    ]
    assert alert_counts(
        spark,
        eligible
        + ineligible
        + [make_transaction(8, 6), make_transaction(9, 7, amount=None)],
    ) == [6]


def test_transaction_can_trigger_both_rule_and_velocity_alerts(spark):
    settings = Settings(velocity_limit=1, velocity_window_seconds=10)
    df = create_df(
        spark,
        [
            make_transaction(index, index * 10, account_id="ACC_BLACKLIST_1")
            for index in range(2)
        ],
    )
    alerts_df = screening.all_alerts(screening.screen(df, settings), settings).orderBy(
        "row_id", "risk_score"
    )
    assert [
        (row["row_id"], row["fraud_reason"]) for row in collect_rows(alerts_df)
    ] == [
        (0, "Blacklisted account: ACC_BLACKLIST_1"),
        (1, "Account ACC_BLACKLIST_1 made 2 transactions within 10s (limit=1)"),
        (1, "Blacklisted account: ACC_BLACKLIST_1"),
    ]


@pytest.fixture(
    params=["no slot crowded", "the largest slots crowded", "most slots crowded"]
)
def traffic(request, monkeypatch):
    """Generate transactions before and after the epoch, many with arrival times tied or 1 microsecond off a window bound."""
    if request.param != "no slot crowded":
        request.getfixturevalue("as_if_large")
    if request.param == "most slots crowded":
        monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 2)
    rng = random.Random(3)
    return [
        make_transaction(
            index,
            arrival_ts=EPOCH
            + timedelta(
                seconds=rng.randrange(-20, 20) * rng.choice([0, 7, 60, 900]),
                microseconds=rng.randrange(2),
            ),
            account_id=rng.choice(["ACC_HOT"] * 6 + [f"ACC_{i}" for i in range(12)]),
            amount=rng.choice([0.01, 7.5, 1e18]),
            location_country=rng.choice(["", "US", "us", f"C{rng.randrange(40)}"]),
        )
        for index in range(700)
    ]


def get_rows_in_window(row, rows, window_seconds):
    window_start = row["arrival_ts"] - timedelta(seconds=window_seconds)
    account_rows = [other for other in rows if other["account_id"] == row["account_id"]]
    return [
        other
        for other in account_rows
        if window_start <= other["arrival_ts"] <= row["arrival_ts"]
    ]


def test_counts_over_multiple_windows_match_brute_force(spark, traffic):
    windows = {"short": 7, "long": 60}
    expected = [
        {"row_id": row["row_id"]}
        | {
            name: len(get_rows_in_window(row, traffic, seconds))
            for name, seconds in windows.items()
        }
        for row in traffic
    ]
    assert_rows_equal(
        velocity.with_counts(create_df(spark, traffic), windows).select(
            "row_id", *windows
        ),
        expected,
    )


def test_trailing_hour_metrics_match_brute_force(spark, traffic):
    expected, last_arrival_by_account = [], {}
    for row in sorted(traffic, key=lambda row: (row["arrival_ts"], row["row_id"])):
        window_rows, previous_ts = get_rows_in_window(
            row, traffic, 3_600
        ), last_arrival_by_account.get(row["account_id"])
        last_arrival_by_account[row["account_id"]] = row["arrival_ts"]
        expected.append(
            {
                "row_id": row["row_id"],
                "account_id": row["account_id"],
                "tx_count_hour": len(window_rows),
                "amount_hour": math.fsum(tx["amount"] for tx in window_rows),
                "countries_hour": len(
                    {tx["location_country"] for tx in window_rows} - {""}
                ),
                "gap_ms": previous_ts
                and (row["arrival_ts"] - previous_ts) // timedelta(milliseconds=1),
            }
        )
    assert_rows_equal(
        activity.add_trailing_hour_metrics(create_df(spark, traffic)), expected
    )


def test_alert_session_ends_when_gap_exceeds_one_minute(spark):
    settings = Settings(velocity_limit=0)
    seconds = [*range(0, 200_000, 60), 199_980, 200_040.001]
    screened_df = screening.screen(
        create_df(
            spark, [make_transaction(*args, amount=1.0) for args in enumerate(seconds)]
        ),
        settings,
    )
    sessions = collect_rows(
        velocity.sessionize_alerts(screened_df, settings).orderBy("started_at")
    )
    assert [
        ((row["ended_at"] - START).total_seconds(), row["alerts"], row["peak_count"])
        for row in sessions
    ] == [
        (199_980, len(seconds) - 1, 3),
        (200_040.001, 1, 1),
    ]
