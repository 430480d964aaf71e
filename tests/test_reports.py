"""Tests for report tie-breaking, null groups and range boundaries against hand-computed results."""

import pytest

from paysieve.operators import reports
from paysieve.schemas import FRAUD_RECORDS
from tests.support import at, create_df, to_relative_seconds


@pytest.fixture
def alerts(spark):
    columns = (
        "fraud_id",
        "account_id",
        "amount",
        "currency",
        "fraud_type",
        "risk_score",
        "created_at",
    )
    rows = [
        ("e", "B", -10.0, "USD", "LATE", 40, at(-0.001)),
        ("d", None, 1.5, None, "HIGH", 75, at(0)),
        ("c", "B", None, "UNKNOWN", "HIGH", None, at(59.999)),
        ("b", None, 2.0, "usd", "LATE", 45, at(60)),
        ("a", "A", 0.005, "USD", "FAST", 85, at(60)),
    ]
    return create_df(
        spark, [dict(zip(columns, row)) for row in rows], FRAUD_RECORDS.schema
    )


def test_summary_breaks_ties_by_name_and_excludes_nulls_from_aggregates(alerts):
    assert to_relative_seconds(reports.fraud_summary_by_type(alerts)) == [
        ("HIGH", 2, 75, 75, 1.5, 0, 59.999),
        ("LATE", 2, 42.5, 45, 12, -0.001, 60),
        ("FAST", 1, 85, 85, 0.005, 60, 60),
    ]


def test_null_account_forms_a_group_and_sorts_last_on_ties(alerts):
    expected = [
        ("B", 2, 40, 10, "HIGH, LATE"),
        (None, 2, 75, 3.5, "HIGH, LATE"),
        ("A", 1, 85, 0.01, "FAST"),
    ]
    assert to_relative_seconds(reports.top_fraud_accounts(alerts)) == expected


def test_null_currency_is_grouped_separately_from_literal_unknown(alerts):
    expected = {
        ("USD", 2, 10.01),
        ("UNKNOWN", 1, 1.5),
        ("UNKNOWN", 1, None),
        ("usd", 1, 2),
    }
    assert set(to_relative_seconds(reports.fraud_by_currency(alerts))) == expected


def test_time_range_bounds_are_inclusive(alerts):
    assert to_relative_seconds(reports.risk_timeline(alerts, at(0), at(60))) == [
        (0, 75, 75, 75),
        (60, 65, 85, 45),
    ]
    assert to_relative_seconds(
        reports.fraud_per_minute_by_type(alerts, at(0), at(59.999))
    ) == [(0, "HIGH", 2)]


def test_last_hour_has_inclusive_start_and_no_upper_bound(alerts):
    assert to_relative_seconds(reports.fraud_by_type_last_hour(alerts, at(3_600))) == [
        ("HIGH", 2),
        ("FAST", 1),
        ("LATE", 1),
    ]
    assert to_relative_seconds(reports.transaction_health(alerts, alerts, at(0))) == [
        (5, 5, 61.25, 60)
    ]
    assert to_relative_seconds(
        reports.transaction_health(alerts, alerts, at(3_661))
    ) == [(0, 0, None, 60)]


def test_latest_alerts_break_timestamp_ties_by_id(alerts):
    assert [
        row.fraud_id for row in reports.latest_alerts(alerts, limit=3).collect()
    ] == ["a", "b", "c"]
