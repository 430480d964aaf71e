"""Tests for producer metrics and alarm periods against hand-computed results."""

import pytest

from paysieve import schemas
from paysieve.functions.clock import DAY
from paysieve.operators import alarms, metrics
from tests.support import at, create_df, to_relative_seconds


@pytest.fixture
def sends(spark):
    rows = [
        (1, 0, "normal", 0.001, 7, False),
        (3, 4.999, "normal", 0.004, None, True),
        (2, 4.999, "high_amount", None, 9, False),
        (4, 5, "normal", 3.0, None, False),
        (5, 20, "high_amount", None, 2, True),
    ]
    return create_df(
        spark,
        [dict(zip(schemas.SEND.names, (row[0], at(row[1]), *row[2:]))) for row in rows],
        schemas.SEND,
    )


def test_throughput_windows_are_start_inclusive_and_end_exclusive(sends):
    assert sorted(
        to_relative_seconds(
            metrics.compute_throughput_by_type(sends, window_seconds=10)
        )
    ) == [
        (-5, "high_amount", 1, 0.1),
        (-5, "normal", 2, 0.2),
        (0, "high_amount", 1, 0.1),
        (0, "normal", 3, 0.3),
        (5, "normal", 1, 0.1),
        (15, "high_amount", 1, 0.1),
        (20, "high_amount", 1, 0.1),
    ]


def test_anomaly_rate_omits_empty_windows(sends):
    actual = sorted(to_relative_seconds(metrics.anomaly_rate(sends, window_seconds=10)))
    assert actual == [
        (-5, 3, 1, 100 / 3),
        (0, 4, 1, 25),
        (5, 1, 0, 0),
        (15, 1, 1, 100),
        (20, 1, 1, 100),
    ]


def test_latency_quantiles_are_interpolated_within_bucket_and_capped(sends):
    actual = sorted(
        to_relative_seconds(metrics.compute_latency_quantiles(sends, window_seconds=10))
    )
    assert actual == list(
        map(
            pytest.approx,
            [(-5, 2, 0.001, 0.00492), (0, 3, 0.003, 1.0), (5, 1, 1.0, 1.0)],
        )
    )


def test_ingest_steps_report_rate_errors_and_latest_queue_size(sends):
    expected_steps = [(0, 3, 0.6, 1, 9), (5, 1, 0.2, 0, None), (20, 1, 0.2, 1, 2)]
    assert sorted(to_relative_seconds(metrics.ingest_steps(sends))) == expected_steps
    assert sorted(to_relative_seconds(metrics.count_produce_errors(sends))) == [
        (0, 1, 1),
        (5, 0, 1),
        (20, 1, 2),
    ]


def test_alarm_periods_span_midnight_and_end_on_gap_or_level_change(spark):
    metric_values = dict.fromkeys(range(-10, DAY + 10, 5), 500.0) | {
        -25: 600.0,
        -15: 499.9,
        100: 1_999.0,
        DAY + 10: 2_000.0,
    }
    rows = [
        {"panel": "tps", "window_start": at(seconds), "figure": value}
        for seconds, value in metric_values.items()
    ]
    schema = schemas.build_schema(
        panel=schemas.TEXT, window_start=schemas.TIMESTAMP, figure=schemas.DOUBLE
    )
    readings = create_df(spark, rows, schema)
    assert sorted(to_relative_seconds(alarms.find_alarm_periods(readings))) == [
        ("tps", -25, -25, "yellow", 1, 600),
        ("tps", -10, DAY + 5, "yellow", 17_284, 1_999),
        ("tps", DAY + 10, DAY + 10, "red", 1, 2_000),
    ]
