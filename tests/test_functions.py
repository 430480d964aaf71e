"""Test the time and money helpers."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import unix_seconds

from paysieve import schemas
from paysieve.functions import clock, money
from tests.support import assert_rows_equal, create_df

# Before the epoch, in New York's DST gap, in its DST overlap, and just before midnight.
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC),
    datetime(2024, 3, 10, 2, 30, 0, 0, UTC),
    datetime(2024, 11, 3, 6, 30, 0, 120_000, UTC),
    datetime(2024, 1, 3, 23, 59, 59, 999_999, UTC),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_helpers_ignore_session_timezone(spark, session_settings, zone):
    session_settings({"spark.sql.session.timeZone": zone})
    df = create_df(
        spark,
        [{"at": timestamp} for timestamp in TIMESTAMPS],
        schemas.build_schema(at=schemas.TIMESTAMP),
    )
    derived_columns = {
        "text": clock.format_timestamp("at"),
        "hour": clock.bucket_start("at", clock.HOUR),
        "day": clock.utc_date("at"),
    }
    expected = [
        {
            "at": timestamp,
            "text": timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3],
            "hour": timestamp.replace(minute=0, second=0, microsecond=0),
            "day": date(timestamp.year, timestamp.month, timestamp.day),
            "parsed": timestamp - timedelta(microseconds=timestamp.microsecond % 1000),
        }
        for timestamp in TIMESTAMPS
    ]
    assert_rows_equal(
        df.withColumns(derived_columns).withColumn(
            "parsed", clock.parse_timestamp("text")
        ),
        expected,
    )


def test_timestamp_literal_defaults_to_now_and_assumes_utc(spark):
    literals = clock.timestamp_literal(
        None, timedelta(hours=1)
    ), clock.timestamp_literal(datetime(1970, 1, 1, 1))
    hour_ago_seconds, naive_seconds = (
        spark.range(1).select(*map(unix_seconds, literals)).first()
    )
    assert hour_ago_seconds == pytest.approx(
        datetime.now(UTC).timestamp() - 3_600, abs=60
    )
    assert naive_seconds == 3_600


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([1.0, 1.01], 2.01, 1.01),
        ([-1.0, -1.01], -2.01, -1.01),
        ([1.005], 1.01, 1.01),
        ([0.1] * 1000 + [9999.995], 10100.0, 10.09),
        ([0.07, 0.08] * 500, 75.0, 0.08),
        ([0.004, None], 0.0, 0.0),
        ([1e307, 1.0], 1e307, 5e306),
        ([float("inf"), 1.0], float("inf"), float("inf")),
        ([float("nan"), 1.0], float("nan"), float("nan")),
        ([None], None, None),
    ],
)
def test_half_cents_round_away_from_zero(spark, amounts, total, mean):
    df = create_df(
        spark,
        [{"amount": amount} for amount in amounts],
        schemas.build_schema(amount=schemas.DOUBLE),
    )
    result_df = df.agg(
        money.rounded_sum(df.amount), money.rounded_mean(df.amount)
    ).toDF("total", "mean")
    assert_rows_equal(result_df, [{"total": total, "mean": mean}])
