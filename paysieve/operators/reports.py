"""Reports over the stored alerts (`alerts`) and the stored clean transactions (`accepted`).

All time filters and buckets use `created_at`. Lookback windows such as "the last hour" have no upper bound: they
include every row from `as_of` minus the period onward, and `as_of=None` means now. Amounts are summed without currency
conversion.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    sort_array,
    when,
)

from paysieve.functions.clock import MINUTE, bucket_start, timestamp_literal
from paysieve.functions.money import rounded_mean, rounded_sum

RECENT_PERIOD = timedelta(minutes=5)
LAST_HOUR = timedelta(hours=1)
LAST_DAY = timedelta(hours=24)


def fraud_summary_by_type(alerts: DataFrame) -> DataFrame:
    """Summarize alert count, risk, blocked amount and first/last seen time per fraud type, by descending count."""
    summary = alerts.groupBy("fraud_type").agg(
        count("*").alias("total_frauds"),
        avg("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
        F.sum(F.abs("amount")).alias("total_amount_blocked"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return summary.orderBy(desc("total_frauds"), "fraud_type")


def account_summaries(alerts: DataFrame) -> DataFrame:
    """Summarize alert count, maximum risk, flagged amount, fraud types and latest alert time per account.

    Also supports streaming DataFrames.
    """
    return alerts.groupBy("account_id").agg(
        count("*").alias("fraud_count"),
        F.max("risk_score").alias("max_risk"),
        F.sum(F.abs("amount")).alias("total_flagged_amount"),
        _distinct_fraud_types().alias("fraud_types"),
        F.max("created_at").alias("last_fraud_at"),
    )


def fraud_by_account(alerts: DataFrame) -> DataFrame:
    """Return `account_summaries` sorted by descending alert count."""
    return account_summaries(alerts).orderBy(
        desc("fraud_count"), asc_nulls_last("account_id")
    )


def top_fraud_accounts(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the accounts with the most alerts. Despite its name, `total_blocked_usd` is not converted to USD."""
    accounts = alerts.groupBy("account_id").agg(
        count("*").alias("fraud_count"),
        F.max("risk_score").alias("max_risk"),
        rounded_sum(F.abs("amount")).alias("total_blocked_usd"),
        array_join(_distinct_fraud_types(), ", ").alias("fraud_types"),
    )
    return accounts.orderBy(desc("fraud_count"), asc_nulls_last("account_id")).limit(
        limit
    )


def hourly_fraud_stats(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return alert count, distinct accounts, mean risk and blocked amount for the last 24 hours.

    Despite the name, results are bucketed by minute.
    """
    return (
        alerts.filter(_created_within(LAST_DAY, as_of))
        .groupBy(_minute_bucket().alias("minute_bucket"))
        .agg(
            count("*").alias("fraud_count"),
            count_distinct("account_id").alias("unique_accounts"),
            avg("risk_score").alias("avg_risk"),
            F.sum(F.abs("amount")).alias("amount_blocked"),
        )
        .orderBy("minute_bucket")
    )


def transaction_health(
    alerts: DataFrame, accepted: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one row with the last hour's alert count, accepted count and mean risk, and the overall latest alert time."""
    in_last_hour = _created_within(LAST_HOUR, as_of)
    alert_metrics = alerts.agg(
        count_if(in_last_hour).alias("frauds_last_hour"),
        avg(when(in_last_hour, col("risk_score"))).alias("avg_risk_last_hour"),
        F.max("created_at").alias("last_fraud_detected"),
    )
    accepted_metrics = accepted.filter(in_last_hour).agg(
        count("*").alias("valid_last_hour")
    )
    health = _combine_single_rows(alert_metrics, accepted_metrics)
    return health.select(
        "frauds_last_hour",
        "valid_last_hour",
        "avg_risk_last_hour",
        "last_fraud_detected",
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count of either table as `value`."""
    return df.agg(count("*").alias("value"))


def recent_avg_risk(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the mean risk of the last five minutes as `value`, rounded to one decimal; null if there are no alerts."""
    return alerts.filter(_created_within(RECENT_PERIOD, as_of)).agg(
        F.round(avg("risk_score"), 1).alias("value")
    )


def headline_figures(
    alerts: DataFrame, accepted: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one row with the row counts of both tables and `recent_avg_risk`."""
    return _combine_single_rows(
        row_count(alerts).toDF("total_frauds"),
        row_count(accepted).toDF("total_valid"),
        recent_avg_risk(alerts, as_of).toDF("recent_avg_risk"),
    )


def fraud_per_minute_by_type(
    alerts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count alerts per minute and fraud type from `start` to `end`, inclusive. Gaps are not filled."""
    return (
        alerts.filter(_created_between(start, end))
        .groupBy(_minute_bucket().alias("time"), col("fraud_type").alias("metric"))
        .agg(count("*").alias("value"))
        .orderBy("time", "metric")
    )


def risk_timeline(alerts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return mean, maximum and minimum risk per minute from `start` to `end`, inclusive. Gaps are not filled."""
    return (
        alerts.filter(_created_between(start, end))
        .groupBy(_minute_bucket().alias("time"))
        .agg(
            avg("risk_score").alias("avg_risk"),
            F.max("risk_score").alias("max_risk"),
            F.min("risk_score").alias("min_risk"),
        )
        .orderBy("time")
    )


def fraud_type_distribution(alerts: DataFrame) -> DataFrame:
    """Return the alert count (`value`) per fraud type (`metric`), in descending order."""
    counts = alerts.groupBy(col("fraud_type").alias("metric")).agg(
        count("*").alias("value")
    )
    return counts.orderBy(desc("value"), "metric")


def fraud_by_type_last_hour(
    alerts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return `fraud_type_distribution` for the last hour."""
    return fraud_type_distribution(alerts.filter(_created_within(LAST_HOUR, as_of)))


def fraud_by_currency(alerts: DataFrame) -> DataFrame:
    """Return alert count and flagged amount per raw currency code.

    A null currency is reported as 'UNKNOWN', in a separate row from any stored 'UNKNOWN' value.
    """
    return (
        alerts.groupBy("currency")
        .agg(
            count("*").alias("count"),
            rounded_sum(F.abs("amount")).alias("total_amount"),
        )
        .fillna({"currency": "UNKNOWN"})
        .orderBy(desc("count"), "currency")
    )


def fraud_stats(alerts: DataFrame) -> DataFrame:
    """Return alert count and mean risk (rounded to one decimal) per fraud type, by descending count."""
    return (
        alerts.groupBy("fraud_type")
        .agg(count("*").alias("count"), F.round(avg("risk_score"), 1).alias("avg_risk"))
        .orderBy(desc("count"), "fraud_type")
    )


def valid_stats(accepted: DataFrame) -> DataFrame:
    """Return one row with the count, mean amount and latest insert time of accepted transactions."""
    return accepted.agg(
        count("*").alias("total_valid"),
        rounded_mean(col("amount")).alias("avg_amount"),
        F.max("created_at").alias("last_processed"),
    )


def latest_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest alerts with their fraud reasons."""
    transaction_cols = [
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "merchant",
    ]
    detection_cols = ["fraud_type", "fraud_reason", "risk_score", "detected_at"]
    return _get_latest_alerts(alerts, limit).select(
        "fraud_id", *transaction_cols, *detection_cols
    )


def recent_frauds(alerts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest alerts with summary columns only."""
    return _get_latest_alerts(alerts, limit).select(
        "account_id", "amount", "fraud_type", "risk_score", "detected_at"
    )


def register_views(
    alerts: DataFrame, accepted: DataFrame, as_of: datetime | None = None
) -> None:
    """Register the four standard reports as temporary SQL views named after their functions."""
    fraud_summary_by_type(alerts).createOrReplaceTempView("fraud_summary_by_type")
    fraud_by_account(alerts).createOrReplaceTempView("fraud_by_account")
    hourly_fraud_stats(alerts, as_of).createOrReplaceTempView("hourly_fraud_stats")
    transaction_health(alerts, accepted, as_of).createOrReplaceTempView(
        "transaction_health"
    )


def _minute_bucket() -> Column:
    return bucket_start("created_at", MINUTE)


def _created_within(period: timedelta, as_of: datetime | None) -> Column:
    return col("created_at") >= timestamp_literal(as_of, earlier_by=period)


def _created_between(start: datetime, end: datetime) -> Column:
    return col("created_at").between(timestamp_literal(start), timestamp_literal(end))


def _distinct_fraud_types() -> Column:
    # The set is bounded by the number of labels, not by the number of alerts.
    return sort_array(collect_set("fraud_type"))


def _get_latest_alerts(alerts: DataFrame, limit: int) -> DataFrame:
    return alerts.orderBy(desc("created_at"), "fraud_id").limit(limit)


def _combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), single_row_dfs
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
