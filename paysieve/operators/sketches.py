"""Approximate aggregates and samples based on fixed-size sketches that each task builds before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    least,
    lit,
    map_from_arrays,
    nanvl,
    percentile_approx,
    row_number,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from paysieve.functions import checks
from paysieve.functions.clock import HOUR, bucket_start, utc_date
from paysieve.functions.draws import random_bits
from paysieve.functions.money import is_valid_amount
from paysieve.settings import DEFAULTS, Settings

# 2^14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
_LOG_REGISTERS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000


def build_alerted_account_sketches(alerts: DataFrame) -> DataFrame:
    """Return the alert count and a mergeable HLL sketch of alerted accounts per UTC date and fraud type."""
    # Hash the IDs because the sketch ignores empty strings, which count as a regular account here.
    account_hash = when(col("account_id").isNotNull(), xxhash64("account_id"))
    return alerts.groupBy(utc_date("created_at").alias("alert_date"), "fraud_type").agg(
        count("*").alias("alerts"),
        hll_sketch_agg(account_hash, _LOG_REGISTERS).alias("account_sketch"),
    )


def estimate_alerted_accounts(sketches: DataFrame) -> DataFrame:
    """Merge sketches into alert counts and estimated distinct accounts by date, by type, by both and overall."""
    accounts = zeroifnull(hll_sketch_estimate(hll_union_agg("account_sketch")))
    agg_exprs = zeroifnull(F.sum("alerts")).alias("alerts"), accounts.alias("accounts")
    grouping_sets = [["alert_date", "fraud_type"], ["alert_date"], ["fraud_type"]]
    subtotals = sketches.groupingSets(grouping_sets, "alert_date", "fraud_type").agg(
        *agg_exprs
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when there are no alerts.
    return subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def filter_valid_payments(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep transactions with a finite, positive amount in an accepted currency, and uppercase the currency code."""
    currency_valid = expr(checks.is_valid_currency("currency", settings))
    return transactions.filter(
        is_valid_amount(col("amount")) & currency_valid
    ).withColumn("currency", upper("currency"))


def estimate_amount_quantiles(
    transactions: DataFrame,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate amount percentiles for each accepted currency, with one row per currency and percentile."""
    quantiles = percentile_approx(
        "amount", [level / 1000 for level in per_mille], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_payments(transactions, settings)
        .groupBy("currency")
        .agg(
            count("*").alias("tx_count"),
            map_from_arrays(lit(list(per_mille)), quantiles).alias("amounts"),
        )
        .select("currency", "tx_count", explode("amounts").alias("per_mille", "amount"))
        .select("currency", "per_mille", "tx_count", "amount")
    )


def estimate_latency_quantiles(send_log: DataFrame) -> DataFrame:
    """Return approximate p50 and p99 and the maximum send latency, per hour and overall (null `hour_start`).

    NaN sorts last. The sketch can't order NaN, so it is replaced with infinity and distinguished by its count.
    """
    latency = col("latency_s")
    infinity = lit(float("inf"))
    sortable_latency = nanvl(latency, infinity)
    percentiles = {"p50_s": 0.5, "p99_s": 0.99}
    agg_exprs = (
        count("*").alias("samples"),
        count_if(~isnan(latency)).alias("numbers"),
        bool_or(latency == infinity).alias("has_infinity"),
        percentile_approx(
            sortable_latency, list(percentiles.values()), _QUANTILE_ACCURACY // 4
        ).alias("sketched"),
        F.max(latency).alias("max_s"),
    )

    def extract_quantile(index: int, name: str) -> Column:
        estimate = col("sketched")[index]
        is_true_infinity = col("has_infinity") & (
            percentiles[name] * col("samples") <= col("numbers")
        )
        return (
            when((estimate == infinity) & ~is_true_infinity, col("max_s"))
            .otherwise(estimate)
            .alias(name)
        )

    measurements = send_log.filter(latency.isNotNull())
    hourly = measurements.groupBy(
        bucket_start("arrival_ts", HOUR).alias("hour_start")
    ).agg(*agg_exprs)
    stats = hourly.unionByName(measurements.agg(*agg_exprs), allowMissingColumns=True)
    return stats.select(
        "hour_start",
        "samples",
        *[extract_quantile(*entry) for entry in enumerate(percentiles)],
        "max_s",
    )


def find_heavy_hitter_accounts(
    transactions: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Find accounts with at least `1 / share_denominator` of an hour's transactions, with estimated counts.

    There are no false negatives. Counts are overestimated by less than a fifth of that share, so a few accounts just
    below the threshold may be included.
    """
    top_accounts = expr(
        f"approx_top_k(account_id, {2 * share_denominator}, {15 * share_denominator})"
    )
    return (
        transactions.filter(col("account_id") != "")
        .groupBy(bucket_start("arrival_ts", HOUR).alias("hour_start"))
        .agg(top_accounts.alias("leaders"), count("*").alias("hour_count"))
        .select(
            "hour_start",
            inline("leaders").alias("account_id", "tx_count"),
            "hour_count",
        )
        .filter(col("tx_count") * share_denominator >= col("hour_count"))
    )


def review_sample(
    alerts: DataFrame, samples_per_type: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible, uniform sample of alerts, stratified by fraud type.

    `weight` is the number of alerts that each sampled row represents.
    """
    random_order = Window.partitionBy("fraud_type").orderBy(
        random_bits(seed, "sample", "fraud_id"), "fraud_id"
    )
    # Spark applies the row number limit within each task first, so only sample candidates are shuffled.
    sampled = alerts.withColumn("place", row_number().over(random_order)).filter(
        col("place") <= samples_per_type
    )
    weight = count("*") / least(count("*"), lit(samples_per_type))
    weighted = sampled.join(
        alerts.groupBy("fraud_type").agg(weight.alias("weight")), "fraud_type"
    )
    return weighted.select(
        "fraud_id",
        "fraud_type",
        "account_id",
        "amount",
        "fraud_reason",
        "created_at",
        "weight",
    )
