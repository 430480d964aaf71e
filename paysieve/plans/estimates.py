"""Queries based on sketches, sampling and machine learning models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.learning import (
    amount_threshold,
    anomaly_score,
    outliers,
    peer_groups,
    rule_weights,
)
from paysieve.operators import screening, sketches
from paysieve.sources.tables import read_table
from paysieve.sources.workspace import create_output_folder, store

# Default cutoff for the fraud model: it trains on transactions before this time and scores the rest.
TRAINING_CUTOFF = datetime(2024, 1, 4, tzinfo=UTC)


def approx_alerted_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches per day and fraud type, and use them to estimate distinct alerted accounts."""
    folder = output_dir or create_output_folder(spark, "approx_alerted_accounts")
    account_sketches = sketches.build_alerted_account_sketches(
        read_table(spark, data_dir, "fraud_records")
    )
    return sketches.estimate_alerted_accounts(
        store(account_sketches, f"{folder}/account_summaries")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per currency to assess whether a single threshold suits all currencies."""
    return sketches.estimate_amount_quantiles(
        read_table(spark, data_dir, "card_transactions")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and overall send latency percentiles, without capping high latencies."""
    return sketches.estimate_latency_quantiles(
        read_table(spark, data_dir, "produce_log")
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 1% of an hour's transactions."""
    return sketches.find_heavy_hitter_accounts(
        read_table(spark, data_dir, "card_transactions")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 25 alerts per fraud type for manual review."""
    return sketches.review_sample(read_table(spark, data_dir, "fraud_records"))


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each rule using the producer labels."""
    screened = screening.screen(read_table(spark, data_dir, "card_transactions"))
    return rule_weights.learn_rule_weights(
        screened, read_table(spark, data_dir, "produce_log")
    )


def learn_amount_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold per currency that best separates labelled high amounts from normal transactions."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return amount_threshold.learn_amount_threshold(
        transactions, read_table(spark, data_dir, "produce_log")
    )


def learn_anomaly_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a fraud model on labelled transactions before `as_of`, save it, and score the later transactions."""
    folder = output_dir or create_output_folder(spark, "learn_anomaly_score")
    transactions = read_table(spark, data_dir, "card_transactions")
    labels = read_table(spark, data_dir, "produce_log")
    return anomaly_score.train_and_score(transactions, labels, as_of, f"{folder}/model")


def unlabelled_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised outlier score for each transaction."""
    return outliers.score_outliers(read_table(spark, data_dir, "card_transactions"))


def cluster_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four peer groups by accepted spending, so that limits can be set per group."""
    return peer_groups.assign_peer_groups(
        read_table(spark, data_dir, "valid_transactions")
    )
