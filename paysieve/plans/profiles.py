"""Risk profiles for accounts, merchants, segments, and rings of accounts that share devices."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import graph, profiles
from paysieve.plans.screening import flag_transactions
from paysieve.sources.tables import read_table


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's alerts with its accepted transactions, and rank accounts by alert share."""
    alerts = read_table(spark, data_dir, "fraud_records")
    return profiles.build_account_risk_profile(
        alerts, read_table(spark, data_dir, "valid_transactions")
    )


def merchant_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule alert rate and most frequent fraud type per merchant."""
    return profiles.compute_merchant_alert_rates(flag_transactions(spark, data_dir))


def alert_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule alert rate by category, country, card type and channel, including all cube subtotals."""
    return profiles.compute_alert_rate_by_segment(flag_transactions(spark, data_dir))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ring (connected component of the shared-device graph) with its size and rule alerts."""
    return graph.find_account_rings(flag_transactions(spark, data_dir))


def blacklist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts connected to a blacklisted account through shared devices, with their distance in hops."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return graph.compute_blacklist_distance(
        transactions, read_table(spark, data_dir, "blocked_accounts")
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate account risk over the shared-device graph to identify possible accomplices with few alerts."""
    return graph.propagate_risk(flag_transactions(spark, data_dir))
