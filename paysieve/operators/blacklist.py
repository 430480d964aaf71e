"""Screen transactions against a blacklist table of any size.

`listings` has one row per blacklist entry for an account, effective from `listed_at`. Null means always listed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from paysieve.operators.skew import salted_join
from paysieve.settings import DEFAULTS, Settings


def find_blocked_transactions(
    transactions: DataFrame, listings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return transactions whose account was blacklisted at arrival time; `matched_by` is 'prefix' or 'list'."""
    columns = ["row_id", "arrival_ts", "transaction_id", "account_id", "amount"]
    with_account = transactions.filter(col("account_id").isNotNull()).select(*columns)
    joined = salted_join(
        with_account,
        _get_earliest_listings(listings),
        ["account_id"],
        spread_by="row_id",
        how="left",
    )
    has_prefix = col("account_id").startswith(settings.blacklist_prefix)
    matched_by = when(has_prefix, "prefix").when(_is_listed_as_of("arrival_ts"), "list")
    return joined.select(*columns, matched_by.alias("matched_by")).filter(
        col("matched_by").isNotNull()
    )


def find_accepted_from_blacklisted_accounts(
    accepted: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return accepted transactions from currently blacklisted accounts.

    `after_listing` marks those whose account was already listed when they were accepted.
    """
    columns = ["transaction_id", "account_id", "amount", "currency", "created_at"]
    blacklisted = salted_join(
        accepted,
        _get_earliest_listings(listings),
        ["account_id"],
        spread_by="transaction_id",
    )
    return blacklisted.select(
        *columns, _is_listed_as_of("created_at").alias("after_listing")
    )


def _get_earliest_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy("account_id").agg(
        bool_or(col("listed_at").isNull()).alias("always_listed"),
        F.min("listed_at").alias("listed_since"),
    )


def _is_listed_as_of(timestamp_col: str) -> Column:
    return col("always_listed") | (col("listed_since") <= col(timestamp_col))
