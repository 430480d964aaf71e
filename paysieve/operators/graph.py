"""Graph analysis of accounts linked through shared devices.

Pairwise account edges are never materialized, because a kiosk with n accounts would produce O(n^2) of them. All work
uses account-device pairs, and joins salt their hot keys to handle skew from busy devices, busy accounts or large rings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if

from paysieve.functions import checks, rules
from paysieve.operators.components import connected_components
from paysieve.operators.paths import find_nearest_sources
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.workspace import materialize, materialize_with_count

# Each step adds two joins to the query plan, so lineage is truncated after this many steps.
_STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class _Pairs:
    """Materialized (`account_id`, `device_id`) pairs, with the hot keys of each column."""

    rows: DataFrame
    size: int
    hot_accounts: HotKeys
    hot_devices: HotKeys

    @classmethod
    def store(cls, pairs: DataFrame) -> "_Pairs":
        df, row_count = materialize_with_count(pairs)
        return cls(
            df,
            row_count,
            *[
                HotKeys.find(df, [key], row_count=row_count)
                for key in ("account_id", "device_id")
            ]
        )

    def with_accounts(self, accounts: DataFrame, how: str = "inner") -> DataFrame:
        """Join the pairs to `accounts`, which must have one row per account."""
        return self.hot_accounts.join(self.rows, accounts, "device_id", how)

    def with_devices(self, devices: DataFrame, how: str = "inner") -> DataFrame:
        """Join the pairs to `devices`, which must have one row per device."""
        return self.hot_devices.join(self.rows, devices, "account_id", how)

    def shared_devices(self) -> DataFrame:
        """Return devices used by multiple accounts, with the lowest account ID as `first_account`."""
        by_device = self.rows.filter(col("device_id") != "").groupBy("device_id")
        device_stats = by_device.agg(
            count("*").alias("accounts"), F.min("account_id").alias("first_account")
        )
        return device_stats.filter("accounts > 1").drop("accounts")

    def components(self) -> DataFrame:
        """Return the connected `component` of each account that shares a device."""
        # Linking each account to the device's first account connects them all with only one edge per pair.
        edges = self.with_devices(self.shared_devices()).select(
            "account_id", "first_account"
        )
        return connected_components(edges).withColumnRenamed("node", "account_id")


def find_account_rings(flagged: DataFrame) -> DataFrame:
    """Group accounts transitively linked by shared devices into rings, each identified by its lowest account ID."""
    usage = _aggregate_device_usage(
        flagged, count_if(rules.any_rule_fired()).alias("alerts")
    )
    accounts = materialize(
        usage.rows.groupBy("account_id")
        .agg(F.sum("alerts").alias("alerts"))
        .join(usage.components(), "account_id", "left")
        .withColumn("component", coalesce("component", "account_id"))
    )
    rings = accounts.groupBy("component").agg(
        F.min("account_id").alias("ring_id"),
        count("*").alias("ring_size"),
        F.sum("alerts").alias("ring_alerts"),
    )
    members = salted_join(
        accounts, rings, ["component"], spread_by="account_id", row_count=usage.size
    )
    return members.select("account_id", "ring_id", "ring_size", "ring_alerts")


def compute_blacklist_distance(
    transactions: DataFrame, blacklist: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the nearest blacklisted account and its distance in hops for each account connected to one.

    Ties are broken by the lowest account ID.
    """
    usage = _aggregate_device_usage(transactions)
    accounts = usage.rows.select("account_id").distinct()
    rule_matches = accounts.filter(checks.is_blacklisted("account_id", settings))
    sources = rule_matches.union(
        accounts.join(blacklist.select("account_id").distinct(), "account_id")
    ).distinct()
    pairs = usage.with_devices(usage.shared_devices(), "left_semi")
    # The graph is bipartite, with a prefix distinguishing accounts from devices. One hop between accounts is two edges.
    edges = pairs.selectExpr("'A' || account_id", "'D' || device_id")
    reachable = find_nearest_sources(
        edges, sources.selectExpr("'A' || account_id")
    ).filter("startswith(node, 'A')")
    return reachable.selectExpr(
        "substr(node, 2) AS account_id",
        "int(distance DIV 2) AS hops",
        "substr(source, 2) AS nearest_source",
    )


def propagate_risk(
    flagged: DataFrame, steps: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Compute each account's rule alert rate (`own_risk`) and its `risk` after propagation over shared devices.

    In each step, a device's risk is the mean risk of its accounts. An account's risk is then the weighted average of
    its `own_risk` (with weight `own_weight`) and the mean risk of its devices.
    """
    usage = _aggregate_device_usage(
        flagged,
        count("*").alias("rows"),
        count_if(rules.any_rule_fired()).alias("alerts"),
    )
    accounts = usage.rows.groupBy("account_id").agg(
        (F.sum("alerts") / F.sum("rows")).alias("own_risk")
    )
    # Accounts with no shared device keep their own risk, so exclude them from the iteration.
    linked_accounts = (
        usage.with_devices(usage.shared_devices(), "left_semi")
        .select("account_id")
        .distinct()
    )
    pairs = _Pairs.store(
        usage.with_accounts(accounts.join(linked_accounts, "account_id"))
        .filter(col("device_id") != "")
        .select("account_id", "device_id", "own_risk")
    )

    weighted_risk = own_weight * F.max("own_risk") + (1 - own_weight) * avg(
        "device_risk"
    )
    risks = pairs.rows.groupBy("account_id").agg(F.max("own_risk").alias("risk"))
    for step in range(steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            risks = materialize(risks)
        device_risks = (
            pairs.with_accounts(risks)
            .groupBy("device_id")
            .agg(avg("risk").alias("device_risk"))
        )
        risks = (
            pairs.with_devices(device_risks)
            .groupBy("account_id")
            .agg(weighted_risk.alias("risk"))
        )
    return accounts.join(risks, "account_id", "left").withColumn(
        "risk", coalesce("risk", "own_risk")
    )


def _aggregate_device_usage(transactions: DataFrame, *agg_exprs: Column) -> _Pairs:
    """Aggregate to one row per non-empty account ID and device. Keep missing devices so that no account is lost."""
    valid_df = transactions.filter(col("account_id") != "")
    keys = ["account_id", "device_id"]
    return _Pairs.store(
        valid_df.groupBy(*keys).agg(*agg_exprs)
        if agg_exprs
        else valid_df.select(*keys).distinct()
    )
