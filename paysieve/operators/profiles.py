"""Alert rates by account, merchant and segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from paysieve.functions import rules
from paysieve.operators.ordering import with_running_total
from paysieve.operators.skew import salted_join
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.workspace import materialize_with_count

SEGMENT_FIELDS = ("merchant_category", "location_country", "card_type", "is_online")


def build_account_risk_profile(alerts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Aggregate alerts and accepted transactions per account, ranked by alert share and then by alert count."""
    is_alert = col("alerted")
    abs_amount = F.abs("amount")
    combined = alerts.select(
        "account_id", "amount", "risk_score", lit(True).alias("alerted")
    ).unionByName(
        accepted.select("account_id", "amount", lit(False).alias("alerted")),
        allowMissingColumns=True,
    )
    accounts, account_count = materialize_with_count(
        combined.filter(col("account_id") != "")
        .groupBy("account_id")
        .agg(
            count_if(is_alert).alias("alerts"),
            count_if(~is_alert).alias("accepted"),
            zeroifnull(F.sum(when(is_alert, abs_amount))).alias("flagged_amount"),
            zeroifnull(F.sum(when(~is_alert, abs_amount))).alias("accepted_amount"),
            F.max("risk_score").alias("max_risk"),
            (count_if(is_alert) / count("*")).alias("alert_share"),
        )
    )
    # Most accounts tie, especially those without alerts, so rank the distinct sort keys instead of the accounts.
    rank_cols = ["alert_share", "alerts"]
    tie_counts = accounts.groupBy(*rank_cols).agg(count("*").alias("tied"))
    cumulative_counts = with_running_total(
        tie_counts, [desc(name) for name in rank_cols], "tied"
    )
    ranks = cumulative_counts.selectExpr(
        *rank_cols, "running_tied - tied + 1 AS risk_rank"
    )
    profile = salted_join(
        accounts, ranks, rank_cols, spread_by="account_id", row_count=account_count
    )
    return profile.select(*accounts.columns, "risk_rank")


def compute_merchant_alert_rates(flagged: DataFrame) -> DataFrame:
    """Compute transaction count, rule alert metrics, alerted account count and top fraud type per merchant."""
    labels = sorted(rule.label for rule in rules.RULES)
    is_alert = col("fraud_type").isNotNull()
    alerted_account = when(is_alert & (col("account_id") != ""), col("account_id"))
    merchants = (
        flagged.withColumn("fraud_type", rules.fraud_type())
        .groupBy("merchant")
        .agg(
            count("*").alias("tx_count"),
            count("fraud_type").alias("alerts"),
            (count("fraud_type") / count("*")).alias("alert_rate"),
            count_distinct(alerted_account).alias("alerted_accounts"),
            F.sum(when(is_alert, F.abs("amount")).otherwise(0.0)).alias(
                "flagged_amount"
            ),
            array(*[count_if(col("fraud_type") == label) for label in labels]).alias(
                "per_label"
            ),
        )
    )
    top_label = element_at(
        lit(labels), array_position("per_label", array_max("per_label")).cast("int")
    )
    return merchants.withColumn(
        "top_fraud_type", when(col("alerts") > 0, top_label)
    ).drop("per_label")


def compute_alert_rate_by_segment(
    flagged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rule alert rate and mean risk by category, country, card type and channel; null marks a subtotal."""
    # The cube expands each input row sixteen times, so pre-aggregate transactions at the finest segment grain.
    segment_totals = flagged.groupBy(*SEGMENT_FIELDS).agg(
        count("*").alias("tx_count"),
        count_if(rules.any_rule_fired()).alias("alerts"),
        F.sum(rules.risk_score(settings.score_mode)).alias("risk"),
    )
    return segment_totals.cube(*SEGMENT_FIELDS).agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("alerts").alias("alerts"),
        (F.sum("alerts") / F.sum("tx_count")).alias("alert_rate"),
        try_divide(F.sum("risk"), F.sum("alerts")).alias("avg_risk"),
    )
