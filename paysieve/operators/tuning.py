"""Evaluate the rules on historical transactions and compare alternative settings.

`labels` is the send log, or any table with one `tx_type` per `row_id`. Reports with a fixed set of groups add a
placeholder row per group that does not affect the counts, so groups without transactions still appear.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from paysieve.functions import rules
from paysieve.functions.literals import create_literal_df
from paysieve.operators import screening, velocity
from paysieve.schemas import NORMAL, VELOCITY_BURST
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.workspace import materialize

PATTERN_FIELDS = (
    "currency",
    "merchant_category",
    "location_country",
    "card_type",
    "is_online",
)


def with_labels(
    transactions: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each transaction's `tx_type`. With `how="left"`, unlabelled transactions are kept with a null label."""
    return transactions.join(labels.select("row_id", "tx_type"), "row_id", how)


def is_anomalous() -> Column:
    """Return whether the sender labelled a transaction as anything other than normal."""
    return col("tx_type") != NORMAL


def compute_rule_hit_stats(flagged: DataFrame) -> DataFrame:
    """Count how often each rule fired, determined the fraud type and fired alone, and the distinct accounts it hit."""
    fired_labels = array(*[when(col(rule.flag), rule.label) for rule in rules.RULES])
    is_sole_hit = expr(" + ".join(f"int({flag})" for flag in rules.FLAGS)) == 1
    hits = (
        screening.caught(flagged)
        .select(
            "account_id",
            rules.fraud_type().alias("winner"),
            is_sole_hit.alias("alone"),
            explode(fired_labels).alias("rule"),
        )
        .filter(col("rule").isNotNull())
    )
    rule_labels = lit([rule.label for rule in rules.RULES])
    placeholders = create_literal_df(
        flagged.sparkSession, explode(rule_labels).alias("rule")
    )
    return (
        hits.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            F.count("winner").alias("fired"),
            count_if(col("winner") == col("rule")).alias("won"),
            count_if("alone").alias("sole"),
            count_distinct("account_id").alias("accounts"),
        )
    )


def compute_rule_overlap(
    screened: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count how often both or either of each rule pair fire, including velocity, and compute their Jaccard index."""
    flags = {rule.label: col(rule.flag) for rule in rules.RULES}
    flags[rules.VELOCITY_LABEL] = velocity.exceeds_limit(settings)
    bits = {label: 1 << index for index, label in enumerate(sorted(flags))}
    # Aggregate to one row per combination of fired rules before exploding the fixed list of rule pairs.
    bitmask = sum(flags[label].cast("int") * bit for label, bit in bits.items())
    patterns = screened.groupBy(bitmask.alias("bits")).count()
    patterns = patterns.union(create_literal_df(screened.sparkSession, lit(0), lit(0)))
    pairs = [
        f"struct('{a}' AS rule_a, '{b}' AS rule_b, {bits[a] | bits[b]} AS pair)"
        for a, b in combinations(bits, 2)
    ]
    return (
        patterns.selectExpr("*", f"inline(array({', '.join(pairs)}))")
        .groupBy("rule_a", "rule_b")
        .agg(
            expr("sum(IF(bits & pair = pair, count, 0)) AS both_fired"),
            expr("sum(IF(bits & pair <> 0, count, 0)) AS either_fired"),
        )
        .withColumn("overlap", try_divide("both_fired", "either_fired"))
    )


def compare_risk_score_modes(flagged: DataFrame) -> DataFrame:
    """Return rule alert count and total amount by fraud type and by the minimum and maximum score of the fired rules."""
    return (
        screening.caught(flagged)
        .groupBy(
            rules.fraud_type().alias("fraud_type"),
            rules.risk_score("min").alias("min_score"),
            rules.risk_score("max").alias("max_score"),
        )
        .agg(F.count("*").alias("alerts"), F.sum(F.abs("amount")).alias("total_amount"))
    )


def count_outcomes_by_label(
    screened: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and share of each outcome per label. Rule alerts take precedence over velocity alerts."""
    fallback_outcome = when(
        velocity.exceeds_limit(settings), rules.VELOCITY_LABEL
    ).otherwise(rules.CLEAN_LABEL)
    outcomes = screened.select(
        "row_id", coalesce(rules.fraud_type(), fallback_outcome).alias("outcome")
    )
    counts = (
        with_labels(outcomes, labels, "left")
        .groupBy("tx_type", "outcome")
        .agg(F.count("*").alias("tx_count"))
    )
    return counts.withColumn(
        "share", col("tx_count") / F.sum("tx_count").over(Window.partitionBy("tx_type"))
    )


def count_detections_by_label(
    screened: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transactions, rule alerts and velocity alerts per label. `screened` must include `tx_type`."""
    return screened.groupBy("tx_type").agg(
        F.count("*").alias("tx_count"),
        count_if(rules.any_rule_fired()).alias("rule_alerted"),
        count_if(velocity.exceeds_limit(settings)).alias("velocity_alerted"),
    )


def sweep_velocity_limits(
    transactions: DataFrame,
    labels: DataFrame,
    windows_seconds: Sequence[int] = (30, 60, 300),
    limits: Sequence[int] = (3, 5, 10, 20),
) -> DataFrame:
    """Count alerts, alerted accounts, burst alerts and false positives per window and limit, using one shared sort."""
    windows = {f"count_{seconds}": seconds for seconds in windows_seconds}
    counted = velocity.with_counts(
        screening.normalize(transactions).filter(velocity.is_eligible()), windows
    )
    candidates = counted.filter(col(f"count_{max(windows_seconds)}") > min(limits))

    param_grid = [
        f"struct({seconds} AS window_seconds, {limit} AS max_transactions)"
        for seconds, limit in product(windows_seconds, limits)
    ]
    grid_expr = expr(f"inline(array({', '.join(param_grid)}))")
    count = coalesce(
        *[
            when(col("window_seconds") == seconds, col(name))
            for name, seconds in windows.items()
        ]
    )
    alerts = (
        with_labels(candidates, labels, "left")
        .select("*", grid_expr)
        .filter(count > col("max_transactions"))
    )
    return (
        alerts.unionByName(
            create_literal_df(transactions.sparkSession, grid_expr),
            allowMissingColumns=True,
        )
        .groupBy("window_seconds", "max_transactions")
        .agg(
            F.count("row_id").alias("alerts"),
            count_distinct("account_id").alias("accounts"),
            count_if(col("tx_type") == VELOCITY_BURST).alias("burst_alerts"),
            count_if(col("tx_type") == NORMAL).alias("normal_alerts"),
        )
    )


def find_changed_verdicts(
    transactions: DataFrame, old_settings: Settings, new_settings: Settings
) -> DataFrame:
    """Find the transactions whose fraud type, score or velocity alert would differ between two settings."""
    versions = {"old": old_settings, "new": new_settings}
    scored = transactions
    for name, settings in versions.items():
        verdict_cols = {
            f"{name}_type": coalesce(rules.fraud_type(), lit(rules.CLEAN_LABEL)),
            f"{name}_score": rules.risk_score(settings.score_mode),
        }
        scored = screening.flag(scored, settings).withColumns(verdict_cols)
    windows = {
        f"{name}_count": settings.velocity_window_seconds
        for name, settings in versions.items()
    }
    velocity_flags = [
        velocity.exceeds_limit(settings, f"{name}_count").alias(f"{name}_velocity")
        for name, settings in versions.items()
    ]
    return (
        velocity.with_counts(scored, windows)
        .select(
            "row_id", "old_type", "new_type", "old_score", "new_score", *velocity_flags
        )
        .filter(
            "old_type <> new_type OR old_score <> new_score OR old_velocity <> new_velocity"
        )
    )


def find_missed_anomaly_patterns(
    clean: DataFrame,
    labels: DataFrame,
    min_missed: int = 3,
    min_percent_of_missed: int = 1,
    min_share: float = 0.5,
) -> DataFrame:
    """Find field value combinations that identify false negatives among the clean rows, as candidates for new rules.

    A null field is a wildcard. A pattern is reported if it covers at least `min_missed` missed anomalies and
    `min_percent_of_missed` percent of all of them, and if at least `min_share` of its transactions are anomalous.
    """
    pattern_counts = materialize(
        with_labels(clean, labels)
        .groupBy(*PATTERN_FIELDS)
        .agg(F.count("*").alias("tx_count"), count_if(is_anomalous()).alias("missed"))
    )
    total_missed = pattern_counts.agg(F.sum("missed")).scalar()
    missed = col("missed")
    return (
        pattern_counts.cube(*PATTERN_FIELDS)
        .agg(F.sum("tx_count").alias("tx_count"), F.sum("missed").alias("missed"))
        .dropna(how="all", subset=list(PATTERN_FIELDS))
        .withColumn("missed_share", missed / col("tx_count"))
        .filter(
            (missed >= min_missed)
            & (100 * missed >= min_percent_of_missed * total_missed)
        )
        .filter(col("missed_share") >= min_share)
    )
