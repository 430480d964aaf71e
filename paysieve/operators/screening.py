"""Screen transactions to produce alerts and clean rows.

The stateless rules need no shuffle and work unchanged on streaming DataFrames. Columns other than the transaction
fields, such as labels, pass through `normalize` and `flag`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from paysieve import schemas
from paysieve.functions import checks, rules
from paysieve.functions.clock import format_timestamp
from paysieve.functions.draws import deterministic_uuid
from paysieve.functions.money import format_amount
from paysieve.operators import velocity
from paysieve.operators.planning import filter_without_pushdown, evaluate_once
from paysieve.settings import DEFAULTS, Settings


def normalize(transactions: DataFrame) -> DataFrame:
    """Replace nulls in the transaction fields with '', 0 or false, and NaN amounts with 0."""
    fields = schemas.TRANSACTION_FIELDS.names
    return transactions.selectExpr(
        *[
            f"{checks.filled(name)} AS {name}" if name in fields else f"`{name}`"
            for name in transactions.columns
        ]
    )


def flag(
    transactions: DataFrame, settings: Settings = DEFAULTS, now: Column | None = None
) -> DataFrame:
    """Replace nulls and add one boolean column per rule. The flags are independent of each other and never null.

    The sender's timestamp is compared with `now` if given, and with the transaction's arrival time otherwise.
    """
    if now is not None:
        flagged = flag(
            transactions.withColumns(
                {"_arrived": col("arrival_ts"), "arrival_ts": now}
            ),
            settings,
        )
        return flagged.withColumn("arrival_ts", col("_arrived")).drop("_arrived")
    flag_exprs = [
        f"({rule.test}) AS {rule.flag}" for rule in rules.build_rules(settings)
    ]
    return normalize(transactions.drop(*rules.FLAGS)).selectExpr("*", *flag_exprs)


def with_amount_text(flagged: DataFrame) -> DataFrame:
    """Add `amount_text` for use in fraud reasons. A separate step formats the amount once for all rules."""
    return flagged.withColumn(
        "amount_text", evaluate_once(format_amount(col("amount")))
    )


def caught(flagged: DataFrame) -> DataFrame:
    """Return the transactions that violate at least one rule."""
    return filter_without_pushdown(flagged, rules.any_rule_fired())


def passed(flagged: DataFrame) -> DataFrame:
    """Return the transactions that pass all rules."""
    return filter_without_pushdown(flagged, ~rules.any_rule_fired())


def rule_alerts(flagged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one alert, with fraud type, reason and risk score, per transaction that violates a rule."""
    findings = with_amount_text(caught(flagged)).withColumn(
        "finding", _rule_finding(settings)
    )
    return _build_alerts(findings)


def velocity_alerts(counted: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one alert per transaction whose count from `velocity.with_count` exceeds the limit."""
    findings = counted.filter(velocity.exceeds_limit(settings)).withColumn(
        "finding", _velocity_finding(settings)
    )
    return _build_alerts(findings)


def all_alerts(screened: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build rule and velocity alerts in one pass over the output of `screen`. A transaction can raise both."""
    findings = array(
        when(rules.any_rule_fired(), _rule_finding(settings)),
        when(velocity.exceeds_limit(settings), _velocity_finding(settings)),
    )
    violations = with_amount_text(
        screened.filter(rules.any_rule_fired() | velocity.exceeds_limit(settings))
    )
    return _build_alerts(
        violations.withColumn("finding", explode(findings)).filter(
            col("finding").isNotNull()
        )
    )


def screen(
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add rule flags and the velocity count to every transaction. For `history`, see `velocity.with_counts`."""
    return velocity.with_count(flag(transactions, settings), settings, history)


def clean_rows(flagged: DataFrame) -> DataFrame:
    """Return the transactions that pass all rules, with `processed_at` added and personal data dropped.

    The velocity check is not applied.
    """
    timestamped = passed(flagged).withColumn(
        "processed_at", format_timestamp("arrival_ts")
    )
    return timestamped.selectExpr(*schemas.ENVELOPE.names, *schemas.CLEAN_FIELDS.names)


def _rule_finding(settings: Settings) -> Column:
    return _finding(
        "rule",
        rules.fraud_type(),
        rules.fraud_reason(settings),
        rules.risk_score(settings.score_mode),
    )


def _velocity_finding(settings: Settings) -> Column:
    reason_template = (
        f"Account {{account_id}} made {{{velocity.COUNT_COLUMN}}} transactions "
        f"within {settings.velocity_window_seconds}s (limit={settings.velocity_limit})"
    )
    label = lit(rules.VELOCITY_LABEL)
    score = lit(rules.VELOCITY_SCORE)
    return _finding(
        "velocity", label, expr(rules.template_to_sql(reason_template)), score
    )


def _finding(check: str, label: Column, reason: Column, score: Column) -> Column:
    return struct(
        lit(check).alias("check"),
        label.alias("label"),
        reason.alias("reason"),
        score.alias("score"),
    )


def _build_alerts(findings: DataFrame) -> DataFrame:
    # The ID is derived from the delivery metadata, so a replay produces the same alert and the upsert deduplicates it.
    fields = {
        "fraud_id": deterministic_uuid(
            col("finding.check"), col("row_id"), unix_micros("arrival_ts")
        ),
        "fraud_type": col("finding.label"),
        "fraud_reason": col("finding.reason"),
        "detected_at": format_timestamp("arrival_ts"),
        "risk_score": col("finding.score"),
        "original_ts": col("ts"),
    }
    return findings.withColumns(fields).selectExpr(
        *schemas.ENVELOPE.names, *schemas.ALERT_FIELDS.names
    )
