"""Stateless fraud rules, each with a predicate, an alert label, a reason and a risk score.

Everything else is derived from `build_rules`, so adding a rule only takes a new entry there.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import expr

from paysieve.functions import checks
from paysieve.functions.literals import literal
from paysieve.settings import DEFAULTS, Settings

# The transaction fields that the rules read.
RULE_INPUT_FIELDS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "merchant",
    "ts",
    "is_online",
)

VELOCITY_LABEL = "VELOCITY_FRAUD"
VELOCITY_SCORE = 85

# The label for a transaction that raises no alert.
CLEAN_LABEL = "CLEAN"


@dataclass(frozen=True)
class Rule:
    """A stateless fraud rule.

    Attributes:
        flag: Name of the boolean column that indicates whether the rule fired.
        label: The `fraud_type` assigned to the rule's alerts.
        score: The risk score, from 0 to 100.
        test: A SQL predicate over `arrival_ts` and the transaction fields, after null replacement.
        reason: Template for the alert reason, with transaction fields as `{placeholders}`.
    """

    flag: str
    label: str
    score: int
    test: str
    reason: str


def build_rules(settings: Settings = DEFAULTS) -> tuple[Rule, ...]:
    """Build all rules in priority order. The first rule that fires determines the alert's label and reason."""
    late_limit = (
        "1 hour" if settings.late_hours == 1 else f"{settings.late_hours} hours"
    )
    return (
        Rule(
            flag="flag_missing_fields",
            label="MISSING_REQUIRED_FIELDS",
            score=95,
            test="transaction_id = '' OR account_id = ''",
            reason="Missing transaction_id or account_id",
        ),
        Rule(
            flag="flag_blacklisted",
            label="BLACKLISTED_ACCOUNT",
            score=100,
            test=checks.is_blacklisted("account_id", settings),
            reason="Blacklisted account: {account_id}",
        ),
        Rule(
            flag="flag_negative_amount",
            label="INVALID_AMOUNT",
            score=90,
            test="amount <= 0D",
            reason="Invalid amount: {amount_text}",
        ),
        Rule(
            flag="flag_invalid_account_fmt",
            label="INVALID_ACCOUNT_FORMAT",
            score=85,
            test=checks.is_invalid_account_format("account_id"),
            reason="Malformed account ID: {account_id}",
        ),
        Rule(
            flag="flag_structuring",
            label="STRUCTURING",
            score=80,
            test="amount >= 9000D AND amount <= 9999.99D",
            reason="Structuring: amount {amount_text} just below 10000 threshold",
        ),
        Rule(
            flag="flag_high_amount",
            label="HIGH_AMOUNT",
            score=75,
            test=f"amount > {literal(settings.high_amount)}",
            reason=f"Amount {{amount_text}} exceeds high-value threshold of {settings.high_amount:.15g}",
        ),
        Rule(
            flag="flag_invalid_currency",
            label="INVALID_CURRENCY",
            score=70,
            test=f"NOT {checks.is_valid_currency('currency', settings)}",
            reason="Unknown currency code: {currency}",
        ),
        Rule(
            flag="flag_suspicious_merchant",
            label="SUSPICIOUS_MERCHANT",
            score=65,
            test=checks.is_suspicious_merchant("merchant", settings),
            reason="Suspicious merchant: {merchant}",
        ),
        Rule(
            flag="flag_future_timestamp",
            label="FUTURE_TIMESTAMP",
            score=60,
            test=checks.is_future_timestamp("ts", "arrival_ts"),
            reason="Future timestamp detected: ts={ts}",
        ),
        Rule(
            flag="flag_round_online",
            label="ROUND_NUMBER_ONLINE",
            score=55,
            test=f"is_online AND {checks.is_round_amount('amount', settings)}",
            reason="Suspicious round amount {amount_text} in online transaction",
        ),
        Rule(
            flag="flag_late_transaction",
            label="LATE_TRANSACTION",
            score=40,
            test=checks.is_late_transaction("ts", "arrival_ts", settings),
            reason=f"Late transaction: older than {late_limit}, ts={{ts}}",
        ),
    )


# Flags, labels and scores do not depend on the settings.
RULES = build_rules()
FLAGS = tuple(rule.flag for rule in RULES)


def any_rule_fired() -> Column:
    """Check whether any rule flag is set."""
    return expr(checks.any_of(FLAGS))


def fraud_type() -> Column:
    """Return the label of the first rule that fired, or null if none did."""
    return _first_fired_rule_value(RULES, lambda rule: literal(rule.label))


def fraud_reason(settings: Settings = DEFAULTS) -> Column:
    """Return the reason of the first rule that fired, or null if none did. Requires `screening.with_amount_text`."""
    return _first_fired_rule_value(
        build_rules(settings), lambda rule: template_to_sql(rule.reason)
    )


def risk_score(mode: str = DEFAULTS.score_mode) -> Column:
    """Return the lowest ("min") or highest ("max") score among the rules that fired, or 0 if none did."""
    return expr(risk_score_sql(mode))


def risk_score_sql(mode: str) -> str:
    """Build the SQL expression for `risk_score` over the flag columns."""
    sorted_rules = sorted(RULES, key=lambda rule: rule.score, reverse=mode == "max")
    return f"CASE {' '.join(f'WHEN {rule.flag} THEN {rule.score}' for rule in sorted_rules)} ELSE 0 END"


def template_to_sql(template: str) -> str:
    """Build a SQL expression that fills the template's `{column}` placeholders with column values."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(literal(text))
        if column:
            parts.append(f"CAST({column} AS STRING)")
    return f"concat({', '.join(parts)})"


def _first_fired_rule_value(
    rules: tuple[Rule, ...], value_fn: Callable[[Rule], str]
) -> Column:
    return expr(
        f"CASE {' '.join(f'WHEN {rule.flag} THEN {value_fn(rule)}' for rule in rules)} END"
    )
