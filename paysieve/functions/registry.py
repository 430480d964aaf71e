"""Register the rule predicates and the risk score as SQL functions."""

from pyspark.sql import SparkSession

from paysieve.functions import checks, rules
from paysieve.settings import DEFAULTS, Settings


def register_sql_functions(spark: SparkSession, settings: Settings = DEFAULTS) -> None:
    """Register the fraud functions in the session. They accept raw, nullable values and never return null.

    Spark inlines SQL functions into the calling query, so they add no overhead compared with built-in functions.
    """
    account, currency, merchant, amount, ts = map(
        checks.filled, ("account_id", "currency", "merchant", "amount", "ts")
    )
    predicates = {
        "is_blacklisted(account_id STRING)": checks.is_blacklisted(account, settings),
        "is_invalid_account_format(account_id STRING)": checks.is_invalid_account_format(
            account
        ),
        "is_valid_currency(currency STRING)": checks.is_valid_currency(
            currency, settings
        ),
        "is_suspicious_merchant(merchant STRING)": checks.is_suspicious_merchant(
            merchant, settings
        ),
        "is_round_amount(amount DOUBLE)": checks.is_round_amount(amount, settings),
        "is_future_timestamp(ts BIGINT, as_of TIMESTAMP_LTZ)": checks.is_future_timestamp(
            ts, "as_of"
        ),
        "is_late_transaction(ts BIGINT, as_of TIMESTAMP_LTZ)": checks.is_late_transaction(
            ts, "as_of", settings
        ),
    }
    for signature, body in predicates.items():
        _define(spark, signature, "BOOLEAN", body)
    flag_params = ", ".join(f"{flag} BOOLEAN DEFAULT false" for flag in rules.FLAGS)
    _define(
        spark,
        f"risk_score({flag_params})",
        "INT",
        rules.risk_score_sql(settings.score_mode),
    )


def _define(spark: SparkSession, signature: str, return_type: str, body: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} RETURN {body}"
    )
