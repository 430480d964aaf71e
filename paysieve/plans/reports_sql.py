"""DuckDB SQL equivalents of the report queries, as of 2024-01-02 12:00 UTC."""

from paysieve.plans.tables_sql import ACCEPTED, ALERTS


def _report_aggregates(keys: str, where: str = "true", alerts: str = ALERTS) -> str:
    """Build a subquery of all report aggregates, grouped by `keys`. Rounded amounts use decimals for exact sums."""
    return f"""(
    SELECT {keys}, count(*) AS n, min(created_at) AS earliest, max(created_at) AS latest,
           min(risk_score) AS lowest, mean(risk_score) AS risk, max(risk_score) AS highest,
           count(DISTINCT account_id) AS accounts, list_sort(list_distinct(list(fraud_type))) AS kinds,
           sum(abs(amount)) AS money,
           if(money < 1e15, round(sum(try_cast(abs(amount) AS DECIMAL(30, 6))), 2)::DOUBLE, money) AS money_to_the_cent
    FROM {alerts} WHERE {where} GROUP BY ALL)"""


def _created_within(interval: str) -> str:
    return f"created_at >= TIMESTAMP '2024-01-02 12:00:00' - INTERVAL '{interval}'"


def _rounded_mean(value: str, decimals: int) -> str:
    """Build SQL for the mean of `value`, rounded half away from zero using integers scaled by 1e6."""
    total = f"sum(try_cast({value} * 1e6 AS HUGEINT))"
    divisor = f"(count({value}) * {10 ** (6 - decimals)})"
    exact_mean = f"sign({total}) * ((2 * abs({total}) + {divisor}) // nullif(2 * {divisor}, 0)) / {10**decimals}"
    return f"if(abs(mean({value})) < 1e15, {exact_mean}, mean({value}))"


def summary_by_type(alerts: str) -> str:
    """Build the query that aggregates the stored alerts in `alerts` by fraud type."""
    return f"""
    SELECT fraud_type, n AS total_frauds, risk AS avg_risk_score, highest AS max_risk_score,
           money AS total_amount_blocked, earliest AS first_seen, latest AS last_seen
    FROM {_report_aggregates("fraud_type", alerts=alerts)} ORDER BY n DESC, fraud_type"""


_MINUTE = "time_bucket(INTERVAL 1 MINUTE, created_at) AS time"
_CHART_RANGE = (
    f"{_created_within('30 minutes')} AND created_at <= TIMESTAMP '2024-01-02 12:00:00'"
)
_BY_AGE = f"(SELECT *, row_number() OVER (ORDER BY created_at DESC, fraud_id) AS age FROM {ALERTS})"

FRAUD_SUMMARY_BY_TYPE = summary_by_type(ALERTS)

FRAUD_BY_ACCOUNT = f"""
SELECT account_id, n AS fraud_count, highest AS max_risk, money AS total_flagged_amount, kinds AS fraud_types,
       latest AS last_fraud_at
FROM {_report_aggregates("account_id")} ORDER BY n DESC, account_id NULLS LAST
"""

TOP_FRAUD_ACCOUNTS = f"""
SELECT account_id, n AS fraud_count, highest AS max_risk, money_to_the_cent AS total_blocked_usd,
       list_aggregate(kinds, 'string_agg', ', ') AS fraud_types
FROM {_report_aggregates("account_id")} ORDER BY n DESC, account_id NULLS LAST LIMIT 10
"""

HOURLY_FRAUD_STATS = f"""
SELECT time AS minute_bucket, n AS fraud_count, accounts AS unique_accounts, risk AS avg_risk, money AS amount_blocked
FROM {_report_aggregates(_MINUTE, _created_within("24 hours"))} ORDER BY time
"""

TRANSACTION_HEALTH = f"""
SELECT count(fraud_id) FILTER (recent) AS frauds_last_hour,
       count(*) FILTER (recent AND fraud_id IS NULL) AS valid_last_hour,
       mean(risk_score) FILTER (recent) AS avg_risk_last_hour,
       max(created_at) FILTER (fraud_id IS NOT NULL) AS last_fraud_detected
FROM (SELECT *, {_created_within("1 hour")} AS recent FROM (FROM {ALERTS} UNION ALL BY NAME FROM {ACCEPTED}))
"""

TOTAL_FRAUDS = f"SELECT count(*) AS value FROM {ALERTS}"
TOTAL_VALID = f"SELECT count(*) AS value FROM {ACCEPTED}"
RECENT_AVG_RISK = f"SELECT {_rounded_mean('risk_score', 1)} AS value FROM {ALERTS} WHERE {_created_within('5 minutes')}"

DASHBOARD_REFRESH = f"""
SELECT ({TOTAL_FRAUDS}) AS total_frauds, ({TOTAL_VALID}) AS total_valid, ({RECENT_AVG_RISK}) AS recent_avg_risk
"""

FRAUD_PER_MINUTE_BY_TYPE = f"""
SELECT time, fraud_type AS metric, n AS value FROM {_report_aggregates(f"{_MINUTE}, fraud_type", _CHART_RANGE)} ORDER BY ALL
"""

RISK_TIMELINE = f"""
SELECT time, risk AS avg_risk, highest AS max_risk, lowest AS min_risk
FROM {_report_aggregates(_MINUTE, _CHART_RANGE)} ORDER BY time
"""

FRAUD_TYPE_DISTRIBUTION = f"""
SELECT fraud_type AS metric, n AS value FROM {_report_aggregates("fraud_type")} ORDER BY n DESC, metric
"""

FRAUD_BY_TYPE_LAST_HOUR = f"""
SELECT fraud_type AS metric, n AS value FROM {_report_aggregates("fraud_type", _created_within("1 hour"))} ORDER BY n DESC, metric
"""

FRAUD_BY_CURRENCY = f"""
SELECT ifnull(currency, 'UNKNOWN') AS currency, n AS count, money_to_the_cent AS total_amount
FROM {_report_aggregates("currency")} ORDER BY n DESC, 1
"""

FRAUD_STATS = f"""
SELECT fraud_type, count(*) AS count, {_rounded_mean("risk_score", 1)} AS avg_risk FROM {ALERTS} GROUP BY ALL ORDER BY 2 DESC, 1
"""

VALID_STATS = f"""
SELECT count(*) AS total_valid, {_rounded_mean("amount", 2)} AS avg_amount, max(created_at) AS last_processed FROM {ACCEPTED}
"""

LATEST_ALERTS = f"""
SELECT * EXCLUDE (detected_at, original_ts, created_at, age), detected_at FROM {_BY_AGE} WHERE age <= 50 ORDER BY age
"""

RECENT_FRAUDS = f"""
SELECT account_id, amount, fraud_type, risk_score, detected_at FROM {_BY_AGE} WHERE age <= 20 ORDER BY age
"""
