"""DuckDB SQL reference implementations of the backtests and what-if analyses."""

from paysieve.plans.screening_sql import clean, screened

LABELS = "(SELECT row_id, tx_type FROM produce_log)"

_RULE_NAMES = """['MISSING_REQUIRED_FIELDS', 'BLACKLISTED_ACCOUNT', 'INVALID_AMOUNT', 'INVALID_ACCOUNT_FORMAT',
    'STRUCTURING', 'HIGH_AMOUNT', 'INVALID_CURRENCY', 'SUSPICIOUS_MERCHANT', 'FUTURE_TIMESTAMP', 'ROUND_NUMBER_ONLINE',
    'LATE_TRANSACTION']"""

BACKTEST_RULES = f"""
SELECT tx_type, outcome, count(*) AS tx_count, count(*) / sum(count(*)) OVER (PARTITION BY tx_type) AS share
FROM (SELECT row_id, ifnull(fraud_type, if(tx_count_window > 5, 'VELOCITY_FRAUD', 'CLEAN')) AS outcome FROM {screened()})
LEFT JOIN {LABELS} USING (row_id) GROUP BY tx_type, outcome
"""

RULE_HIT_STATS = f"""
SELECT rule, count(row_id) AS fired, count(*) FILTER (fraud_type = rule) AS won, count(*) FILTER (hits = 1) AS sole,
       count(DISTINCT account_id) AS accounts
FROM (SELECT unnest({_RULE_NAMES}) AS rule)
LEFT JOIN (SELECT row_id, account_id, fraud_type, len(fired) AS hits, unnest(fired).label AS rule FROM {screened()})
USING (rule) GROUP BY rule
"""

RULE_OVERLAP = f"""
WITH rules AS (SELECT unnest({_RULE_NAMES} || ['VELOCITY_FRAUD']) AS rule),
pairs AS (SELECT a.rule AS rule_a, b.rule AS rule_b FROM rules a JOIN rules b ON a.rule < b.rule),
hits AS (SELECT [hit.label FOR hit IN fired] || [if(tx_count_window > 5, 'VELOCITY_FRAUD', '')] AS labels
         FROM {screened()})
SELECT rule_a, rule_b, count(*) FILTER (list_has_all(labels, [rule_a, rule_b])) AS both_fired,
       count(*) FILTER (list_has_any(labels, [rule_a, rule_b])) AS either_fired,
       both_fired / nullif(either_fired, 0) AS overlap
FROM pairs LEFT JOIN hits ON true GROUP BY rule_a, rule_b
"""

RISK_SCORE_MODES = f"""
SELECT fraud_type, risk_score AS min_score, list_max([hit.score FOR hit IN fired]) AS max_score, count(*) AS alerts,
       sum(abs(amount)) AS total_amount
FROM {screened()} WHERE alerted GROUP BY ALL
"""

_COUNTS_BY_WINDOW = " UNION ALL ".join(
    f"SELECT {seconds} AS seconds, row_id, account_id, tx_count_window FROM {screened(window_seconds=seconds)}"
    for seconds in (30, 60, 300)
)

VELOCITY_LIMIT_SWEEP = f"""
SELECT window_seconds, max_transactions, count(row_id) AS alerts, count(DISTINCT account_id) AS accounts,
       count(*) FILTER (tx_type = 'velocity_burst') AS burst_alerts,
       count(*) FILTER (tx_type = 'normal') AS normal_alerts
FROM (SELECT window_seconds, unnest([3, 5, 10, 20]) AS max_transactions FROM unnest([30, 60, 300]) AS w(window_seconds))
LEFT JOIN (FROM ({_COUNTS_BY_WINDOW}) LEFT JOIN {LABELS} USING (row_id))
       ON seconds = window_seconds AND tx_count_window > max_transactions
GROUP BY ALL
"""

_VERDICT_COLUMNS = (
    "row_id, ifnull(fraud_type, 'CLEAN') AS label, risk_score, tx_count_window"
)

RESCREEN_CHANGED_SETTINGS = f"""
SELECT row_id, o.label AS old_type, n.label AS new_type, o.risk_score AS old_score, n.risk_score AS new_score,
       o.tx_count_window > 5 AS old_velocity, n.tx_count_window > 8 AS new_velocity
FROM (SELECT {_VERDICT_COLUMNS} FROM {screened()}) o
JOIN (SELECT {_VERDICT_COLUMNS} FROM {screened(window_seconds=120, high_amount=5000, late_hours=6)}) n USING (row_id)
WHERE (old_type, old_score, old_velocity) <> (new_type, new_score, new_velocity)
"""

MISSED_ANOMALY_PATTERNS = f"""
WITH passed AS (FROM {clean()} JOIN {LABELS} USING (row_id))
SELECT currency, merchant_category, location_country, card_type, is_online, count(*) AS tx_count,
       count(*) FILTER (tx_type <> 'normal') AS missed, missed / tx_count AS missed_share
FROM passed GROUP BY CUBE (currency, merchant_category, location_country, card_type, is_online)
HAVING grouping(currency, merchant_category, location_country, card_type, is_online) < 31
   AND missed >= 3 AND 2 * missed >= tx_count
   AND 100 * missed >= (SELECT count(*) FROM passed WHERE tx_type <> 'normal')
"""
