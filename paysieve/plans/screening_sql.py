"""DuckDB SQL reference implementations of the screening queries.

These are written by hand rather than generated from the rule definitions, so they don't inherit bugs from them.
"""

from paysieve.plans.messages_sql import PARSE_TRANSACTIONS, USABLE_ALERT_MESSAGES
from paysieve.plans.reports_sql import summary_by_type
from paysieve.plans.tables_sql import (
    ACCEPTED,
    ALERTS,
    ARRIVAL_MS,
    BLOCKED_ACCOUNTS,
    TRANSACTIONS,
)

DECODED_TRANSACTIONS = f"({PARSE_TRANSACTIONS})"


def flagged(
    source: str = TRANSACTIONS, high_amount: int = 10000, late_hours: int = 1
) -> str:
    """Build a subquery that replaces nulls in the `source` transactions and adds the eleven rule flags."""
    return rf"""(
    SELECT *,
           transaction_id = '' OR account_id = '' AS flag_missing_fields,
           starts_with(account_id, 'ACC_BLACKLIST_') AS flag_blacklisted,
           amount <= 0 AS flag_negative_amount,
           length(account_id) < 3 OR regexp_matches(translate(account_id, '-._', ''), '[ [:punct:]]')
               AS flag_invalid_account_fmt,
           amount BETWEEN 9000 AND 9999.99::DOUBLE AS flag_structuring,
           amount > {high_amount} AS flag_high_amount,
           upper(currency) NOT IN ('AED', 'AUD', 'CAD', 'CHF', 'CNY', 'DKK', 'EUR', 'GBP', 'HKD', 'IRR', 'JPY', 'NOK',
                                   'NZD', 'SAR', 'SEK', 'SGD', 'TRY', 'USD') AS flag_invalid_currency,
           regexp_full_match(merchant, '[\p{{Z}}\x09-\x0D\x1C-\x1F\x85]*')
               OR regexp_matches(lower(merchant), 'adult|bitcoin|casino|crypto|gambling|loan shark|lottery|pawn|payday')
               AS flag_suspicious_merchant,
           ts::HUGEINT - {ARRIVAL_MS} > 300000 AS flag_future_timestamp,
           is_online AND amount IN (500, 1000, 2000, 3000, 5000, 10000) AS flag_round_online,
           {ARRIVAL_MS} - ts::HUGEINT > {late_hours} * 3600000 AS flag_late_transaction
    FROM (SELECT row_id, arrival_ts, ifnull(COLUMNS('^(transaction|account)_id$'), ''),
                 if(amount IS NULL OR isnan(amount), 0, amount) AS amount,
                 ifnull(COLUMNS('^(currency|merchant)'), ''), ifnull(ts, 0) AS ts,
                 ifnull(COLUMNS('^(location|ip|device|card)_'), ''), is_online IS TRUE AS is_online
          FROM {source}))"""


def screened(
    source: str = TRANSACTIONS, window_seconds: int = 60, **thresholds: int
) -> str:
    """Extend the `flagged` subquery with the matching rules (`fired`), verdict and velocity count (0 if ineligible)."""
    return rf"""(
    WITH spelt AS (
        SELECT *, NOT flag_missing_fields AND amount > 0 AS eligible,
               CASE WHEN isinf(amount) THEN replace(amount::VARCHAR, 'inf', 'Infinity')
                    WHEN amount = 0 OR (abs(amount) >= 0.001 AND abs(amount) < 1e7) THEN amount::VARCHAR
                    ELSE regexp_replace(printf('%.14e', amount), '(\.\d+?)0*e\+?(-?)0?', '\1E\2') END AS amount_text
        FROM {flagged(source, **thresholds)})
    SELECT *,
           list_where([
               {{label: 'MISSING_REQUIRED_FIELDS', score: 95, why: 'Missing transaction_id or account_id'}},
               {{label: 'BLACKLISTED_ACCOUNT', score: 100, why: printf('Blacklisted account: %s', account_id)}},
               {{label: 'INVALID_AMOUNT', score: 90, why: printf('Invalid amount: %s', amount_text)}},
               {{label: 'INVALID_ACCOUNT_FORMAT', score: 85, why: printf('Malformed account ID: %s', account_id)}},
               {{label: 'STRUCTURING', score: 80,
                why: printf('Structuring: amount %s just below 10000 threshold', amount_text)}},
               {{label: 'HIGH_AMOUNT', score: 75,
                why: printf('Amount %s exceeds high-value threshold of 10000', amount_text)}},
               {{label: 'INVALID_CURRENCY', score: 70, why: printf('Unknown currency code: %s', currency)}},
               {{label: 'SUSPICIOUS_MERCHANT', score: 65, why: printf('Suspicious merchant: %s', merchant)}},
               {{label: 'FUTURE_TIMESTAMP', score: 60, why: printf('Future timestamp detected: ts=%d', ts)}},
               {{label: 'ROUND_NUMBER_ONLINE', score: 55,
                why: printf('Suspicious round amount %s in online transaction', amount_text)}},
               {{label: 'LATE_TRANSACTION', score: 40, why: printf('Late transaction: older than 1 hour, ts=%d', ts)}}
           ], list_value(*COLUMNS('^flag_'))) AS fired,
           len(fired) > 0 AS alerted, fired[1].label AS fraud_type, fired[1].why AS fraud_reason,
           ifnull(list_min([rule.score FOR rule IN fired]), 0) AS risk_score,
           if(eligible, count(*) OVER (PARTITION BY eligible, account_id ORDER BY epoch_us(arrival_ts)
                                       RANGE {window_seconds * 10**6} PRECEDING), 0) AS tx_count_window
    FROM spelt)"""


def alerts(source: str = TRANSACTIONS) -> str:
    """Build a subquery of the rule and velocity alerts for `source`, including `row_id` and `arrival_ts`."""
    return f"""(
    WITH verdicts AS MATERIALIZED {screened(source)}
    SELECT row_id, arrival_ts, md5(concat_ws(':', kind, row_id, epoch_us(arrival_ts)))::UUID::VARCHAR AS fraud_id,
           transaction_id, account_id, amount, currency, merchant, fraud_type, fraud_reason,
           strftime(arrival_ts, '%Y-%m-%d %H:%M:%S.%g') AS detected_at, risk_score, ts AS original_ts
    FROM (SELECT 'rule' AS kind, * FROM verdicts WHERE alerted
          UNION ALL
          SELECT 'velocity', * REPLACE ('VELOCITY_FRAUD' AS fraud_type, 85 AS risk_score,
              printf('Account %s made %d transactions within 60s (limit=5)', account_id, tx_count_window)
              AS fraud_reason)
          FROM verdicts WHERE tx_count_window > 5))"""


def clean(source: str = TRANSACTIONS) -> str:
    """Build a subquery of the `source` rows that match no rule, including `row_id` and `arrival_ts`."""
    return f"""(
    SELECT row_id, arrival_ts, transaction_id, account_id, amount, currency, merchant, merchant_category,
           location_country, card_type, is_online, strftime(arrival_ts, '%Y-%m-%d %H:%M:%S.%g') AS processed_at, ts
    FROM {screened(source)} WHERE NOT alerted)"""


def upserted(target: str, updates: str, key: str) -> str:
    """Build a subquery of the `target` table after upserting `updates` by `key` in arrival order."""
    return f"""(
    WITH written AS (
        SELECT * EXCLUDE (row_id, arrival_ts), min(arrival_ts) OVER (PARTITION BY {key}) AS created_at FROM {updates}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY arrival_ts DESC, row_id DESC) = 1)
    SELECT w.* REPLACE (ifnull(s.created_at, w.created_at) AS created_at)
    FROM written w LEFT JOIN {target} s USING ({key})
    UNION ALL BY NAME
    SELECT * FROM {target} ANTI JOIN written USING ({key}))"""


def delivered(source: str, with_history: bool = False) -> str:
    """Build a query that unions both result tables into a common schema after screening and loading `source`."""
    accepted = upserted(
        f"(FROM {ACCEPTED} WHERE {with_history})", clean(source), "transaction_id"
    )
    return f"""
    SELECT 'fraud_records' AS sink, transaction_id, account_id, amount, currency, merchant, original_ts AS ts,
           fraud_type, fraud_reason, risk_score, detected_at AS stamped_at, ifnull(created_at, arrival_ts) AS created_at
    FROM (FROM {ALERTS} WHERE {with_history} UNION ALL BY NAME FROM {alerts(source)})
    UNION ALL BY NAME
    SELECT 'valid_transactions' AS sink, transaction_id, account_id, amount, currency, merchant, ts,
           processed_at AS stamped_at, created_at
    FROM {accepted}"""


FLAG_TRANSACTIONS = f"SELECT * FROM {flagged()}"
NORMALIZE_TRANSACTIONS = f"SELECT * NOT LIKE 'flag%' FROM {flagged()}"

RULE_MISSING_FIELDS = (
    f"SELECT row_id, transaction_id, account_id, flag_missing_fields FROM {flagged()}"
)
RULE_BLACKLISTED = f"SELECT row_id, account_id, flag_blacklisted FROM {flagged()}"
RULE_INVALID_AMOUNT = f"SELECT row_id, amount, flag_negative_amount FROM {flagged()}"
RULE_INVALID_ACCOUNT_FORMAT = (
    f"SELECT row_id, account_id, flag_invalid_account_fmt FROM {flagged()}"
)
RULE_STRUCTURING = f"SELECT row_id, amount, flag_structuring FROM {flagged()}"
RULE_HIGH_AMOUNT = f"SELECT row_id, amount, flag_high_amount FROM {flagged()}"
RULE_INVALID_CURRENCY = (
    f"SELECT row_id, currency, flag_invalid_currency FROM {flagged()}"
)
RULE_SUSPICIOUS_MERCHANT = (
    f"SELECT row_id, merchant, flag_suspicious_merchant FROM {flagged()}"
)
RULE_FUTURE_TIMESTAMP = (
    f"SELECT row_id, arrival_ts, ts, flag_future_timestamp FROM {flagged()}"
)
RULE_ROUND_ONLINE = (
    f"SELECT row_id, amount, is_online, flag_round_online FROM {flagged()}"
)
RULE_LATE_TRANSACTION = (
    f"SELECT row_id, arrival_ts, ts, flag_late_transaction FROM {flagged()}"
)

CLASSIFY_FRAUD = f"SELECT row_id, fraud_type FROM {screened()}"
FRAUD_REASON = f"SELECT row_id, fraud_reason FROM {screened()}"
RISK_SCORE = f"SELECT row_id, risk_score FROM {screened()}"

ALL_ALERTS = f"SELECT * EXCLUDE (arrival_ts) FROM {alerts()}"
RULE_ALERTS = f"{ALL_ALERTS} WHERE fraud_type <> 'VELOCITY_FRAUD'"
VELOCITY_ALERTS = f"{ALL_ALERTS} WHERE fraud_type = 'VELOCITY_FRAUD'"
CLEAN_TRANSACTIONS = f"SELECT * EXCLUDE (arrival_ts) FROM {clean()}"

SQL_FUNCTIONS = f"""
SELECT row_id, flag_blacklisted AS is_blacklisted, NOT flag_invalid_currency AS is_valid_currency,
       flag_suspicious_merchant AS is_suspicious_merchant, flag_late_transaction AS is_late_transaction,
       flag_future_timestamp AS is_future_timestamp, amount IN (500, 1000, 2000, 3000, 5000, 10000) AS is_round_amount,
       flag_invalid_account_fmt AS is_invalid_account_format, risk_score
FROM {screened()}
"""

VELOCITY_COUNTS = f"""
SELECT row_id, transaction_id, account_id, amount, currency, merchant, ts, tx_count_window
FROM {screened()} WHERE eligible
"""

VELOCITY_EPISODES = f"""
WITH marked AS (
    SELECT *, arrival_ts > lag(arrival_ts) OVER (PARTITION BY account_id ORDER BY arrival_ts)
                           + INTERVAL 60 SECONDS AS opens
    FROM {screened()} WHERE tx_count_window > 5)
SELECT account_id, min(arrival_ts) AS started_at, max(arrival_ts) AS ended_at, count(*) AS alerts,
       max(tx_count_window) AS peak_count, sum(amount) AS total_amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY arrival_ts) AS episode FROM marked)
GROUP BY account_id, episode
"""

VELOCITY_CONTEXT = f"""
SELECT row_id, account_id, count(*) OVER past_hour AS tx_count_hour, sum(amount) OVER past_hour AS amount_hour,
       count(DISTINCT nullif(location_country, '')) OVER past_hour AS countries_hour,
       (epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER in_order)) // 1000 AS gap_ms
FROM {screened()} WHERE eligible
WINDOW past_hour AS (PARTITION BY account_id ORDER BY arrival_ts RANGE INTERVAL 1 HOUR PRECEDING),
       in_order AS (PARTITION BY account_id ORDER BY arrival_ts, row_id)
"""

RESCREEN_BLOCKED_ACCOUNTS = f"""
SELECT transaction_id, account_id, amount, currency, created_at,
       bool_or(listed_at IS NULL OR listed_at <= created_at) AS after_listing
FROM {ACCEPTED} JOIN {BLOCKED_ACCOUNTS} USING (account_id) GROUP BY ALL
"""

SCREEN_BACKFILL = delivered(TRANSACTIONS)

MESSAGES_TO_FRAUD_SUMMARY = summary_by_type(
    f"(SELECT *, arrival_ts AS created_at FROM {alerts(DECODED_TRANSACTIONS)})"
)

UPSERT_FRAUD_RECORDS = "SELECT * FROM " + upserted(
    ALERTS, f"({USABLE_ALERT_MESSAGES})", "fraud_id"
)
UPSERT_VALID_TRANSACTIONS = "SELECT * FROM " + upserted(
    ACCEPTED, clean(), "transaction_id"
)

LOAD_RESULTS_BY_DATE = f"""
WITH stored AS (
    SELECT 'fraud_records' AS sink, created_at, amount, false AS is_new, false AS is_rewritten FROM {ALERTS}
    UNION ALL
    SELECT 'fraud_records', arrival_ts, amount, true, false FROM {alerts()}
    UNION ALL
    SELECT 'valid_transactions', created_at, amount, transaction_id NOT IN (SELECT transaction_id FROM {ACCEPTED}),
           transaction_id IN (SELECT transaction_id FROM {clean()})
    FROM ({UPSERT_VALID_TRANSACTIONS}))
SELECT sink, created_at::DATE AS created_date, count(*) AS row_count, count(*) FILTER (is_new) AS added,
       count(*) FILTER (is_rewritten AND NOT is_new) AS overwritten,
       ifnull(sum(abs(amount)) FILTER (isfinite(amount)), 0) AS total_amount, max(created_at) AS last_created
FROM stored GROUP BY ALL
"""
