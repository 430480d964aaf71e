"""DuckDB SQL equivalents of the audit queries."""

from paysieve.plans.messages_sql import USABLE_ALERT_MESSAGES
from paysieve.plans.screening_sql import DECODED_TRANSACTIONS, screened
from paysieve.plans.tables_sql import (
    ACCEPTED,
    ALERT_MESSAGES,
    ALERTS,
    ARRIVAL_MS,
    SENDS,
    TRANSACTIONS,
    TX_MESSAGES,
)

# `detected_at` parsed as a timestamp, or NULL if it does not round-trip through the expected format.
DETECTION_TIME = """if(strftime(try_cast(detected_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = detected_at
    AND length(detected_at) = 23, try_cast(detected_at AS TIMESTAMP), NULL)"""

RECONCILE_SCREENING = f"""
WITH verdicts AS (
    SELECT row_id, alerted, tx_count_window,
           row_number() OVER (PARTITION BY alerted, transaction_id ORDER BY arrival_ts, row_id) AS nth
    FROM {screened(DECODED_TRANSACTIONS)})
SELECT date_trunc('hour', arrival_ts) AS hour_start, count(*) AS messages, count(*) FILTER (alerted IS NULL) AS dropped,
       count(*) FILTER (alerted) AS rule_alerts, count(*) FILTER (tx_count_window > 5) AS velocity_alerts,
       count(*) FILTER (NOT alerted) AS clean_rows, count(*) FILTER (NOT alerted AND nth = 1) AS inserts,
       count(*) FILTER (NOT alerted AND nth > 1) AS overwrites
FROM {TX_MESSAGES} LEFT JOIN verdicts USING (row_id) GROUP BY ALL
"""

RECONCILE_ALERT_TOPIC = f"""
WITH topic AS (
    SELECT * EXCLUDE (row_id, arrival_ts), count(*) OVER (PARTITION BY fraud_id) AS deliveries
    FROM ({USABLE_ALERT_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY fraud_id ORDER BY arrival_ts DESC, row_id DESC) = 1),
unmatched AS (SELECT * EXCLUDE (deliveries) FROM topic EXCEPT SELECT * EXCLUDE (created_at) FROM {ALERTS})
SELECT fraud_id, if(fraud_id IN (SELECT fraud_id FROM {ALERTS}), 'differs', 'topic_only') AS status, deliveries
FROM topic SEMI JOIN unmatched USING (fraud_id)
UNION ALL
SELECT fraud_id, 'table_only', 0 FROM {ALERTS} ANTI JOIN topic USING (fraud_id)
WHERE created_at >= (SELECT min(arrival_ts) FROM {ALERT_MESSAGES})
"""

REMOVE_REPLAYED_ALERTS = f"""
SELECT *, count(*) OVER same_alert AS copies FROM {ALERTS}
WINDOW same_alert AS (PARTITION BY transaction_id, account_id, amount, currency, merchant, fraud_type, original_ts)
QUALIFY row_number() OVER (same_alert ORDER BY created_at, fraud_id) = 1
"""

REUSED_TRANSACTION_IDS = f"""
SELECT transaction_id, count(*) AS deliveries,
       count(DISTINCT (account_id, amount, currency, merchant, merchant_category, ts, location_country, location_city,
                       ip_address, device_id, card_type, is_online)) AS versions,
       count(DISTINCT account_id) AS accounts, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       if(versions = 1, 'resent', 'reused') AS kind
FROM {TRANSACTIONS} WHERE transaction_id <> '' GROUP BY transaction_id HAVING count(*) > 1
"""

FLAGGED_YET_VALID = f"""
SELECT transaction_id, v.account_id, v.amount, count(*) AS alerts, max(risk_score) AS max_risk,
       bool_and(fraud_type = 'VELOCITY_FRAUD') AS velocity_only
FROM {ACCEPTED} v JOIN {ALERTS} USING (transaction_id) GROUP BY ALL
"""

ARRIVAL_DELAY_PROFILE = f"""
SELECT hour_start, band, count(*) AS tx_count, count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM (SELECT date_trunc('hour', arrival_ts) AS hour_start, {ARRIVAL_MS} - ts::HUGEINT AS delay,
             CASE WHEN delay IS NULL THEN 'missing' WHEN delay < -300000 THEN 'future' WHEN delay < 0 THEN 'ahead'
                  WHEN delay <= 60000 THEN 'prompt' WHEN delay <= 3600000 THEN 'delayed' ELSE 'late' END AS band
      FROM {TRANSACTIONS})
GROUP BY hour_start, band
"""

ALERT_STORE_LAG = f"""
SELECT hour_start, alerts, alerts - len(lags) AS unreadable, lags[(len(lags) + 1) // 2] AS p50_us,
       lags[(99 * len(lags) + 99) // 100] AS p99_us, lags[-1] AS max_us
FROM (SELECT hour_start, count(*) AS alerts, ifnull(list(lag ORDER BY lag) FILTER (lag IS NOT NULL), []) AS lags
      FROM (SELECT date_trunc('hour', created_at) AS hour_start,
                   epoch_us(created_at) - epoch_us({DETECTION_TIME}) AS lag
            FROM {ALERTS})
      GROUP BY hour_start)
"""

VALIDATE_STORE_LIMITS = f"""
SELECT row_id, field, length(text)::INTEGER AS actual_length, max_length
FROM {screened()}
UNPIVOT (text FOR field IN (transaction_id, account_id, currency, merchant,
                            merchant_category, location_country, card_type))
JOIN (VALUES ('transaction_id', 36, true), ('account_id', 100, true), ('currency', 10, true), ('merchant', 255, true),
             ('merchant_category', 100, false), ('location_country', 10, false), ('card_type', 20, false))
     AS limits(field, max_length, in_alerts) USING (field)
WHERE length(text) > max_length AND (in_alerts OR NOT alerted)
"""

RECONCILE_SEND_LOG = f"""
WITH findings AS (
    SELECT row_id, if(is_error, 'failed', 'lost') AS status FROM {SENDS} ANTI JOIN {TRANSACTIONS} USING (row_id)
    UNION ALL
    SELECT row_id, 'failed_yet_arrived' FROM {SENDS} SEMI JOIN {TRANSACTIONS} USING (row_id) WHERE is_error
    UNION ALL
    SELECT row_id, 'unlogged' FROM {TRANSACTIONS} ANTI JOIN {SENDS} USING (row_id))
SELECT row_id, status, s.arrival_ts AS sent_at, tx_type, t.arrival_ts AS arrived_at, transaction_id, account_id
FROM findings LEFT JOIN {SENDS} s USING (row_id) LEFT JOIN {TRANSACTIONS} t USING (row_id)
"""
