"""DuckDB SQL reference queries that compute the streaming jobs' final output in batch over the full tables."""

from paysieve.plans.audits_sql import DETECTION_TIME
from paysieve.plans.messages_sql import PARSE_TRANSACTIONS, USABLE_ALERT_MESSAGES
from paysieve.plans.metrics_sql import (
    ANOMALY_RATE,
    INGEST_STEPS,
    LATENCY_QUANTILES,
    THROUGHPUT_BY_TYPE,
)
from paysieve.plans.reports_sql import FRAUD_BY_ACCOUNT
from paysieve.plans.screening_sql import (
    DECODED_TRANSACTIONS,
    VELOCITY_ALERTS,
    alerts,
    delivered,
    screened,
)
from paysieve.plans.tables_sql import BLOCKED_ACCOUNTS, SENDS, TX_MESSAGES

STREAM_SOURCE = PARSE_TRANSACTIONS
STREAM_VELOCITY_ALERTS = VELOCITY_ALERTS
STREAM_FRAUD_BY_ACCOUNT = FRAUD_BY_ACCOUNT
INGEST_MONITOR_STREAM = INGEST_STEPS

SCREEN_STREAM = f"""
WITH stored AS MATERIALIZED ({delivered(DECODED_TRANSACTIONS)})
FROM stored
UNION ALL
SELECT * REPLACE ('alert_topic' AS sink, NULL AS created_at) FROM stored WHERE stored.sink = 'fraud_records'
"""

SCREEN_STREAM_RESUME = delivered(DECODED_TRANSACTIONS, with_history=True)

STREAM_RULE_ALERTS = f"SELECT * EXCLUDE (arrival_ts) FROM {alerts(DECODED_TRANSACTIONS)} WHERE fraud_type <> 'VELOCITY_FRAUD'"

STREAM_BLOCKED_ACCOUNTS = f"""
SELECT row_id, arrival_ts, transaction_id, account_id, amount,
       if(starts_with(account_id, 'ACC_BLACKLIST_'), 'prefix', 'list') AS matched_by
FROM {DECODED_TRANSACTIONS} t
WHERE starts_with(account_id, 'ACC_BLACKLIST_')
   OR EXISTS (FROM {BLOCKED_ACCOUNTS} l WHERE l.account_id = t.account_id AND (listed_at IS NULL OR listed_at <= arrival_ts))
"""

STREAM_ARCHIVE_MESSAGES = (
    f"SELECT *, arrival_ts::DATE AS arrival_date FROM {TX_MESSAGES}"
)

STREAM_DISTINCT_ALERTS = (
    f"SELECT DISTINCT * EXCLUDE (row_id, arrival_ts) FROM ({USABLE_ALERT_MESSAGES})"
)

STREAM_ALERTS_PER_MINUTE = f"""
SELECT date_trunc('minute', {DETECTION_TIME}) AS minute_start, fraud_type, count(DISTINCT fraud_id) AS alerts,
       max(risk_score) AS max_risk
FROM ({USABLE_ALERT_MESSAGES}) WHERE minute_start IS NOT NULL GROUP BY ALL
"""

STREAM_DETECTION_QUALITY = f"""
SELECT date_trunc('hour', t.arrival_ts) AS hour_start,
       count(*) FILTER (alerted AND tx_type <> 'normal') AS caught,
       count(*) FILTER (alerted AND tx_type = 'normal') AS false_alarms,
       count(*) FILTER (NOT alerted AND tx_type <> 'normal') AS missed,
       count(*) FILTER (NOT alerted AND tx_type = 'normal') AS passed,
       caught / nullif(caught + false_alarms, 0) AS alert_precision, caught / nullif(caught + missed, 0) AS alert_recall
FROM {screened()} t JOIN {SENDS} s USING (row_id)
WHERE abs(epoch_us(t.arrival_ts) - epoch_us(s.arrival_ts)) <= 600000000 GROUP BY hour_start
"""

STREAM_SENDER_PANELS = f"""
SELECT 'throughput' AS panel, window_start, tx_type AS series, sends AS samples, tps AS value
FROM ({THROUGHPUT_BY_TYPE})
UNION ALL
SELECT 'anomaly_rate', window_start, 'all', sends, anomaly_pct FROM ({ANOMALY_RATE})
UNION ALL
SELECT 'latency', window_start, unnest(['p50', 'p99']), samples, unnest([p50_s, p99_s]) FROM ({LATENCY_QUANTILES})
"""
