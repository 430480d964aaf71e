"""DuckDB SQL equivalents of the producer metric queries."""

from paysieve.plans.tables_sql import ALERTS, SENDS

_STEPS = f"(SELECT *, time_bucket(INTERVAL 5 SECONDS, arrival_ts) AS step_start FROM {SENDS})"


def _explode_windows(seconds: int) -> str:
    """Build a subquery that explodes each send into one row per sliding window containing it."""
    return f"(SELECT *, step_start - to_seconds(unnest(range(0, {seconds}, 5))) AS window_start FROM {_STEPS})"


THROUGHPUT_BY_TYPE = f"""
SELECT window_start, tx_type, count(*) AS sends, count(*) / 30 AS tps FROM {_explode_windows(30)} GROUP BY ALL
"""

THROUGHPUT_BY_CLASS = f"""
SELECT window_start, count(*) FILTER (tx_type = 'normal') / 30 AS normal_tps,
       count(*) FILTER (tx_type <> 'normal') / 30 AS anomalous_tps, count(*) / 30 AS total_tps
FROM {_explode_windows(30)} GROUP BY window_start
"""

ANOMALY_RATE = f"""
SELECT window_start, count(*) AS sends, count(*) FILTER (tx_type <> 'normal') AS anomalies,
       100 * anomalies / sends AS anomaly_pct
FROM {_explode_windows(60)} GROUP BY window_start
"""

LATENCY_QUANTILES = f"""
WITH buckets AS (
    SELECT lag(high, 1, 0) OVER (ORDER BY high) AS low, high
    FROM unnest([0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 'nan'::DOUBLE]) AS bounds(high)),
filled AS (
    SELECT window_start, low, high, count(*) AS n
    FROM {_explode_windows(60)} JOIN buckets ON latency_s <= high AND (latency_s > low OR low = 0) GROUP BY ALL),
summed AS (
    SELECT *, if(isnan(high), 0, high - low) AS width, sum(n) OVER (PARTITION BY window_start)::BIGINT AS samples,
           sum(n) OVER (PARTITION BY window_start ORDER BY high)::BIGINT AS reached
    FROM filled)
SELECT window_start, samples,
       arg_min(low + width * (0.5 * samples - reached + n) / n, low) FILTER (reached >= 0.5 * samples) AS p50_s,
       arg_min(low + width * (0.99 * samples - reached + n) / n, low) FILTER (reached >= 0.99 * samples) AS p99_s
FROM summed GROUP BY ALL
"""

INGEST_STEPS = f"""
SELECT step_start, count(*) AS sends, count(*) / 5 AS tps, count(*) FILTER (is_error) AS errors,
       last(queue_size ORDER BY arrival_ts, row_id) FILTER (queue_size IS NOT NULL) AS queue_size
FROM {_STEPS} GROUP BY step_start
"""

PRODUCE_ERRORS = f"""
SELECT step_start, errors, sum(errors) OVER (ORDER BY step_start)::BIGINT AS total_errors FROM ({INGEST_STEPS})
"""

QUEUE_DEPTH = f"SELECT step_start, queue_size FROM ({INGEST_STEPS})"
CURRENT_TPS = f"SELECT step_start, sends, tps FROM ({INGEST_STEPS})"

DASHBOARD_ALARM_PERIODS = f"""
WITH readings AS (
    SELECT 'tps' AS panel, window_start, total_tps AS figure, 500 AS yellow, 2000 AS red FROM ({THROUGHPUT_BY_CLASS})
    UNION ALL
    SELECT 'anomaly_pct', window_start, anomaly_pct, 15, 30 FROM ({ANOMALY_RATE})
    UNION ALL
    SELECT 'avg_risk', window_start, (20 * sum(risk_score) + count(*)) // (2 * count(*)) / 10, 50, 80
    FROM (SELECT risk_score, time_bucket(INTERVAL 5 SECONDS, created_at) - to_seconds(unnest(range(0, 300, 5)))
          FROM {ALERTS} WHERE risk_score IS NOT NULL) AS scores(risk_score, window_start)
    GROUP BY window_start),
coloured AS (
    SELECT *, if(figure >= red, 'red', 'yellow') AS level,
           window_start > lag(window_start) OVER (PARTITION BY panel, figure >= red ORDER BY window_start)
                          + INTERVAL 5 SECONDS AS opens
    FROM readings WHERE figure >= yellow)
SELECT panel, min(window_start) AS first_window, max(window_start) AS last_window, level, count(*) AS windows,
       max(figure) AS peak
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY panel, level ORDER BY window_start) AS run FROM coloured)
GROUP BY panel, level, run
"""
