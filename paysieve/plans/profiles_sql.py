"""DuckDB SQL equivalents of the account, merchant and segment profile queries."""

from paysieve.plans.screening_sql import screened

ACCOUNT_RISK_PROFILE = """
SELECT *, rank() OVER (ORDER BY alert_share DESC, alerts DESC) AS risk_rank
FROM (SELECT account_id, ifnull(f.n, 0) AS alerts, ifnull(v.n, 0) AS accepted, ifnull(f.money, 0) AS flagged_amount,
             ifnull(v.money, 0) AS accepted_amount, max_risk, alerts / (alerts + accepted) AS alert_share
      FROM (SELECT account_id, count(*) AS n, sum(abs(amount)) AS money, max(risk_score) AS max_risk
            FROM fraud_records GROUP BY ALL) f
      FULL JOIN (SELECT account_id, count(*) AS n, sum(abs(amount)) AS money FROM valid_transactions GROUP BY ALL) v
      USING (account_id) WHERE account_id <> '')
"""

MERCHANT_ALERT_RATES = f"""
SELECT merchant, count(*) AS tx_count, count(fraud_type) AS alerts, alerts / tx_count AS alert_rate,
       count(DISTINCT account_id) FILTER (alerted AND account_id <> '') AS alerted_accounts,
       ifnull(sum(abs(amount)) FILTER (alerted), 0) AS flagged_amount,
       first(fraud_type ORDER BY same_type DESC, fraud_type) FILTER (alerted) AS top_fraud_type
FROM (SELECT *, count(*) OVER (PARTITION BY merchant, fraud_type) AS same_type FROM {screened()}) GROUP BY merchant
"""

ALERT_RATE_BY_SEGMENT = f"""
SELECT merchant_category, location_country, card_type, is_online, count(*) AS tx_count, count(fraud_type) AS alerts,
       alerts / tx_count AS alert_rate, avg(risk_score) FILTER (alerted) AS avg_risk
FROM {screened()} GROUP BY CUBE (merchant_category, location_country, card_type, is_online) HAVING count(*) > 0
"""
