"""DuckDB SQL equivalent of the amount threshold search, the only learned result that is exact."""

from paysieve.plans.screening_sql import flagged
from paysieve.plans.tuning_sql import LABELS

LEARN_AMOUNT_THRESHOLD = f"""
WITH taken AS (
    SELECT upper(currency) AS currency, amount, tx_type FROM {flagged()} JOIN {LABELS} USING (row_id)
    WHERE amount > 0 AND isfinite(amount) AND NOT flag_invalid_currency AND tx_type IN ('high_amount', 'normal')),
candidates AS (
    SELECT currency, amount AS threshold, count(*) FILTER (tx_type = 'high_amount') OVER above AS caught,
           count(*) FILTER (tx_type = 'normal') OVER above AS false_alarms,
           count(*) FILTER (tx_type = 'high_amount') OVER (PARTITION BY currency ORDER BY amount) AS missed
    FROM (FROM taken UNION ALL SELECT DISTINCT currency, 0, NULL FROM taken)
    WINDOW above AS (PARTITION BY currency ORDER BY amount GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT *, 2 * caught / (2 * caught + false_alarms + missed) AS f1 FROM candidates WHERE caught + missed > 0
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY f1 DESC, threshold DESC) = 1
"""
