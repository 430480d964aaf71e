"""DuckDB SQL equivalents of the message queries."""

from paysieve.plans.tables_sql import ALERT_MESSAGES, TX_MESSAGES

# DuckDB's JSON parser accepts NaN, infinities and trailing commas, so reject them explicitly outside string literals.
_WELL_FORMED = r"""coalesce(json_valid(payload) AND NOT regexp_matches(
    regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'), false)"""
_IS_OBJECT = rf"({_WELL_FORMED} AND regexp_matches(payload, '^\s*\{{'))"


def _members(messages: str) -> str:
    """Build a subquery of decodable messages, each with a map from JSON key to the type and text of its last value."""
    return f"""(
    WITH objects AS MATERIALIZED (SELECT row_id, arrival_ts, payload FROM {messages} WHERE {_IS_OBJECT}),
    last_values AS (
        SELECT row_id, e.key, arg_max({{'kind': e.type, 'text': e.value ->> '$'}}, e.id) AS member
        FROM objects, json_each(payload) e GROUP BY ALL)
    SELECT row_id, arrival_ts, m FROM objects
    LEFT JOIN (SELECT row_id, map_from_entries(list((key, member))) AS m FROM last_values GROUP BY ALL)
    USING (row_id))"""


def _text_fields(*names: str) -> str:
    return ", ".join(f"m['{name}'].text AS {name}" for name in names)


def _integer_field(name: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract(m['{name}'].text, '^[-+]?[0-9]+$') AS {sql_type}) AS {name}"


_AMOUNT = r"""nullif(nullif(try_cast(
    regexp_extract(m['amount'].text, '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$') AS DOUBLE),
    'inf'::DOUBLE), '-inf'::DOUBLE) AS amount"""

PARSE_TRANSACTIONS = f"""
SELECT row_id, arrival_ts, {_text_fields("transaction_id", "account_id")}, {_AMOUNT},
       {_text_fields("currency", "merchant", "merchant_category")}, {_integer_field("ts", "BIGINT")},
       {_text_fields("location_country", "location_city", "ip_address", "device_id", "card_type")},
       CASE lower(m['is_online'].text) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_online
FROM {_members(TX_MESSAGES)}
"""

USABLE_ALERT_MESSAGES = f"""
SELECT * FROM (
    SELECT row_id, arrival_ts, {_text_fields("fraud_id", "transaction_id", "account_id")}, {_AMOUNT},
           {_text_fields("currency", "merchant", "fraud_type", "fraud_reason", "detected_at")},
           {_integer_field("risk_score", "INTEGER")}, {_integer_field("original_ts", "BIGINT")}
    FROM {_members(ALERT_MESSAGES)})
WHERE fraud_id IS NOT NULL AND fraud_type IS NOT NULL
"""

DEAD_LETTER_MESSAGES = rf"""
SELECT *, CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\n\r]*') THEN 'empty'
               WHEN {_WELL_FORMED} THEN 'not_object' ELSE 'malformed' END AS reason
FROM {TX_MESSAGES} WHERE NOT {_IS_OBJECT}
"""

SCHEMA_CONFORMANCE = f"""
WITH fields AS (
    SELECT unnest(['transaction_id', 'account_id', 'amount', 'currency', 'merchant', 'merchant_category', 'ts',
                   'location_country', 'location_city', 'ip_address', 'device_id', 'card_type', 'is_online']) AS field),
judged AS (
    SELECT field, row_id, m[field].kind AS kind,
           CASE field WHEN 'amount' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      WHEN 'ts' THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(m[field].text AS BIGINT) IS NOT NULL
                      WHEN 'is_online' THEN kind = 'BOOLEAN'
                      ELSE kind = 'VARCHAR' END AS as_declared
    FROM fields LEFT JOIN {_members(TX_MESSAGES)} ON true)
SELECT field, count(*) FILTER (as_declared) AS conforming, count(row_id) FILTER (kind IS NULL) AS absent,
       count(*) FILTER (kind = 'NULL') AS null_value, count(*) FILTER (kind <> 'NULL' AND NOT as_declared) AS wrong_type
FROM judged GROUP BY field
"""
