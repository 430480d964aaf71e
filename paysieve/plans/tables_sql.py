"""DuckDB subqueries for the input tables, with timestamp columns converted to timezone-naive UTC."""


def _in_utc(table: str, timestamp_column: str) -> str:
    return f"(SELECT * REPLACE (make_timestamp(epoch_us({timestamp_column})) AS {timestamp_column}) FROM {table})"


# Truncate first, because DuckDB would otherwise round to the nearest millisecond.
ARRIVAL_MS = "epoch_ms(date_trunc('millisecond', arrival_ts))"

TRANSACTIONS = _in_utc("card_transactions", "arrival_ts")
TX_MESSAGES = _in_utc("tx_messages", "arrival_ts")
SENDS = _in_utc("produce_log", "arrival_ts")
ALERTS = _in_utc("fraud_records", "created_at")
ACCEPTED = _in_utc("valid_transactions", "created_at")
ALERT_MESSAGES = _in_utc("alert_messages", "arrival_ts")
BLOCKED_ACCOUNTS = _in_utc("blocked_accounts", "listed_at")
