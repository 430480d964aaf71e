"""Reconciliation checks for missing, duplicate or corrupted records between the topics and the stored tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from paysieve import schemas
from paysieve.functions import checks, rules
from paysieve.functions.clock import HOUR, bucket_start, parse_timestamp, utc_date
from paysieve.operators import screening, velocity
from paysieve.operators.messages import DECODED, decode_alerts, try_decode
from paysieve.operators.ordering import with_running_totals_by_group
from paysieve.operators.overlap import KeyFilter
from paysieve.operators.skew import salted_join
from paysieve.schemas import (
    ARRIVAL_ORDER,
    FRAUD_RECORDS,
    VALID_TRANSACTIONS,
    TableLayout,
)
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.workspace import materialize

# Alerts that match on these columns are duplicates, regardless of their ids.
ALERT_DEDUP_KEYS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "merchant",
    "fraud_type",
    "original_ts",
)

# A transaction is on time ('prompt') if it arrives within this delay of its event timestamp.
ON_TIME_THRESHOLD_MS = 60_000

# Database length limits for transaction fields. Limits on fields that alerts don't store apply only to clean rows.
_FIELD_LIMITS = {
    name: limit
    for name, limit in VALID_TRANSACTIONS.text_limits.items()
    if name in schemas.TRANSACTION_FIELDS.names
}
_SHARED_FIELDS = [name for name in _FIELD_LIMITS if name in FRAUD_RECORDS.text_limits]
_VALID_ONLY_FIELDS = [
    name for name in _FIELD_LIMITS if name not in FRAUD_RECORDS.text_limits
]


def reconcile_screening(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count messages by arrival hour and outcome: dropped, alerted, inserted, or overwriting an earlier insert."""
    flagged = screening.flag(try_decode(messages, schemas.TRANSACTION_FIELDS), settings)
    outcome = (
        when(~col(DECODED), "dropped")
        .when(rules.any_rule_fired(), "rule_alerts")
        .otherwise("clean_rows")
    )
    # Materialize the few columns that the three aggregations below need, to avoid reparsing the messages for each.
    outcomes = materialize(
        flagged.select(*velocity.INPUT_COLUMNS, outcome.alias("fate"))
    )

    breaches = velocity.with_count(
        outcomes.filter("fate <> 'dropped'"), settings
    ).filter(velocity.exceeds_limit(settings))
    inserts = (
        outcomes.filter("fate = 'clean_rows'")
        .groupBy("transaction_id")
        .agg(F.min("arrival_ts").alias("first"))
    )
    events = (
        outcomes.select("arrival_ts", "fate")
        .union(breaches.select("arrival_ts", lit("velocity_alerts")))
        .union(inserts.select("first", lit("inserts")))
    )
    counters = ("dropped", "rule_alerts", "velocity_alerts", "clean_rows", "inserts")
    count_exprs = [count_if(col("fate") == name).alias(name) for name in counters]
    hourly_counts = events.groupBy(_hour("arrival_ts")).agg(*count_exprs)
    return hourly_counts.selectExpr(
        "hour_start",
        "dropped + rule_alerts + clean_rows AS messages",
        *counters,
        "clean_rows - inserts AS overwrites",
    )


def reconcile_send_log(sends: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return failed sends and discrepancies between the send log and the transaction archive.

    The `status` is 'lost' if a send succeeded but never arrived, 'unlogged' if a transaction has no log entry, and
    'failed' or 'failed_yet_arrived' for a failed send. Sends marked 'failed_yet_arrived' must not be retried.
    """
    sent = sends.select(
        "row_id", col("arrival_ts").alias("sent_at"), "tx_type", "is_error"
    )
    arrived = transactions.select(
        "row_id", col("arrival_ts").alias("arrived_at"), "transaction_id", "account_id"
    )
    is_missing = col("arrived_at").isNull()
    status = (
        when(col("sent_at").isNull(), "unlogged")
        .when(
            col("is_error"), when(is_missing, "failed").otherwise("failed_yet_arrived")
        )
        .when(is_missing, "lost")
    )
    findings = sent.join(arrived, "row_id", "full").filter(status.isNotNull())
    return findings.select(
        "row_id", status.alias("status"), "sent_at", "tx_type", *arrived.columns[1:]
    )


def count_changes_by_date(
    current: DataFrame, previous: DataFrame, written: DataFrame, layout: TableLayout
) -> DataFrame:
    """Count total, added and overwritten rows per UTC date in the `current` result table, relative to `previous`.

    Args:
        written: Rows whose keys count as overwritten if they already existed in `previous`.
    """
    keys, amount = list(layout.keys), F.abs("amount")
    key_filter = KeyFilter.of(previous, keys)
    marked = key_filter.hits(current).join(
        previous.select(*keys, lit(True).alias("existed")), keys, "left"
    )
    marked = marked.join(
        key_filter.hits(written.select(*keys))
        .distinct()
        .withColumn("written", lit(True)),
        keys,
        "left",
    )
    marked = marked.unionByName(key_filter.misses(current), allowMissingColumns=True)
    return marked.groupBy(
        lit(layout.name).alias("sink"), utc_date("created_at").alias("created_date")
    ).agg(
        count("*").alias("row_count"),
        count_if(col("existed").isNull()).alias("added"),
        count_if(col("existed") & col("written")).alias("overwritten"),
        zeroifnull(F.sum(when(amount < float("inf"), amount))).alias("total_amount"),
        F.max("created_at").alias("last_created"),
    )


def reconcile_alert_topic(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the alert ids that are only on the topic, only in the table, or in both with different values.

    Stored alerts older than the topic's oldest message are assumed to be past its retention, and are not reported.
    """
    values = struct(*FRAUD_RECORDS.updatable)
    on_topic = (
        decode_alerts(messages)
        .groupBy("fraud_id")
        .agg(
            max_by(values, struct(*ARRIVAL_ORDER)).alias("on_topic"),
            count("*").alias("deliveries"),
        )
    )
    cutoff_ts = messages.agg(F.min("arrival_ts")).scalar()
    in_table = stored.select(
        "fraud_id",
        values.alias("in_table"),
        (col("created_at") >= cutoff_ts).alias("recent"),
    )
    status = (
        when(col("in_table").isNull(), "topic_only")
        .when(col("on_topic").isNull(), when(col("recent"), "table_only"))
        .when(col("on_topic") != col("in_table"), "differs")
    )
    return (
        on_topic.join(in_table, "fraud_id", "full")
        .select(
            "fraud_id",
            status.alias("status"),
            zeroifnull("deliveries").alias("deliveries"),
        )
        .filter(col("status").isNotNull())
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the earliest stored row for each alert, with its total number of `copies`."""
    # Include `amount` in the payload to preserve its exact value, since grouping normalizes -0.0 to 0.0.
    payload = [
        name
        for name in alerts.columns
        if name not in ALERT_DEDUP_KEYS or name == "amount"
    ]
    grouped = alerts.groupBy(*ALERT_DEDUP_KEYS).agg(
        min_by(struct(*payload), struct("created_at", "fraud_id")).alias("first"),
        count("*").alias("copies"),
    )
    return grouped.select(
        *[f"first.{name}" if name in payload else name for name in alerts.columns],
        "copies",
    )


def find_duplicate_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Return the ids that arrive more than once, labeled 'resent' if all fields are identical, otherwise 'reused'."""
    # Prefilter on 8-byte hashes to rule out nearly all rows cheaply. A collision only adds an extra candidate.
    hashed = transactions.filter(col("transaction_id") != "").withColumn(
        "id_hash", xxhash64("transaction_id")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("id_hash").count().filter("count > 1").drop("count")
    )
    versions = (
        salted_join(
            hashed, duplicate_hashes, ["id_hash"], spread_by="row_id", how="left_semi"
        )
        .groupBy(*schemas.TRANSACTION_FIELDS.names)
        .agg(
            count("*").alias("copies"),
            F.min("arrival_ts").alias("first"),
            F.max("arrival_ts").alias("last"),
        )
    )
    ids = versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("versions"),
        count_distinct("account_id").alias("accounts"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    )
    return ids.filter("deliveries > 1").withColumn(
        "kind", when(col("versions") == 1, "resent").otherwise("reused")
    )


def find_accepted_with_alerts(accepted: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return accepted transactions that also have alerts, as happens with velocity alerts and reused ids."""
    alert_summary = alerts.groupBy("transaction_id").agg(
        count("*").alias("alerts"),
        F.max("risk_score").alias("max_risk"),
        every(col("fraud_type") == rules.VELOCITY_LABEL).alias("velocity_only"),
    )
    return accepted.select("transaction_id", "account_id", "amount").join(
        alert_summary, "transaction_id"
    )


def profile_arrival_delays(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transactions per arrival hour by event-to-arrival delay band, from 'future' to 'late'."""
    event_ms = col("ts")
    arrival_ms = unix_millis("arrival_ts")
    band = (
        when(event_ms.isNull(), "missing")
        .when(expr(checks.is_future_timestamp("ts", "arrival_ts")), "future")
        .when(expr(checks.is_late_transaction("ts", "arrival_ts", settings)), "late")
        .when(event_ms > arrival_ms, "ahead")
        .when(event_ms >= arrival_ms - ON_TIME_THRESHOLD_MS, "prompt")
        .otherwise("delayed")
    )
    band_counts = transactions.groupBy(_hour("arrival_ts"), band.alias("band")).agg(
        count("*").alias("tx_count")
    )
    return band_counts.withColumn(
        "share",
        col("tx_count") / F.sum("tx_count").over(Window.partitionBy("hour_start")),
    )


def compute_alert_write_lag(alerts: DataFrame) -> DataFrame:
    """Compute the exact p50, p99 and maximum detection-to-storage latency for each hour of insertion."""
    lag = unix_micros("created_at") - unix_micros(parse_timestamp("detected_at"))
    lag_counts = alerts.groupBy(_hour("created_at"), lag.alias("lag")).agg(
        count("*").alias("alerts")
    )
    lag_counts = lag_counts.withColumn(
        "readable", when(col("lag").isNotNull(), col("alerts")).otherwise(0)
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * col("running_readable") >= percent * col(
            "total_readable"
        )
        return F.min(when(reaches_percentile, col("lag"))).alias(f"p{percent}_us")

    return (
        with_running_totals_by_group(
            lag_counts, "hour_start", order=["lag"], columns=["readable"]
        )
        .groupBy("hour_start")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum(col("alerts") - col("readable")).alias("unreadable"),
            percentile(50),
            percentile(99),
            F.max("lag").alias("max_us"),
        )
    )


def exceeds_column_limits() -> Column:
    """Return whether a flagged transaction exceeds a column length limit of its target database table."""
    return _exceeds_any_limit(_SHARED_FIELDS) | (
        _exceeds_any_limit(_VALID_ONLY_FIELDS) & ~rules.any_rule_fired()
    )


def find_column_limit_violations(flagged: DataFrame) -> DataFrame:
    """Return one row per flagged transaction and field that exceeds the length limit in its target database table."""
    length_exprs = [
        f"struct('{name}' AS field, length({name}) AS actual_length, {limit} AS max_length)"
        for name, limit in _FIELD_LIMITS.items()
    ]
    is_stored = col("field").isin(*_SHARED_FIELDS) | ~rules.any_rule_fired()
    return (
        flagged.selectExpr("*", f"inline(array({', '.join(length_exprs)}))")
        .filter((col("actual_length") > col("max_length")) & is_stored)
        .select("row_id", "field", "actual_length", "max_length")
    )


def _exceeds_any_limit(fields: list[str]) -> Column:
    return expr(
        checks.any_of(f"length({name}) > {_FIELD_LIMITS[name]}" for name in fields)
    )


def _hour(timestamp_col: str) -> Column:
    return bucket_start(timestamp_col, HOUR).alias("hour_start")
