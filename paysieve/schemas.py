"""Explicit schemas for all record types. The library never infers a schema from data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    base_fields = [column for part in parts for column in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Ingestion metadata added to every record: an ID that is stable across replays, and the trusted arrival timestamp.
ENVELOPE = build_schema(row_id=LONG, arrival_ts=TIMESTAMP)

# Sort columns that define a total order over ingested records.
ARRIVAL_ORDER = ("arrival_ts", "row_id")

# Fields set by the producer. `ts` is the producer's own timestamp in epoch milliseconds, and is not trusted.
TRANSACTION_FIELDS = build_schema(
    transaction_id=TEXT,
    account_id=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    merchant=TEXT,
    merchant_category=TEXT,
    ts=LONG,
    location_country=TEXT,
    location_city=TEXT,
    ip_address=TEXT,
    device_id=TEXT,
    card_type=TEXT,
    is_online=BOOLEAN,
)

ALERT_FIELDS = build_schema(
    fraud_id=TEXT,
    transaction_id=TEXT,
    account_id=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    merchant=TEXT,
    fraud_type=TEXT,
    fraud_reason=TEXT,
    detected_at=TEXT,
    risk_score=INT,
    original_ts=LONG,
)

CLEAN_FIELDS = build_schema(
    transaction_id=TEXT,
    account_id=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    merchant=TEXT,
    merchant_category=TEXT,
    location_country=TEXT,
    card_type=TEXT,
    is_online=BOOLEAN,
    processed_at=TEXT,
    ts=LONG,
)

TRANSACTION = build_schema(ENVELOPE, TRANSACTION_FIELDS)
MESSAGE = build_schema(ENVELOPE, msg_key=TEXT, payload=TEXT)
UNKEYED_MESSAGE = build_schema(ENVELOPE, payload=TEXT)
SEND = build_schema(
    ENVELOPE, tx_type=TEXT, latency_s=DOUBLE, queue_size=LONG, is_error=BOOLEAN
)
BLOCKED_ACCOUNT = build_schema(account_id=TEXT, listed_at=TIMESTAMP)

# Producer labels (`tx_type`) for normal traffic and for bursts on a single account.
NORMAL = "normal"
VELOCITY_BURST = "velocity_burst"


@dataclass(frozen=True)
class TableLayout:
    """Definition of a table with one row per primary key.

    Attributes:
        name: Database table name or directory name.
        schema: Table schema.
        keys: Primary key columns.
        insert_only: Columns that keep their original value when the row is updated.
        dated_by: Row creation timestamp column. The table is partitioned by its UTC date.
        text_limits: Conventional maximum lengths of the string columns, in characters, for databases that limit them.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    insert_only: tuple[str, ...] = ()
    dated_by: str | None = None
    text_limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def updatable(self) -> list[str]:
        """The columns that an upsert overwrites when the key already exists."""
        return [
            name
            for name in self.schema.names
            if name not in self.keys + self.insert_only
        ]


_SHARED_MAX_LENGTHS = {
    "transaction_id": 36,
    "account_id": 100,
    "currency": 10,
    "merchant": 255,
}

FRAUD_RECORDS = TableLayout(
    name="fraud_records",
    schema=build_schema(ALERT_FIELDS, created_at=TIMESTAMP),
    keys=("fraud_id",),
    insert_only=("created_at",),
    dated_by="created_at",
    text_limits={
        **_SHARED_MAX_LENGTHS,
        "fraud_id": 36,
        "fraud_type": 50,
        "detected_at": 50,
    },
)

VALID_TRANSACTIONS = TableLayout(
    name="valid_transactions",
    schema=build_schema(CLEAN_FIELDS, created_at=TIMESTAMP),
    keys=("transaction_id",),
    insert_only=("created_at",),
    dated_by="created_at",
    text_limits={
        **_SHARED_MAX_LENGTHS,
        "merchant_category": 100,
        "location_country": 10,
        "card_type": 20,
        "processed_at": 50,
    },
)
