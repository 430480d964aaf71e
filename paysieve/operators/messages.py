"""Encode and decode JSON messages, and report dead letters and schema conformance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, map_values, when
from pyspark.sql.types import DataType, StructField, StructType

from paysieve import schemas
from paysieve.functions import json_codec
from paysieve.functions.literals import create_literal_df
from paysieve.operators.planning import repartition_if_small, evaluate_once

DECODED = "decoded"

_PARSED = "_parsed"
_MEMBERS = "_members"
_CONFORMANCE_STATUSES = ("conforming", "absent", "null_value", "wrong_type")


def try_decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Replace the key and payload with the fields of `schema`; `DECODED` flags payloads that are a single JSON object.

    Missing, null or invalid fields become null. Field values are undefined when `DECODED` is false.
    """
    members = col(_MEMBERS)
    return _with_fields(messages, schema).select(
        *[name for name in messages.columns if name not in ("msg_key", "payload")],
        *[
            json_codec.cast_member(members[field.name], field.dataType).alias(
                field.name
            )
            for field in schema
        ],
        members.isNotNull().alias(DECODED),
    )


def decode_transactions(
    messages: DataFrame, schema: StructType = schemas.TRANSACTION_FIELDS
) -> DataFrame:
    """Decode `messages` into transactions. Undecodable messages are skipped; use `dead_letters` to retrieve them."""
    return try_decode(messages, schema).filter(DECODED).drop(DECODED)


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode `messages` into alerts, dropping those that are undecodable or lack an ID or type."""
    decoded = try_decode(messages, schemas.ALERT_FIELDS)
    return decoded.filter(
        f"{DECODED} AND fraud_id IS NOT NULL AND fraud_type IS NOT NULL"
    ).drop(DECODED)


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Encode each transaction as a message keyed by account. Extra columns pass through outside the payload."""
    passthrough_cols = [
        name
        for name in transactions.columns
        if name not in schemas.TRANSACTION_FIELDS.names
    ]
    payload = json_codec.encode(schemas.TRANSACTION_FIELDS)
    return transactions.select(
        *passthrough_cols, col("account_id").alias("msg_key"), payload.alias("payload")
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Encode each alert as an unkeyed message. Type and score are also kept as columns for routing without parsing."""
    payload = json_codec.encode(schemas.ALERT_FIELDS)
    return alerts.select(
        *schemas.ENVELOPE.names, "fraud_type", "risk_score", payload.alias("payload")
    )


def dead_letters(
    messages: DataFrame, schema: StructType = schemas.TRANSACTION_FIELDS
) -> DataFrame:
    """Return undecodable messages unchanged, with a `reason` of 'empty', 'not_object' or 'malformed'."""
    payload = col("payload")
    reason = (
        when(json_codec.is_empty(payload), "empty")
        .when(json_codec.is_well_formed(payload), "not_object")
        .otherwise("malformed")
    )
    rejected = _with_fields(messages, schema).filter(col(_MEMBERS).isNull())
    return rejected.select(*messages.columns, reason.alias("reason"))


def schema_conformance(
    messages: DataFrame, schema: StructType = schemas.TRANSACTION_FIELDS
) -> DataFrame:
    """Count the decodable messages in which each field is conforming, absent, null or of the wrong type.

    This is stricter than decoding, which accepts quoted numbers and can coerce any value to a string.
    """
    marked = repartition_if_small(messages).select(
        evaluate_once(json_codec.mark_strings(col("payload"))).alias("payload")
    )
    members = _with_members(marked, json_codec.MEMBER_MAP).filter(
        col(_MEMBERS).isNotNull()
    )
    field_positions = members.withColumns(
        {name: json_codec.last_position(col(_MEMBERS), name) for name in schema.names}
    )
    status_counts = field_positions.groupBy(
        *[_conformance_status(field).alias(field.name) for field in schema]
    ).count()
    # A zero-count placeholder ensures that every field has an output row even when there are no messages.
    placeholder = create_literal_df(messages.sparkSession, lit(0).alias("count"))
    statuses = status_counts.unionByName(placeholder, allowMissingColumns=True).unpivot(
        "count", None, "field", "verdict"
    )
    agg_exprs = [
        F.sum(when(col("verdict") == name, col("count")).otherwise(0)).alias(name)
        for name in _CONFORMANCE_STATUSES
    ]
    return statuses.groupBy("field").agg(*agg_exprs)


def _conformance_status(field: StructField) -> Column:
    position = col(field.name)
    value = element_at(map_values(_MEMBERS), position)
    return (
        when(position.isNull(), "absent")
        .when(value.isNull(), "null_value")
        .when(json_codec.has_json_type(value, field.dataType), "conforming")
        .otherwise("wrong_type")
    )


def _with_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    string_fields = [field.name for field in schema if field.dataType == schemas.TEXT]
    return _with_members(
        repartition_if_small(messages),
        json_codec.build_member_schema(schema.names),
        verbatim=string_fields,
    )


def _with_members(
    messages: DataFrame, schema: DataType, verbatim: Sequence[str] = ()
) -> DataFrame:
    parsed = messages.withColumn(
        _PARSED, evaluate_once(json_codec.parse("payload", schema))
    )
    return parsed.withColumn(
        _MEMBERS,
        evaluate_once(
            json_codec.extract_members(col(_PARSED), "payload", schema, verbatim)
        ),
    )
