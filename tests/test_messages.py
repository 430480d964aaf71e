"""Tests that decoding matches Python's JSON parser and that published messages round-trip exactly."""

import json
import math
import random
from collections import Counter

import pytest

from paysieve import schemas
from paysieve.operators import messages
from paysieve.plans import messages as plans
from paysieve.plans.screening import all_alerts
from tests.odd_data import EDGE_CASE_PAYLOADS
from tests.support import (
    START,
    assert_rows_equal,
    index_by_key,
    create_df,
    collect_rows,
    table_rows,
)

FIELDS = schemas.TRANSACTION_FIELDS.names


def topic(spark, payloads):
    rows = [
        {"row_id": index, "arrival_ts": START, "payload": payload}
        for index, payload in enumerate(payloads)
    ]
    return create_df(spark, rows, schemas.MESSAGE)


def strict_loads(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(payload, parse_constant=reject_constant)


def fate(payload):
    if not (payload or "").strip(" \t\n\r"):
        return "empty"
    try:
        return "kept" if isinstance(strict_loads(payload), dict) else "not_object"
    except ValueError:
        return "malformed"


def expected_conformance(payloads):
    def classify_field(record, name):
        if record.get(name) is None:
            return "null_value" if name in record else "absent"
        allowed_types = {
            "amount": (int, float),
            "ts": (int,),
            "is_online": (bool,),
        }.get(name, (str,))
        conforms = type(record[name]) in allowed_types and (
            name != "ts" or -(2**63) <= record[name] < 2**63
        )
        return "conforming" if conforms else "wrong_type"

    records = [strict_loads(payload) for payload in payloads if fate(payload) == "kept"]
    zero_counts = dict.fromkeys(("conforming", "absent", "null_value", "wrong_type"), 0)
    return [
        {"field": name}
        | zero_counts
        | Counter(classify_field(record, name) for record in records)
        for name in FIELDS
    ]


def to_published_fields(row, names):
    return {
        name: (
            None
            if name == "amount" and not math.isfinite(row[name] or 0)
            else row[name]
        )
        for name in names
    }


def test_fuzzed_payload_classification_matches_python_parser(spark):
    # Fuzz a synthetic message with random insertions, replacements and deletions.
    original = '{"account_id": "A\\u00e9\\n", "amount": -1.5e2, "x": [{"y": "z"}, null, 10], "is_online": true}'
    fragments = [
        *"{}[]\",:\\ \t\n\f'/0.e-+\x00\ufeff",
        "",
        "",
        "NaN",
        "null",
        "},{",
        "]}",
        "/**/",
        '"":0,',
    ]
    rng = random.Random(1)
    payloads = list(EDGE_CASE_PAYLOADS)
    for _ in range(20_000):
        text = original if rng.random() < 0.9 else f"[{original}]"
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 0, 1, 1, 5, 200]) :]
            )
        payloads.append(text)

    messages_df = topic(spark, payloads)
    outcomes = {
        row_id: row["reason"]
        for row_id, row in index_by_key(messages.dead_letters(messages_df)).items()
    }
    decoded = index_by_key(messages.decode_transactions(messages_df))
    assert not decoded.keys() & outcomes.keys()
    outcomes |= dict.fromkeys(decoded, "kept")
    assert [
        (text, outcomes[index])
        for index, text in enumerate(payloads)
        if outcomes[index] != fate(text)
    ] == []
    assert_rows_equal(
        messages.schema_conformance(messages_df), expected_conformance(payloads)
    )


def test_oversized_and_deeply_nested_payloads_do_not_bypass_decoding(spark):
    paddings = [
        f'"ts": {"9" * 1_500}',
        f'"x": {"9" * 1_500}.5e1',
        f'"{"n" * 60_000}": 1',
        f'"x": {"[" * 998}{"]" * 998}',
        f'"merchant": {"[" * 1_200}{"]" * 1_200}, "y": {{"amount": 1}}, "card_type": null',
        f'"merchant": "{"m" * 21_000_000}"',
    ]
    payloads = [
        f'{{"amount": "first", {padding}, "amount": 12.5}}' for padding in paddings
    ]
    invalid_payloads = [
        "[" * 100_000,
        *(payload[:-1] for payload in payloads[:5]),
        f"{payloads[0]}, {{}}",
        f"[{payloads[0]}]",
    ]
    messages_df = topic(spark, payloads + invalid_payloads)
    decoded = messages.decode_transactions(messages_df).selectExpr(
        "row_id", "amount", "ts", "length(merchant)"
    )
    lengths = [None, None, None, None, 2_400, 21_000_000]
    assert sorted(decoded.collect()) == [
        (row_id, 12.5, None, length) for row_id, length in enumerate(lengths)
    ]
    reasons = sorted(
        messages.dead_letters(messages_df).select("row_id", "reason").collect()
    )
    assert [reason for _, reason in reasons] == ["malformed"] * 7 + ["not_object"]
    assert_rows_equal(
        messages.schema_conformance(messages_df), expected_conformance(payloads)
    )


def test_rejects_payloads_that_spoof_json_wrapper_terminator(spark):
    messages_df = topic(
        spark, ['{"amount":1},{"__end__":true}]} junk', '{}],"b":{}', '{"amount":1}]}']
    )
    assert messages.decode_transactions(messages_df).isEmpty()
    assert [row.reason for row in messages.dead_letters(messages_df).collect()] == [
        "malformed"
    ] * 3


def test_edge_case_field_does_not_affect_conformance_of_other_fields(spark):
    values = [
        '{"x": 1, "x": 2}',
        '[{"y": {"x": 1, "x": 2}, "amount": "1"}]',
        "1e999",
        10**60,
        2**63,
        "-0",
        1.0,
    ]
    values.append(json.dumps('a long "quoted" text \\' * 20_000))
    payloads = [
        f'{{"currency": "USD", "{name}": "first", "{name}": {value}, "card_type": null, "is_online": true}}'
        for name in ("amount", "ts", "merchant", "unknown")
        for value in values
    ]
    assert_rows_equal(
        messages.schema_conformance(topic(spark, payloads)),
        expected_conformance(payloads),
    )


@pytest.mark.parametrize(
    ("field", "values"),
    [
        (
            "amount",
            {
                "12": 12.0,
                '"12.5"': 12.5,
                "-1E-2": -0.01,
                '"1e3"': 1000.0,
                "1e400": None,
                "true": None,
            },
        ),
        (
            "amount",
            dict.fromkeys(
                [
                    '"NaN"',
                    '"Infinity"',
                    '"12d"',
                    '"0x1p3"',
                    '" 1"',
                    '"1\\n"',
                    '""',
                    "[1]",
                ]
            ),
        ),
        (
            "ts",
            {
                "-5": -5,
                '"7"': 7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "1.0": None,
                "1e3": None,
            },
        ),
        (
            "is_online",
            {
                "true": True,
                '"FaLsE"': False,
                '"yes"': None,
                '"t"': None,
                "1": None,
                '" true"': None,
            },
        ),
        (
            "merchant",
            {
                '" a\\u0062\\n"': " ab\n",
                "480913": "480913",
                "false": "false",
                '{"a": [1]}': '{"a":[1]}',
            },
        ),
        (
            "merchant",
            {
                text: text
                for text in ["1e3", "1.50", "1e999", "-0", "12345678901234567890.5"]
            },
        ),
        (
            "merchant",
            {
                '[1.0e0, "\\""]': '[1.0e0,"\\""]',
                '{"a": {}, "b": [[], 2E1]}': '{"a":{},"b":[[],2E1]}',
            },
        ),
        ("merchant", {'"1.50"': "1.50", '"{\\u0041\\n0"': "{A\n0"}),
    ],
)
def test_field_is_cast_or_nulled_without_affecting_other_fields(spark, field, values):
    payloads = [
        f'{{"currency": "USD", "{field}": {text}, "card_type": "DEBIT"}}'
        for text in values
    ]
    decoded = collect_rows(
        messages.decode_transactions(topic(spark, payloads)).orderBy("row_id")
    )
    assert [row[field] for row in decoded] == list(values.values())
    assert {(row["currency"], row["card_type"]) for row in decoded} == {
        ("USD", "DEBIT")
    }


def test_published_transactions_round_trip(spark, data_dir):
    source_by_id = index_by_key(table_rows(data_dir, "card_transactions"))
    published_df = plans.publish_transactions(spark, data_dir)
    messages_by_id = index_by_key(published_df)
    assert messages_by_id.keys() == source_by_id.keys()
    for row_id, message in messages_by_id.items():
        assert message["msg_key"] == source_by_id[row_id]["account_id"]
        assert "\n" not in message["payload"]
        assert list(strict_loads(message["payload"]).items()) == list(
            to_published_fields(source_by_id[row_id], FIELDS).items()
        )
    expected = [
        to_published_fields(row, ["row_id", *FIELDS]) for row in source_by_id.values()
    ]
    assert_rows_equal(messages.decode_transactions(published_df), expected)


def test_published_alerts_round_trip(spark, data_dir):
    alerts = {
        (row["row_id"], row["fraud_type"]): row
        for row in collect_rows(all_alerts(spark, data_dir))
    }
    for message in collect_rows(plans.publish_alerts(spark, data_dir)):
        alert = alerts.pop((message["row_id"], message["fraud_type"]))
        assert message["risk_score"] == alert["risk_score"]
        expected = to_published_fields(alert, schemas.ALERT_FIELDS.names)
        assert list(strict_loads(message["payload"]).items()) == list(expected.items())
    assert not alerts
