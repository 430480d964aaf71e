"""Small synthetic test tables with nulls, ties, duplicates, boundary values and malformed text."""

import json
import random
from datetime import UTC, datetime, timedelta

from paysieve import schemas
from tests.support import at, make_transaction

HOT_ACCOUNT = "ACC_HOT"
NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)
INFINITY, NAN = float("inf"), float("nan")

EDGE_CASE_VALUES = {
    "transaction_id": [
        "",
        " ",
        "t1",
        "T1",
        "T1 ",
        "T2",
        "x" * 36,
        "x" * 37,
        "\U0001f600" * 36,
    ],
    "account_id": [
        "",
        "AB",
        "é\U0001f600",
        "A B",
        "A'B\\",
        "a-b.c_é",
        "ACC_BLACKLIST_9",
        "acc_blacklist_9",
        "A" * 101,
    ],
    "amount": [
        0.0,
        -12.5,
        0.0001,
        0.005,
        500.0,
        5000.01,
        9000.0,
        9999.99,
        9999.995,
        1e4,
        10000.01,
        1.25e7,
        NAN,
    ],
    "currency": ["", "usd", "Eur", " USD", "XYZ", "UNKNOWN", "LOCAL_CURRENCY"],
    "merchant": [
        "",
        " \t\n",
        "\u00a0\u2003\x1c\x85",
        "\u200b",
        "Spawn Games",
        "LOAN SHARK",
        'Café "Q"\\\n',
        "m" * 256,
    ],
    "merchant_category": ["", "Grocery", "gambling", "c" * 101],
    "location_country": ["", "us", "United States"],
    "location_city": [""],
    "ip_address": [""],
    "device_id": ["", "DEV_KIOSK"],
    "card_type": ["", "k" * 20, "k" * 21],
    "is_online": [True],
}

# Deliberately malformed or wrongly typed payloads.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "{}",
    " \n{ }\n",
    "null",
    "503",
    '"text"',
    "[]",
    '[{"amount": 1}]',
    "gateway timed out",
    "{'amount': 1}",
    '{"amount": NaN}',
    '{"amount": 1,}',
    '{"amount": 1',
    '{"merchant": "cut o',
    '{"amount": 1} junk',
    '{"amount": 1}{"amount": 2}',
    '{"amount": 1},{"amount": 2}',
    '{"amount": "12.5", "ts": "1704240000000", "is_online": "TRUE"}',
    '{"amount": "NaN", "ts": 1.5, "is_online": 1, "account_id": 480913}',
    '{"amount": "12,50", "ts": 9223372036854775808, "is_online": "yes", "currency": true}',
    '{"amount": {"units":1}, "merchant": {"name":"x"}, "card_type": [1,"a"], "Amount": 3, "meta": {"ts": 1}}',
    '{"amount": 1, "amount": 2e3, "currency": "USD", "currency": null, "ts": "x", "ts": 5}',
]

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2024-02-30 00:00:00.000",
    "2024-01-02 24:00:00.000",
    "2024-01-02 11:00:00",
]
EDGE_CASE_TIMESTAMPS += [
    "2024-01-02T11:00:00.000",
    "2024-01-02 11:00:00.000\n",
    "2024-01-02 23:00:00.000",
]


def tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    transactions = _generate_transactions(rng, 900)
    alerts = _generate_alerts(rng, 400)
    return {
        "card_transactions": transactions,
        "tx_messages": _generate_messages(
            rng, _generate_transactions(rng, 600), schemas.TRANSACTION_FIELDS.names
        ),
        "produce_log": [
            _generate_send_record(rng, row)
            for row in transactions + [make_transaction(-1)]
            if rng.random() < 0.9
        ],
        "fraud_records": alerts[:300],
        "valid_transactions": _generate_accepted_transactions(rng, 200),
        "alert_messages": _generate_alert_messages(rng, alerts[150:]),
        "blocked_accounts": [
            {
                "account_id": account,
                "listed_at": rng.choice([None, NOON, at(60), at(3_600), at(10**6)]),
            }
            for account in [
                "",
                "ACC_3",
                "ACC_3",
                "acc_4",
                " ACC_5",
                "ACC_6",
                "ACC_6",
                "ACC_7",
                "ACC_UNSEEN",
            ]
        ]
        + [{"account_id": HOT_ACCOUNT, "listed_at": at(960)}] * 2,
    }


def _generate_transactions(rng, count):
    rows = []
    for row_index in range(count):
        # Arrival times cluster at time bucket, hour and day boundaries, often exactly one window apart.
        seconds = rng.choice(
            [0, 960, 960, 3_600, 4_560, 4_800, 7_200, 86_400, 90_000]
        ) + rng.choice(
            [
                0,
                0,
                0,
                -60,
                60,
                -0.001,
                0.0009,
                60.001,
                120,
                rng.randrange(-150_000, 150_000) / 1000,
            ]
        )
        account = rng.randrange(40)
        row = make_transaction(
            row_index * 3,
            seconds,
            account_id=HOT_ACCOUNT if rng.random() < 0.4 else f"ACC_{account}",
            amount=rng.randrange(1, 400_000) / 100,
            currency=rng.choice(["USD", "EUR", "JPY"]),
            merchant=f"Shop {rng.randrange(5)}",
            location_country=rng.choice(
                ["US", "US", "DE", "JP", f"C{rng.randrange(30)}"]
            ),
            device_id=f"DEV_{account + rng.choice([0] * 9 + [1])}",
            is_online=rng.random() < 0.4,
        )
        if row["account_id"] == HOT_ACCOUNT:
            row["device_id"] = f"DEV_HOT_{rng.randrange(30)}"
        if rng.random() < 0.15:
            row["transaction_id"] = "T0"
        for name, values in EDGE_CASE_VALUES.items():
            if rng.random() < 0.07:
                row[name] = rng.choice([None, *values])
        if rng.random() < 0.15:
            offsets_ms = [
                1,
                300_000,
                300_001,
                -60_000,
                -60_001,
                -3_600_000,
                -3_600_001,
                -21_600_000,
                -21_600_001,
            ]
            row["ts"] = rng.choice(
                [
                    None,
                    0,
                    -(2**63),
                    2**63 - 1,
                    *[row["ts"] + offset for offset in offsets_ms],
                ]
            )
        rows.append(row)
    rows += [row | {"row_id": row["row_id"] + 1} for row in rows[:40]]
    rows.append({"row_id": 2**63 - 1, "arrival_ts": at(0)})
    extreme_amounts = [0.01, 1e300, 0.02, INFINITY, 0.03, -INFINITY, 0.04, 0.05]
    rows += [
        make_transaction(
            -2 - index,
            index * 2_000,
            account_id="ACC_RICH",
            merchant="Yachts",
            amount=amount,
        )
        for index, amount in enumerate(extreme_amounts)
    ]
    rng.shuffle(rows)
    return rows


def _generate_messages(rng, rows, fields):
    def make_message(row_id, arrival_ts, payload):
        return {
            "row_id": row_id,
            "arrival_ts": arrival_ts,
            "msg_key": rng.choice([None, "", "k"]),
            "payload": payload,
        }

    def serialize_row(row):
        record = {
            name: row[name] for name in rng.sample(fields, len(fields)) if name in row
        }
        return json.dumps(
            record, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    malformed = [
        make_message(10**6 + index, at(index * 500), text)
        for index, text in enumerate(EDGE_CASE_PAYLOADS * 2)
    ]
    return [
        make_message(row["row_id"], row["arrival_ts"], serialize_row(row))
        for row in rows
    ] + malformed


def _generate_send_record(rng, row):
    is_large = (row.get("amount") or 0) > 3_500
    likely_types = (
        ["high_amount"] * 20
        if is_large
        else ["duplicate"] * 30 if row.get("location_country") == "JP" else []
    )
    return {
        "row_id": row["row_id"],
        "arrival_ts": row["arrival_ts"]
        + timedelta(seconds=rng.choice([0, 0, 0, 5, 600, -600, 600.001, -600.001])),
        "tx_type": rng.choice(
            ["normal"] * 8 + ["Normal", "velocity_burst", "high_amount"] + likely_types
        ),
        "latency_s": rng.choice(
            [None, -0.0, 0.001, 0.005, 0.25, 1.0, 1.001, 30.0, rng.random() ** 4]
        ),
        "queue_size": rng.choice([None, rng.randrange(500)]),
        "is_error": rng.random() < 0.1,
    }


def _created(rng):
    seconds_before_noon = rng.choice(
        [0, 0, 300, 1_800, 3_600, 86_400, -30, rng.randrange(7_200)]
    )
    return NOON - timedelta(
        seconds=seconds_before_noon, microseconds=rng.choice([0, 0, 1, -1])
    )


def _format_timestamp(timestamp):
    return timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def _generate_alerts(rng, count):
    alerts = []
    for row in _generate_transactions(rng, count):
        created_at = _created(rng)
        detected_at = _format_timestamp(
            created_at
            - timedelta(milliseconds=rng.choice([0, 500, 500, rng.randrange(90_000)]))
        )
        is_in_range = abs(row.get("amount") or 0) < 1e9
        fraud_types = (
            ["VELOCITY_FRAUD"] * 4 + ["HIGH_AMOUNT", "high_amount", "STRUCTURING", ""]
            if is_in_range
            else ["BEYOND"]
        )
        alert = {
            "fraud_id": f"{rng.choice('aAé')}{row['row_id']}",
            "fraud_type": rng.choice(fraud_types),
            "fraud_reason": rng.choice([None, "", "two\nlines"]),
            "detected_at": (
                rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else detected_at
            ),
            "risk_score": rng.choice([None, 40, 55, 85, 100]) if is_in_range else None,
            "original_ts": row.get("ts"),
            "created_at": created_at,
        }
        alerts.append(row | alert)
    return alerts


def _generate_alert_messages(rng, alerts):
    duplicates = [alerts[0]] * 60 + rng.sample(alerts, 40)
    overrides = [
        {"risk_score": 99},
        {"risk_score": 2**31},
        {"merchant": None},
        {"fraud_id": None},
        {"fraud_type": None},
    ]
    corrections = [alert | rng.choice(overrides) for alert in rng.sample(alerts, 60)]
    deliveries = [
        alert
        | {
            "row_id": index,
            "arrival_ts": NOON + timedelta(minutes=rng.choice([-30, 0, 0, 90])),
        }
        for index, alert in enumerate(alerts + duplicates + corrections)
    ]
    return _generate_messages(rng, deliveries, schemas.ALERT_FIELDS.names)


def _generate_accepted_transactions(rng, count):
    rows = [
        row
        for row in _generate_transactions(rng, count)
        if abs(row.get("amount") or 0) < 1e9
    ]
    rows_by_id = {
        row["transaction_id"]: row
        for row in rows
        if row.get("transaction_id") is not None
    }
    return [
        row | {"processed_at": _format_timestamp(NOON), "created_at": _created(rng)}
        for row in rows_by_id.values()
    ]
