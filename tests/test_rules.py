"""Tests for rule boundaries, priority, risk scores and custom settings."""

import random
import re
import string
from decimal import Decimal

import pytest

from paysieve import Settings
from paysieve.functions import rules
from paysieve.functions.registry import register_sql_functions
from paysieve.operators import screening
from paysieve.schemas import TRANSACTION_FIELDS
from paysieve.sources.tables import read_table
from tests.support import (
    START,
    index_by_key,
    create_df,
    to_epoch_millis,
    collect_rows,
    make_transaction,
)

NOW = to_epoch_millis(START)

# Each case is (overrides for a clean transaction, expected fraud type, min risk score, max risk score).
CASES = [
    ({}, None, 0, 0),
    ({"transaction_id": ""}, "MISSING_REQUIRED_FIELDS", 95, 95),
    ({"transaction_id": " "}, None, 0, 0),
    ({"account_id": ""}, "MISSING_REQUIRED_FIELDS", 85, 95),
    ({"account_id": "ACC_BLACKLIST_007"}, "BLACKLISTED_ACCOUNT", 100, 100),
    ({"account_id": "ACC_BLACKLIST_999"}, "BLACKLISTED_ACCOUNT", 100, 100),
    ({"account_id": "acc_blacklist_007"}, None, 0, 0),
    ({"account_id": "ACCXBLACKLISTX1"}, None, 0, 0),
    ({"account_id": "a-b.c_é"}, None, 0, 0),
    ({"account_id": "AB"}, "INVALID_ACCOUNT_FORMAT", 85, 85),
    ({"account_id": "\U0001f600\U0001f600"}, "INVALID_ACCOUNT_FORMAT", 85, 85),
    ({"amount": 0.0}, "INVALID_AMOUNT", 90, 90),
    ({"amount": -0.01}, "INVALID_AMOUNT", 90, 90),
    ({"amount": None}, "INVALID_AMOUNT", 90, 90),
    ({"amount": float("nan")}, "INVALID_AMOUNT", 90, 90),
    ({"amount": 8999.99}, None, 0, 0),
    ({"amount": 9000.0}, "STRUCTURING", 80, 80),
    ({"amount": 9999.99}, "STRUCTURING", 80, 80),
    ({"amount": 9999.995}, None, 0, 0),
    ({"amount": 10000.0}, None, 0, 0),
    ({"amount": 10000.01}, "HIGH_AMOUNT", 75, 75),
    ({"amount": 10000.0, "is_online": True}, "ROUND_NUMBER_ONLINE", 55, 55),
    ({"amount": 4000.0, "is_online": True}, None, 0, 0),
    ({"amount": 500.0, "is_online": None}, None, 0, 0),
    ({"currency": "usd"}, None, 0, 0),
    ({"currency": "INR"}, "INVALID_CURRENCY", 70, 70),
    ({"currency": " USD"}, "INVALID_CURRENCY", 70, 70),
    ({"merchant": ""}, "SUSPICIOUS_MERCHANT", 65, 65),
    ({"merchant": "Spawn Games"}, "SUSPICIOUS_MERCHANT", 65, 65),
    ({"merchant": "x" * 50_000 + "\nCASINO"}, "SUSPICIOUS_MERCHANT", 65, 65),
    ({"merchant": "CAS\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}NO"}, None, 0, 0),
    ({"ts": NOW - 3_600_000}, None, 0, 0),
    ({"ts": NOW - 3_600_001}, "LATE_TRANSACTION", 40, 40),
    ({"ts": None}, "LATE_TRANSACTION", 40, 40),
    ({"ts": -(2**63)}, "LATE_TRANSACTION", 40, 40),
    ({"ts": NOW + 300_000}, None, 0, 0),
    ({"ts": NOW + 300_001}, "FUTURE_TIMESTAMP", 60, 60),
    ({"ts": 2**63 - 1}, "FUTURE_TIMESTAMP", 60, 60),
    ({"account_id": "ACC_BLACKLIST_001", "ts": 0}, "BLACKLISTED_ACCOUNT", 40, 100),
    (
        {"account_id": "ACC_BLACKLIST_001", "transaction_id": ""},
        "MISSING_REQUIRED_FIELDS",
        95,
        100,
    ),
    ({"amount": 20000.0, "currency": "XYZ"}, "HIGH_AMOUNT", 70, 75),
    (dict.fromkeys(TRANSACTION_FIELDS.names), "MISSING_REQUIRED_FIELDS", 40, 95),
]


def flag_transactions(spark, row_overrides, settings=Settings()):
    return screening.flag(
        create_df(
            spark,
            [
                make_transaction(index, **overrides)
                for index, overrides in enumerate(row_overrides)
            ],
        ),
        settings,
    )


def collect_column(df, column):
    return [row[column] for row in collect_rows(df.orderBy("row_id"))]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rule_boundaries_priority_and_scores(spark, session_settings, ansi):
    session_settings({"spark.sql.ansi.enabled": ansi})
    flagged_df = flag_transactions(spark, [case[0] for case in CASES]).orderBy("row_id")
    results = flagged_df.select(
        rules.fraud_type(), rules.risk_score("min"), rules.risk_score("max")
    ).collect()
    assert [
        (case[0], *result) for case, result in zip(CASES, results, strict=True)
    ] == CASES


def test_character_classification_matches_python(spark):
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF]]
    flagged_df = flag_transactions(
        spark,
        [{"merchant": char * 2, "account_id": f"ACC{char}"} for char in characters],
    )
    forbidden = set(" " + string.punctuation) - set("-._")
    assert collect_column(flagged_df, "flag_suspicious_merchant") == [
        char.isspace() for char in characters
    ]
    assert collect_column(flagged_df, "flag_invalid_account_fmt") == [
        char in forbidden for char in characters
    ]


def test_reasons_format_amounts_with_shortest_representation(spark):
    amounts = [None, -12.5, -0.001, -0.0001, 9000.0, 9999999.5, 1.25e7, float("inf")]
    assert collect_column(
        screening.rule_alerts(
            flag_transactions(spark, [{"amount": amount} for amount in amounts])
        ),
        "fraud_reason",
    ) == [
        "Invalid amount: 0.0",
        "Invalid amount: -12.5",
        "Invalid amount: -0.001",
        "Invalid amount: -1.0E-4",
        "Structuring: amount 9000.0 just below 10000 threshold",
        "Amount 9999999.5 exceeds high-value threshold of 10000",
        "Amount 1.25E7 exceeds high-value threshold of 10000",
        "Amount Infinity exceeds high-value threshold of 10000",
    ]


def test_custom_settings_change_rule_conditions_reasons_and_scores(spark):
    settings = Settings(
        high_amount=250.5,
        late_hours=6,
        score_mode="max",
        blacklisted_accounts=("O'Hara\\${env:HOME}",),
        currencies=("inr", "USD"),
        merchant_keywords=("Joe's 100%",),
        round_amounts=(),
    )
    row_overrides = [
        {"amount": 251.0, "currency": "EUR"},
        {"ts": NOW - 6 * 3_600_000 - 1},
        {"account_id": "O'Hara\\${env:HOME}"},
        {"merchant": "JOE'S 100% Beef"},
        {"ts": NOW - 6 * 3_600_000, "currency": "INR", "merchant": "Casino"},
    ]
    alerts = screening.rule_alerts(
        flag_transactions(spark, row_overrides, settings), settings
    )
    assert list(
        zip(
            collect_column(alerts, "fraud_reason"), collect_column(alerts, "risk_score")
        )
    ) == [
        ("Amount 251.0 exceeds high-value threshold of 250.5", 75),
        (f"Late transaction: older than 6 hours, ts={NOW - 6 * 3_600_000 - 1}", 40),
        ("Blacklisted account: O'Hara\\${env:HOME}", 100),
        ("Suspicious merchant: JOE'S 100% Beef", 65),
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"score_mode": "mean"},
        {"velocity_window_seconds": 0},
        {"high_amount": float("nan")},
        {"merchant_keywords": ("",)},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_every_transaction_is_either_alerted_or_clean(spark, odd_dir):
    flagged_df = screening.flag(read_table(spark, odd_dir, "card_transactions"))
    alerted_ids = collect_column(screening.rule_alerts(flagged_df), "row_id")
    clean_ids = collect_column(screening.clean_rows(flagged_df), "row_id")
    assert sorted(alerted_ids + clean_ids) == collect_column(flagged_df, "row_id")


def test_alert_ids_are_unique_and_deterministic(spark, odd_dir):
    transactions = read_table(spark, odd_dir, "card_transactions")
    alerts = index_by_key(
        screening.all_alerts(screening.screen(transactions)), "fraud_id"
    )
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", fraud_id)
        for fraud_id in alerts
    )
    assert (
        index_by_key(
            screening.all_alerts(screening.screen(transactions.repartition(5))),
            "fraud_id",
        )
        == alerts
    )


def test_sql_functions_handle_nulls_and_respect_settings(spark):
    register_sql_functions(
        spark, Settings(score_mode="max", blacklisted_accounts=("ACC_7",))
    )
    expected = {
        "is_blacklisted(NULL)": False,
        "is_blacklisted('ACC_7')": True,
        "is_invalid_account_format(NULL)": True,
        "is_valid_currency(NULL)": False,
        "is_suspicious_merchant(NULL)": True,
        "is_round_amount(NULL)": False,
        "is_round_amount(500)": True,
        "is_late_transaction(NULL, now())": True,
        "is_future_timestamp(NULL, now())": False,
        "risk_score()": 0,
        "risk_score(flag_blacklisted => true, flag_late_transaction => true, flag_structuring => NULL)": 100,
    }
    assert (
        dict(zip(expected, spark.sql(f"SELECT {', '.join(expected)}").first()))
        == expected
    )


def test_reasons_format_large_amounts_with_shortest_representation(spark):
    rng = random.Random(0)
    amounts = [
        2e23,
        -1e23,
        1e15,
        2.0**63,
        1.7976931348623157e308,
        *(10 ** rng.uniform(15, 40) for _ in range(500)),
    ]
    reasons = collect_column(
        screening.rule_alerts(
            flag_transactions(spark, [{"amount": amount} for amount in amounts])
        ),
        "fraud_reason",
    )
    formatted_amounts = [re.search(r"-?\d\.\d+E\d+", reason)[0] for reason in reasons]
    assert formatted_amounts[:4] == [
        "2.0E23",
        "-1.0E23",
        "1.0E15",
        "9.223372036854776E18",
    ]
    assert list(map(float, formatted_amounts)) == amounts
    digit_counts = [
        len(Decimal(text).normalize().as_tuple().digits)
        for text in [*formatted_amounts, *map(repr, amounts)]
    ]
    assert digit_counts[: len(amounts)] == digit_counts[len(amounts) :]
