"""Inject labelled anomalies into real traffic to measure screening detection rates.

All random values derive from the seed and `row_id`, so runs are reproducible. The label is written to `tx_type`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    lit,
    lpad,
    sequence,
    timestamp_micros,
    translate,
    try_mod,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from paysieve.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE
from paysieve.functions.draws import (
    random_amount,
    bernoulli_trial,
    random_int,
    random_choice,
    random_bits,
    deterministic_uuid,
)
from paysieve.operators.ordering import with_position
from paysieve.schemas import ARRIVAL_ORDER, NORMAL, VELOCITY_BURST
from paysieve.settings import DEFAULTS

# Relative sampling weight of each scenario.
SCENARIO_WEIGHTS = {
    "high_amount": 8,
    "negative_amount": 4,
    "zero_amount": 2,
    "structuring": 4,
    "round_number": 2,
    "late_transaction": 6,
    "future_timestamp": 2,
    "invalid_currency": 4,
    "missing_fields": 3,
    "blacklisted_account": 3,
    "invalid_account_fmt": 2,
    "duplicate": 2,
    "suspicious_merchant": 3,
    "schema_data_mismatch": 3,
}

# Values injected by the scenarios.
INVALID_CURRENCIES = ("XYZ", "ZZZ", "AAA", "QQQ", "FOO", "BAR", "BTC_FAKE", "DOGE_FAKE")
RISKY_CATEGORIES = ("gambling", "crypto_exchange", "adult", "pawn_shop")
INVALID_ACCOUNT_CHARS = "!@#$%^&*()"
BLACKLIST_SIZE = 20

# A duplicate reuses the ID of a transaction at most this many rows earlier.
DUPLICATE_LOOKBACK_ROWS = 200

_VALUE_RAND = "_value_draw"
_CATEGORY_RAND = "_category_draw"


def inject_anomalies(
    transactions: DataFrame,
    rate: float = 0.3,
    weights: Mapping[str, int] = SCENARIO_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Sample transactions at `rate` and apply one scenario to each, chosen by `weights`. Label the rest 'normal'."""
    weighted_scenarios = [
        scenario for scenario, weight in weights.items() for _ in range(weight)
    ]
    if not weighted_scenarios or not SCENARIO_WEIGHTS.keys() >= weights.keys():
        raise ValueError(
            f"give a positive weight to some of {', '.join(SCENARIO_WEIGHTS)}, and to nothing else"
        )
    is_anomalous = bernoulli_trial(random_bits(seed, "anomalous", "row_id"), rate)
    label = when(
        is_anomalous,
        random_choice(random_bits(seed, "scenario", "row_id"), weighted_scenarios),
    ).otherwise(NORMAL)
    random_cols = {
        name: random_bits(seed, name, "row_id")
        for name in (_VALUE_RAND, _CATEGORY_RAND)
    }
    labelled = transactions.withColumns({"tx_type": label, **random_cols})

    case_exprs: dict[str, Column] = {}
    for scenario, overrides in _build_scenario_overrides().items():
        for name, value in overrides.items():
            is_scenario = col("tx_type") == scenario
            case_exprs[name] = (
                case_exprs[name].when(is_scenario, value)
                if name in case_exprs
                else when(is_scenario, value)
            )
    injected = labelled.withColumns(
        {name: expr.otherwise(col(name)) for name, expr in case_exprs.items()}
    )

    # Only the few duplicate rows need a join; all other rows are updated without a shuffle.
    is_duplicate = col("tx_type") == "duplicate"
    duplicate_ids = _pick_duplicate_ids(labelled, is_duplicate, seed)
    duplicates = (
        labelled.filter(is_duplicate)
        .drop("transaction_id")
        .join(duplicate_ids, "row_id")
    )
    return injected.filter(~is_duplicate).unionByName(duplicates).drop(*random_cols)


def inject_velocity_bursts(
    transactions: DataFrame, rate: float = 0.01, gap_seconds: int = 6, seed: int = 0
) -> DataFrame:
    """Replace each transaction sampled at `rate` with 8 to 15 small payments on its account, `gap_seconds` apart.

    `burst_index` is the zero-based index within a burst. Rows with a label other than 'normal' are left unchanged.
    """
    if "tx_type" not in transactions.columns:
        transactions = transactions.withColumn("tx_type", lit(NORMAL))
    sample_condition = (col("tx_type") == NORMAL) & bernoulli_trial(
        random_bits(seed, "burst", "row_id"), rate
    )
    is_burst = col("chosen")
    burst_length = when(
        is_burst, random_int(random_bits(seed, "burst length", "row_id"), 8, 15)
    ).otherwise(1)
    burst_indexes = explode(sequence(lit(0), burst_length.cast("int") - 1))
    exploded = transactions.withColumn("chosen", sample_condition).withColumn(
        "burst_index", burst_indexes
    )

    delay_micros = col("burst_index").cast("long") * (gap_seconds * MICROS_PER_SECOND)
    arrival_ts = timestamp_micros(unix_micros("arrival_ts") + delay_micros)
    overrides = {
        "arrival_ts": arrival_ts,
        "ts": unix_millis(arrival_ts),
        "amount": random_amount(
            random_bits(seed, "burst amount", "row_id", "burst_index"), 10, 200
        ),
        "transaction_id": deterministic_uuid(
            lit(seed), col("row_id"), col("burst_index"), col("transaction_id")
        ),
        "tx_type": lit(VELOCITY_BURST),
    }
    injected = exploded.withColumns(
        {
            name: when(is_burst, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    return injected.select(
        "row_id", "burst_index", *transactions.drop("row_id").columns
    )


def assign_burst_row_ids(transactions: DataFrame) -> DataFrame:
    """Hash `burst_index` into `row_id`. Burst rows otherwise share their source row's ID, from which alert IDs derive."""
    return transactions.withColumn("row_id", xxhash64("row_id", "burst_index")).drop(
        "burst_index"
    )


def _build_scenario_overrides() -> dict[str, dict[str, Column]]:
    """Return the column overrides for each scenario except 'duplicate', whose ID comes from another row."""
    rand = col(_VALUE_RAND)
    arrival_ms = unix_millis("arrival_ts")
    risky_category = random_choice(col(_CATEGORY_RAND), RISKY_CATEGORIES)
    merchants = [f"{keyword.title()} Corner" for keyword in DEFAULTS.merchant_keywords]
    blacklisted_ids = [
        f"{DEFAULTS.blacklist_prefix}{index + 1:03d}" for index in range(BLACKLIST_SIZE)
    ]
    eight_digits = lpad((rand % 10**8).cast("string"), 8, "0")
    malformed_id = concat(
        lit("INVALID_ACCT_"),
        translate(eight_digits, "0123456789", INVALID_ACCOUNT_CHARS),
    )
    missing_field_overrides = {
        name: when(rand % 3 == index, "").otherwise(col(name))
        for index, name in enumerate(("transaction_id", "account_id", "merchant"))
    }
    return {
        "high_amount": {"amount": random_amount(rand, 10_001, 500_000)},
        "negative_amount": {"amount": random_amount(rand, -10_000, -0.01)},
        "zero_amount": {"amount": lit(0.0)},
        "structuring": {"amount": random_amount(rand, 9_000, 9_999.99)},
        "round_number": {
            "amount": random_choice(rand, DEFAULTS.round_amounts),
            "is_online": lit(True),
        },
        "late_transaction": {
            "ts": arrival_ms - random_int(rand, 2, 72) * (HOUR * 1000)
        },
        "future_timestamp": {
            "ts": arrival_ms + random_int(rand, 5, 1440) * (MINUTE * 1000)
        },
        "invalid_currency": {"currency": random_choice(rand, INVALID_CURRENCIES)},
        "missing_fields": missing_field_overrides,
        "blacklisted_account": {"account_id": random_choice(rand, blacklisted_ids)},
        "invalid_account_fmt": {"account_id": malformed_id},
        "suspicious_merchant": {
            "merchant": random_choice(rand, merchants),
            "merchant_category": risky_category,
        },
        "schema_data_mismatch": {
            "amount": lit(0.01),
            "currency": lit("IRR"),
            "location_country": lit("US"),
            "merchant_category": risky_category,
        },
    }


def _pick_duplicate_ids(
    transactions: DataFrame, is_duplicate: Column, seed: int
) -> DataFrame:
    """Pick the ID of a recent preceding transaction for each `is_duplicate` row. The very first row keeps its own."""
    ids = transactions.select(
        *ARRIVAL_ORDER, "transaction_id", is_duplicate.alias("borrows")
    )
    numbered = with_position(ids, ARRIVAL_ORDER)
    position = col("position")
    lookback = 1 + try_mod(
        random_bits(seed, "steps back", "row_id"),
        least(position, lit(DUPLICATE_LOOKBACK_ROWS)),
    )
    source_positions = numbered.filter("borrows").select(
        "row_id", (position - zeroifnull(lookback)).alias("position")
    )
    return source_positions.join(
        numbered.select("position", "transaction_id"), "position"
    ).drop("position")
