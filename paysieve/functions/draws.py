"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand()`, the results are stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    get,
    lit,
    md5,
    overlay,
    shiftrightunsigned,
    xxhash64,
)

from paysieve.functions.literals import literal

_UNIFORM_STEPS = 2**53


def random_bits(seed: int, salt: str, *keys: str) -> Column:
    """Hash the `keys` columns to a non-negative 63-bit integer. Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *keys), 1)


def bernoulli_trial(bits: Column, probability: float) -> Column:
    """Return true with the given probability."""
    return bits % _UNIFORM_STEPS < round(probability * _UNIFORM_STEPS)


def random_int(bits: Column, low: int, high: int) -> Column:
    """Sample an integer between `low` and `high`, inclusive."""
    return bits % (high - low + 1) + low


def random_amount(bits: Column, low: float, high: float) -> Column:
    """Sample an amount with cent precision between `low` and `high`, inclusive."""
    return random_int(bits, round(low * 100), round(high * 100)) / 100


def random_choice(bits: Column, options: Sequence[str | float]) -> Column:
    """Sample one of `options` uniformly."""
    return get(
        expr(f"array({', '.join(map(literal, options))})"),
        (bits % len(options)).cast("int"),
    )


def deterministic_uuid(*parts: Column) -> Column:
    """Hash `parts` to a UUID-formatted string, so that a replayed row gets the same id."""
    digest = md5(concat_ws(":", *[part.cast("string") for part in parts]))
    for position in (21, 17, 13, 9):
        digest = overlay(digest, lit("-"), position, 0)
    return digest
