"""Format monetary amounts and aggregate them with cent precision.

Amounts are doubles, so the floating-point error of a plain sum depends on row order, and a half-cent result could
round either way. Summing whole cents is exact, and much faster than summing decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    format_string,
    lit,
    nanvl,
    printf,
    regexp_replace,
    rint,
    try_divide,
    when,
)

# Above this magnitude a double loses cent precision.
_CENT_PRECISION_LIMIT = 2**53 / 100


def is_valid_amount(amount: Column) -> Column:
    """Check whether `amount` is finite and positive. Spark orders NaN above infinity, so NaN is rejected too."""
    return (amount > 0) & (amount < float("inf"))


def rounded_sum(amount: Column) -> Column:
    """Sum `amount` and round to two decimals, half away from zero. Returns null if all values are null."""
    return _round_to_cents(_sum_in_cents(amount), F.sum(amount))


def rounded_mean(amount: Column) -> Column:
    """Average `amount` and round to two decimals, half away from zero. Returns null if all values are null."""
    return _round_to_cents(
        try_divide(_sum_in_cents(amount), count(amount)), avg(amount)
    )


def format_amount(amount: Column) -> Column:
    """Format `amount` with the fewest digits that round-trip to the same double.

    A cast is enough below 1e15. Above that the JVM adds digits to some values, e.g. 2e23 becomes 1.9999999999999998E23.
    """
    round_trip_formats = [
        when(format_string(fmt, amount).try_cast("double") == amount, fmt)
        for fmt in ("%.14e", "%.15e")
    ]
    formatted = regexp_replace(
        printf(coalesce(*round_trip_formats, lit("%.16e")), amount),
        r"(\.\d+?)0*e\+",
        "$1E",
    )
    return when(F.abs(amount) < 1e15, amount.cast("string")).when(
        amount.isNotNull(), formatted
    )


def _sum_in_cents(amount: Column) -> Column:
    cents = rint(amount * 100)
    fraction = when(amount == cents / 100, 0.0).otherwise(amount * 100 - cents)
    return F.sum(cents) + F.round(F.sum(fraction), 6)


def _round_to_cents(cents: Column, fallback: Column) -> Column:
    return when(
        F.abs(fallback) < _CENT_PRECISION_LIMIT, nanvl(F.round(cents) / 100, fallback)
    ).otherwise(fallback)
