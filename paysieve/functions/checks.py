"""Predicates used by the fraud rules, as Spark SQL strings.

SQL strings let the DataFrame operators and the analysts' SQL functions share one definition. Each check takes
non-null SQL expressions (see `filled`) and returns a predicate that never evaluates to null.
"""

from collections.abc import Iterable

from paysieve import schemas
from paysieve.functions.literals import literal
from paysieve.settings import Settings

MILLIS_PER_HOUR = 3_600_000

# Allowed clock skew: how far a sender's clock may be ahead of ours.
FUTURE_TOLERANCE_MS = 300_000

MIN_ACCOUNT_LENGTH = 3

# A space, or any ASCII punctuation except "-", "." and "_".
_FORBIDDEN_IN_ACCOUNT = r"[ \p{Punct}&&[^-._]]"

# Any character except Unicode whitespace and the four ASCII information separators.
_NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1C-\x1F]"

_NULL_REPLACEMENTS = {
    schemas.TEXT: "coalesce({}, '')",
    schemas.DOUBLE: "nanvl(coalesce({}, 0D), 0D)",
    schemas.LONG: "coalesce({}, 0L)",
    schemas.BOOLEAN: "coalesce({}, false)",
}


def filled(field: str) -> str:
    """Return SQL that replaces null and NaN in a transaction field with its type's default ('', 0 or false)."""
    return _NULL_REPLACEMENTS[schemas.TRANSACTION_FIELDS[field].dataType].format(field)


def any_of(predicates: Iterable[str]) -> str:
    """Combine `predicates` with OR. The result is false if there are none."""
    return f"({' OR '.join(predicates) or 'false'})"


def is_blacklisted(account: str, settings: Settings) -> str:
    """Check whether the account has the blacklist prefix or is on the blacklist (case-sensitive)."""
    has_prefix = f"startswith({account}, {literal(settings.blacklist_prefix)})"
    return any_of([has_prefix, _among(account, settings.blacklisted_accounts)])


def is_invalid_account_format(account: str) -> str:
    """Check whether the account id is too short or contains a forbidden character."""
    return any_of(
        [
            f"length({account}) < {MIN_ACCOUNT_LENGTH}",
            f"{account} RLIKE {literal(_FORBIDDEN_IN_ACCOUNT)}",
        ]
    )


def is_valid_currency(currency: str, settings: Settings) -> str:
    """Check whether the currency is accepted. The match is case-insensitive, but whitespace is not trimmed."""
    return _among(f"upper({currency})", [code.upper() for code in settings.currencies])


def is_suspicious_merchant(merchant: str, settings: Settings) -> str:
    """Check whether the merchant name is blank or contains a keyword (case-insensitive substring match)."""
    keyword_matches = [
        f"contains(lower({merchant}), {literal(word.lower())})"
        for word in settings.merchant_keywords
    ]
    return any_of(
        [f"{merchant} NOT RLIKE {literal(_NON_WHITESPACE_PATTERN)}", *keyword_matches]
    )


def is_round_amount(amount: str, settings: Settings) -> str:
    """Check whether the amount exactly matches one of the suspicious round amounts."""
    return _among(amount, settings.round_amounts)


def is_future_timestamp(ts: str, now: str) -> str:
    """Check whether `ts` (epoch milliseconds) is more than `FUTURE_TOLERANCE_MS` after the timestamp `now`."""
    return f"({ts} > unix_millis({now}) + {FUTURE_TOLERANCE_MS})"


def is_late_transaction(ts: str, now: str, settings: Settings) -> str:
    """Check whether `ts` is over `late_hours` before `now`. Avoids arithmetic on `ts`, which could overflow a long."""
    return (
        f"({ts} < unix_millis({now}) - {round(settings.late_hours * MILLIS_PER_HOUR)})"
    )


def _among(expression: str, values: Iterable[str | float]) -> str:
    in_list = ", ".join(literal(value) for value in values)
    return f"({expression} IN ({in_list}))" if in_list else "false"
