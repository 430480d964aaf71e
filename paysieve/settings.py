"""Thresholds and reference lists for the fraud detection rules."""

from dataclasses import dataclass
from typing import Literal

# ISO codes of the currencies that the payment network accepts.
ACCEPTED_CURRENCIES = tuple(
    "AED AUD CAD CHF CNY DKK EUR GBP HKD IRR JPY NOK NZD SAR SEK SGD TRY USD".split()
)

# Keywords that flag a merchant name as suspicious, matched as substrings.
MERCHANT_KEYWORDS = (
    "adult",
    "bitcoin",
    "casino",
    "crypto",
    "gambling",
    "loan shark",
    "lottery",
    "pawn",
    "payday",
)

# Round amounts that are suspicious when paid online.
ROUND_AMOUNTS = (500, 1000, 2000, 3000, 5000, 10000)


@dataclass(frozen=True)
class Settings:
    """Fraud screening configuration.

    Attributes:
        high_amount: Threshold above which an amount is flagged as high, regardless of currency.
        late_hours: A transaction is late if it arrives more than this many hours after its event time.
        velocity_limit: Maximum number of transactions allowed per account within the velocity window.
        velocity_window_seconds: Lookback window from each transaction, used to count its account's transactions.
        score_mode: Whether a transaction that triggers several rules gets their lowest or their highest score.
        blacklist_prefix: Account IDs with this prefix are blacklisted.
        blacklisted_accounts: Additional blacklisted accounts. These are inlined in the query plan, so keep a long list
            in a table instead and use `paysieve.operators.blacklist`.
        currencies: Accepted currency codes (case-insensitive).
        merchant_keywords: Suspicious substrings of merchant names (case-insensitive).
        round_amounts: Amounts that are suspicious when paid online.
    """

    high_amount: float = 10_000
    late_hours: int = 1
    velocity_limit: int = 5
    velocity_window_seconds: int = 60
    score_mode: Literal["min", "max"] = "min"
    blacklist_prefix: str = "ACC_BLACKLIST_"
    blacklisted_accounts: tuple[str, ...] = ()
    currencies: tuple[str, ...] = ACCEPTED_CURRENCIES
    merchant_keywords: tuple[str, ...] = MERCHANT_KEYWORDS
    round_amounts: tuple[float, ...] = ROUND_AMOUNTS

    def __post_init__(self) -> None:
        if self.score_mode not in ("min", "max"):
            raise ValueError(
                f"score_mode must be 'min' or 'max', not {self.score_mode!r}"
            )
        if self.velocity_window_seconds <= 0:
            raise ValueError("velocity_window_seconds must be positive")
        if not self.blacklist_prefix or not all(self.merchant_keywords):
            raise ValueError(
                "an empty blacklist prefix or merchant keyword would match every transaction"
            )
        for name in ("high_amount", "late_hours", "velocity_limit"):
            if not 0 <= getattr(self, name) < float("inf"):
                raise ValueError(f"{name} must be finite and not negative")


DEFAULTS = Settings()
