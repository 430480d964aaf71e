"""End-to-end backtest of the screening pipeline on transactions with injected anomalies."""

from pyspark.sql import DataFrame

from paysieve.functions import rules
from paysieve.jobs.screening import decode_for_screening
from paysieve.operators import injection, screening, tuning, velocity
from paysieve.operators.messages import encode_transactions
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.workspace import materialize, store


def backtest_with_planted_anomalies(
    transactions: DataFrame,
    messages_path: str,
    settings: Settings = DEFAULTS,
    seed: int = 0,
) -> DataFrame:
    """Inject anomalies and bursts into the clean transactions, encode and screen them, and count detections by label.

    The messages are written to `messages_path`, which must not exist yet. Ground-truth labels are stored outside the
    payload, so they cannot leak into the screening.
    """
    clean_df = screening.passed(screening.flag(transactions, settings)).drop(
        *rules.FLAGS
    )
    injected_df = injection.inject_velocity_bursts(
        injection.inject_anomalies(clean_df, seed=seed), seed=seed
    )
    messages = store(encode_transactions(injected_df), messages_path)
    flagged_df = materialize(
        decode_for_screening(messages, settings).select(
            "tx_type", *velocity.INPUT_COLUMNS, *rules.FLAGS
        )
    )
    return tuning.count_detections_by_label(
        velocity.with_count(flagged_df, settings), settings
    )
