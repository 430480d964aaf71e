"""Learn the optimal high-amount threshold for each currency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, expr

from paysieve.operators.ordering import with_running_totals_by_group
from paysieve.operators.sketches import filter_valid_payments
from paysieve.operators.tuning import with_labels
from paysieve.schemas import NORMAL
from paysieve.settings import DEFAULTS, Settings

POSITIVE_LABEL = "high_amount"


def learn_amount_threshold(
    transactions: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the threshold per currency that maximises F1 on transactions labelled high-amount or normal.

    Evaluates zero and every distinct amount in a single descending sweep. Ties go to the largest threshold.
    """
    label = col("tx_type")
    label_counts_df = (
        with_labels(
            filter_valid_payments(transactions, settings),
            labels.filter(label.isin(POSITIVE_LABEL, NORMAL)),
        )
        .groupBy("currency", "amount")
        .agg(
            count_if(label == POSITIVE_LABEL).alias("high"),
            count_if(label == NORMAL).alias("normal"),
        )
    )
    running_totals_df = with_running_totals_by_group(
        label_counts_df, "currency", order=[desc("amount")], columns=["high", "normal"]
    )
    amount_candidate = _candidate(
        "amount", caught="running_high - high", false_alarms="running_normal - normal"
    )
    zero_candidate = _candidate("0D", caught="total_high", false_alarms="total_normal")
    return (
        running_totals_df.filter("total_high > 0")
        .groupBy("currency")
        .agg(expr(f"max(greatest({amount_candidate}, {zero_candidate})) AS best"))
        .select(
            "currency",
            "best.threshold",
            "best.caught",
            "best.false_alarms",
            "best.missed",
            "best.f1",
        )
    )


def _candidate(threshold: str, caught: str, false_alarms: str) -> str:
    """Build a SQL struct of a threshold's metrics that sorts by F1, then by threshold."""
    f1 = f"2 * ({caught}) / ({caught} + {false_alarms} + total_high)"
    return (
        f"struct({f1} AS f1, {threshold} AS threshold, {caught} AS caught, "
        f"{false_alarms} AS false_alarms, total_high - ({caught}) AS missed)"
    )
