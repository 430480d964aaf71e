"""Unsupervised outlier scoring for transactions, independent of the rules' thresholds and lists.

The model is one histogram per feature (Goldstein and Dengel, "Histogram-based outlier score", 2012).
A feature contributes to a transaction's score when the surprisal of its value exceeds the feature's entropy.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, length, lit, log, pmod, trim, unix_millis

from paysieve.functions.clock import MINUTE
from paysieve.functions.literals import look_up
from paysieve.learning.features import log2_bucket, magnitude
from paysieve.operators import screening, velocity
from paysieve.sources.workspace import materialize

# Values are hashed into this many bins per feature, which bounds the model size regardless of cardinality.
BINS = 4_096

_ACTIVITY_WINDOW_SECONDS = 2 * MINUTE


def score_outliers(transactions: DataFrame) -> DataFrame:
    """Fit the histograms on `transactions` and return each row's `score`: 0 if typical, higher for outliers."""
    binned_df = materialize(bin_features(transactions))
    return score(binned_df, fit(binned_df))


def bin_features(transactions: DataFrame) -> DataFrame:
    """Return each transaction's `row_id` and its bin index for each feature."""
    normalized_df = screening.normalize(transactions)
    velocity_df = velocity.with_counts(
        normalized_df, {"activity": _ACTIVITY_WINDOW_SECONDS}, eligible=lit(True)
    )
    return velocity_df.select(
        "row_id",
        *[
            pmod(F.hash(col), lit(BINS)).alias(name)
            for name, col in _build_feature_columns().items()
        ],
    )


def fit(binned_df: DataFrame) -> dict[str, np.ndarray]:
    """Compute, for each feature and bin, the surprisal in excess of the feature's entropy."""
    histograms = {
        feature: np.zeros(BINS) for feature in binned_df.drop("row_id").columns
    }
    bin_counts_df = (
        binned_df.unpivot([], list(histograms), "trait", "bin")
        .groupBy("trait", "bin")
        .count()
    )
    for feature, bin_index, row_count in bin_counts_df.collect():
        histograms[feature][bin_index] = row_count
    return {
        feature: _excess_surprisal(counts) for feature, counts in histograms.items()
    }


def score(binned_df: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Score the output of `bin_features` with a model from `fit`, which may have been fitted on other data."""
    feature_scores = [
        look_up(feature, bin_scores.tolist(), "double")
        for feature, bin_scores in model.items()
    ]
    return binned_df.select("row_id", sum(feature_scores).alias("score"))


def _build_feature_columns() -> dict[str, Column]:
    amount = F.col("amount")
    clock_skew_ms = unix_millis("arrival_ts") - F.col("ts").cast("double")
    return {
        "amount_size": magnitude(amount),
        "amount_evenness": sum((amount % unit == 0).cast("int") for unit in (1, 100)),
        "clock_skew": magnitude(clock_skew_ms / 1e6, base=10),
        "currency": F.col("currency"),
        "category": F.col("merchant_category"),
        "account_id_length": length("account_id"),
        "transaction_id_length": length("transaction_id"),
        "merchant_length": ceil(log(50.0, 1 + length(trim("merchant")))),
        "activity": log2_bucket(F.col("activity")),
    }


def _excess_surprisal(counts: np.ndarray) -> np.ndarray:
    total = max(counts.sum(), 1)
    # Empty bins get a pseudocount of 0.5.
    surprisal = -np.log(np.maximum(counts, 0.5) / total)
    return np.maximum(surprisal - counts @ surprisal / total, 0)
