"""Learn rule weights from labelled transactions with logistic regression.

The inputs are twelve binary features, so Spark aggregates any data volume into at most 4,096 combinations with their
counts. These are sufficient statistics for the loss, so it is minimised exactly without another pass over the data.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, explode, lit, map_from_arrays

from paysieve.functions import rules
from paysieve.functions.literals import create_literal_df
from paysieve.operators import velocity
from paysieve.operators.tuning import is_anomalous, with_labels
from paysieve.settings import DEFAULTS, Settings

FEATURES = (*rules.FLAGS, "velocity")
INTERCEPT = "intercept"

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-10


def learn_rule_weights(
    screened_df: DataFrame,
    labels: DataFrame,
    penalty: float = 0.0005,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the `weight` of each `term`, minimising mean log loss plus an L2 `penalty` on the feature weights."""
    features_df = screened_df.select(
        "row_id", *rules.FLAGS, velocity.exceeds_limit(settings).alias("velocity")
    )
    bitmask_sql = " + ".join(
        f"int({name}) * {1 << bit}" for bit, name in enumerate(FEATURES)
    )
    combination_counts_df = (
        with_labels(features_df.selectExpr("row_id", f"{bitmask_sql} AS bits"), labels)
        .groupBy("bits")
        .agg(count("*"), count_if(is_anomalous()))
    )
    bitmasks, totals, positives = (
        np.array(sorted(combination_counts_df.collect()), dtype=np.int64)
        .reshape(-1, 3)
        .T
    )
    feature_matrix = (bitmasks[:, None] >> np.arange(len(FEATURES))) & 1
    weights = _fit_logistic_regression(
        np.column_stack([feature_matrix, np.ones(len(bitmasks))]),
        totals,
        positives,
        penalty,
    )
    weights_by_term = map_from_arrays(
        lit([*FEATURES, INTERCEPT]), lit(weights.tolist())
    )
    return create_literal_df(
        screened_df.sparkSession, explode(weights_by_term).alias("term", "weight")
    )


def _fit_logistic_regression(
    design_matrix: np.ndarray, totals: np.ndarray, positives: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit by Newton's method with step halving. The last column of `design_matrix` is the unpenalised intercept."""
    l2_penalties = np.append(np.full(design_matrix.shape[1] - 1, penalty), 0)
    frequencies = totals / max(totals.sum(), 1)
    positive_frequencies = positives / max(totals.sum(), 1)

    def loss(candidate_weights: np.ndarray) -> float:
        margins = design_matrix @ candidate_weights
        return (
            frequencies @ np.logaddexp(0, margins)
            - positive_frequencies @ margins
            + l2_penalties @ candidate_weights**2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = (
            design_matrix.T @ (frequencies * probs - positive_frequencies)
            + 2 * l2_penalties * weights
        )
        if np.abs(gradient).max() < _TOLERANCE:
            break
        hessian = design_matrix.T * (
            frequencies * probs * (1 - probs)
        ) @ design_matrix + np.diag(2 * l2_penalties)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
