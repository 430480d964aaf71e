"""Gradient-boosted trees (Friedman, 2001) that are fitted on a small table and applied as a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees over integer features, whose outputs sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton steps on the logistic loss. `features` has a row of small non-negative integers per label."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    learning_rate * (labels - probs),
                    probs * (1 - probs),
                    max_depth,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def margin(self, feature_cols: Sequence[str]) -> Column:
        """Return the log-odds as a column expression over `feature_cols`."""
        return expr(
            f"aggregate(array({', '.join(_sql(tree, feature_cols) for tree in self.trees)}), 0D, (a, b) -> a + b)"
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out `margins` to calibrated log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Split | float:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        # The added 1 is an L2 regularisation term that shrinks the values of leaves with few samples.
        return residual_sum**2 / (hessian_sum + 1)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = None
    best_score = score_leaf(residual_sum, hessian_sum) + 1e-3
    for feature, values in enumerate(
        features.T if max_depth and len(residuals) else ()
    ):
        left_residual, left_hessian = (
            np.cumsum(np.bincount(values, weights)) for weights in (residuals, hessians)
        )
        split_scores = score_leaf(left_residual, left_hessian) + score_leaf(
            residual_sum - left_residual, hessian_sum - left_hessian
        )
        if split_scores.max() > best_score:
            best_split = (feature, int(split_scores.argmax()))
            best_score = split_scores.max()
    if best_split is None:
        return round(float(residual_sum / (hessian_sum + 1)), 5)
    left_mask = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], residuals[mask], hessians[mask], max_depth - 1)
            for mask in (left_mask, ~left_mask)
        ),
    )


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left_mask = features[:, tree.feature] <= tree.at_most
    return np.where(
        left_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _sql(tree: Split | float, feature_cols: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree}D"
    return f"if({feature_cols[tree.feature]} <= {tree.at_most}, {_sql(tree.low, feature_cols)}, {_sql(tree.high, feature_cols)})"
