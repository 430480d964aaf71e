"""Cluster accounts by spending profile with k-means.

K-means needs many random restarts to avoid a poor local optimum, and each restart takes many passes over the data. Spark
therefore pre-aggregates the accounts into the cells of a fixed grid. The restarts run on those cells, and only the best
result is refined on the individual accounts.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    ln,
    nullif,
    stddev_pop,
    struct,
)

from paysieve.functions.literals import literal
from paysieve.functions.money import is_valid_amount
from paysieve.sources.workspace import materialize

FEATURES = ("log_count", "mean_log_amount", "online_share", "countries")

# Cells are 0.4 standard deviations wide at the mean and widen outwards; there are at most 19^4 of them.
_GRID_CELLS_PER_UNIT = 2.5
_MAX_CELL_INDEX = 9

# With outlier accounts, as few as one restart in thirty finds the best solution.
_NUM_RESTARTS = 128
_MAX_ITERATIONS = 100

# Refinement stops when at most this fraction of accounts would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.01

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)


def build_spending_profiles(valid_transactions: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each account from its valid transactions with a finite, positive amount."""
    payments_df = valid_transactions.filter(
        (col("account_id") != "") & is_valid_amount(col("amount"))
    )
    return payments_df.groupBy("account_id").agg(
        ln(count("*")).alias("log_count"),
        avg(ln("amount")).alias("mean_log_amount"),
        (count_if("is_online") / count("*")).alias("online_share"),
        count_distinct(nullif(col("location_country"), lit(""))).alias("countries"),
    )


def assign_peer_groups(
    valid_transactions: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each account's spending profile and its `peer_group`, clustered on the standardised features."""
    scaled_df = _standardise_features(
        materialize(build_spending_profiles(valid_transactions))
    )
    centroids = _refine_centroids(
        scaled_df,
        _select_initial_centroids(scaled_df, num_clusters, np.random.default_rng(seed)),
    )
    return scaled_df.select(
        "account_id",
        *FEATURES,
        _nearest_centroid(centroids)["group"].alias("peer_group"),
    )


def _standardise_features(profiles_df: DataFrame) -> DataFrame:
    feature_stats = profiles_df.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev if stddev and stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    return profiles_df.withColumns(dict(zip(_SCALED_FEATURES, scaled_cols)))


def _select_initial_centroids(
    scaled_df: DataFrame, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    cell_index_cols = [
        expr(
            f"least(greatest(rint(asinh({name}) * {_GRID_CELLS_PER_UNIT}), -{_MAX_CELL_INDEX}), {_MAX_CELL_INDEX})"
        )
        for name in _SCALED_FEATURES
    ]
    cell_stats_df = (
        scaled_df.groupBy(*cell_index_cols)
        .agg(array(count("*"), *map(avg, _SCALED_FEATURES)).alias("cell"))
        .select("cell")
    )
    cells = np.array(sorted(row.cell for row in cell_stats_df.collect()))
    if not len(cells):
        return np.zeros((num_clusters, len(FEATURES)))
    runs = [
        _weighted_k_means(cells[:, 1:], cells[:, 0], num_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation, and return the cost and centroids."""
    squared_norms = (points**2).sum(axis=1)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.maximum(
            squared_norms
            - 2 * centroids @ points.T
            + (centroids**2).sum(axis=1, keepdims=True),
            0,
        )

    centroids = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    while len(centroids) < num_clusters:
        sampling_weights = (
            weights * squared_distances(centroids).min(axis=0) + np.finfo(float).tiny
        )
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    for _ in range(_MAX_ITERATIONS):
        member_weights = (
            squared_distances(centroids).argmin(axis=0)
            == np.arange(num_clusters)[:, None]
        ) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        prev_centroids, centroids = centroids, np.where(
            cluster_weights > 0,
            member_weights @ points / np.maximum(cluster_weights, 1),
            centroids,
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return weights @ squared_distances(centroids).min(axis=0), centroids


def _refine_centroids(scaled_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all accounts until the cluster assignments converge."""
    prev_centroids = centroids
    for iteration in range(_MAX_ITERATIONS):
        assignments_df = scaled_df.withColumns(
            {
                "now": _nearest_centroid(centroids),
                "before": _nearest_centroid(prev_centroids),
            }
        )
        cluster_stats = (
            assignments_df.groupBy("now.group")
            .agg(
                count("*").alias("size"),
                count_if(col("now.group") != col("before.group")).alias("moved"),
                array(*map(avg, _SCALED_FEATURES)).alias("mean"),
                F.max(array("now.distance", *_SCALED_FEATURES)).alias("farthest"),
            )
            .collect()
        )
        max_distance, *farthest_point = max(
            (row.farthest for row in cluster_stats), default=[0.0]
        )
        empty_clusters = sorted(
            set(range(len(centroids))) - {row.group for row in cluster_stats}
        )
        can_reseed = bool(empty_clusters) and max_distance > 1e-12
        num_reassigned = sum(row.moved for row in cluster_stats)
        num_accounts = sum(row.size for row in cluster_stats)
        if (
            iteration
            and not can_reseed
            and num_reassigned <= _CONVERGENCE_TOLERANCE * num_accounts
        ):
            break
        prev_centroids = centroids
        centroids = centroids.copy()
        for row in cluster_stats:
            centroids[row.group] = row.mean
        if can_reseed:
            centroids[empty_clusters[0]] = farthest_point
    return centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's index as `group`."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        distance_sql = " + ".join(
            f"pow({name} - {literal(value)}, 2)"
            for name, value in zip(_SCALED_FEATURES, centroid)
        )
        candidates.append(
            f"struct({distance_sql} AS distance, {cluster_id} AS `group`)"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")
