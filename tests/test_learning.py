"""Tests for model convergence and predictive performance on unseen transactions."""

import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from paysieve.learning import anomaly_score, peer_groups
from paysieve.plans import estimates
from paysieve.plans.screening_sql import screened
from paysieve.plans.tuning_sql import LABELS
from paysieve.sources.tables import read_table
from tests.support import (
    START,
    assert_rows_equal,
    at,
    index_by_key,
    collect_rows,
    run_sql,
    table_rows,
    make_transaction,
    write_tables,
)


def get_scores_and_labels(scores, data_dir):
    labelled = [
        row for row in table_rows(data_dir, "produce_log") if row["row_id"] in scores
    ]
    labels = np.array([row["tx_type"] != "normal" for row in labelled])
    return np.array([scores[row["row_id"]]["score"] for row in labelled]), labels


def roc_auc(scores, labels):
    positives = labels.sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * (~labels).sum())


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_rule_weights_converge_to_zero_gradient(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    select_list = "COLUMNS('^flag_'), tx_count_window > 5 AS velocity, true AS intercept, tx_type <> 'normal' AS target"
    labelled = run_sql(
        data_dir, f"SELECT {select_list} FROM {screened()} JOIN {LABELS} USING (row_id)"
    )
    features = labelled.to_pandas().astype(float)
    target = features.pop("target")
    weights = pd.Series(
        {
            row["term"]: row["weight"]
            for row in collect_rows(estimates.learn_rule_weights(spark, data_dir))
        }
    )
    errors = 1 / (1 + np.exp(-(features @ weights))) - target
    gradient = features.T @ errors / len(features) + 0.001 * weights.where(
        weights.index != "intercept", 0
    )
    assert len(weights) == 13 and gradient.abs().max() < 1e-8


def test_rule_weights_are_finite_for_single_class_or_empty_input(
    spark, tmp_path, empty_dir
):
    rows = [
        make_transaction(index, index * 100, tx_type="normal") for index in range(20)
    ]
    for data_dir in (
        write_tables(tmp_path, card_transactions=rows, produce_log=rows),
        empty_dir,
    ):
        weights = {
            row["term"]: row["weight"]
            for row in collect_rows(estimates.learn_rule_weights(spark, data_dir))
        }
        assert math.isfinite(weights.pop("intercept"))
        assert list(weights.values()) == [0] * 12


def test_transactions_at_or_after_training_cutoff_get_probability_scores(
    spark, data_dir
):
    rows = table_rows(data_dir, "card_transactions")
    scores = index_by_key(estimates.learn_anomaly_score(spark, data_dir))
    assert scores.keys() == {
        row["row_id"] for row in rows if row["arrival_ts"] >= estimates.TRAINING_CUTOFF
    }
    assert all(0 <= row["score"] <= 1 for row in scores.values())


def test_saved_model_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    transactions = read_table(spark, sample_dir, "card_transactions")
    labels = read_table(spark, sample_dir, "produce_log")
    scores = index_by_key(estimates.learn_anomaly_score(spark, sample_dir))
    probabilities, true_labels = get_scores_and_labels(scores, sample_dir)
    assert roc_auc(probabilities, true_labels) >= 0.95
    assert probabilities.mean() == pytest.approx(true_labels.mean(), abs=0.05)

    training_labels = labels.where(labels.arrival_ts < estimates.TRAINING_CUTOFF)
    rescored_df = anomaly_score.train_and_score(
        transactions, training_labels, estimates.TRAINING_CUTOFF, f"{tmp_path}/model"
    )
    assert all(
        row["score"] == pytest.approx(scores[row["row_id"]]["score"], abs=1e-6)
        for row in collect_rows(rescored_df)
    )


def test_scoring_works_without_any_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        card_transactions=[make_transaction(1, 0), make_transaction(2, 86_400)],
    )
    assert_rows_equal(
        estimates.learn_anomaly_score(spark, data_dir), [{"row_id": 2, "score": 0.5}]
    )


def test_features_do_not_leak_future_data(spark, odd_dir):
    transactions = read_table(spark, odd_dir, "card_transactions")
    history_df = transactions.where(transactions.arrival_ts <= at(960))
    all_features_df = anomaly_score.extract_features(transactions)
    assert_rows_equal(
        anomaly_score.extract_features(history_df),
        all_features_df.where(all_features_df.arrival_ts <= at(960)),
    )


def test_outlier_scores_are_finite_and_equal_for_duplicate_rows(spark, data_dir):
    rows = table_rows(data_dir, "card_transactions")
    scores = index_by_key(estimates.unlabelled_outliers(spark, data_dir))
    scores_by_content = {}
    assert len(scores) == len(rows)
    for row in rows:
        score = scores[row.pop("row_id")]["score"]
        assert (
            math.isfinite(score)
            and scores_by_content.setdefault(repr(row), score) == score
        )


def test_outlier_scores_detect_labelled_anomalies(spark, sample_dir):
    scores = index_by_key(estimates.unlabelled_outliers(spark, sample_dir))
    assert roc_auc(*get_scores_and_labels(scores, sample_dir)) >= 0.8


def test_anomaly_and_outlier_scores_detect_anomalies_missed_by_rules(spark, tmp_path):
    rng, rows = random.Random(2), []
    for index in range(3_000):
        overrides = {
            "account_id": f"ACC_{rng.randrange(100, 400)}",
            "amount": rng.randrange(2_000, 9_000) / 100,
        }
        if rng.random() < 0.1:
            overrides |= rng.choice(
                [{"merchant_category": "pawn_shop"}, {"amount": 0.01}]
            ) | {"tx_type": "odd_purchase"}
        rows.append(
            {"tx_type": "normal"} | make_transaction(index, index * 57.6, **overrides)
        )
    rows.append({"row_id": -1, "arrival_ts": at(100_000), "tx_type": "normal"})
    data_dir = write_tables(tmp_path, card_transactions=rows, produce_log=rows)
    for query in (estimates.learn_anomaly_score, estimates.unlabelled_outliers):
        assert (
            roc_auc(
                *get_scores_and_labels(index_by_key(query(spark, data_dir)), data_dir)
            )
            >= 0.95
        )


def best_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centroids = points[rng.choice(len(points), min(4, len(points)), replace=False)]
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def assert_peer_groups_near_optimal(spark, data_dir):
    payments_by_account = defaultdict(list)
    for row in table_rows(data_dir, "valid_transactions"):
        if row["account_id"] and 0 < (row["amount"] or 0) < math.inf:
            payments_by_account[row["account_id"]].append(row)
    expected = [
        {
            "account_id": account,
            "log_count": math.log(len(rows)),
            "mean_log_amount": fmean(math.log(row["amount"]) for row in rows),
            "online_share": fmean(bool(row["is_online"]) for row in rows),
            "countries": len({row["location_country"] for row in rows} - {None, ""}),
        }
        for account, rows in payments_by_account.items()
    ]
    actual = estimates.cluster_accounts(spark, data_dir).toArrow()
    assert_rows_equal(actual.drop_columns("peer_group"), expected)
    if not expected:
        return
    cluster_ids = actual["peer_group"].to_numpy()
    features = actual.select(peer_groups.FEATURES).to_pandas().round(12)
    scaled = ((features - features.mean()) / features.std(ddof=0)).loc[
        :, features.nunique() > 1
    ]
    points = scaled.to_numpy()
    centroids = scaled.groupby(cluster_ids).mean()
    assigned_sq_distances = ((points - centroids.loc[cluster_ids].to_numpy()) ** 2).sum(
        axis=1
    )
    nearest_sq_distances = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(cluster_ids) <= {0, 1, 2, 3}
    assert (assigned_sq_distances <= nearest_sq_distances + 1e-9).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 1.05 * best_kmeans_cost(points) + 1e-9


def test_peer_groups_are_near_optimal(spark, data_dir):
    assert_peer_groups_near_optimal(spark, data_dir)


@pytest.mark.parametrize(
    "amounts", [[5.0, 9.0], [5.0, 5.01, 5.02] * 10 + [1e200], [1.0, 2.0, 3.0, 4.0, 5.0]]
)
def test_peer_groups_handle_few_or_nearly_identical_accounts(spark, tmp_path, amounts):
    rows = [
        make_transaction(index, account_id=f"A{index}", amount=amount, created_at=START)
        for index, amount in enumerate(amounts)
    ]
    assert_peer_groups_near_optimal(
        spark, write_tables(tmp_path, valid_transactions=rows)
    )
