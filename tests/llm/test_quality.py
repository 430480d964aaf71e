"""Test text statistics against a pure-Python reference and robust covariance estimation on known distributions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from paysieve.llm import queries
from paysieve.llm.quality import QualityRules, judge_quality
from paysieve.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_squared_quantile,
)
from paysieve.sources.workspace import materialize
from tests.llm.support import (
    create_corpus_df,
    document,
    make_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows_equal, index_by_key


def base_statistics(row):
    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words),
    }


def assert_statistics(result_df, rows):
    assert_rows_equal(
        result_df.select(*base_statistics(rows[0])), map(base_statistics, rows)
    )


def test_sample_corpus_verdicts_match_quality_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_statistics(result_df, read_sample_rows(sample_dir))
    verdicts = index_by_key(result_df.filter("NOT base_failed"), "doc_id")
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if row["doc_id"] in verdicts
    ]
    assert (
        np.mean([verdicts[row["doc_id"]]["kept"] for row in labels if row["quality"]])
        > 0.99
    )
    assert (
        np.mean(
            [verdicts[row["doc_id"]]["kept"] for row in labels if not row["quality"]]
        )
        < 0.05
    )


def test_small_corpus_with_edge_cases_uses_only_base_rules(spark):
    rng = random.Random(8)
    texts = [
        "".join(
            rng.choices(["a ", "<é> ", "a\n", "\n"], [5, 5, 2, 1], k=rng.randint(5, 60))
        )
        for _ in range(60)
    ]
    rows = make_documents(texts) + edge_case_documents()
    result_df = judge_quality(create_corpus_df(spark, rows))
    assert_statistics(result_df, rows)
    assert result_df.filter("kept = base_failed OR distance IS NOT NULL").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_detects_outliers_per_source_with_language_fallback(spark):
    def make_table_text(seed):
        return prose(seed, 200).replace(" ", " | ")

    rows = make_documents(prose(seed, 200) for seed in range(150)) + make_documents(
        map(make_table_text, range(30)), 200, source=None
    )
    outliers = [
        document(-1, make_table_text("a")),
        document(-2, prose("b", 200), source=None),
    ]
    outliers += [document(-3, make_table_text("c"), source="new")]
    small_cohort_inliers = [
        document(-4, prose("d", 200), source="new"),
        document(-5, prose("e", 200), lang=None),
    ]
    result_df = judge_quality(
        create_corpus_df(spark, rows + outliers + small_cohort_inliers),
        QualityRules(min_cohort=25),
    )
    assert {
        row.doc_id for row in result_df.filter("NOT kept OR distance IS NULL").collect()
    } == {-1, -2, -3}


def test_robust_covariance_handles_25_percent_outliers_and_constant_features(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0.1], [0, 0.1, 1]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 6_000)
    # Multivariate outliers: each feature is in its normal range, so they are detectable only through the correlation.
    outliers = rng.normal([4, -1, 3], 0.1, (2_000, 3))
    cohorts = [inliers, np.vstack([inliers, outliers]), np.ones((50, 3))]
    rows = [
        (cohort, point)
        for cohort, points in enumerate(cohorts)
        for point in points.tolist()
    ]
    points_df = materialize(spark.createDataFrame(rows, "cohort long, x array<double>"))
    estimator = MinimumCovarianceDeterminant(ridge=(0.01, 0.01, 0.01))
    models_df = estimator.fit(points_df)
    distances_df = estimator.with_squared_distance(
        points_df.join(models_df, "cohort")
    ).dropDuplicates(["cohort"])
    for row in distances_df.collect():
        cholesky = np.zeros((3, 3))
        cholesky[np.tril_indices(3)] = row.factor
        expected_mean, expected_cov = (
            ([1, 1, 1], np.eye(3) * 1e-4)
            if row.cohort == 2
            else ([1, 2, 3], covariance)
        )
        assert row.centre == pytest.approx(expected_mean, abs=0.1)
        assert cholesky @ cholesky.T == pytest.approx(expected_cov, rel=0.12, abs=0.05)
        offset = np.subtract(row.x, row.centre)
        assert row.squared_distance == pytest.approx(
            offset @ np.linalg.solve(cholesky @ cholesky.T, offset), abs=1e-9
        )


def test_chi_squared_quantiles_match_reference_values():
    quantiles = [
        chi_squared_quantile(0.975, degrees_of_freedom)
        for degrees_of_freedom in (1, 6, 7)
    ]
    assert quantiles == pytest.approx([5.024, 14.449, 16.013], 1e-4)


def test_handles_empty_input(spark):
    assert judge_quality(create_corpus_df(spark, [])).isEmpty()
