"""Quality filtering that rejects texts whose statistics are outliers for their language and source.

Uses only DataFrame functions; no Python runs on the executors.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from paysieve.llm.columns import text_or_empty
from paysieve.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_squared_quantile,
)
from paysieve.llm.rows import join_lookup
from paysieve.llm.text_statistics import text_statistics
from paysieve.sources.workspace import ScratchSpace, materialize, materialize_with_count


class Feature(NamedTuple):
    """A SQL expression for a transformed statistic, and its ridge term: the spread tolerated in any cohort."""

    expression: str
    ridge: float


# Proportions use the arcsine square root transform, which makes their variance independent of their magnitude.
FEATURES = (
    Feature("ln(word_chars / n_words)", 0.08),
    Feature("asin(sqrt(n_symbols / word_chars))", 0.04),
    Feature("asin(sqrt(n_capitals / word_chars))", 0.06),
    Feature("asin(sqrt(n_letters / word_chars))", 0.08),
    Feature("asin(sqrt(n_dup_lines / n_lines))", 0.17),
    Feature("asin(sqrt(n_repeat_words / n_words))", 0.15),
    Feature("asin(sqrt(n_echoes / n_words))", 0.08),
)

# Grouping columns, from the most specific cohort to the whole corpus.
_COHORT_LEVELS = (("lang", "source"), ("lang",), ())


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    Args:
        min_words, max_repeat_percent: The base rules. Texts that fail them are excluded from model fitting.
        false_rejection_rate: Fraction of a normally distributed cohort that exceeds the distance threshold.
        min_cohort: Minimum number of texts in a cohort. Smaller (language, source) cohorts fall back to the language,
            and then to the whole corpus. If the corpus is also too small, only the base rules apply.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    false_rejection_rate: float = 1e-4
    min_cohort: int = 100
    estimator: MinimumCovarianceDeterminant = MinimumCovarianceDeterminant(
        tuple(feature.ridge for feature in FEATURES)
    )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Score each document (`doc_id`, `text`, `lang`, `source`) by its robust Mahalanobis distance from its cohort.

    Returns one row per input row: `doc_id`, the `text_statistics` counts, `base_failed`, `kept` and `distance`, which
    is null if only the base rules were applied. Null text is treated as empty and fails the base rules.
    A null language or source is treated as a regular value. Duplicate rows are counted individually.
    """
    stats_df = docs.select(
        "doc_id", "lang", "source", inline(array(text_statistics(text_or_empty())))
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    fails_base_rules = (col("n_words") < max(rules.min_words, 1)) | too_repetitive
    feature_vector = when(
        ~fails_base_rules, array(*[expr(feature.expression) for feature in FEATURES])
    )
    cohort_keys = array(*map(_cohort_key, _COHORT_LEVELS))
    features_df = materialize(
        stats_df.withColumns(
            {
                "base_failed": fails_base_rules,
                "x": feature_vector,
                "cohorts": cohort_keys,
            }
        )
    )

    with ScratchSpace() as scratch:
        members_df = features_df.filter(~col("base_failed")).select(
            "doc_id", "x", explode("cohorts").alias("cohort")
        )
        cohort_mapping_df, mapping_count = materialize_with_count(
            _select_reference_cohorts(features_df, members_df, rules.min_cohort)
        )
        reference_cohorts_df = cohort_mapping_df.select("cohort").distinct()
        models_df = rules.estimator.fit(
            scratch.store(
                join_lookup(
                    members_df,
                    reference_cohorts_df,
                    32 * mapping_count,
                    ["cohort"],
                    "doc_id",
                )
            )
        )

    scoring_df = features_df.withColumn("own", col("cohorts")[0])
    model_bytes = rules.estimator.model_bytes(mapping_count)
    scoring_df = join_lookup(
        scoring_df,
        cohort_mapping_df.join(models_df, "cohort"),
        model_bytes,
        ["own"],
        "doc_id",
        "left",
    )
    max_squared_distance = chi_squared_quantile(
        1 - rules.false_rejection_rate, len(FEATURES)
    )
    return rules.estimator.with_squared_distance(scoring_df).select(
        *[name for name in stats_df.columns if name not in _COHORT_LEVELS[0]],
        "base_failed",
        (
            ~col("base_failed")
            & (zeroifnull("squared_distance") <= max_squared_distance)
        ).alias("kept"),
        F.round(sqrt("squared_distance"), 4).alias("distance"),
    )


def _cohort_key(names: tuple[str, ...]) -> Column:
    return xxhash64(to_json(struct(lit(len(names)).alias("level"), *names)))


def _select_reference_cohorts(
    features_df: DataFrame, members_df: DataFrame, min_cohort_size: int
) -> DataFrame:
    """Map each (language, source) key (`own`) to its most specific `cohort` that meets `min_cohort_size`, if any."""
    eligible_df = (
        members_df.groupBy("cohort").count().filter(col("count") >= min_cohort_size)
    )
    candidates_df = features_df.select("cohorts").distinct()
    candidates_df = candidates_df.select(
        col("cohorts")[0].alias("own"), posexplode("cohorts").alias("level", "cohort")
    )
    return (
        candidates_df.join(eligible_df, "cohort")
        .groupBy("own")
        .agg(min_by("cohort", "level").alias("cohort"))
    )
