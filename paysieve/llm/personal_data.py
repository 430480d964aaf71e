"""Personal data (PII) detection and redaction: generate candidate spans, then score them with calibrated boosted trees.

The scan, including tree inference, uses only DataFrame functions; no Python runs on the executors. NumPy is used only
for training, on a sample of bounded size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    exists,
    exp,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from paysieve.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from paysieve.llm.columns import redact
from paysieve.llm.rows import document_key
from paysieve.llm.span_candidates import KINDS, features, generate_candidates
from paysieve.operators.planning import filter_without_pushdown, evaluate_once

_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class SpanClassifier:
    """Boosted-tree classifier for candidate spans, with Platt scaling and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        min_precision: float = 0.98,
        max_candidates: int = 50_000,
    ) -> "SpanClassifier":
        """Train on rows of `text` annotated with all their PII `spans`, each with a `start` and `end` in code points.

        A candidate is labelled positive if it exactly matches an annotated span. A quarter of the texts are held out
        to calibrate probabilities and select, for each kind, the lowest threshold that reaches `min_precision`. A kind
        that never reaches it, or has no examples, yields only base spans.

        Args:
            max_candidates: Maximum number of candidates to sample for fitting.
        """
        texts_df = annotated_df.select(
            struct(xxhash64("text").alias("hash"), "spans").alias("document"), "text"
        )
        is_match = exists(
            "document.spans",
            lambda span: (span.start == col("start")) & (span.end == col("end")),
        )
        labelled_df = generate_candidates(texts_df).select(
            xxhash64("document.hash", "generator", "start").alias("order"),
            "kind",
            coalesce(is_match, lit(False)).alias("label"),
            (pmod("document.hash", lit(_CALIBRATION_MODULUS)) == 0).alias("held_back"),
            array(*features().values()).alias("features"),
        )
        rows = labelled_df.orderBy("order").limit(max_candidates).collect()
        feature_matrix = np.array([row.features for row in rows], int).reshape(
            len(rows), len(features())
        )
        labels, is_holdout = (
            np.array([row[name] for row in rows], bool)
            for name in ("label", "held_back")
        )
        trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])

        margins, labels = trees.margins(feature_matrix[is_holdout]), labels[is_holdout]
        slope, intercept = fit_platt_scaling(margins, labels)
        probabilities = sigmoid(slope * margins + intercept)
        kinds = np.array([row.kind for row in rows], str)[is_holdout]
        thresholds = {
            kind: _select_threshold(
                probabilities[kinds == kind], labels[kinds == kind], min_precision
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def accepted(self, candidates_df: DataFrame) -> DataFrame:
        """Return the base candidates and those that meet their kind's threshold, with a `probability` column."""
        feature_columns = features()
        features_df = candidates_df.select(
            "*",
            inline(
                array(
                    struct(
                        *[
                            column.alias(name)
                            for name, column in feature_columns.items()
                        ]
                    )
                )
            ),
        )
        probability = 1 / (
            1
            + exp(
                -(
                    self.slope * self.trees.margin(list(feature_columns))
                    + self.intercept
                )
            )
        )
        scored_df = features_df.select(
            *candidates_df.columns, evaluate_once(probability).alias("probability")
        )
        thresholds = create_map(
            *(lit(part) for entry in self.thresholds.items() for part in entry)
        )
        return scored_df.filter(
            col("base") | (col("probability") >= thresholds[col("kind")])
        )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Scan each `text` in full for email and IP addresses, and card, phone, bank account and national ID numbers.

    Returns one row per input row, including duplicates: `doc_id`, the `spans` sorted by start and then kind
    (`kind`, `start`, `end` in code points with the end exclusive, `base`, `probability`) and the `redacted` text.
    Base spans are always kept, even if they overlap. Other spans are dropped if contained in a reported span; for
    identical ranges, the most probable is kept. Null or empty text has no spans. Texts are shuffled only if
    `redacted` is used.
    """
    keyed_df = docs.select(document_key().alias("document"), "text")
    accepted_df = classifier.accepted(generate_candidates(keyed_df))
    sort_keys = ["start", desc("end"), desc("base"), desc("probability"), "generator"]
    preceding_window = (
        Window.partitionBy("document")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end_df = accepted_df.withColumn(
        "reached", zeroifnull(F.max("end").over(preceding_window))
    )
    selected_df = filter_without_pushdown(
        max_end_df, col("base") | (col("end") > col("reached"))
    )

    kind_rank = array_position(lit(list(KINDS)), col("kind"))
    span = struct("kind", "start", "end", "base", "probability").alias("span")
    doc_spans_df = selected_df.groupBy("document").agg(
        sort_array(collect_list(struct("start", kind_rank, span))).alias("found")
    )
    spans = coalesce("found.span", array())
    joined_df = keyed_df.join(doc_spans_df, "document", "left")
    return joined_df.select(
        "document.doc_id",
        spans.alias("spans"),
        redact(col("text"), spans).alias("redacted"),
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches `min_precision`, or infinity if none does."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return float("inf")
