"""Language identification by the lowest cross-entropy under per-language character models, with open-set rejection."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    xxhash64,
)

from paysieve.llm import kneser_ney
from paysieve.sources.shipping import ship_package
from paysieve.sources.workspace import ScratchSpace

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang string, score double, cross_entropy double, symbols long, rejected boolean"
)
_NUM_FOLDS = 10

# The sampling variance of a text's cross-entropy decreases with its length. Beyond about this many symbols, it is
# dominated by the variance between topics, which does not decrease.
_VARIANCE_FLOOR_LENGTH = 400

# Lower bound on the tolerance, for when calibration data is scarce. Allows a long text an extra 0.5 bits per symbol.
_MIN_TOLERANCE = 10.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with a baseline cross-entropy per language (`usual`) and a `tolerance` for exceeding it."""

    models: kneser_ney.CharacterModels
    usual: dict[str, float] = field(default_factory=dict)
    tolerance: float = _MIN_TOLERANCE

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        false_rejection_rate: float = 0.001,
        max_entries: int = 2_000_000,
    ) -> "LanguageIdentifier":
        """Train on the `text` and `lang` columns, ignoring rows where either is null or the text has no letters.

        Rejection is calibrated on one of ten folds, scored by models trained without those texts or their duplicates.
        A language with no correctly classified text in that fold is cross-validated on the other folds. If it has none
        there either, e.g. with a single text, it falls back to the mean cross-entropy across all languages. The final
        models are trained on all texts, duplicate rows included.

        Args:
            false_rejection_rate: The fraction of texts in a known language that may be rejected.
            max_entries: Size limit for the models, which are broadcast to every executor at 24 bytes per entry.
        """
        fold_expr = pmod(xxhash64("text"), lit(_NUM_FOLDS))
        texts = labelled.select(
            col("lang").cast("string"), "text", fold_expr.alias("fold")
        ).dropna()
        with ScratchSpace() as scratch:
            counts = scratch.store(kneser_ney.count_ngrams(texts))

            def get_correct_predictions(candidates: DataFrame, fold: int) -> DataFrame:
                is_held_out = col("fold") == fold
                fold_model = cls(
                    kneser_ney.fit_character_models(
                        counts.filter(~is_held_out), max_entries
                    )
                )
                prediction = fold_model.verdict(labelled.sparkSession, col("text"))
                scored = scratch.store(
                    candidates.filter(is_held_out).select(
                        "lang", prediction.alias("verdict")
                    )
                )
                return scored.filter(
                    "lang = verdict.lang AND verdict.symbols > 0"
                ).select("verdict.*")

            models = kneser_ney.fit_character_models(counts, max_entries)
            first_fold_predictions = get_correct_predictions(texts, 0)
            is_uncalibrated = ~col("lang").isin(
                [
                    lang
                    for (lang,) in first_fold_predictions.select("lang")
                    .distinct()
                    .collect()
                ]
            )
            # Skip languages that occur in only one fold: holding it out leaves them no training data.
            folds_by_lang = (
                counts.filter(is_uncalibrated)
                .groupBy("lang")
                .agg(collect_set("fold").alias("folds"))
            )
            folds = {
                fold
                for row in folds_by_lang.filter("size(folds) > 1").collect()
                for fold in row.folds
            } - {0}
            predictions = reduce(
                DataFrame.union,
                (
                    get_correct_predictions(texts.filter(is_uncalibrated), fold)
                    for fold in folds
                ),
                first_fold_predictions,
            )
            return cls(
                models,
                *_calibrate(predictions, list(models.levels), false_rejection_rate),
            )

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Return a prediction struct for the whole `text`, independent of the other columns in its row.

        - `lang`: the language with the lowest `cross_entropy`, in bits per symbol; ties go to the first by name.
        - `rejected`: whether that cross-entropy exceeds the threshold for this language and number of `symbols`.
        - `score`: the probability of `lang` among the known languages and an unknown one at the rejection threshold.

        Texts that are null or have no letters are rejected as `und` with score 0, as is every text if no language was
        learned.
        """
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(broadcast_model.value.judge, batches)

        return identify(make_valid_utf8(text))

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the predictions for one batch of texts."""
        entropies, lengths = self.models.cross_entropies(texts)
        languages = list(self.models.levels)
        is_scorable = (lengths > 0) & bool(languages)
        entropies = entropies if languages else np.zeros((len(texts), 1))
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        symbol_counts = np.maximum(lengths, 1)
        thresholds = self._expected[best_indices] + self.tolerance * _std_error_scale(
            symbol_counts
        )
        class_entropies = np.column_stack([entropies, thresholds])
        scores = np.exp2(
            -np.logaddexp2.reduce(
                (min_entropies[:, None] - class_entropies) * symbol_counts[:, None],
                axis=1,
            )
        )
        fields = {
            "lang": pa.array([*languages, UNDETERMINED]).take(
                np.where(is_scorable, best_indices, len(languages))
            ),
            "score": pa.array(np.where(is_scorable, scores, 0.0)),
            "cross_entropy": pa.array(min_entropies, mask=~is_scorable),
            "symbols": pa.array(lengths),
            "rejected": pa.array(~is_scorable | (min_entropies > thresholds)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @cached_property
    def _expected(self) -> np.ndarray:
        """Each language's baseline cross-entropy, capped at its unigram entropy so that it is always finite."""
        unigram_entropies = self.models.letter_entropies()
        return np.array(
            [
                min(self.usual.get(lang, bits), bits)
                for lang, bits in unigram_entropies.items()
            ]
            or [0.0]
        )


def filter_known_languages(
    docs: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return the rows whose `text` is in a known language, unchanged. Drops null texts and texts without letters."""
    return docs.filter(~identifier.verdict(docs.sparkSession, col("text")).rejected)


def _calibrate(
    predictions: DataFrame, languages: list[str], false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's baseline cross-entropy and a tolerance that rejects at most `false_rejection_rate`."""
    weighted_mean = F.sum(col("cross_entropy") * col("symbols")) / F.sum("symbols")
    # The rollup adds the overall mean under a null key, as a fallback for languages with no predictions.
    means = dict(predictions.rollup("lang").agg(F.round(weighted_mean, 4)).collect())
    if means.get(None) is None:
        return {}, _MIN_TOLERANCE
    baselines = {lang: means.get(lang, means[None]) for lang in languages}
    expected = map_from_arrays(lit(list(baselines)), lit(list(baselines.values())))[
        col("lang")
    ]
    # Integer bins limit the histogram to a few thousand rows and make the result independent of partitioning.
    excess_bin = ceil(
        (col("cross_entropy") - expected) / _std_error_scale(col("symbols"))
    )
    bins, counts = zip(*predictions.groupBy(excess_bin).count().collect())
    tolerance = np.quantile(
        bins, 1 - false_rejection_rate, weights=counts, method="inverted_cdf"
    )
    return baselines, max(float(tolerance), _MIN_TOLERANCE)


def _std_error_scale(symbol_counts: np.ndarray | Column) -> np.ndarray | Column:
    return (1 / symbol_counts + 1 / _VARIANCE_FLOOR_LENGTH) ** 0.5
