"""Supervised fraud scoring with signals beyond the rules: early burst activity, duplicate ids and unusual purchases."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    pmod,
)

from paysieve.functions import rules
from paysieve.functions.clock import timestamp_literal
from paysieve.learning.features import log2_bucket, magnitude
from paysieve.operators import screening, velocity
from paysieve.operators.skew import HotKeys
from paysieve.operators.tuning import is_anomalous, with_labels
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.workspace import materialize

FEATURES = (*rules.FLAGS, "nulls", "amount_size", "category", "pace", "id_seen_before")

_NUM_HASHED_FEATURES = 2**15
_CATEGORY_BINS = 2**10
_REG_PARAM = 1e-4
_MAX_ITERATIONS = 30


def extract_features(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute point-in-time `FEATURES` for each transaction, using no data that arrived after it."""
    # The rules treat nulls as invalid values, but nulls more often indicate a faulty producer than fraud.
    null_mask = concat(
        *[isnull(name).cast("int").cast("string") for name in rules.RULE_INPUT_FIELDS]
    )
    flagged_df = screening.flag(transactions.withColumn("nulls", null_mask), settings)
    occurrence_aggs = F.min("arrival_ts").alias("first_seen"), count("*").alias(
        "sightings"
    )
    duplicate_ids_df = materialize(
        flagged_df.groupBy("transaction_id")
        .agg(*occurrence_aggs)
        .filter("sightings > 1")
    )
    seen_before = (col("transaction_id") != "") & (
        col("first_seen") < col("arrival_ts")
    )
    # A burst on a low-activity account is a stronger signal than the same rate on a consistently busy one.
    windows = {
        "short": settings.velocity_window_seconds,
        "long": 10 * settings.velocity_window_seconds,
    }
    velocity_df = velocity.with_counts(flagged_df, windows)
    hot_ids = HotKeys.weigh(duplicate_ids_df, ["transaction_id"], F.sum("sightings"))
    return hot_ids.join(
        velocity_df, duplicate_ids_df, spread_by="row_id", how="left"
    ).select(
        "row_id",
        "arrival_ts",
        *rules.FLAGS,
        "nulls",
        magnitude(col("amount")).alias("amount_size"),
        pmod(F.hash("merchant_category"), lit(_CATEGORY_BINS)).alias("category"),
        concat_ws("/", log2_bucket(col("short")), log2_bucket(col("long") / 4)).alias(
            "pace"
        ),
        coalesce(seen_before, lit(False)).alias("id_seen_before"),
    )


def train(features_df: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on labelled `extract_features` rows and save it to `model_path`, which must not exist."""
    # All features are categorical, so the solver iterates over count-weighted combinations instead of every transaction.
    training_df = (
        with_labels(features_df, labels)
        .groupBy(*FEATURES, is_anomalous().cast("double").alias("label"))
        .count()
    )
    # One all-null example per class keeps the model well defined when the labels are single-class or missing.
    prior_df = features_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURES,
            categoricalCols=FEATURES,
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="count",
            regParam=_REG_PARAM,
            maxIter=_MAX_ITERATIONS,
            family="binomial",
        ),
    ]
    Pipeline(stages=stages).fit(
        materialize(training_df.unionByName(prior_df, allowMissingColumns=True))
    ).save(model_path)


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Return each row's anomaly probability as `score`, using the model saved at `model_path`."""
    predictions_df = PipelineModel.load(model_path).transform(features_df)
    return predictions_df.select(
        "row_id", vector_to_array(col("probability"))[1].alias("score")
    )


def train_and_score(
    transactions: DataFrame,
    labels: DataFrame,
    cutoff: datetime,
    model_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the labelled transactions that arrived before `cutoff`, and score all that arrived at or after it."""
    features_df = materialize(extract_features(transactions, settings))
    is_before_cutoff = col("arrival_ts") < timestamp_literal(cutoff)
    train(features_df.filter(is_before_cutoff), labels, model_path)
    return score(features_df.filter(~is_before_cutoff), model_path)
