"""Corpus queries with production settings over the `documents`, `pages` and `benchmark` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from paysieve.llm import (
    host_reputation,
    jaccard,
    licences,
    line_runs,
    mixing,
    quality,
    secret_scan,
    winnowing,
)
from paysieve.llm.columns import summarise_spans
from paysieve.llm.language import LanguageIdentifier
from paysieve.llm.personal_data import SpanClassifier, find_personal_data
from paysieve.llm.span_candidates import BASE_KINDS
from paysieve.llm.span_examples import generate_synthetic_examples
from paysieve.llm.urls import UrlRule

URL_POLICY = host_reputation.UrlPolicy(
    rules=(
        UrlRule("block", "net", "/"),
        UrlRule("allow", "example.net", "/en/"),
        UrlRule("block", "example.com", "/de/"),
        UrlRule("allow", "org", "/fr/"),
    )
)

MIXTURE_CONFIG = mixing.MixtureConfig(
    domains={
        **dict.fromkeys(["src1", "src2", "src3"], "reference"),
        **dict.fromkeys(["src4", "src5", "src6", "src7", "src8"], "news"),
    },
    default_domain="web",
    weights={
        "domain": mixing.Weights({"web": 0.5, "news": 0.25, "reference": 0.25}),
        "lang": mixing.Weights(
            {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}, default=0.05
        ),
    },
    share=0.8,
    max_epochs=2,
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% holdout split that is excluded from language identifier training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return host_reputation.judge_urls(
        pages_df, host_reputation.is_low_quality_page(col("html")), URL_POLICY
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the outlier filter for its language and source."""
    quality_df = quality.judge_quality(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII spans detected in each document."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pii_df = find_personal_data(
        docs_df, SpanClassifier.fit(generate_synthetic_examples(docs_df))
    )
    return pii_df.select("doc_id", *summarise_spans(col("spans"), BASE_KINDS))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier in the corpus from each document's text."""
    deduplicated_df = line_runs.deduplicate_line_runs(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "n_deleted_lines")


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to match the target domain and language mixture, with one row per epoch a document is used."""
    mixture_df = mixing.mix(
        read_corpus_table(spark, data_dir, "documents"), MIXTURE_CONFIG
    )
    return mixture_df.select(
        "doc_id", *mixing.LEVELS, "epoch", "token_offset", "n_tokens", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clusters_df = jaccard.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the password, token and key spans detected in each document."""
    secrets_df = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return secrets_df.select(
        "doc_id", *summarise_spans(col("spans"), list(secret_scan.BASE_PATTERNS))
    )


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares, along with the matching sentences."""
    licences_df = licences.scan_licences(
        read_corpus_table(spark, data_dir, "documents")
    )
    return licences_df.withColumns(
        {name: array_join(name, ",") for name in ("licences", "sentences")}
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model fitted on the training split."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    prediction = LanguageIdentifier.fit(docs_df.filter(~held_out())).verdict(
        spark, col("text")
    )
    predictions_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("verdict")
    )
    detail_cols = ["verdict.score", "verdict.rejected", "verdict.cross_entropy"]
    return predictions_df.select(
        "doc_id", "held_out", col("verdict.lang").alias("lang_pred"), *detail_cols
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matching items."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return winnowing.find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
