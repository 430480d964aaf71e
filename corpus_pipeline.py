"""Build a training mixture from raw documents: language filter, line and document dedup, decontamination, mixing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory with the `documents` and `benchmark` tables.
Every stage except the last preserves its input columns. See each stage's operator for how it handles nulls, empty
texts, duplicate rows and extra columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from paysieve.llm import jaccard, language, line_runs, mixing, winnowing
from paysieve.llm.columns import WORD_PATTERN
from paysieve.llm.queries import MIXTURE_CONFIG, held_out, read_corpus_table
from paysieve.llm.rows import unique_column_name
from paysieve.operators.planning import evaluate_once
from paysieve.sources.workspace import ScratchSpace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages labelled in `docs`."""
    return language.filter_known_languages(
        docs, language.LanguageIdentifier.fit(docs.filter(~held_out()))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, then drop all documents that contain no words."""
    deleted_count_col = unique_column_name(docs, "deleted")
    has_words_col = unique_column_name(docs, "worded")
    deduped_df = line_runs.deduplicate_line_runs(docs, count_as=deleted_count_col)
    filtered_df = deduped_df.withColumn(
        has_words_col, evaluate_once(col("text").rlike(WORD_PATTERN))
    ).filter(col(has_words_col))
    return _refresh_n_chars(filtered_df.drop(deleted_count_col, has_words_col))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Documents without words are always kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return winnowing.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mixture, with one row per document occurrence. Documents without words are never sampled."""
    return _refresh_n_chars(mixing.mix(docs, MIXTURE_CONFIG))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release_all_but(docs)
        return materialize(last_stage(spark, docs, sf_dir))


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if the column exists, since the text may have been shortened."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
