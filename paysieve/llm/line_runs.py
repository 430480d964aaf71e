"""Corpus-wide deduplication of runs of consecutive lines, using a suffix array over line IDs.

Uses only DataFrame functions; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from paysieve.llm.columns import WORD_PATTERN, let
from paysieve.llm.rows import document_key, unique_column_name
from paysieve.llm.suffix_array import add_lcp_intervals, build_suffix_array
from paysieve.operators.skew import salted_join
from paysieve.sources.workspace import ScratchSpace, materialize


@dataclass(frozen=True)
class MinimumRun:
    """Size thresholds for removing a duplicate run: `lines` lines and `characters` characters, including line breaks.

    The character threshold only protects blank lines and coincidental duplicates. It is waived for a run containing a
    line that has at least `words` words, or that has at least one word and `occurrences` occurrences in the corpus.
    """

    lines: int = 1
    characters: int = 50
    words: int = 3
    occurrences: int = 4

    def __post_init__(self) -> None:
        if min(self.lines, self.characters, self.words, self.occurrences) < 1:
            raise ValueError(
                "a run has at least one line, character, word and occurrence"
            )


def find_duplicate_lines(
    docs: DataFrame, min_run: MinimumRun = MinimumRun()
) -> DataFrame:
    """Return the sorted, zero-based `deleted_lines` for each `document` key that has duplicate lines.

    A line is a duplicate if it belongs to a run that meets `min_run` and also starts at an earlier line, in the same
    document or one with a smaller `doc_id`. This covers every maximal repeat in full, except for its first occurrence.
    """
    with ScratchSpace() as scratch:
        lines_df, line_count = scratch.store_counted(
            _find_repeated_segments(docs, min_run, scratch)
        )
        suffixes_df = build_suffix_array(
            lines_df.select("place", "symbol", "remaining"), scratch
        )
        runs_df = scratch.store(
            _find_minimal_runs(lines_df, min_run).join(suffixes_df, "place")
        )
        by_interval = add_lcp_intervals(runs_df, line_count).groupBy(
            "depth", "interval"
        )
        first_occurrences_df = by_interval.agg(
            F.min(struct("document", "line")).alias("first")
        )
        duplicates_df = runs_df.join(
            first_occurrences_df.select("depth", "first.*"),
            ["document", "line", "depth"],
            "left_anti",
        )
        line_index = explode(
            sequence("line", (col("line") + col("depth") - 1).cast("int"))
        ).alias("line")
        deleted_lines = sort_array(collect_set("line")).alias("deleted_lines")
        return materialize(
            duplicates_df.select("document", line_index)
            .groupBy("document")
            .agg(deleted_lines)
        )


def deduplicate_line_runs(
    docs: DataFrame,
    min_run: MinimumRun = MinimumRun(),
    count_as: str = "n_deleted_lines",
) -> DataFrame:
    """Remove the lines reported by `find_duplicate_lines` from `text`, and store their count in the `count_as` column.

    All rows and other columns are preserved; an existing `count_as` column is overwritten. Lines are split on `\\n` and
    compared exactly, using 128-bit hashes. Text becomes empty if all its lines are removed, and null text stays null.
    Duplicate rows count as one document and get the same result. Null IDs sort first, and the text hash breaks ID ties.
    """
    key_col = unique_column_name(docs, "document")
    deleted_col = unique_column_name(docs, "deleted_lines")
    joined_df = docs.join(
        find_duplicate_lines(docs, min_run).toDF(key_col, deleted_col),
        document_key() == col(key_col),
        "left",
    )

    def remove_duplicate_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), deleted_col)
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    text = when(col(deleted_col).isNull(), col("text")).otherwise(
        let(split("text", "\n"), remove_duplicate_lines)
    )
    deleted_count = zeroifnull(array_size(deleted_col)).cast("long")
    return joined_df.withColumns({"text": text, count_as: deleted_count}).drop(
        key_col, deleted_col
    )


def _find_repeated_segments(
    docs: DataFrame, min_run: MinimumRun, scratch: ScratchSpace
) -> DataFrame:
    """Build the suffix array input, including each line's `document`, `line` index and `remaining_characters`.

    Unique lines cannot be part of a repeat, so they only delimit segments. Segments smaller than `min_run` are dropped.
    A short line that qualifies for the character threshold waiver is counted as `min_run.characters` characters.
    """
    split_df = docs.select(
        document_key().alias("document"), split("text", "\n").alias("lines")
    )
    char_count = length("content") + 1
    hashed_df = split_df.select(
        "document", posexplode("lines").alias("line", "content")
    ).select(
        "document",
        "line",
        xxhash64("content").alias("high"),
        xxhash64(lit(1), "content").alias("low"),
        char_count.alias("characters"),
        when(
            char_count < min_run.characters, regexp_count("content", lit(WORD_PATTERN))
        ).alias("words"),
    )
    # Duplicate rows count as one document, so they must not inflate a line's occurrence count.
    lines_df, line_count = scratch.store_counted(hashed_df.distinct())
    repeated_hashes_df = lines_df.groupBy("high", "low").count().filter("count > 1")
    symbols_df = scratch.store(
        repeated_hashes_df.select(
            "high", "low", "count", monotonically_increasing_id().alias("symbol")
        )
    )
    min_words = when(col("count") >= min_run.occurrences, 1).otherwise(min_run.words)
    effective_chars = when(col("words") >= min_words, min_run.characters).otherwise(
        col("characters")
    )
    repeated_lines_df = salted_join(
        lines_df, symbols_df, ["high", "low"], "document", row_count=line_count
    ).select("document", "line", "symbol", effective_chars.alias("characters"))

    document_window = Window.partitionBy("document").orderBy("line")
    segment_window = Window.partitionBy("document", "stretch")
    suffix_window = segment_window.orderBy(desc("line")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    segments_df = repeated_lines_df.withColumn(
        "stretch", col("line") - row_number().over(document_window)
    ).withColumns(
        {
            "remaining": count("*").over(suffix_window),
            "remaining_characters": F.sum("characters").over(suffix_window),
        }
    )
    meets_min_size = (count("*").over(segment_window) >= min_run.lines) & (
        F.sum("characters").over(segment_window) >= min_run.characters
    )
    eligible_df = (
        segments_df.withColumn("kept", meets_min_size)
        .filter("kept")
        .sortWithinPartitions("document", "line")
    )
    position = monotonically_increasing_id().alias("place")
    return eligible_df.select(
        "document", "line", "symbol", "remaining", "remaining_characters", position
    )


def _find_minimal_runs(lines_df: DataFrame, min_run: MinimumRun) -> DataFrame:
    """Find the runs (`depth` lines from `place`) that meet `min_run`, but would not without their first or last line.

    There are at most two per line, and together they cover any longer run. Whether a run is minimal depends only on
    its content, so all suffixes in an LCP interval share the same minimal run.
    """
    segment_window = Window.partitionBy(col("place") + col("remaining")).orderBy(
        desc("remaining_characters")
    )
    min_depth = greatest(
        count("*").over(segment_window.rangeBetween(0, min_run.characters - 1)),
        lit(min_run.lines),
    )
    meets_min_size = (col("remaining") >= min_run.lines) & (
        col("remaining_characters") >= min_run.characters
    )
    min_depths_df = lines_df.withColumn("shortest", when(meets_min_size, min_depth))
    max_depth = greatest(
        "shortest", coalesce(lead("shortest").over(segment_window), "remaining")
    )
    runs_df = min_depths_df.withColumn("longest", max_depth).filter(
        "shortest IS NOT NULL"
    )
    return runs_df.select(
        "place",
        "document",
        "line",
        explode(sequence("shortest", "longest")).alias("depth"),
    )
