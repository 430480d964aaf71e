"""Column expressions for word, symbol and repetition counts of a text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from paysieve.llm.columns import WORD_PATTERN, count_characters, let

REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole `text`, which must not be null.

    - `n_words`: tokens delimited by ASCII whitespace. `word_chars`: their total length in code points.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`. `n_capitals`: uppercase letters. `n_letters`: all letters.
    - `n_lines`: lines with at least one word. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated n-gram of `REPEAT_WINDOW` words, including its first occurrence.
    - `n_echoes`: words equal to the preceding word.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        word_chars = length(concat_ws("", words))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_echoes": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "n_capitals": count_characters(text, r"\p{Lu}"),
            "n_letters": word_chars
            - count_characters(text, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def all_ngrams_unique(word_hashes: Column) -> Column:
        ngram_hashes = transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )
        return size(array_distinct(ngram_hashes)) == size(words) - REPEAT_WINDOW + 1

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1).words == ngram.words) | (
                get(sorted_ngrams, i + 1).words == ngram.words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        added = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, count: total + count)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    # Hashes are only used to rule out repeats, which lets most texts skip the sort. Otherwise, compare n-grams as text.
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(let(transform(words, lambda word: xxhash64(word)), all_ngrams_unique), 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
