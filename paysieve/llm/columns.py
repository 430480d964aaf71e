"""Shared column expressions for text and spans."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    translate,
    upper,
    when,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def text_or_empty(column: Column | str = "text") -> Column:
    """Return `column` with nulls replaced by the empty string."""
    return coalesce(column, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in `text` that match the regex `character_class`."""
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def summarise_spans(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return scan summary columns: `n_<kind>` and `base_sha256` for spans marked `base`, and all `spans` as a string."""
    base_spans = F.filter(spans, lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256)
    return [
        *map(count_spans, kinds),
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a `[KIND]` placeholder. `spans` must be sorted by start. Null text stays null.

    Overlapping spans are merged into one placeholder, which takes the kind of the first span.
    """

    def replace_spans(characters: Column, sorted_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, index: Column) -> Column:
            # A span overlaps no earlier span if, at its start, the number of ended spans equals the number started.
            prev_end = zeroifnull(get(sorted_ends, index - 1))
            placeholder = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, redact_segment),
            slice_text(array_max(sorted_ends), size(characters)),
        )

    redacted_text = let(
        split(text, ""),
        lambda characters: let(
            sort_array(spans.end),
            lambda sorted_ends: replace_spans(characters, sorted_ends),
        ),
    )
    return when(size(spans) > 0, redacted_text).otherwise(text)
