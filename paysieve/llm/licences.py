"""Licence detection by sentence matching, implemented with column expressions.

Follows German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source code
files", 2010: each sentence is mapped to an identifier, and rules are matched against the sequence of identifiers.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from paysieve.llm import licence_catalogue as catalogue
from paysieve.llm.columns import let, text_or_empty
from paysieve.operators.planning import evaluate_once

# Identifiers for legal sentences missing from the catalogue and for non-legal sentences, respectively.
UNKNOWN, PROSE = "unknown", "prose"

_COMMENT_PREFIX_PATTERN = r"(?m)^[\x20\t]*+(?:[#*;%!]++|/[/*]++|--++)"

# A sentence ends at terminal punctuation (except after a known abbreviation), at an end-of-line colon, or at a blank
# line. Other line breaks are treated as wrapping, unless the next line starts with a typical notice prefix.
_SENTENCE_END_PATTERN = "|".join(
    [
        r"[.!?](?<!\b(?i:v|ver|inc|ltd|no)\.)\s",
        r":\x20*+\r?\n",
        r"\n[\x20\t\r]*+\n",
        r"\n(?=\x20*+(?:SPDX-|Copyright |Licen[cs]ed?\b:?\x20(?!as |for |along )|Released |All rights |Permission ))",
    ]
)


@dataclass(frozen=True)
class LicenceCatalogue:
    """Sentence patterns and ordered rules. Up to `max_gap` prose sentences may separate a rule's sentences."""

    legal_words: Sequence[str] = catalogue.LEGAL_KEYWORDS
    sentences: Mapping[str, str] = field(
        default_factory=lambda: catalogue.SENTENCE_PATTERNS
    )
    rules: Sequence[catalogue.LicenceRule] = catalogue.RULES
    max_gap: int = 1

    def identifiers(self, text: Column) -> Column:
        """Return an identifier per sentence containing a letter, or an empty array if `text` has no legal keywords."""

        def classify_sentence(sentence: Column) -> Column:
            def match_patterns(normalised: Column) -> Column:
                cases = [
                    when(normalised.rlike(pattern), name)
                    for name, pattern in self.sentences.items()
                ]
                return coalesce(*cases, lit(UNKNOWN))

            return when(
                self._is_legal(sentence),
                let(normalise_sentence(sentence), match_patterns),
            ).otherwise(PROSE)

        segments = split(
            regexp_replace(text, _COMMENT_PREFIX_PATTERN, ""), _SENTENCE_END_PATTERN
        )
        sentences = F.filter(segments, lambda segment: segment.rlike(r"\p{L}"))
        return when(
            self._is_legal(text), transform(sentences, classify_sentence)
        ).otherwise(array())

    def matches(self, identifiers: Column) -> Column:
        """Return the distinct `licence` and `category` pairs of the matching rules, in rule order."""
        gap_pattern = f"(?:<{PROSE}>){{0,{self.max_gap}}}"
        rules = [
            struct(
                struct(
                    lit(rule.licence).alias("licence"),
                    lit(rule.category).alias("category"),
                ).alias("grant"),
                lit(gap_pattern.join(f"<{name}>" for name in rule.sentences)).alias(
                    "pattern"
                ),
                lit(rule.fallback).alias("fallback"),
            )
            for rule in self.rules
        ]

        def make_state(unmatched: Column, matches: Column) -> Column:
            return struct(unmatched.alias("unused"), matches.alias("found"))

        def apply_rule(acc: Column, rule: Column) -> Column:
            is_match = regexp_like(acc.unused, rule.pattern) & ~(
                rule.fallback & (size(acc.found) > 0)
            )
            unmatched = regexp_replace(acc.unused, rule.pattern, "<>")
            return when(
                is_match, make_state(unmatched, array_append(acc.found, rule.grant))
            ).otherwise(acc)

        no_matches = array().cast("array<struct<licence: string, category: string>>")
        sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
        matches = aggregate(
            array(*rules),
            make_state(sequence, no_matches),
            apply_rule,
            lambda acc: array_distinct(acc.found),
        )
        return when(size(identifiers) > 0, matches).otherwise(no_matches)

    def _is_legal(self, text: Column) -> Column:
        def contains_keyword(lowercased: Column) -> Column:
            return reduce(
                operator.or_,
                [lowercased.contains(keyword) for keyword in self.legal_words],
            )

        return let(lower(text), contains_keyword)


def normalise_sentence(sentence: Column) -> Column:
    """Normalise a sentence's case, punctuation and spelling for pattern matching."""
    cleaned = regexp_replace(
        lower(sentence), r"(?:[^\p{L}0-9.]|(?<![0-9])\.|\.(?![0-9]))++", " "
    )
    us_spelling = replace(cleaned, lit("licenc"), lit("licens"))
    return trim(regexp_replace(us_spelling, r"\b(?:v|ver) ?(?=[0-9])", "version "))


def scan_licences(
    docs: DataFrame, licence_catalogue: LicenceCatalogue = LicenceCatalogue()
) -> DataFrame:
    """Detect the licences declared anywhere in each `text`, in a single pass without a shuffle.

    Returns one row per input row, including duplicates: `doc_id`, the sorted `licences`, the ordered identifiers of
    the legal `sentences`, and the most restrictive `category`. The category is `unknown` if there are legal sentences
    but no rule matches, and `none` if there are no legal sentences, as with null or empty text.
    """
    classified_df = docs.select(
        "doc_id",
        evaluate_once(licence_catalogue.identifiers(text_or_empty())).alias(
            "identifiers"
        ),
    )
    matched_df = classified_df.select(
        "*", evaluate_once(licence_catalogue.matches(col("identifiers"))).alias("found")
    )
    sentences = array_remove("identifiers", PROSE)
    strictest_category = try_element_at(
        array_intersect(lit(list(catalogue.CATEGORIES)), "found.category"), lit(-1)
    )
    return matched_df.select(
        "doc_id",
        sort_array("found.licence").alias("licences"),
        sentences.alias("sentences"),
        coalesce(
            strictest_category, when(size(sentences) > 0, UNKNOWN), lit("none")
        ).alias("category"),
    )
