"""Test the secret scanner against reference regexes and a direct entropy calculation. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from paysieve.llm import queries
from paysieve.llm.columns import summarise_spans
from paysieve.llm.secret_scan import (
    BASE_PATTERNS,
    SecretScanner,
    find_secrets,
    window_entropies,
)
from tests.llm.support import (
    create_corpus_df,
    make_documents,
    edge_case_documents,
    read_sample_rows,
)
from tests.support import assert_rows_equal

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def base_summary(row):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, row["text"] or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = {
        f"n_{kind}": sum(span[0] == kind for span in spans)
        for kind in REFERENCE_PATTERNS
    }
    return {
        "doc_id": row["doc_id"],
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
    }


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    result_df = queries.secret_spans(spark, sample_dir)
    assert_rows_equal(
        result_df.drop("spans"), map(base_summary, read_sample_rows(sample_dir))
    )
    assert result_df.filter("spans <> '' AND n_assign + n_access + n_hex = 0").isEmpty()


def test_base_spans_match_reference_on_fuzzed_and_edge_case_text(spark):
    rng = random.Random(2)
    fragments = [*"=: \"'\n\U0001f600", "token", "API_KEY=", "ſecret=", "to\u212aen="]
    fragments += ["AKIA", "ZZ99ZZ9", "00ff00ff", "passwd: "]
    rows = (
        make_documents("".join(rng.choices(fragments, k=50)) for _ in range(2_000))
        + edge_case_documents()
    )
    summary = summarise_spans(col("spans"), list(BASE_PATTERNS))[:-1]
    assert_rows_equal(
        find_secrets(create_corpus_df(spark, rows)).select("doc_id", *summary),
        map(base_summary, rows),
    )


@pytest.mark.parametrize("window", [1, 2, 24, 300, 301])
def test_incremental_entropy_matches_direct_calculation(window):
    data = bytes(random.Random(window).choices(b"aaaabbc\x00\xff0123", k=300))
    histograms = [
        Counter(data[start : start + window]).values()
        for start in range(len(data) - window + 1)
    ]
    expected = [
        -sum(count / window * math.log2(count / window) for count in counts)
        for counts in histograms
    ]
    assert window_entropies(data, window).tolist() == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + "0123456789+/",
    ],
)
def test_detects_random_keys_in_each_alphabet(alphabet):
    rng = random.Random(0)
    results = [
        SecretScanner().spans(f"use {''.join(rng.choices(alphabet, k=40))} here")
        for _ in range(500)
    ]
    assert (
        sum(
            any((span.start, span.end) == (4, 44) for span in spans)
            for spans in results
        )
        >= 490
    )


@pytest.mark.parametrize(
    ("alphabet", "lengths"),
    [
        ("0123456789ABCDEF", range(16, 32)),
        (string.ascii_uppercase + "234567", range(16, 24)),
        (string.ascii_letters + "0123456789+/", range(16, 24)),
    ],
)
def test_detects_keys_shorter_than_entropy_window(alphabet, lengths):
    # The keys are synthetic test data.
    rng = random.Random(0)
    for length in lengths:
        results = [
            SecretScanner().spans(
                f"use {''.join(rng.choices(alphabet, k=length))} here"
            )
            for _ in range(500)
        ]
        assert (
            sum(
                any((span.start, span.end) == (4, 4 + length) for span in spans)
                for spans in results
            )
            >= 460
        )


def test_long_words_and_identifiers_are_not_flagged_as_short_keys():
    assert not SecretScanner().spans(
        "uncopyrightables getUserByLastName MAX_BROADCAST_BYTES A1A1A1A1A1A1A1A1"
    )


def test_detects_key_inside_low_entropy_padding():
    padded = "q7Lm2XvB9sKd4TgW1yHn8RcZ5".center(1_025, "z")
    assert [span.kind for span in SecretScanner().spans(padded)] == ["entropy_base64"]


@pytest.mark.parametrize(
    "text",
    [
        "3f2b8c1e-9d47-4a60-b5e3-7c19d0f8a624",
        "sha256-q7Lm2XvB9sKd4TgW1yHn8RcZ5uJf3PaE6oNi0VbQxYw",
        "q7Lm2XvB9sKd4TgW1yHn8RcZ5EXAMPLEKEY",
        "src/main/QuickBrownFoxJumpsOverLazyDog",
    ],
)
def test_allowlist_suppresses_high_entropy_false_positives(text):
    assert SecretScanner(allowed=()).spans(text) and not SecretScanner().spans(text)


def test_redaction_merges_overlaps_and_base_spans_ignore_allowlist(spark):
    cases = {
        f"é token={'0f' * 10} and q7Lm2XvB9sKd4TgW1yHn8RcZ5.": "é [ASSIGN] and [ENTROPY_BASE64].",
        "password: example-example": "[ASSIGN]",
        None: None,
    }
    result_df = find_secrets(create_corpus_df(spark, make_documents(cases))).orderBy(
        "doc_id"
    )
    assert [row.redacted for row in result_df.collect()] == list(cases.values())


def test_empty_corpus_returns_no_rows(spark):
    assert find_secrets(create_corpus_df(spark, [])).collect() == []
