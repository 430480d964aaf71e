"""Test base spans against Python regexes and the classifier on unseen examples. All personal data is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, inline, monotonically_increasing_id

from paysieve.llm import queries
from paysieve.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from paysieve.llm.columns import summarise_spans
from paysieve.llm.personal_data import SpanClassifier, find_personal_data
from paysieve.llm.span_candidates import BASE_KINDS
from paysieve.llm.span_examples import generate_synthetic_examples
from paysieve.sources.workspace import materialize
from tests.llm.support import (
    create_corpus_df,
    make_documents,
    edge_case_documents,
    get_physical_plan,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows_equal, index_by_key


def is_card(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def base_summary(row):
    text = row["text"] or ""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(
            pattern, text if "@" in text or kind != "email" else ""
        )
        if is_valid(match[0])
    ]
    serialised_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = {
        f"n_{kind}": sum(span[0] == kind for span in spans)
        for kind in REFERENCE_PATTERNS
    }
    return {
        "doc_id": row["doc_id"],
        **counts,
        "base_sha256": hashlib.sha256(serialised_spans.encode()).hexdigest(),
    }


@pytest.fixture(scope="module")
def classifier(spark):
    return SpanClassifier.fit(
        generate_synthetic_examples(create_corpus_df(spark, edge_case_documents()))
    )


def test_detects_personal_data_in_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    actual = index_by_key(queries.personal_data_spans(spark, sample_dir), "doc_id")
    for row in rows:
        pii_match = re.search(r"@|\b[0-9]{16}\b|\+1 \(|([0-9]+\.){3}[0-9]", row["text"])
        assert bool(actual[row["doc_id"]].pop("spans")) == bool(
            pii_match or base_summary(row)["n_card"]
        )
    assert_rows_equal(actual.values(), map(base_summary, rows))


def test_base_spans_match_reference_on_fuzzed_and_edge_case_texts(spark, classifier):
    rng = random.Random(9)
    fragments = [
        *"@@...-+_ ()\né\U0001f600",
        "a",
        "b.c",
        "0",
        "00",
        "7",
        "255",
        "256",
        "1.2.",
    ]
    fragments += ["+49 30", "4111 1111", "4242"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "000255.0.0.01",
        "1 " * 50_000,
        "x@" + "y." * 50_000,
        "me@example.org " * 3_000,
    ]
    rows = (
        make_documents(texts)
        + edge_case_documents()
        + make_documents(texts[:20])
        + make_documents(texts[20:40])
    )
    result_df = find_personal_data(create_corpus_df(spark, rows), classifier)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    assert_rows_equal(
        result_df.select("doc_id", *summarise_spans(col("spans"), BASE_KINDS)[:-1]),
        map(base_summary, rows),
    )


def test_redaction_depends_on_format_and_context(spark, classifier):
    cases = {
        "Write to jo [at] example [dot] org soon": "Write to [EMAIL] soon",
        "\U0001f600 Call (202) 555-0143, or josé@example.com.": "\U0001f600 Call [PHONE], or [EMAIL].",
        "Mistyped card 4111 1111 1111 1112 here": "Mistyped card [CARD] here",
        "Your order 4111 1111 1111 1111 here": "Your order [CARD] here",
        "SSN: 000-12-3456 and host 2001:db8::12ab:34c": "SSN: [NATIONAL_ID] and host [IP]",
        "IBAN DE00 1234 5678 9012 3456 78 please": "IBAN [IBAN] please",
    }
    non_pii_texts = [
        "Tracking no. 4111 1111 1111 1112",
        "On 2024-01-15 at 10:25:41",
        "It is 3.1415926535897932",
        None,
        "",
    ]
    cases |= {text: text for text in non_pii_texts}
    result_df = find_personal_data(
        create_corpus_df(spark, make_documents(cases)), classifier
    ).orderBy("doc_id")
    assert [row.redacted for row in result_df.collect()] == list(cases.values())


def test_precision_and_recall_on_unseen_examples(spark, classifier):
    examples_df = generate_synthetic_examples(
        create_corpus_df(spark, make_documents(prose(seed, 9) for seed in range(50))),
        examples=2_000,
        seed=1,
    )
    examples_df = materialize(
        examples_df.withColumn("doc_id", monotonically_increasing_id())
    )
    true_spans = set(examples_df.select("doc_id", inline("spans")).collect())
    predictions = (
        find_personal_data(examples_df, classifier)
        .select("doc_id", inline("spans"))
        .collect()
    )
    classifier_spans = {
        (row.doc_id, row.start, row.end) for row in predictions if not row.base
    }
    assert len(classifier_spans & true_spans) > 0.97 * len(classifier_spans)
    assert len(
        {(row.doc_id, row.start, row.end) for row in predictions} & true_spans
    ) > 0.95 * len(true_spans)


def test_boosted_tree_margins_match_between_sql_and_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (500, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = BoostedTrees.fit(features, labels)
    features_df = spark.createDataFrame(features.tolist(), ["a", "b", "c"])
    margins = [
        margin
        for (margin,) in features_df.select(trees.margin(features_df.columns)).collect()
    ]
    assert margins == pytest.approx(trees.margins(features))
    assert np.array_equal(np.greater(margins, 0), labels)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 50_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.03)


def test_detects_only_base_spans_without_training_data(spark):
    untrained = SpanClassifier.fit(
        generate_synthetic_examples(create_corpus_df(spark, []))
    )
    assert find_personal_data(create_corpus_df(spark, []), untrained).isEmpty()
    result_df = find_personal_data(
        create_corpus_df(spark, make_documents(["jo@example.org (202) 555-0143"])),
        untrained,
    )
    assert result_df.first().redacted == "[EMAIL] (202) 555-0143"
