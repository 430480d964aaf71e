"""Test winnowing against a brute-force comparison of every window."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from paysieve.llm import packed, queries
from paysieve.llm.queries_sql import BENCHMARK_CONTAMINATION
from paysieve.llm.winnowing import Winnowing, drop_contaminated, find_contamination
from tests.llm.support import (
    ITEM,
    create_corpus_df,
    make_documents,
    edge_case_documents,
    prose,
    run_sql,
    with_extras,
)
from tests.support import assert_rows_equal, create_df


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_hits(rows, items, window=10):
    ngram_index = defaultdict(set)
    for item in items:
        words = tokenize(item["text"])
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item["item_id"])
    widths = set(map(len, ngram_index))
    for row in rows:
        words, hit_positions, matched_ids = tokenize(row["text"]), set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        boundaries = sorted(
            hit_positions ^ {position + 1 for position in hit_positions}
        )
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        counts = {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_hit": len(hit_positions),
        }
        yield counts | {"spans": spans, "items": sorted(map(str, matched_ids))}


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    expected = run_sql(sample_dir, BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_rows_equal(queries.benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "winnowing",
    [Winnowing(), Winnowing(window=6, gram=1), Winnowing(window=7, gram=7)],
    ids=str,
)
def test_handles_tied_fingerprints_short_items_and_edge_cases(spark, winnowing):
    rng = random.Random(6)

    def make_text(length):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "_", ", ", "\x00"])
            for _ in range(length)
        )

    texts = [
        *map(make_text, [4, 6, 9, 10, 11, 14, 30]),
        None,
        "",
        "...",
        "ONE",
        "ha " * 12,
        prose("twice", 40),
    ]
    items = [
        {"item_id": item_id, "text": item_text}
        for item_id, item_text in enumerate(texts, 5)
    ]
    items += [
        items[0],
        {"item_id": None, "text": make_text(12)},
        {"item_id": 7, "text": make_text(12)},
    ]
    rows = (
        make_documents(make_text(rng.randint(0, 70)) for _ in range(150))
        + edge_case_documents()
    )
    result_df = find_contamination(
        create_corpus_df(spark, rows), create_df(spark, items, ITEM), winnowing
    ).drop("document")
    assert_rows_equal(result_df, expected_hits(rows, items, winnowing.window))


def test_fingerprint_density_is_about_two_sevenths():
    words, bounds = packed.hash_words(pa.array([prose("density", 20_000)]), rb"[ .]")
    positions, _ = Winnowing().choose(words, bounds, width=10)
    assert len(positions) / len(words) == pytest.approx(2 / 7, abs=0.01)


def test_only_contaminated_rows_are_dropped(spark):
    rows = edge_case_documents()
    benchmark_df = create_df(
        spark, [{"item_id": 1, "text": prose("same id", 40)}], ITEM
    )
    clean_rows = [row for row in rows if row["text"] != prose("same id", 40)]
    assert_rows_equal(
        drop_contaminated(create_corpus_df(spark, rows), benchmark_df),
        map(with_extras, clean_rows),
    )


def test_handles_empty_benchmark_or_corpus(spark):
    rows = make_documents(["some words"])
    benchmark_df = create_df(spark, [{"item_id": 1, "text": "some words"}], ITEM)
    assert (
        drop_contaminated(create_corpus_df(spark, rows), benchmark_df.limit(0)).count()
        == 1
    )
    assert drop_contaminated(create_corpus_df(spark, []), benchmark_df).isEmpty()
