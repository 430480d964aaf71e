"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from paysieve.llm import jaccard, queries
from paysieve.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)
from paysieve.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    create_corpus_df,
    document,
    make_documents,
    edge_case_documents,
    prose,
    run_sql,
    with_extras,
)
from tests.support import assert_rows_equal


def shingles(text, length):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def expected_groups(rows, config=SimilarityConfig()):
    shingle_sets = [shingles(row["text"], config.words) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        n_shared = (
            len(set_a & set_b)
            if 100 * min(len(set_a), len(set_b)) >= config.percent * len(set_a)
            else 0
        )
        if (
            n_shared
            and 100 * n_shared >= config.percent * (len(set_a) + len(set_b) - n_shared)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({rows[member]["doc_id"] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingle_set),
            "component_id": component_id,
        }
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    ]


def actual_groups(spark, rows, config=SimilarityConfig()):
    return find_near_duplicates(create_corpus_df(spark, rows), config).select(
        "doc_id", "n_shingles", "component_id"
    )


def generate_mutated_texts(seed, n_base_texts):
    """Generate texts by cumulative random edits, so many pairs are near the threshold and groups rely on single edges."""
    rng, texts = random.Random(seed), []
    for base_index in range(n_base_texts):
        variants = [
            prose(
                f"{seed} {base_index}", rng.choice([3, 6, 9, 14, 30, 60, 120])
            ).split()
        ]
        for _ in range(rng.randint(1, 25)):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 2)] = rng.choices(
                ["x", "Y", "y", "É", "é"], k=rng.randint(0, 2)
            )
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    rng.shuffle(texts)
    return texts


def test_sample_corpus_groups_match_sql_reference(spark, sample_dir):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        run_sql(sample_dir, NEAR_DUPLICATE_GROUPS),
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force_near_threshold_and_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SIZE", 3)
    rows = make_documents(generate_mutated_texts(1, 50)) + edge_case_documents()
    assert_rows_equal(actual_groups(spark, rows), expected_groups(rows))


@pytest.mark.usefixtures("as_if_large")
def test_each_similar_pair_of_distinct_shingle_sets_is_listed_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SIZE", 3)
    rows = make_documents(generate_mutated_texts(3, 30)) + edge_case_documents()
    ids_by_set = {}
    shingle_sets = [frozenset(shingles(row["text"], 5)) for row in rows]
    for row, shingle_set in zip(rows, shingle_sets):
        ids_by_set.setdefault(shingle_set, set()).add(row["doc_id"])
    class_ids = {
        shingle_set: min(ids - {None}, default=None)
        for shingle_set, ids in ids_by_set.items()
        if shingle_set
    }
    expected_pairs = [
        dict(zip(("class_id", "other_class_id"), sorted((class_ids[a], class_ids[b]))))
        | {"n_shared": len(a & b), "jaccard": len(a & b) / len(a | b)}
        for a, b in combinations(class_ids, 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= 80 * len(a | b)
    ]
    expected_members = [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingle_set),
            "class_id": class_ids.get(shingle_set, row["doc_id"]),
        }
        for row, shingle_set in zip(rows, shingle_sets)
    ]
    assert len(expected_pairs) > 100
    actual = find_similar_pairs(create_corpus_df(spark, rows))
    assert_rows_equal(actual.pairs, expected_pairs)
    assert_rows_equal(actual.members, expected_members)


def test_supports_custom_shingle_size_and_threshold(spark):
    rows = make_documents(generate_mutated_texts(2, 30))
    config = SimilarityConfig(words=2, percent=55)
    assert_rows_equal(actual_groups(spark, rows, config), expected_groups(rows, config))


def test_large_near_duplicate_group_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    words = prose("original", 150).split()
    pair_counts = []
    original_verify = jaccard._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    texts = [
        " ".join([*words[: index % 150], f"edit{index}", *words[index % 150 + 1 :]])
        for index in range(1_500)
    ]
    assert actual_groups(spark, make_documents(texts)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(pair_counts) < 10 * len(texts)


def test_shared_template_alone_produces_no_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_join = jaccard._join_in_tiles

    def join_spy(*args):
        pairs_df = original_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_join_in_tiles", join_spy)
    texts = [
        " ".join([prose("template", 170), *(f"{page}-{word}" for word in range(30))])
        for page in range(600)
    ]
    assert (
        actual_groups(spark, make_documents(texts))
        .filter("doc_id <> component_id")
        .isEmpty()
    )
    assert pair_counts == [0]


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose("copied", 80)
    expected = [
        document(1, text),
        document(5, None),
        document(6, ""),
        document(7, ""),
        document(2, prose("same id", 30)),
    ]
    rows = [
        *expected,
        document(1, text),
        document(2, text.upper()),
        document(None, text),
        document(3, f"{text} more"),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_corpus_df(spark, rows)), map(with_extras, expected)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(create_corpus_df(spark, [])))
