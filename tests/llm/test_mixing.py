"""Test token budgets against hand-computed cases and an iterative reference, and check that the mixture meets them."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest

from paysieve.llm import queries
from paysieve.llm.mixing import (
    LEVELS,
    MixtureConfig,
    Weights,
    allocate_token_budgets,
    mix,
    plan_mixture,
)
from tests.llm.support import (
    create_corpus_df,
    make_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
    with_extras,
)
from tests.support import assert_rows_equal, collect_rows


def actual_budgets(spark, leaf_tokens, config, total_budget):
    rows = [(*path, tokens) for path, tokens in leaf_tokens.items()]
    tokens_df = spark.createDataFrame(
        rows, "domain string, lang string, source string, tokens long"
    )
    budgets_df = allocate_token_budgets(tokens_df, config, total_budget)
    return {
        (row.domain, row.lang, row.source): row.budget for row in budgets_df.collect()
    }


def expected_budgets(leaf_tokens, config, total_budget, depth=0):
    if depth == len(LEVELS):
        return dict.fromkeys(leaf_tokens, total_budget)
    level_weights = config.weights.get(LEVELS[depth], Weights())
    children = defaultdict(dict)
    for path, tokens in leaf_tokens.items():
        children[path[depth]][path] = tokens
    weights = {
        name: Fraction(level_weights.named.get(name, level_weights.default))
        for name in children
    }
    caps = {
        name: config.max_epochs * sum(subtree.values())
        for name, subtree in children.items()
    }
    allocated = dict.fromkeys(children, 0)
    while (remaining := total_budget - sum(allocated.values())) and (
        under_cap := [name for name in allocated if allocated[name] < caps[name]]
    ):
        for name in under_cap:
            allocated[name] = min(
                caps[name],
                allocated[name]
                + remaining * weights[name] / sum(map(weights.get, under_cap)),
            )
    child_budgets = [
        expected_budgets(subtree, config, allocated[name], depth + 1)
        for name, subtree in children.items()
    ]
    return {
        path: budget for budgets in child_budgets for path, budget in budgets.items()
    }


def test_shortfall_is_redistributed_to_siblings_before_parent_level(spark):
    leaf_tokens = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 150,
        ("web", "de", "a"): 500,
        ("books", "en", "c"): 9_000,
    }
    assert actual_budgets(spark, leaf_tokens, MixtureConfig(), 400) == dict(
        zip(leaf_tokens, [10, 90, 100, 200])
    )
    assert actual_budgets(spark, leaf_tokens, MixtureConfig(), 1_000) == dict(
        zip(leaf_tokens, [10, 150, 340, 500])
    )
    assert actual_budgets(spark, leaf_tokens, MixtureConfig(), 2_000) == dict(
        zip(leaf_tokens, [10, 150, 500, 1_340])
    )
    no_english_config = MixtureConfig(
        weights={"lang": Weights({"en": 0})}, max_epochs=3
    )
    assert actual_budgets(spark, leaf_tokens, no_english_config, 2_000) == dict(
        zip(leaf_tokens, [0, 0, 1_500, 0])
    )


def test_trillion_token_budgets_sum_exactly_to_total(spark):
    rng = random.Random(1)
    names = ["a", "b", "c", None]
    leaf_tokens = {
        tuple(rng.choices(names, k=3)): int(10 ** rng.uniform(9, 13)) for _ in range(50)
    }
    config = MixtureConfig(
        weights={level: Weights({"a": 3, "b": 0.25}) for level in LEVELS}, max_epochs=2
    )
    total_budget = sum(leaf_tokens.values())
    actual = actual_budgets(spark, leaf_tokens, config, total_budget)
    expected = expected_budgets(leaf_tokens, config, total_budget)
    assert sum(actual.values()) == total_budget and all(
        abs(actual[path] - expected[path]) < len(LEVELS) for path in leaf_tokens
    )


def test_each_sample_corpus_leaf_fills_its_budget_in_epoch_order(spark, sample_dir):
    config = queries.MIXTURE_CONFIG
    texts = {}
    leaf_tokens = Counter()
    rows_by_leaf = defaultdict(list)
    for row in read_sample_rows(sample_dir):
        texts[row["doc_id"]] = row["text"]
        leaf_tokens[
            config.domains.get(row["source"], "web"), row["lang"], row["source"]
        ] += len(row["text"].split())
    for row in collect_rows(
        queries.training_mixture(spark, sample_dir).orderBy("token_offset")
    ):
        rows_by_leaf[row["domain"], row["lang"], row["source"]].append(row)
    total_budget = round(config.share * leaf_tokens.total())
    assert (
        sum(row["n_tokens"] for leaf_rows in rows_by_leaf.values() for row in leaf_rows)
        == total_budget
    )
    for path, budget in expected_budgets(leaf_tokens, config, total_budget).items():
        leaf_rows, offset = rows_by_leaf[path], 0
        for row in leaf_rows:
            assert (row["token_offset"], row["epoch"]) == (
                offset,
                offset // leaf_tokens[path],
            )
            assert (
                texts[row["doc_id"]].startswith(row["text"])
                and len(row["text"].split()) == row["n_tokens"]
            )
            assert row["text"] == texts[row["doc_id"]] or row is leaf_rows[-1]
            offset += row["n_tokens"]
        assert abs(offset - budget) < len(LEVELS)
        assert len({(row["doc_id"], row["epoch"]) for row in leaf_rows}) == len(
            leaf_rows
        )


@pytest.mark.usefixtures("as_if_large")
def test_order_depends_on_seed_and_epoch_but_not_on_partitioning(spark):
    docs_df = create_corpus_df(
        spark, make_documents(prose(seed, 5) for seed in range(40))
    )
    config = MixtureConfig(share=2, max_epochs=2)

    def get_doc_order(df, mixture_config):
        return [
            row.document.doc_id
            for row in plan_mixture(df, mixture_config)
            .orderBy("token_offset")
            .collect()
        ]

    baseline = get_doc_order(docs_df, config)
    assert baseline[:40] != baseline[40:] and sorted(baseline[:40]) == sorted(
        baseline[40:]
    ) == list(range(40))
    assert (
        baseline
        == get_doc_order(docs_df.repartition(7), config)
        != get_doc_order(docs_df, replace(config, seed=1))
    )


def test_deduplicates_edge_case_documents_and_drops_blank_texts(spark):
    distinct_docs = {
        (row["doc_id"], row["text"]): row
        for row in edge_case_documents()
        if (row["text"] or "").strip()
    }
    mixed_df = mix(
        create_corpus_df(spark, edge_case_documents()), MixtureConfig(tokens=10**9)
    )
    assert_rows_equal(
        mixed_df.drop("domain", "epoch", "token_offset", "n_tokens"),
        map(with_extras, distinct_docs.values()),
    )


def test_handles_empty_input(spark):
    assert mix(create_corpus_df(spark, []), MixtureConfig()).isEmpty()


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        MixtureConfig(weights={"language": Weights()})
    with pytest.raises(ValueError):
        Weights({"en": -1})
