"""Test the suffix array against a naive sort and line-run deduplication against a brute-force search."""

import os.path
import random
from collections import Counter

import pytest

from paysieve.llm import queries
from paysieve.llm.line_runs import MinimumRun, deduplicate_line_runs
from paysieve.llm.suffix_array import build_suffix_array
from paysieve.sources.workspace import ScratchSpace
from tests.llm.support import (
    create_corpus_df,
    document,
    make_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
    with_extras,
)
from tests.support import assert_rows_equal


def expected_rows(rows, min_run=MinimumRun()):
    suffixes_by_line, results = {}, {}
    distinct_docs = {
        (row["doc_id"], row["text"]) for row in rows if row["text"] is not None
    }
    line_counts = Counter(
        line for _, text in distinct_docs for line in text.split("\n")
    )

    def is_significant_line(line):
        n_words = len(line.encode().split())
        return n_words >= min_run.words or (
            n_words > 0 and line_counts[line] >= min_run.occurrences
        )

    for doc_id, text in sorted(
        distinct_docs, key=lambda key: (key[0] is not None, key)
    ):
        lines, deleted_indices = text.split("\n"), set()
        for index, line in enumerate(lines):
            seen_suffixes = suffixes_by_line.setdefault(line, [])
            run = max(
                (
                    os.path.commonprefix([lines[index:], suffix])
                    for suffix in seen_suffixes
                ),
                key=len,
                default=[],
            )
            is_long_enough = sum(map(len, run)) + len(run) >= min_run.characters
            if len(run) >= min_run.lines and (
                is_long_enough or any(map(is_significant_line, run))
            ):
                deleted_indices.update(range(index, index + len(run)))
            seen_suffixes.append(lines[index:])
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in deleted_indices
        )
        results[doc_id, text] = {
            "text": deduplicated_text,
            "n_deleted_lines": len(deleted_indices),
        }
    return [
        row | results.get((row["doc_id"], row["text"]), {"n_deleted_lines": 0})
        for row in rows
    ]


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(3)
    sequences = [rng.choices([-7, 0, 5], k=rng.randint(1, 12)) for _ in range(25)]
    sequences += [[5] * 23, [5] * 15 + [0], [0, 5] * 7, *sequences[:4]]
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    rows = [(offset, suffix[0], len(suffix)) for offset, suffix in enumerate(suffixes)]
    with ScratchSpace() as scratch:
        actual = build_suffix_array(
            spark.createDataFrame(rows, "place long, symbol long, remaining long"),
            scratch,
        )
        actual = actual.orderBy("position").collect()
    expected = sorted(suffixes)
    assert (
        sorted(row.place for row in actual)
        == [row.position for row in actual]
        == list(range(len(rows)))
    )
    assert [suffixes[row.place] for row in actual] == expected
    assert [row.lcp for row in actual] == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *expected], expected)
    ]


def test_sample_corpus_deduplication_matches_brute_force(spark, sample_dir):
    rows = [
        {name: row[name] for name in ("doc_id", "text")}
        for row in read_sample_rows(sample_dir)
    ]
    assert_rows_equal(
        queries.without_repeated_lines(spark, sample_dir), expected_rows(rows)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "chance", [{}, {"occurrences": 10**6}], ids=["frequent lines", "length alone"]
)
def test_handles_overlapping_runs_of_short_lines_and_edge_cases(spark, chance):
    rng = random.Random(4)
    min_run = MinimumRun(lines=2, characters=12, **chance)
    lines = ["", "}", "end", "Menu\r", "a longer line", "é" * 6]
    texts = [
        "\n".join(rng.choices([*lines, f"only {n}"], k=rng.randint(1, 9)))
        for n in range(120)
    ]
    rows = make_documents([*texts, *texts[:5], "}\n" * 15]) + edge_case_documents()
    result_df = deduplicate_line_runs(create_corpus_df(spark, rows), min_run)
    assert_rows_equal(result_df, map(with_extras, expected_rows(rows, min_run)))


def test_removes_short_line_only_within_longer_duplicate_run(spark):
    long_line = prose("boilerplate", 20)
    rows = [
        document(None, long_line),
        *make_documents([f"{long_line}\nYes.", f"{long_line}\nYes.", "Yes.\nNo."]),
    ]
    result_df = deduplicate_line_runs(create_corpus_df(spark, rows)).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [
        long_line,
        "Yes.",
        "",
        "Yes.\nNo.",
    ]


def test_removes_short_boilerplate_but_keeps_blank_lines_and_coincidental_duplicates(
    spark,
):
    middle_lines = (
        ["Menu"] * 4 + ["All rights reserved."] * 2 + ["", " "] * 4 + ["Yes."] * 3
    )
    rows = make_documents(
        f"above {n}\n{line}\nbelow {n}" for n, line in enumerate(middle_lines)
    )
    result_df = deduplicate_line_runs(
        create_corpus_df(spark, rows + rows[-1:] * 3)
    ).filter("n_deleted_lines > 0")
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        n: f"above {n}\nbelow {n}" for n in (1, 2, 3, 5)
    }


def test_handles_empty_input(spark):
    assert deduplicate_line_runs(create_corpus_df(spark, [])).isEmpty()
