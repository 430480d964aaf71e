"""Test the pipeline stages in sequence on a corpus seeded with a target case for each stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from paysieve.llm.queries import MIXTURE_CONFIG
from paysieve.sources.workspace import materialize
from tests.llm.support import (
    DOCUMENT,
    ITEM,
    create_corpus_df,
    document,
    make_documents,
    edge_case_documents,
    prose,
)
from tests.support import to_arrow_table, collect_rows

FOOTER = prose("footer", 60)
LEAK = prose("leak", 25)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        to_arrow_table([{"item_id": 1, "text": LEAK}], ITEM),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(to_arrow_table([], DOCUMENT), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_removes_its_target_and_keeps_clean_documents(spark, data_dir):
    clean_rows = make_documents(prose(seed, 150) for seed in range(100))
    target_rows = [
        document(
            1_000, prose("foreign", 100, ("kä", "yy", "uk", "vai", "ssa")), lang=None
        ),
        document(1_001, clean_rows[1]["text"]),
        document(1_002, f"{clean_rows[2]['text']} onre"),
        document(1_003, f"{prose('host', 100)} {LEAK.upper()}"),
        *make_documents(
            (f"{prose(name, 100)}\n{FOOTER}" for name in ("first", "second")),
            first=1_004,
        ),
    ]
    docs_df = create_corpus_df(spark, clean_rows + target_rows + edge_case_documents())
    expected_dtypes = docs_df.dtypes
    expected_ids = {row["doc_id"] for row in clean_rows + target_rows}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for dropped_id, (_, stage) in enumerate(filter_stages, 1_000):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows_by_id = {
            row["doc_id"]: row for row in collect_rows(docs_df.filter("doc_id >= 0"))
        }
        expected_ids.remove(dropped_id)
        assert rows_by_id.keys() == expected_ids and docs_df.dtypes == expected_dtypes
    assert rows_by_id[1_004]["text"].endswith(FOOTER) and rows_by_id[1_005][
        "text"
    ] == prose("second", 100)
    assert all(rows_by_id[row["doc_id"]].items() >= row.items() for row in clean_rows)

    mixed_rows = collect_rows(mix_stage(spark, docs_df, data_dir))
    total_tokens = sum(
        len(row["text"].encode().split()) for row in collect_rows(docs_df)
    )
    assert sum(row["n_tokens"] for row in mixed_rows) == round(
        MIXTURE_CONFIG.share * total_tokens
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed_rows)


def test_handles_empty_input(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
