"""Synthetic test documents, including edge cases that every operator must handle."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from paysieve.schemas import LONG, TEXT, build_schema
from tests.support import create_df

DOCUMENT = build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
ITEM = build_schema(item_id=LONG, text=TEXT)

# Column names that the operators use internally.
CLASHING_NAMES = (
    "document",
    "spans",
    "count",
    "size",
    "x",
    "Use",
    "repeat",
    "listed_key",
    "deleted_lines",
    "fold",
)


def document(doc_id, text, lang="en", source="src0"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def make_documents(texts, first=0, **columns):
    return [
        document(doc_id, text, **columns) for doc_id, text in enumerate(texts, first)
    ]


def prose(
    seed,
    num_words,
    syllables=("th", "an", "er", "on", "re", "in", "ed", "ou", "st", "ing", "ly", "he"),
):
    """Generate a single line of random sentences with `num_words` words in total."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    text = " ".join(word + "." * (rng.random() < 0.1) for word in words)
    return ". ".join(sentence.capitalize() for sentence in text.split(". "))


def edge_case_documents():
    """Return rows covering nulls in every column, empty and long texts, unusual characters, duplicate rows and ids."""
    texts = [None, "", " \t\r\n\x0b\x0c", "\n\n\n", "one", "12 345 --"]
    texts += ["İß ǅ\u00a0x\u2028y \U0001f600\x00z\x85 \U00020000"]
    texts += [prose("long", 60_000), "a" * 200_000, "ha " * 30_000]
    return [
        *make_documents(texts, first=-100),
        document(None, prose("no id", 40)),
        document(None, None, None, None),
        document(-50, prose("no labels", 40), None, None),
        *[document(-49, prose("twice", 40))] * 2,
        document(-48, prose("same id", 40)),
        document(-48, prose("other text", 40)),
    ]


def create_corpus_df(spark, rows):
    """Create a three-partition DataFrame from `rows`, with extra columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in CLASHING_NAMES}
    return create_df(spark, rows, DOCUMENT).repartition(3).withColumns(extra_columns)


def with_extras(row):
    return row | dict.fromkeys(CLASHING_NAMES, "extra")


def read_sample_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
