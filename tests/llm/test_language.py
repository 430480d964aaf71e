"""Test the character models against the Kneser-Ney formula and the language identifier on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from paysieve.llm import kneser_ney, queries
from paysieve.llm.language import LanguageIdentifier, filter_known_languages
from tests.llm.support import (
    create_corpus_df,
    make_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
    with_extras,
)
from tests.support import assert_rows_equal, index_by_key

ROMANCE_SYLLABLES = ("ci", "ón", "la", "os", "ña", "que", "do", "ra", "mi", "es")
TRAINING_TEXTS = [prose("a", 150), "Überall, ÜBERALL!", "a", None, "42", prose("b", 90)]

# These sentences are synthetic test data.
ITALIAN_TEXT = "Questa mattina siamo andati al mercato per comprare della frutta fresca, poi abbiamo bevuto un buon caffè."
NON_LATIN_TEXTS = [
    "Пример текста на другом языке, которого нет среди размеченных",
    "这是一段用另一种文字写成的文本",
]


def extract_ngrams(text):
    symbols = "\0\0\0" + re.sub(r"[\W\d_]+", " ", (text or "").lower()).lstrip()
    return [symbols[end - 4 : end] for end in range(4, len(symbols) + 1)]


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def train_model(spark, texts, max_entries):
    labelled_df = create_corpus_df(spark, make_documents(texts)).withColumn(
        "fold", col("doc_id") % 2
    )
    return kneser_ney.fit_character_models(
        kneser_ney.count_ngrams(labelled_df), max_entries
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = make_documents(prose(seed, 20 + seed) for seed in range(200))
    rows += make_documents(
        (prose(seed, 20 + seed, ROMANCE_SYLLABLES) for seed in range(200)),
        first=200,
        lang="es",
    )
    return LanguageIdentifier.fit(
        create_corpus_df(
            spark,
            rows + [row for row in edge_case_documents() if row["n_chars"] < 1_000],
        )
    )


def test_cross_entropies_match_reference_formula(spark):
    counts = Counter(ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text))
    texts = ["skipped", prose("c", 12), "...über", "", "q", None, "東京 th"]
    entropies, lengths = train_model(spark, TRAINING_TEXTS, 10**6).cross_entropies(
        pa.array(texts)[1:]
    )
    expected_bits = [
        [
            -math.log2(reference_probability(ngram, counts))
            for ngram in extract_ngrams(text)
        ]
        for text in texts[1:]
    ]
    assert lengths.tolist() == list(map(len, expected_bits))
    assert (entropies[:, 0] * lengths).tolist() == pytest.approx(
        list(map(sum, expected_bits)), rel=1e-5
    )


def test_pruned_model_respects_max_entries_and_stays_normalised(spark):
    models = train_model(spark, TRAINING_TEXTS, max_entries=200)
    assert (
        50 < sum(len(level.discounted.hashes) for level in models.levels["en"]) <= 200
    )
    for context in (" th", "ing", "zzz"):
        packed = int.from_bytes(f"{context}\0".encode("utf-16-be"))
        (probs,) = models.probabilities(
            np.arange(kneser_ney.ALPHABET_SIZE, dtype=np.uint64) + np.uint64(packed)
        )
        assert probs.sum() == pytest.approx(1, abs=1e-5)


def test_prunes_and_logs_only_when_max_entries_is_exceeded(spark, caplog):
    ngrams = {
        ngram[start:]
        for text in TRAINING_TEXTS
        for ngram in extract_ngrams(text)
        for start in range(kneser_ney.ORDER)
    }
    models = train_model(spark, TRAINING_TEXTS, max_entries=len(ngrams))
    assert sum(len(level.discounted.hashes) for level in models.levels["en"]) == len(
        ngrams
    )
    assert "max_entries" not in caplog.text
    train_model(spark, TRAINING_TEXTS, max_entries=len(ngrams) - 1)
    assert f"of {len(ngrams)} n-grams" in caplog.text


def test_held_out_accuracy_on_the_sample_corpus(spark, sample_dir):
    predictions = index_by_key(queries.predicted_languages(spark, sample_dir), "doc_id")
    rows = read_sample_rows(sample_dir)
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert np.mean([predictions[row["doc_id"]]["rejected"] for row in held_out]) < 0.01
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


def test_filter_keeps_only_known_languages(spark, identifier):
    known_rows = make_documents(
        [
            prose("new", 8),
            prose("new", 3_000).upper(),
            prose("new", 50, ROMANCE_SYLLABLES),
        ],
        lang=None,
    )
    unknown_texts = [
        prose("x", 30, ("kä", "yy", "uk", "vai", "ssa")),
        "Пример текста на другом языке",
        None,
        "",
        "1 + 1",
    ]
    assert_rows_equal(
        filter_known_languages(
            create_corpus_df(spark, known_rows + make_documents(unknown_texts)),
            identifier,
        ),
        map(with_extras, known_rows),
    )


@pytest.mark.parametrize("english_texts", [100, 1])
def test_rejects_unseen_scripts_when_a_language_has_one_training_document(
    spark, english_texts
):
    rows = make_documents(
        prose(seed, 80) for seed in range(english_texts)
    ) + make_documents([ITALIAN_TEXT], first=500, lang="it")
    model = LanguageIdentifier.fit(create_corpus_df(spark, rows))
    italian_verdict, *unseen_verdicts = model.judge(
        pa.array([ITALIAN_TEXT, *NON_LATIN_TEXTS])
    ).to_pylist()
    assert (italian_verdict["lang"], italian_verdict["rejected"]) == ("it", False)
    assert all(
        verdict["rejected"] and verdict["score"] < 0.5 for verdict in unseen_verdicts
    )


def test_language_missing_from_first_fold_gets_its_own_threshold(spark):
    greek_letters = "αβγδεζηθικλμνξοπρστυφχψω"
    greek_df = create_corpus_df(
        spark,
        make_documents(
            (prose(seed, 300, greek_letters) for seed in range(3)), lang="el"
        ),
    )
    english_df = create_corpus_df(
        spark, make_documents(prose(seed, 80) for seed in range(100))
    )
    model = LanguageIdentifier.fit(
        english_df.union(greek_df.filter("pmod(xxhash64(text), 10) <> 0"))
    )
    greek_verdict, *unseen_verdicts = model.judge(
        pa.array([prose("new", 300, greek_letters), *NON_LATIN_TEXTS])
    ).to_pylist()
    assert (greek_verdict["lang"], greek_verdict["rejected"]) == ("el", False)
    assert all(verdict["rejected"] for verdict in unseen_verdicts)
    assert model.usual["el"] > model.usual["en"] + 1


def test_handles_edge_case_documents(spark, identifier):
    rows = (
        create_corpus_df(spark, edge_case_documents())
        .select("text", identifier.verdict(spark, col("text")))
        .collect()
    )
    assert len(rows) == len(edge_case_documents())
    for text, verdict in rows:
        assert (verdict.lang == "und") == (not any(map(str.isalpha, text or "")))
        assert verdict.score < 0.5 if verdict.rejected else 0 < verdict.score <= 1


def test_breaks_ties_alphabetically_by_language(spark):
    model = LanguageIdentifier.fit(
        create_corpus_df(
            spark,
            make_documents(["same"], lang="zz") + make_documents(["same"], lang="aa"),
        )
    )
    assert (
        model.judge(pa.array(["same"])).to_pylist()[0].items()
        >= {"lang": "aa", "score": 0.5}.items()
    )


def test_predicts_undetermined_without_training_data(spark):
    untrained = LanguageIdentifier.fit(create_corpus_df(spark, []))
    assert untrained.judge(pa.array(["text", None])).field("lang").to_pylist() == [
        "und",
        "und",
    ]
    assert filter_known_languages(create_corpus_df(spark, []), untrained).isEmpty()
