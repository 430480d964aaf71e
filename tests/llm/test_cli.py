"""End-to-end tests for the corpus CLI commands, from Parquet input to written output."""

import json
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from paysieve.llm.cli import main
from paysieve.schemas import BOOLEAN, LONG, TEXT, build_schema
from tests.llm.support import DOCUMENT, ITEM, make_documents, prose
from tests.support import create_df, collect_rows


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(rows, schema=DOCUMENT):
        path = str(tmp_path / uuid4().hex)
        create_df(spark, rows, schema).write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, source, *options):
        main([command, source, str(tmp_path / "result"), *options])
        result = spark.read.parquet(str(tmp_path / "result"))
        return collect_rows(result.orderBy(result.columns[0]))

    return run_command


def test_reads_url_rules_from_arguments(run, stored):
    urls = [
        "http://a.example.net/en/x",
        "http://a.example.net/de/x",
        "http://example.org/",
    ]
    pages = [
        {"page_id": page_id, "url": url, "spam": False}
        for page_id, url in enumerate(urls)
    ]
    source = stored(pages, build_schema(page_id=LONG, url=TEXT, spam=BOOLEAN))
    result = run(
        "judge-urls",
        source,
        "--label",
        "spam",
        "--block",
        "NET",
        "--allow",
        "example.net/en/",
    )
    expected = [("example.net/en/", "allow"), ("net/", "block"), (None, "allow")]
    assert [(row["rule"], row["verdict"]) for row in result] == expected


def test_min_word_count_is_configurable(run, stored):
    result = run(
        "judge-quality",
        stored(make_documents([prose(1, 4), prose(2, 5)])),
        "--min-words",
        "5",
    )
    assert [row["kept"] for row in result] == [False, True]


def test_trains_language_identifier_on_labelled_table(run, stored):
    xx_syllables = ("ka", "zu", "mo", "pi", "wa")
    labelled = stored(
        [
            *make_documents([prose(1, 500)]),
            *make_documents([prose(2, 500, xx_syllables)], lang="xx"),
        ]
    )
    source = stored(
        make_documents([prose(3, 50, xx_syllables), prose(4, 50), None], lang=None)
    )
    assert [
        row["lang"] for row in run("identify-languages", source, "--labelled", labelled)
    ] == ["xx", "en", "und"]


def test_finds_licences_and_does_not_overwrite_output(run, stored):
    source = stored(make_documents(["Released under the MIT licence."]))
    assert [row["licences"] for row in run("find-licences", source)] == [["MIT"]]
    with pytest.raises(AnalysisException, match="already exists"):
        run("find-licences", source)


def test_redacts_personal_data(run, stored):
    # The email address is fake.
    (row,) = run(
        "redact-personal-data",
        stored(make_documents(["Write to ann@example.org today"])),
    )
    assert row["redacted"] == "Write to [EMAIL] today"


def test_secret_allowlist_can_be_extended(run, stored):
    # Both keys are fake.
    texts = [
        "key Zq8Lw3Nv7Xc1Tb5Ky9Hd2Rm6Gf4Js0Pu",
        "key pub_Zq8Lw3Nv7Xc1Tb5Ky9Hd2Rm6Gf4Js0Pu",
    ]
    result = run("redact-secrets", stored(make_documents(texts)), "--allow", "^pub_")
    assert [row["redacted"] for row in result] == ["key [ENTROPY_BASE64]", texts[1]]


def test_line_deduplication_min_length_is_configurable(run, stored):
    result = run(
        "delete-repeated-lines",
        stored(make_documents(["menu\none", "menu\ntwo"])),
        "--min-characters",
        "1",
    )
    assert [row["text"] for row in result] == ["menu\none", "two"]


def test_drops_near_duplicates_at_given_similarity_threshold(run, stored):
    docs = make_documents(["a b c", "b c d", "x y z"])
    assert run(
        "drop-near-duplicates", stored(docs), "--words", "1", "--percent", "50"
    ) == [docs[0], docs[2]]


def test_drops_contaminated_documents_with_given_window_size(run, stored):
    docs = make_documents(["x b c d y", "x b c y"])
    benchmark = stored([{"item_id": 1, "text": "a b c d e"}], ITEM)
    assert (
        run(
            "drop-contaminated", stored(docs), "--benchmark", benchmark, "--window", "3"
        )
        == docs[1:]
    )


def test_reads_mix_recipe_from_file(run, stored, tmp_path):
    recipe = tmp_path / "recipe.json"
    recipe.write_text(
        json.dumps(
            {"tokens": 40, "weights": {"lang": {"named": {"en": 3}, "default": 1}}}
        )
    )
    source = stored(
        [
            *make_documents([prose(1, 50)]),
            *make_documents([prose(2, 50)], first=1, lang="de"),
        ]
    )
    result = run("mix", source, "--recipe", str(recipe))
    assert [(row["lang"], row["n_tokens"]) for row in result] == [
        ("en", 30),
        ("de", 10),
    ]
