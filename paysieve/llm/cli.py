"""Commands that each apply one corpus operator to a Parquet table, and write the result to a new folder."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paysieve.llm import (
    host_reputation,
    jaccard,
    licences,
    line_runs,
    mixing,
    quality,
    secret_scan,
    winnowing,
)
from paysieve.llm.language import LanguageIdentifier
from paysieve.llm.personal_data import SpanClassifier, find_personal_data
from paysieve.llm.span_examples import generate_synthetic_examples
from paysieve.llm.urls import UrlRule
from paysieve.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in `argv`, which defaults to the process's command-line arguments."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    options.apply(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )


def _judge_urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Allow or block each page's URL, by rule or else by its host's reputation."""

    def parse_rule(verdict: str, host_and_path: str) -> UrlRule:
        host, _, path = host_and_path.partition("/")
        return UrlRule(verdict, host.lower(), f"/{path}")

    rules = tuple(
        parse_rule(verdict, host_and_path)
        for verdict in ("block", "allow")
        for host_and_path in getattr(options, verdict)
    )
    is_bad_page = (
        col(options.label).cast("boolean")
        if options.label
        else host_reputation.is_low_quality_page(col("html"))
    )
    return host_reputation.judge_urls(
        pages, is_bad_page, host_reputation.UrlPolicy(rules=rules)
    )


def _judge_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tell for each document whether its statistics are usual for its language and source."""
    return quality.judge_quality(
        docs, quality.QualityRules(min_words=options.min_words)
    )


def _identify_languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Give each document its language, and tell whether it is in none of the learned ones."""
    spark = docs.sparkSession
    identifier = LanguageIdentifier.fit(
        spark.read.parquet(options.labelled) if options.labelled else docs
    )
    predictions_df = docs.select(
        "doc_id", identifier.verdict(spark, col("text")).alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


def _find_licences(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the licences that each document declares."""
    return licences.scan_licences(
        docs, licences.LicenceCatalogue(max_gap=options.max_gap)
    )


def _redact_personal_data(docs: DataFrame, options: Namespace) -> DataFrame:
    """Give each document's spans of personal data, and its text without them."""
    training_df = (
        docs.sparkSession.read.parquet(options.annotated)
        if options.annotated
        else generate_synthetic_examples(docs)
    )
    return find_personal_data(docs, SpanClassifier.fit(training_df))


def _redact_secrets(docs: DataFrame, options: Namespace) -> DataFrame:
    """Give each document's passwords, tokens and keys as spans, and its text without them."""
    return secret_scan.find_secrets(
        docs,
        secret_scan.SecretScanner(
            allowed=(*secret_scan.ALLOWLIST_PATTERNS, *options.allow)
        ),
    )


def _delete_repeated_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Cut from each document the runs of lines that occurred earlier in the corpus."""
    thresholds = line_runs.MinimumRun(
        options.min_lines, options.min_characters, options.words, options.occurrences
    )
    return line_runs.deduplicate_line_runs(docs, thresholds)


def _drop_near_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(options.words, options.percent)
    )


def _drop_contaminated(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that share no window of words with a benchmark item."""
    winnowing_config = winnowing.Winnowing(
        options.window, gram=min(winnowing.Winnowing.gram, options.window)
    )
    return winnowing.drop_contaminated(
        docs, docs.sparkSession.read.parquet(options.benchmark), winnowing_config
    )


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Draw a mixture with target weights for domains, languages and sources."""
    config = json.loads(options.recipe.read_text(encoding="utf-8"))
    weights = {
        level: mixing.Weights(**level_config)
        for level, level_config in config.pop("weights", {}).items()
    }
    return mixing.mix(docs, mixing.MixtureConfig(weights=weights, **config))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="paysieve.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[DataFrame, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument(
            "output", help="the Parquet folder to write, which must not exist yet"
        )
        subparser.set_defaults(apply=handler)
        return subparser

    def add_int_option(
        subparser: ArgumentParser, flag: str, default: int, help_text: str
    ) -> None:
        subparser.add_argument(
            flag, type=int, default=default, help=f"{help_text} (default: {default})"
        )

    urls_parser = add_command("judge-urls", _judge_urls)
    urls_parser.add_argument(
        "--label",
        help="the column that marks reviewed pages as bad; without it their html is judged",
    )
    for verdict in ("allow", "block"):
        urls_parser.add_argument(
            f"--{verdict}",
            action="append",
            default=[],
            metavar="HOST/PATH",
            help="may be repeated",
        )

    quality_parser = add_command("judge-quality", _judge_quality)
    add_int_option(
        quality_parser,
        "--min-words",
        quality.QualityRules.min_words,
        "shorter texts are rejected",
    )

    languages_parser = add_command("identify-languages", _identify_languages)
    languages_parser.add_argument(
        "--labelled", help="a table of text and lang to learn from, if not the input"
    )

    licences_parser = add_command("find-licences", _find_licences)
    add_int_option(
        licences_parser,
        "--max-gap",
        licences.LicenceCatalogue.max_gap,
        "sentences of prose that may interrupt a notice",
    )

    pii_parser = add_command("redact-personal-data", _redact_personal_data)
    pii_parser.add_argument(
        "--annotated",
        help="a table of text and spans to learn from, if not made-up examples",
    )

    secrets_parser = add_command("redact-secrets", _redact_secrets)
    secrets_parser.add_argument(
        "--allow",
        action="append",
        default=[],
        metavar="PATTERN",
        help="harmless random strings",
    )

    lines_parser = add_command("delete-repeated-lines", _delete_repeated_lines)
    add_int_option(
        lines_parser,
        "--min-lines",
        line_runs.MinimumRun.lines,
        "runs of fewer lines stay",
    )
    add_int_option(
        lines_parser,
        "--min-characters",
        line_runs.MinimumRun.characters,
        "shorter blank runs and chance repeats stay",
    )
    add_int_option(
        lines_parser,
        "--words",
        line_runs.MinimumRun.words,
        "a line of so many words is no chance repeat",
    )
    add_int_option(
        lines_parser,
        "--occurrences",
        line_runs.MinimumRun.occurrences,
        "a line that occurs so often is no chance repeat",
    )

    dedup_parser = add_command("drop-near-duplicates", _drop_near_duplicates)
    add_int_option(
        dedup_parser, "--words", jaccard.SimilarityConfig.words, "words in a shingle"
    )
    add_int_option(
        dedup_parser,
        "--percent",
        jaccard.SimilarityConfig.percent,
        "the Jaccard similarity that links two documents",
    )

    decontamination_parser = add_command("drop-contaminated", _drop_contaminated)
    decontamination_parser.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    add_int_option(
        decontamination_parser,
        "--window",
        winnowing.Winnowing.window,
        "consecutive words that make a hit",
    )

    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--recipe",
        type=Path,
        required=True,
        help="a JSON file with the fields of mixing.Recipe",
    )
    return parser
