"""Screen payment transactions for fraud on Spark."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysieve import schemas
from paysieve.functions.registry import register_sql_functions
from paysieve.jobs.dashboard import Dashboard
from paysieve.jobs.loads import load_period
from paysieve.jobs.repair import repair_outage
from paysieve.jobs.screening import (
    RESULT_LAYOUTS,
    Outputs,
    backfill,
    compact_results,
    get_parquet_tables,
    summarize_messages,
)
from paysieve.operators import injection, reports
from paysieve.operators.messages import encode_transactions
from paysieve.plans.catalog import QUERIES
from paysieve.session import build_session
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.topics import FolderTopic, open_topic
from paysieve.streaming.history import MAX_LAG_SECONDS
from paysieve.streaming.runner import RunConfig, run_in_time_slices
from paysieve.streaming.screening import screen_messages

_TOPIC_HELP = "kafka://host:port/topic[?option=value] or a folder"

# Screening thresholds: name -> (type, environment variable that sets the default, help text).
_THRESHOLD_OPTIONS = {
    "high_amount": (float, "HIGH_AMOUNT_THRESHOLD", "amounts above this are high"),
    "late_hours": (
        int,
        "LATE_TRANSACTION_HOURS",
        "transactions older than this many hours are late",
    ),
    "velocity_limit": (
        int,
        "VELOCITY_MAX_TRANSACTIONS",
        "transactions allowed per account and window",
    ),
    "velocity_window_seconds": (
        int,
        "VELOCITY_WINDOW_SECONDS",
        "length of the velocity window",
    ),
}

# Read database credentials from the standard PostgreSQL environment variables to keep them off the command line.
_CREDENTIAL_ENV_VARS = {"user": "PGUSER", "password": "PGPASSWORD"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command using `spark`, or a session from `build_session` if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<28}{_get_doc_summary(query)}")
    else:
        args.handler(spark or build_session(), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the transaction topic as a stream and screen every message."""
    topic = open_topic(spark, args.source)
    outputs = _build_outputs(spark, args, rejects=f"{args.checkpoint}/rejects")

    def start_query(messages: DataFrame, run_config: RunConfig) -> StreamingQuery:
        return screen_messages(
            messages,
            outputs,
            run_config,
            _settings(args),
            args.max_lag_seconds,
            args.wall_clock,
        )

    run_config = RunConfig(args.checkpoint, None if args.catch_up else args.every)
    if isinstance(topic, FolderTopic):
        run_in_time_slices(
            topic.follow(), start_query, run_config, args.slice_rows
        ).awaitTermination()
    else:
        start_query(topic.follow(), run_config).awaitTermination()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen an archive of transactions in one batch."""
    backfill(_read_archive(spark, args), _build_outputs(spark, args), _settings(args))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen one period of an archive and load it into the date partitions of the Parquet result tables."""
    load_period(
        _read_archive(spark, args), args.tables, args.start, args.end, _settings(args)
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the Parquet result tables from the archive after an outage, and show the change counts."""
    tables = get_parquet_tables(spark, args.tables)
    changes = repair_outage(
        _read_archive(spark, args), *tables, args.start, args.end, _settings(args)
    )
    for layout, changes_df in zip(RESULT_LAYOUTS, changes):
        changes_df.groupBy("change").count().toDF("change", layout.name).show()


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen all messages in a topic in one batch, and show the summary by fraud type."""
    messages = open_topic(spark, args.source).read()
    summarize_messages(messages, _build_outputs(spark, args), _settings(args)).show(
        truncate=False
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish an archive of transactions to the transaction topic, optionally injecting anomalies."""
    transactions = _read_archive(spark, args)
    if args.anomaly_rate:
        transactions = injection.inject_anomalies(
            transactions, args.anomaly_rate, seed=args.seed
        )
    if args.burst_rate:
        bursts = injection.inject_velocity_bursts(
            transactions, args.burst_rate, seed=args.seed
        )
        transactions = injection.assign_burst_row_ids(bursts)
    open_topic(spark, args.topic).publish(encode_transactions(transactions))


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard panels, once or periodically."""
    tables = _build_outputs(spark, args)
    dashboard = Dashboard(spark, args.output)
    while True:
        alerts = tables.fraud_records.read()
        accepted = tables.valid_transactions.read()
        dashboard.refresh(
            alerts,
            accepted,
            args.as_of,
            args.start,
            args.end,
            tables.fraud_records.read,
        )
        if not args.every:
            return
        time.sleep(args.every)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the result tables, with the report views and fraud functions registered."""
    tables = _build_outputs(spark, args)
    alerts, accepted = (
        table.read(args.start, args.end)
        for table in (tables.fraud_records, tables.valid_transactions)
    )
    alerts.createOrReplaceTempView(schemas.FRAUD_RECORDS.name)
    accepted.createOrReplaceTempView(schemas.VALID_TRANSACTIONS.name)
    reports.register_views(alerts, accepted, args.as_of)
    register_sql_functions(spark, _settings(args))
    spark.sql(args.statement).show(args.rows, truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge pending changes into the affected date partitions of the Parquet result tables."""
    compact_results(spark, args.tables)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a data directory."""
    query = QUERIES[args.query]
    options = {
        name: value
        for name in ("output_dir", "as_of")
        if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.query} takes no --{name.replace('_', '-')}")
    result = query(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _read_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.TRANSACTION).parquet(args.input)


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        score_mode=args.score_mode,
        **{name: getattr(args, name) for name in _THRESHOLD_OPTIONS},
    )


def _build_outputs(
    spark: SparkSession, args: argparse.Namespace, rejects: str | None = None
) -> Outputs:
    topic = open_topic(spark, args.alert_topic) if args.alert_topic else None
    if not args.tables.startswith("jdbc:"):
        return Outputs.in_folder(spark, args.tables, topic)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Outputs.in_database(
        spark, args.tables, credentials, args.rejects or rejects, topic
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    threshold_options = argparse.ArgumentParser(add_help=False)
    for name, (arg_type, env_var, help_text) in _THRESHOLD_OPTIONS.items():
        default = os.environ.get(env_var, getattr(DEFAULTS, name))
        threshold_options.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help=f"{help_text} (${env_var})",
        )
    threshold_options.add_argument(
        "--score-mode",
        choices=("min", "max"),
        default=DEFAULTS.score_mode,
        help="which of several rule scores counts",
    )

    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument(
        "--tables",
        required=True,
        help="the folder or JDBC URL of the two result tables",
    )

    output_options = argparse.ArgumentParser(
        add_help=False, parents=[table_options, threshold_options]
    )
    output_options.add_argument("--alert-topic", help=_TOPIC_HELP)
    output_options.add_argument(
        "--rejects",
        help="a folder for rows that don't fit the database and would stop the job",
    )

    archive_options = argparse.ArgumentParser(add_help=False)
    archive_options.add_argument(
        "--input", required=True, help="Parquet transactions with row_id and arrival_ts"
    )

    parquet_options = argparse.ArgumentParser(add_help=False)
    parquet_options.add_argument(
        "--tables", required=True, help="the folder of the two result tables"
    )

    period_options = argparse.ArgumentParser(add_help=False)
    period_options.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="the first instant to cover, UTC if no zone",
    )
    period_options.add_argument(
        "--end",
        type=datetime.fromisoformat,
        help="the last instant to cover, UTC if no zone",
    )

    as_of_options = argparse.ArgumentParser(add_help=False)
    as_of_options.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the present moment for reports, UTC if no zone",
    )

    parser = argparse.ArgumentParser(prog="paysieve", description=__doc__)
    parser.set_defaults(alert_topic=None, rejects=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
        )
        subparser.set_defaults(handler=handler)
        return subparser

    stream_parser = add_command("stream", _stream, output_options)
    stream_parser.add_argument("--source", required=True, help=_TOPIC_HELP)
    stream_parser.add_argument(
        "--checkpoint",
        required=True,
        help="a shared folder for progress and velocity history",
    )
    stream_parser.add_argument(
        "--every", type=int, default=5, help="seconds between micro-batches"
    )
    stream_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop when all waiting messages are screened",
    )
    stream_parser.add_argument(
        "--wall-clock",
        action="store_true",
        help="judge lateness by the clock, not by arrival times",
    )
    stream_parser.add_argument(
        "--slice-rows",
        type=int,
        help="about how many messages of a folder one micro-batch takes",
    )
    stream_parser.add_argument(
        "--max-lag-seconds",
        type=int,
        default=MAX_LAG_SECONDS,
        help="how far an account may lag and still be counted",
    )

    add_command(
        "load",
        _load,
        archive_options,
        parquet_options,
        period_options,
        threshold_options,
    )
    repair_parser = add_command(
        "repair", _repair, archive_options, parquet_options, threshold_options
    )
    repair_parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="the outage's first instant",
    )
    repair_parser.add_argument(
        "--end",
        type=datetime.fromisoformat,
        required=True,
        help="the first instant after the outage",
    )

    add_command("backfill", _backfill, archive_options, output_options)
    add_command("summarize", _summarize, output_options).add_argument(
        "--source", required=True, help=_TOPIC_HELP
    )

    publish_parser = add_command("publish", _publish, archive_options)
    publish_parser.add_argument("--topic", required=True, help=_TOPIC_HELP)
    publish_parser.add_argument(
        "--anomaly-rate",
        type=float,
        default=0,
        help="share of transactions to plant an anomaly in",
    )
    publish_parser.add_argument(
        "--burst-rate",
        type=float,
        default=0,
        help="share of the rest to expand into bursts",
    )
    publish_parser.add_argument("--seed", type=int, default=0)

    dashboard_parser = add_command(
        "dashboard", _dashboard, table_options, as_of_options, period_options
    )
    dashboard_parser.add_argument(
        "--output", required=True, help="the folder of the panels"
    )
    dashboard_parser.add_argument(
        "--every", type=int, help="keep refreshing, with this many seconds in between"
    )

    sql_parser = add_command(
        "sql", _sql, table_options, threshold_options, as_of_options, period_options
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )

    add_command("compact", _compact, parquet_options)

    run_parser = add_command("run", _run, as_of_options)
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from the list command"
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output-dir", help="where a query that stores something does so"
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
