"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and redelivery."""

import json
from datetime import UTC, datetime
from itertools import islice
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from paysieve import Settings
from paysieve.functions.clock import DAY
from paysieve.jobs.screening import Outputs
from paysieve.operators.messages import decode_alerts
from paysieve.plans import streams, streams_sql
from paysieve.plans.screening import read_output_rows
from paysieve.plans.screening_sql import DECODED_TRANSACTIONS, screened
from paysieve.schemas import TRANSACTION_FIELDS
from paysieve.sources.replay import replay
from paysieve.sources.tables import read_table, stream_table
from paysieve.sources.topics import FolderTopic
from paysieve.streaming import alerts, processing_time, screening
from paysieve.streaming.history import late_arrivals
from paysieve.streaming.outputs import AppendOnlyTable, RunningTable
from paysieve.streaming.runner import RunConfig
from tests.support import (
    EPOCH,
    append_table_file,
    assert_rows_equal,
    at,
    create_df,
    collect_rows,
    run_sql,
    table_rows,
    make_transaction,
    write_tables,
)


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def read_latest_version(spark, path):
    return collect_rows(spark.read.parquet(str(max(Path(path).iterdir()))))


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_source", "tx_messages"),
        ("stream_rule_alerts", "tx_messages"),
        ("stream_archive_messages", "tx_messages"),
        ("stream_blocked_accounts", "tx_messages"),
        ("ingest_monitor_stream", "produce_log"),
        ("stream_sender_panels", "produce_log"),
        ("stream_distinct_alerts", "alert_messages"),
        ("stream_alerts_per_minute", "alert_messages"),
        ("stream_fraud_by_account", "fraud_records"),
    ],
)
def test_out_of_order_redelivered_batches_match_batch_result(
    spark, odd_dir, tmp_path, name, source
):
    input_dir = write_tables(
        tmp_path / "data", blocked_accounts=table_rows(odd_dir, "blocked_accounts")
    )
    rows = table_rows(odd_dir, source)
    query = getattr(streams, name)
    for batch_index in range(3):
        append_table_file(input_dir, source, rows[batch_index::3])
        query(spark, input_dir, str(tmp_path))
        delete_last_commit(tmp_path / "checkpoint")
    assert_rows_equal(
        query(spark, input_dir, str(tmp_path)),
        run_sql(odd_dir, getattr(streams_sql, name.upper())),
    )


def test_replay_emits_all_rows_in_arrival_order(spark, odd_dir, tmp_path):
    source_df = read_table(spark, odd_dir, "tx_messages")
    run_config = RunConfig(f"{tmp_path}/progress")
    batches = []
    for (stream_df,) in replay([source_df], f"{tmp_path}/slices", slices=16):
        run_config.for_each_batch(
            stream_df, lambda batch_df, _: batches.append(collect_rows(batch_df))
        ).awaitTermination()
    assert len(batches) > 3
    for earlier, later in zip(batches, batches[1:]):
        assert max(row["arrival_ts"] for row in earlier) < min(
            row["arrival_ts"] for row in later
        )
    assert_rows_equal(sum(batches, []), source_df)
    assert not list(tmp_path.glob("slices/**/*.parquet"))


def test_outlier_arrival_time_does_not_skew_replay_slices(spark, tmp_path):
    rows = [make_transaction(index, index) for index in range(400)] + [
        make_transaction(-1, arrival_ts=EPOCH)
    ]
    run_config = RunConfig(f"{tmp_path}/progress")
    batch_sizes = []
    for (stream_df,) in replay(
        [create_df(spark, rows)], f"{tmp_path}/slices", slices=4
    ):
        run_config.for_each_batch(
            stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
        ).awaitTermination()
    assert sum(batch_sizes) == len(rows) and max(batch_sizes) <= 125


@pytest.mark.parametrize(
    "name",
    ["screen_stream_resume", "stream_velocity_alerts", "stream_detection_quality"],
)
def test_interrupted_replay_resumes_from_checkpoint(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    query = getattr(streams, name)
    with monkeypatch.context() as patch:
        patch.setattr(streams, "replay", lambda *args: islice(replay(*args), 1))
        query(spark, odd_dir, str(tmp_path))
    delete_last_commit(tmp_path / "checkpoint")
    assert_rows_equal(
        query(spark, odd_dir, str(tmp_path)),
        run_sql(odd_dir, getattr(streams_sql, name.upper())),
    )


def batch_by_arrival_time(rows):
    """Split rows into batches by arrival time, with boundaries inside the densest bursts and one empty batch."""
    boundaries = [
        at(seconds)
        for seconds in (-(10**6), 0, 959.999, 960, 960, 960.001, 1_020, 4_000, 10**6)
    ]
    return [
        [row for row in rows if start <= row["arrival_ts"] < end]
        for start, end in zip(boundaries, boundaries[1:])
    ]


class FailOnceTable:
    """Table wrapper that raises after its third upsert succeeds, simulating a lost write acknowledgement."""

    def __init__(self, table):
        self.read = table.read
        self._table = table
        self._writes = 0

    def upsert(self, df):
        self._table.upsert(df)
        self._writes += 1
        if self._writes == 3:
            raise ConnectionError("lost on purpose")


@pytest.mark.usefixtures("as_if_large")
def test_screening_recovers_from_mid_batch_failure(spark, odd_dir, tmp_path):
    tables = Outputs.in_folder(spark, f"{tmp_path}/tables")
    tables.fraud_records.upsert(read_table(spark, odd_dir, "fraud_records"))
    tables.valid_transactions.upsert(read_table(spark, odd_dir, "valid_transactions"))
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    input_dir = write_tables(tmp_path / "feed")
    outputs = Outputs(
        FailOnceTable(tables.fraud_records), tables.valid_transactions, topic
    )

    def start_query():
        return screening.screen_messages(
            stream_table(spark, input_dir, "tx_messages"),
            outputs,
            RunConfig(f"{tmp_path}/progress"),
        )

    failures = 0
    for batch in batch_by_arrival_time(table_rows(odd_dir, "tx_messages")):
        append_table_file(input_dir, "tx_messages", batch)
        try:
            start_query().awaitTermination()
        except StreamingQueryException as error:
            assert "lost on purpose" in str(error)
            failures += 1
    assert failures == 1
    assert_rows_equal(
        read_output_rows(tables), run_sql(odd_dir, streams_sql.SCREEN_STREAM_RESUME)
    )

    published_df = decode_alerts(topic.read()).drop("row_id", "arrival_ts")
    new_alerts_df = (
        tables.fraud_records.read()
        .exceptAll(read_table(spark, odd_dir, "fraud_records"))
        .drop("created_at")
    )
    assert published_df.count() > new_alerts_df.count()
    assert_rows_equal(published_df.distinct(), new_alerts_df)


@pytest.mark.usefixtures("as_if_large")
def test_bursts_are_counted_across_batches_and_restarts(spark, odd_dir, tmp_path):
    input_dir = write_tables(tmp_path / "feed")
    run_config = RunConfig(f"{tmp_path}/progress")
    alerts_table = AppendOnlyTable(spark, f"{tmp_path}/alerts", screening.ALERT)
    for batch in batch_by_arrival_time(table_rows(odd_dir, "card_transactions")):
        append_table_file(input_dir, "card_transactions", batch)
        screening.emit_velocity_alerts(
            stream_table(spark, input_dir, "card_transactions"),
            alerts_table,
            run_config,
        ).awaitTermination()
        delete_last_commit(run_config.checkpoint)
    assert_rows_equal(
        alerts_table.read().drop("arrival_ts"),
        run_sql(odd_dir, streams_sql.STREAM_VELOCITY_ALERTS),
    )


def run_velocity_stream(spark, base_dir, batches):
    """Stream batches of (account, seconds) with a velocity limit of 1; return the alerted row IDs and run config."""
    input_dir = write_tables(base_dir / "feed")
    run_config = RunConfig(f"{base_dir}/progress", every_seconds=0)
    row_ids = iter(range(100))
    alerts_table = AppendOnlyTable(spark, f"{base_dir}/alerts", screening.ALERT)
    stream_df = stream_table(spark, input_dir, "card_transactions")
    query = screening.emit_velocity_alerts(
        stream_df,
        alerts_table,
        run_config,
        Settings(velocity_limit=1),
        max_lag_seconds=60,
    )
    for batch in batches:
        rows = [
            make_transaction(next(row_ids), seconds, account_id=account)
            for account, seconds in batch
        ]
        append_table_file(input_dir, "card_transactions", rows)
        query.processAllAvailable()
    query.stop()
    return (
        sorted(row["row_id"] for row in collect_rows(alerts_table.read())),
        run_config,
    )


def test_late_rows_are_counted_or_reported_and_expired_state_is_evicted(
    spark, tmp_path
):
    on_time_batches = [
        [("SLOW", 0)],
        [("FAST", 120)],
        [("SLOW", 60)],
        [("FAST", 200)],
        [("NEXT", 200)],
    ]
    alerted_ids, run_config = run_velocity_stream(
        spark,
        tmp_path,
        [*on_time_batches, [("SLOW", 70), ("FAST", 190), ("FINE", 190)]],
    )
    assert alerted_ids == [2]
    late_df = late_arrivals(spark, run_config).read().select("row_id", "reason")
    assert sorted(late_df.collect()) == [(5, "behind_horizon"), (6, "out_of_order")]
    state_dir = Path(run_config.checkpoint, "recent_arrivals")
    assert {row["arrival_ts"] for row in read_latest_version(spark, state_dir)} == {
        at(120),
        at(190),
        at(200),
    }
    assert len(list(state_dir.iterdir())) == 2


def test_future_dated_row_does_not_affect_other_alerts(spark, tmp_path):
    batches = [
        [("ONE", 0)],
        [("ODD", DAY)],
        [("ONE", 1), ("TWO", 1), ("ONE", DAY)],
        [("TWO", 2)],
    ]
    alerted_ids, run_config = run_velocity_stream(spark, tmp_path, batches)
    assert alerted_ids == [2, 5] and late_arrivals(spark, run_config).read().isEmpty()


def test_join_buffers_unmatched_rows_across_restarts(spark, odd_dir, tmp_path):
    input_dir = write_tables(tmp_path / "feed")
    run_config = RunConfig(f"{tmp_path}/progress")
    quality_table = RunningTable(spark, f"{tmp_path}/quality", alerts.DETECTION_QUALITY)
    sources = ("card_transactions", "produce_log")
    for batches in zip(
        *[batch_by_arrival_time(table_rows(odd_dir, name)) for name in sources]
    ):
        for name, batch in zip(sources, batches):
            append_table_file(input_dir, name, batch)
        stream_dfs = [stream_table(spark, input_dir, name) for name in sources]
        alerts.track_detection_quality(
            *stream_dfs, quality_table, run_config
        ).awaitTermination()
        delete_last_commit(run_config.checkpoint)
    assert_rows_equal(
        quality_table.read(), run_sql(odd_dir, streams_sql.STREAM_DETECTION_QUALITY)
    )


def test_row_evicted_from_join_state_is_recorded_as_unmatched(spark, tmp_path):
    input_dir = write_tables(tmp_path / "feed")
    run_config = RunConfig(f"{tmp_path}/progress")
    quality_table = RunningTable(spark, f"{tmp_path}/quality", alerts.DETECTION_QUALITY)
    arrival_minutes = {1: 0, 2: 0, 3: 0, 4: 10_000, 5: 200, 6: 201}
    for transaction_row_ids, label_row_ids in [
        ([1, 2, 3], [1]),
        ([4], [4]),
        ([], [2]),
        ([5], [5]),
        ([6], []),
    ]:
        for name, row_ids in (
            ("card_transactions", transaction_row_ids),
            ("produce_log", label_row_ids),
        ):
            append_table_file(
                input_dir,
                name,
                [
                    make_transaction(
                        row_id, 60 * arrival_minutes[row_id], tx_type="normal"
                    )
                    for row_id in row_ids
                ],
            )
        stream_dfs = [
            stream_table(spark, input_dir, name)
            for name in ("card_transactions", "produce_log")
        ]
        alerts.track_detection_quality(
            *stream_dfs, quality_table, run_config
        ).awaitTermination()
    assert sum(row["passed"] for row in collect_rows(quality_table.read())) == 4
    assert [
        row["row_id"]
        for row in collect_rows(alerts.get_unmatched_rows(spark, run_config).read())
    ] == [3]
    assert [
        row["row_id"]
        for row in read_latest_version(spark, f"{run_config.checkpoint}/waiting")
    ] == [6]


def test_sinks_reject_batches_from_another_checkpoint(spark, tmp_path):
    df = spark.range(3)
    output = AppendOnlyTable(spark, str(tmp_path), df.schema)
    for batch_id in (0, 1, 1):
        output.append(df, batch_id)
    assert output.read().count() == 6
    with pytest.raises(RuntimeError, match="another checkpoint"):
        output.append(df, 0)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        RunningTable(spark, f"{tmp_path}/series", df.schema).before(5)


def test_wall_clock_mode_flags_all_old_messages(spark, odd_dir):
    sink_counts = {
        (sink, label): count
        for sink, label, count in streams.screen_live_broker(spark, odd_dir).collect()
    }
    fraud_counts = {
        label: count
        for (sink, label), count in sink_counts.items()
        if sink == "fraud_records"
    }
    assert sink_counts == {
        (sink, label): fraud_counts[label]
        for sink in ("fraud_records", "alert_topic")
        for label in fraud_counts
    }
    sequential_velocity_sql = f"""
    FROM {screened(DECODED_TRANSACTIONS)} WHERE eligible
    QUALIFY tx_count_window - row_number() OVER (PARTITION BY account_id, arrival_ts ORDER BY row_id DESC) >= 5
    """
    assert (
        fraud_counts.pop("VELOCITY_FRAUD")
        == run_sql(odd_dir, sequential_velocity_sql).num_rows
    )
    assert (
        sum(fraud_counts.values())
        == run_sql(odd_dir, streams_sql.STREAM_SOURCE).num_rows
    )


def make_message(row_id, seconds=0, **overrides):
    row = make_transaction(row_id, seconds, **overrides)
    return row | {
        "payload": json.dumps({name: row[name] for name in TRANSACTION_FIELDS.names})
    }


@pytest.mark.parametrize("batch_size", [10, 2])
def test_wall_clock_velocity_alerts_are_independent_of_batch_size(
    spark, tmp_path, batch_size
):
    input_dir = write_tables(tmp_path / "feed")
    outputs = Outputs.in_folder(spark, f"{tmp_path}/tables")
    messages = [
        make_message(row_id, seconds)
        for row_id, seconds in enumerate([0, 0, 0, 0, 0, 0, 60, 61, 500, 500])
    ]
    for offset in range(0, len(messages), batch_size):
        append_table_file(
            input_dir, "tx_messages", messages[offset : offset + batch_size]
        )
        stream_df = stream_table(spark, input_dir, "tx_messages")
        screening.screen_messages(
            stream_df, outputs, RunConfig(f"{tmp_path}/progress"), wall_clock=True
        ).awaitTermination()
    velocity_alerts_df = outputs.fraud_records.read().filter(
        "fraud_type = 'VELOCITY_FRAUD'"
    )
    assert sorted(row.transaction_id for row in velocity_alerts_df.collect()) == [
        "T5",
        "T6",
    ]


def test_screening_results_are_based_on_processing_time(spark, odd_dir, tmp_path):
    started_at = datetime.now(UTC)
    actual = collect_rows(
        streams.stream_processing_time(spark, odd_dir).orderBy("processed_ts")
    )
    decoded = collect_rows(
        run_sql(odd_dir, f"FROM {DECODED_TRANSACTIONS} ORDER BY arrival_ts, row_id")
    )
    timestamps = [
        started_at,
        *(row["processed_ts"] for row in actual),
        datetime.now(UTC),
    ]
    assert timestamps == sorted(set(timestamps)) and [
        row["row_id"] for row in actual
    ] == [row["row_id"] for row in decoded]

    reference_rows = [
        row | {"arrival_ts": processed_ts}
        for row, processed_ts in zip(decoded, timestamps[1:])
    ]
    reference_dir = write_tables(tmp_path, card_transactions=reference_rows)
    reference_sql = f"""
    SELECT row_id, account_id, ts, arrival_ts AS processed_ts, fraud_type, nullif(risk_score, 0) AS risk_score,
           nullif(tx_count_window, 0) AS tx_count_window, tx_count_window > 5 AS velocity_alert
    FROM {screened()}
    """
    assert_rows_equal(actual, run_sql(reference_dir, reference_sql))


def test_redelivered_batch_preserves_processing_times(spark, tmp_path):
    input_dir = write_tables(tmp_path / "feed")
    run_config = RunConfig(f"{tmp_path}/progress")
    output = AppendOnlyTable(spark, f"{tmp_path}/verdicts", processing_time.VERDICT)
    snapshots = []
    for row_ids in (range(3), range(3, 6)):
        append_table_file(
            input_dir,
            "tx_messages",
            [make_message(row_id, row_id * DAY) for row_id in row_ids],
        )
        processing_time.screen_at_processing_time(
            stream_table(spark, input_dir, "tx_messages"), output, run_config
        ).awaitTermination()
        snapshots.append(collect_rows(output.read().orderBy("row_id")))
        delete_last_commit(run_config.checkpoint)
    assert snapshots[1][:3] == snapshots[0] and [
        row["tx_count_window"] for row in snapshots[1]
    ] == [1, 2, 3, 4, 5, 6]
