"""Tests for Kafka topic options and message serialization, using a fake file-backed connector."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from paysieve.plans.streams import screen_live_broker
from paysieve.schemas import MESSAGE, TRANSACTION_FIELDS
from paysieve.sources.topics import KafkaTopic, open_topic
from tests.support import (
    START,
    assert_rows_equal,
    create_df,
    to_epoch_millis,
    make_transaction,
    write_tables,
)


@pytest.fixture
def broker(spark, monkeypatch, tmp_path):
    """Return the URL of a fake broker. Its classes are defined locally so they are pickled by value for the workers."""
    log_dir, timestamp = str(tmp_path), START

    class TopicLog:
        def __init__(self, options):
            assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
            self.path = Path(log_dir, options.get("subscribe") or options["topic"])
            self.from_newest = options.get("startingOffsets") == "latest"

        def records(self):
            lines = self.path.read_text().splitlines() if self.path.exists() else []
            pairs = [
                [text and bytes.fromhex(text) for text in json.loads(line)]
                for line in lines
            ]
            return [
                (key, value, 3, offset, timestamp)
                for offset, (key, value) in enumerate(pairs)
            ]

    class BatchReader(TopicLog, DataSourceReader):
        def read(self, partition):
            return iter(self.records())

    class StreamReader(TopicLog, DataSourceStreamReader):
        def initialOffset(self):
            offset_path = self.path.with_suffix(".start")
            return {"next": int(offset_path.read_text())}

        def latestOffset(self):
            offset_path = self.path.with_suffix(".start")
            if not offset_path.exists():
                offset_path.write_text(
                    str(len(self.records()) if self.from_newest else 0)
                )
            return {"next": len(self.records())}

        def partitions(self, start, end):
            return [InputPartition(slice(start["next"], end["next"]))]

        def read(self, partition):
            return iter(self.records()[partition.value])

    class BatchWriter(TopicLog, DataSourceWriter):
        def write(self, rows):
            lines = [
                json.dumps([part and part.hex() for part in (row.key, row.value)])
                + "\n"
                for row in rows
            ]
            with self.path.open("a") as log_file:
                log_file.write("".join(lines))
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return BatchReader(self.options)

        def streamReader(self, schema):
            assert int(self.options["maxOffsetsPerTrigger"]) > 0
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return BatchWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopic, "connector", FakeKafkaDataSource.name())
    return "kafka://broker.invalid:9092"


def test_keys_and_payloads_round_trip(spark, broker):
    topic = open_topic(spark, f"{broker}/transactions")
    messages = [
        {"msg_key": "é", "payload": '{"merchant": "Café"}'},
        {"msg_key": None, "payload": None},
    ]
    topic.publish(create_df(spark, messages, MESSAGE).coalesce(1))
    expected = [
        message | {"row_id": 3 * 2**48 + offset, "arrival_ts": START}
        for offset, message in enumerate(messages)
    ]
    assert_rows_equal(topic.read(), expected)


def test_rejects_url_without_topic(spark):
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://broker.invalid:9092")


def test_live_job_starts_from_latest_offset(spark, broker, database_url, tmp_path):
    def make_live_message(row_id, **overrides):
        row = make_transaction(
            row_id, ts=to_epoch_millis(datetime.now(UTC)), **overrides
        )
        return row | {
            "payload": json.dumps(
                {name: row[name] for name in TRANSACTION_FIELDS.names}
            )
        }

    source = f"{broker}/transactions"
    sink = f"{broker}/alerts"
    open_topic(spark, source).publish(
        create_df(spark, [make_live_message(0, currency="OLD")], MESSAGE)
    )
    data_dir = write_tables(
        tmp_path / "data",
        tx_messages=[
            *map(make_live_message, range(1, 7)),
            make_live_message(7, amount=0.0),
        ],
    )
    sink_counts_df = screen_live_broker(
        spark, data_dir, f"{tmp_path}/job", source, sink, database_url
    )
    assert set(map(tuple, sink_counts_df.collect())) == {
        ("valid_transactions", None, 6),
        ("fraud_records", "VELOCITY_FRAUD", 1),
        ("fraud_records", "INVALID_AMOUNT", 1),
        ("alert_topic", "VELOCITY_FRAUD", 1),
        ("alert_topic", "INVALID_AMOUNT", 1),
    }
