"""Message topics backed by either a Kafka broker or a directory.

In both cases a message is a row of `schemas.MESSAGE`, with at-least-once delivery.
"""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, shiftleft
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from paysieve import schemas
from paysieve.sources import files

KAFKA_SCHEME = "kafka://"

# A Kafka message's row ID packs its partition into the high bits and its offset into this many low bits.
_OFFSET_BITS = 48

# Default per-core micro-batch limit, so that the backlog after an outage is processed in checkpointed steps.
_MESSAGES_PER_BATCH_AND_CORE = 250_000


class Topic(Protocol):
    """Interface for the topics that jobs consume from and publish to."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def follow(self) -> DataFrame:
        """Read the topic as a stream."""

    def publish(self, messages: DataFrame) -> None:
        """Append `messages`, which must have a `payload` column and may have a `msg_key` column."""


class FolderTopic:
    """A topic backed by an append-only Parquet directory. Non-payload columns are preserved, like message headers."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = schemas.MESSAGE
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        files.make_folder(spark, path)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def follow(self) -> DataFrame:
        """Read the topic as a stream in which each micro-batch contains all files added since the previous one.

        Files are not ordered by time, so limiting the files per batch would deliver messages out of order. To process
        a backlog in bounded steps, see `runner.run_in_time_slices`.
        """
        return self._spark.readStream.schema(self._schema).parquet(self._path)

    def publish(self, messages: DataFrame) -> None:
        """Append `messages` to the topic."""
        messages.write.mode("append").parquet(self._path)


class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath.

    The Kafka timestamp is used as the arrival time. Set the topic's `message.timestamp.type` to `LogAppendTime`, so
    that the broker assigns it rather than the producer.
    """

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        """`options` are passed to the connector, e.g. security settings, `maxOffsetsPerTrigger` or `startingOffsets`."""
        self._spark = spark
        self._name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self) -> DataFrame:
        """Read all messages that the broker retains."""
        return self._load(self._spark.read)

    def follow(self) -> DataFrame:
        """Read the topic as a stream, from the latest offsets on the first run and from the checkpoint after that."""
        batch_size = (
            _MESSAGES_PER_BATCH_AND_CORE * self._spark.sparkContext.defaultParallelism
        )
        return self._load(
            self._spark.readStream.options(
                startingOffsets="latest", maxOffsetsPerTrigger=batch_size
            )
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the keys and payloads of `messages`."""
        key = col("msg_key") if "msg_key" in messages.columns else lit(None)
        records = messages.select(
            key.cast("binary").alias("key"),
            col("payload").cast("binary").alias("value"),
        )
        options = {
            "topic": self._name,
            "kafka.compression.type": "lz4",
            **self._options,
        }
        records.write.format(self.connector).options(**options).mode("append").save()

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Without minPartitions, decoding parallelism would be capped at the topic's partition count.
        options = {
            "subscribe": self._name,
            "minPartitions": self._spark.sparkContext.defaultParallelism,
        }
        records = (
            reader.format(self.connector).options(**options | self._options).load()
        )
        return records.select(
            (
                shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
            ).alias("row_id"),
            col("timestamp").alias("arrival_ts"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("payload"),
        )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic given `kafka://host:port[,host:port]/name[?option=value]`; any other address is a directory."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address)
    url = urlsplit(address)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic")
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
    )
