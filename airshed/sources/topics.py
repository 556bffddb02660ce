"""Topics: append-only message logs that jobs write to and read as a stream.

Both implementations read and write rows in ``MESSAGE_SCHEMA``, so a job runs unchanged on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.messages import ARRIVAL_ORDER
from airshed.schemas import MESSAGE_SCHEMA
from airshed.sources.tables import ADDED, Batch, Table


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Publish messages, blocking until all of them are stored."""

    def read(self) -> DataFrame:
        """Return all messages published so far."""

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream. A new query starts from the earliest message."""


class FolderTopic(Table):
    """A topic backed by Parquet files.

    ``read`` returns each batch exactly once. Streaming reads are at-least-once, as with a broker:
    they may include files from an interrupted and retried write, which are deduplicated downstream.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA):
        super().__init__(spark, path, schema)

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream. A new query starts from the earliest message."""
        return self.spark.readStream.schema(self._file_schema).parquet(
            f"{self.path}/*/{ADDED}.*"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Publish messages, blocking until all in-sync replicas have acknowledged them."""
        options = self._options(
            {"topic": self.name, "kafka.acks": "all", "kafka.linger.ms": "50"}
        )
        to_kafka_rows(rows).write.format("kafka").options(**options).save()

    def read(self) -> DataFrame:
        """Return all messages still retained by the broker."""
        return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream. A new query starts from the earliest offset."""
        return self._load(self.spark.readStream)

    def _load(self, reader) -> DataFrame:
        options = self._options({"subscribe": self.name, "startingOffsets": "earliest"})
        return from_kafka_rows(reader.format("kafka").options(**options).load())

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema."""
    return rows.select(
        F.col("offset").alias("msg_id"),
        F.col("partition").alias("msg_part"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string"),
        F.col("value").alias("payload"),
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows, mapping non-envelope columns to headers.

    The broker assigns its own offsets, so rows are partitioned by key and sorted to preserve
    per-key ordering.
    """
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in (*ARRIVAL_ORDER, "key", "payload")
    ]
    partition_key = F.coalesce("key", F.col("msg_id").cast("string"))
    return (
        messages.repartition(partition_key)
        .sortWithinPartitions(*ARRIVAL_ORDER)
        .select(
            "key",
            F.col("payload").alias("value"),
            *([F.array(*headers).alias("headers")] if headers else []),
        )
    )
