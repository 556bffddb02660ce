"""Stores for serving items. A put overwrites the entire item with the same ``(pk, sk)``."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airshed.operators.items import ITEM_KEY
from airshed.schemas import SERVING_ITEM_SCHEMA
from airshed.sources.inputs import read_input
from airshed.sources.tables import Batch, KeyedTable

PutItem = Callable[[dict[str, Any]], Any]


class ItemStore(Protocol):
    """The serving store interface required by the streaming application."""

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert items, which must have unique keys. Replaying a batch is idempotent."""


def open_serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the serving store as a Parquet table, partitioned by the date in ``sk``."""
    day = F.unix_date(F.substring("sk", 1, 10).try_cast("date"))
    return KeyedTable(spark, path, SERVING_ITEM_SCHEMA, ITEM_KEY, day=day)


def open_seeded_serving_table(
    spark: SparkSession, data_dir: str, path: str
) -> KeyedTable:
    """Open the serving table at ``path``, seeding it from the ``serving_items`` input if new."""
    store = open_serving_table(spark, path)
    store.start_from(read_input(spark, data_dir, "serving_items"))
    return store


@dataclass(frozen=True)
class KeyValueStore:
    """An external key-value store, written from the executors over one connection per task.

    ``connect`` opens a connection and yields a function that puts one item. Items are sparse
    (null attributes are omitted) and store their average as a ``Decimal``, never as a float.
    """

    connect: Callable[[], AbstractContextManager[PutItem]]

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert items idempotently: task retries and batch replays rewrite the same items."""
        connect = self.connect

        def write_partition(items: Iterable[Row]) -> None:
            with connect() as put_item:
                for item in items:
                    put_item(
                        {
                            name: value
                            for name, value in item.asDict().items()
                            if value is not None
                        }
                    )

        df.foreachPartition(write_partition)


def create_dynamodb_store(
    table_name: str, **connection_options: str | None
) -> KeyValueStore:
    """Create a store backed by a DynamoDB table with hash key ``pk`` and range key ``sk``.

    Requires ``boto3`` on the executors. ``connection_options``, such as ``region_name`` and
    ``endpoint_url``, are passed to ``boto3.resource``.
    """

    @contextmanager
    def connect() -> Iterator[PutItem]:
        try:
            import boto3
        except ImportError as error:
            raise RuntimeError(
                "Writing to DynamoDB needs boto3 on every executor."
            ) from error
        with boto3.resource("dynamodb", **connection_options).Table(
            table_name
        ).batch_writer() as writer:
            yield lambda item: writer.put_item(Item=item)

    return KeyValueStore(connect)
