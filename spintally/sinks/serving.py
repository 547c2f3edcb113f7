"""Serving-layer sinks for metrics: a keyed table or an external key-value store."""

import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, map_keys, size, struct

from spintally.folders import Folder
from spintally.operators.items import (
    ITEM_COLUMNS,
    ITEM_KEY,
    ITEM_SCHEMA,
    prune_empty_attributes,
    with_outcome,
)
from spintally.sinks.merge import merge
from spintally.sinks.table import Table
from spintally.sources.parquet import create_empty_dataframe

# Upserts a batch of items by key and returns once they are durable. It raises ``ValueError`` if the store rejects an
# item, and any other exception if the store is throttling or unavailable. It runs on executors and may receive the
# same batch more than once.
BatchWriter = Callable[[list[dict]], None]

ITEMS_PER_BATCH = 25
SEND_RESULT_SCHEMA = (
    f"{ITEM_SCHEMA}, attribute_count int, outcome string, problem string"
)

# Backoff delay in seconds before each retry of a batch.
RETRY_DELAYS_S = (0.1, 0.2, 0.4, 0.8, 1.6, 3.2)


def get_serving_table(spark: SparkSession, root: str) -> Table:
    return Table(spark, root, "metric_date", ITEM_SCHEMA)


def upsert_serving(
    serving_table: Table, items: DataFrame, dates: list[str] | None = None
) -> None:
    """Upsert whole items by date and genre. If incoming items share a key, keep the one with the most plays."""
    preferred_item = F.max(
        struct("is_new", *(column for column in ITEM_COLUMNS if column not in ITEM_KEY))
    )

    def upsert_by_key(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        union_df = stored_df.withColumn("is_new", lit(False)).unionByName(
            changes_df.withColumn("is_new", lit(True))
        )
        return (
            union_df.groupBy(*ITEM_KEY)
            .agg(preferred_item.alias("item"))
            .select(*ITEM_KEY, "item.*")
            .drop("is_new")
        )

    merge(serving_table, items.select(*ITEM_COLUMNS), upsert_by_key, dates)


def send_items(
    items: DataFrame,
    writer: BatchWriter,
    batch_size: int = ITEMS_PER_BATCH,
    pauses_s: Sequence[float] = RETRY_DELAYS_S,
) -> DataFrame:
    """Send items to ``writer`` from every task, and add each item's ``attribute_count`` and ``outcome``.

    An item counts as loaded only after its write call returns. A throttled batch is retried after each delay in
    ``pauses_s`` and then marked as failed. A rejected batch is retried item by item to isolate the invalid items.
    Every action on the result resends the items, so write it only once.
    """

    def write_with_retries(batch: list[dict]) -> None:
        for delay_s in pauses_s:
            try:
                return writer(batch)
            except ValueError:
                raise
            except Exception:
                time.sleep(delay_s)
        return writer(batch)

    def send_batch(batch: list[dict]) -> None:
        try:
            write_with_retries(
                [{name: row[name] for name in row["attributes"]} for row in batch]
            )
        except Exception as error:
            is_rejected = isinstance(error, ValueError)
            for row in batch:
                if is_rejected and len(batch) > 1:
                    send_batch([row])
                else:
                    row["problem"] = (
                        f"{'refused' if is_rejected else 'gave up'}: {error}"
                    )

    def send_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            rows = record_batch.to_pylist()
            valid_rows = [row for row in rows if row["problem"] is None]
            for start in range(0, len(valid_rows), batch_size):
                send_batch(valid_rows[start : start + batch_size])
            yield pa.RecordBatch.from_pylist(rows, schema=record_batch.schema)

    prepared_df = prune_empty_attributes(items).withColumn(
        "attributes", map_keys("attributes")
    )
    result_df = with_outcome(prepared_df.mapInArrow(send_partition, prepared_df.schema))
    return result_df.select(
        *ITEM_COLUMNS, size("attributes").alias("attribute_count"), "outcome", "problem"
    )


def make_folder_writer(spark: SparkSession, root: str) -> BatchWriter:
    """Return a writer that emulates a key-value store with one JSON file per key in a shared folder.

    A path without a scheme resolves against Spark's default file system, never the executor's local disk.
    """
    key_columns = ITEM_KEY
    root_uri = Folder(spark, root).uri

    def format_decimal(value: Decimal) -> str:
        return f"{value:.18f}".rstrip("0").rstrip(".")

    def write_batch(items: list[dict]) -> None:
        fs, folder = FileSystem.from_uri(root_uri)
        fs.create_dir(folder)
        for item in items:
            key_hash = sha256(
                json.dumps([item[name] for name in key_columns]).encode()
            ).hexdigest()
            temp_path = f"{folder}/.{uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(json.dumps(item, default=format_decimal).encode())
            fs.move(temp_path, f"{folder}/{key_hash}.json")

    return write_batch


def read_folder_store(spark: SparkSession, root: str) -> DataFrame:
    """Read the items stored by a writer from :func:`make_folder_writer`."""
    return (
        spark.read.schema(ITEM_SCHEMA).json(root)
        if Folder(spark, root).has()
        else create_empty_dataframe(spark, ITEM_SCHEMA)
    )
