"""Split rows into contiguous shards of roughly equal size using a prefix sum of their byte sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from spintally.functions.names import quoted, rename_conflicting_columns
from spintally.llm.prefix_sums import prefix_sums
from spintally.llm.tables import coalesce_empty


def text_size_bytes(text_col: str = "text") -> Column:
    """Return a text's UTF-8 byte length plus one for its separator. Null is treated as empty."""
    return octet_length(coalesce_empty(text_col)).cast("long") + 1


def assign_shards(
    df: DataFrame, size_col: Column, order_by: Sequence[str], num_shards: int
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive, zero-based ``slot`` within that shard.

    Rows are sorted by ``order_by``, nulls first, and their cumulative size is split into ``num_shards`` equal ranges.
    A row goes to the shard containing its midpoint, so a shard deviates from its target size by at most the size of
    the largest row. With very few or very large rows, some shards stay empty. Sizes that are null or below 1 count as 1.

    Every row gets a unique slot. Ties in ``order_by`` are broken by a hash of the row's values, so the result is
    independent of input order, and duplicate rows may be spread across any number of tasks. Existing columns named
    ``shard`` or ``slot`` are prefixed with ``input_``. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    col_names = rename_conflicting_columns(
        df, df.columns, ["shard", "slot"], "input_"
    ).columns
    sort_key = struct(
        *map(quoted, order_by), xxhash64(to_json(struct("*"))), spark_partition_id()
    )
    keyed_df = df.select(
        struct("*").alias("row"),
        sort_key.alias("place"),
        greatest(size_col, lit(1)).alias("size"),
    )
    sums = prefix_sums(
        keyed_df, ["place"], {"bytes_before": col("size"), "rows_before": lit(1)}
    )

    doubled_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20,0)")
    shard = call_function(
        "div", doubled_midpoint * num_shards, lit(2 * sums.totals["bytes_before"] or 1)
    )
    sharded_df = sums.rows.withColumn("shard", shard.cast("int"))
    offsets_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = col("rows_before") - col("first_row")
    return (
        sharded_df.join(broadcast(offsets_df), "shard")
        .select("row.*", "shard", slot)
        .toDF(*col_names, "shard", "slot")
    )


def write_shards(docs_df: DataFrame, path: str, num_shards: int) -> None:
    """Write ``docs_df`` as Parquet to the new directory ``path``, partitioned by ``shard`` and sorted by id."""
    sharded_df = assign_shards(docs_df, text_size_bytes(), ["doc_id"], num_shards)
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
