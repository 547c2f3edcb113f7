"""Compaction job: rewrite the small files from frequent deliveries into a few files per listen date."""

import json
from collections import Counter
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    input_file_name,
    lit,
    pmod,
    xxhash64,
)

from spintally.functions.times import listen_date
from spintally.operators.joins import lookup
from spintally.scratch import materialize
from spintally.session import run_concurrently, scoped_settings
from spintally.sinks.merge import partition_values
from spintally.sinks.table import Table
from spintally.sources.parquet import file_count

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Keeping one writer open per date partition lets a task write rows without sorting them first.
_OPEN_FILES = 32


def compact_by_listen_date(
    landing: Table, compacted: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact new rows from ``landing`` into the ``listen_date`` partitions of ``compacted``; return their count.

    Existing partitions are rewritten together with their new rows. Large partitions are spread across tasks and split
    into files of roughly the target size. Each row records its ``source_file``, so a restart at any point ingests only
    the missing rows. The small files belong to other runs and are left to the retention policy, which may delete them
    once this function has verified the compacted row counts and returned.
    """
    spark, landing_df = landing.spark, landing.read()
    if not file_count(landing_df):
        return 0
    incoming = landing_df.select(
        "*", listen_date(), col("_metadata.file_path").alias("source_file")
    )
    if compacted.partitions():
        file_key = concat_ws("/", "listen_date", "source_file").alias("_origin")
        ingested = (
            compacted.read(partition_values(incoming, "listen_date"), incoming.schema)
            .select(file_key)
            .distinct()
        )
        missing = lookup(
            incoming.select("*", file_key),
            materialize(ingested, "taken-in"),
            "_origin",
            "left_anti",
        )
        incoming = missing.drop("_origin")
    landing_count, new_counts = run_concurrently(
        spark, landing_df.count, partial(_count_rows_by_day, incoming)
    )
    existing = compacted.read_as_stored(new_counts)
    expected_counts = new_counts + (
        _count_rows_by_day(existing) if file_count(existing) else Counter()
    )

    # Salt by row count. Spark would split a partition by shuffle bytes, a poor estimate when rows are nearly identical.
    rows_per_file = max(
        1, target_file_bytes * landing_count // max(landing.root.size(), 1)
    )
    salt_counts = {
        day or "": ceil(count / rows_per_file) for day, count in expected_counts.items()
    }
    date_key = coalesce(col("listen_date").cast("string"), lit(""))
    salt = pmod(
        xxhash64("source_file"),
        from_json(lit(json.dumps(salt_counts)), "map<string,long>")[date_key],
    )
    salted = incoming.unionByName(existing, allowMissingColumns=True).withColumn(
        "_piece", salt
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES),
    }
    with scoped_settings(spark, settings):
        rebalanced = salted.hint("rebalance", "listen_date", "_piece").drop("_piece")
        compacted.replace_partitions(
            rebalanced, cluster=False, maxRecordsPerFile=2 * rows_per_file
        )

    if (
        _count_rows_by_day(compacted.read(new_counts, incoming.schema))
        != expected_counts
    ):
        raise RuntimeError(
            f"the compacted days do not hold the {expected_counts.total()} rows expected; keep the small files"
        )
    return new_counts.total()


def partition_profile(compacted: Table) -> DataFrame:
    """Return the row count, distinct row count, arrival time range and file count of each stored partition."""
    rows = compacted.read()
    distinct = (
        rows.drop("source_file")
        .distinct()
        .groupBy("listen_date")
        .agg(F.count("*").alias("distinct_rows"))
    )
    file_stats = (
        rows.withColumn("file", input_file_name())
        .groupBy("listen_date", "file")
        .agg(
            F.count("*").alias("rows"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    return (
        file_stats.unionByName(distinct, allowMissingColumns=True)
        .groupBy("listen_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
            F.count("file").alias("file_count"),
        )
    )


def _count_rows_by_day(rows: DataFrame) -> Counter:
    daily_counts = rows.groupBy("listen_date").count()
    return Counter(
        dict(daily_counts.select(col("listen_date").cast("string"), "count").collect())
    )
