"""Approximate aggregations in bounded memory, and deterministic listener sampling."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftrightunsigned,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    xxhash64,
)

from spintally.functions.times import listen_date, explode_periods, week_start
from spintally.scratch import create_scratch_dir
from spintally.sinks.merge import upsert
from spintally.sinks.table import Table
from spintally.sources.dataset import read_complete_rows, read_play_log, read_table

SKETCH_SCHEMA = "listen_date date, track_genre string, listen_count bigint, listeners binary, month date"


def estimate_weekly_audiences(plays: DataFrame, log2_entries: int = 12) -> DataFrame:
    """Estimate weekly distinct listeners per track: by default exact up to 4,096, and within about 1.6% above that.

    A theta sketch retains the smallest hashes. Unlike a HyperLogLog estimate, its result is unaffected by row
    order or duplicates.
    """
    listeners = theta_sketch_estimate(theta_sketch_agg("user_id", log2_entries)).alias(
        "approx_listeners"
    )
    return plays.groupBy("track_id", week_start(listen_date()).alias("week_start")).agg(
        listeners
    )


def store_audience_sketches(
    daily_totals: DataFrame, sketch_table: Table, log2_registers: int = 14
) -> None:
    """Upsert a play count and a HyperLogLog sketch of the listeners (at most 16 KB) for each day and genre.

    ``daily_totals`` holds the ``plays`` per ``listen_date``, genre and listener. ``sketch_table`` is partitioned by
    ``month``. Existing rows with a matching day and genre are replaced; other rows are unchanged.
    """
    sketches = daily_totals.groupBy("listen_date", "track_genre").agg(
        F.sum("plays").alias("listen_count"),
        hll_sketch_agg("user_id", log2_registers).alias("listeners"),
    )
    upsert(
        sketch_table,
        sketches.withColumn("month", trunc("listen_date", "month")),
        ["listen_date", "track_genre"],
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up stored sketches into play counts and estimated listeners per genre by day, week, month and all time."""
    return (
        daily_sketches.select("*", explode_periods("listen_date", all_time=True))
        .groupBy("grain", "period_start", "track_genre")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("approx_listeners"),
        )
    )


def estimate_time_quantiles(
    totals: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of per-listener totals for each genre, with a rank error of 1 / ``accuracy``."""
    quantiles = percentile_approx(
        "user_total", [percent / 100 for percent in percentiles], accuracy
    )
    return totals.groupBy("track_genre").agg(
        count("*").alias("unique_listeners"),
        *(
            quantiles[i].alias(f"p{percent}_ms")
            for i, percent in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: Fraction = Fraction("0.002")
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows, with their row counts.

    The first pass keeps 2 / ``min_share`` Misra-Gries counters per task, which guarantees no false negatives. The
    second pass counts those candidates and groups all other values under one key. The number of keys bounds the
    size of the broadcast, each task's shuffle output and the window.
    """

    def find_for_column(column: str) -> DataFrame:
        values = df.select(col(column).alias("value")).dropna()
        candidates = values.freqItems(["value"], float(min_share / 2)).select(
            explode("value_freqItems").alias("value")
        )
        candidate_keys = candidates.withColumn("key_value", col("value").cast("string"))
        return (
            values.join(broadcast(candidate_keys), "value", "left")
            .groupBy("key_value")
            .agg(count("*").alias("approx_rows"))
            .withColumn("all_rows", F.sum("approx_rows").over(Window.partitionBy()))
            .filter(col("key_value").isNotNull())
            .filter(
                col("approx_rows") * min_share.denominator
                >= col("all_rows") * min_share.numerator
            )
            .select(lit(column).alias("key_column"), "key_value", "approx_rows")
        )

    return reduce(DataFrame.unionByName, map(find_for_column, columns))


def in_sample(key: str, fraction: float, seed: int) -> Column:
    """Return a predicate that selects a ``fraction`` of non-null keys, based only on a hash of the key and seed."""
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53
    return col(key).isNotNull() & (normalized_hash < fraction)


def approx_track_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a low-cost estimate of weekly distinct listeners per track."""
    return estimate_weekly_audiences(read_complete_rows(spark, data_dir))


def listener_sketch_rollup(
    spark: SparkSession, data_dir: str, sketch_root: str | None = None
) -> DataFrame:
    """Store daily listener sketches for ``data_dir`` and roll them up to every period."""
    sketch_table = Table(
        spark,
        sketch_root or create_scratch_dir(spark, "sketches").path,
        "month",
        SKETCH_SCHEMA,
    )
    store_audience_sketches(
        read_play_log(spark, data_dir).listener_totals(["listen_date"]), sketch_table
    )
    return roll_up_sketches(sketch_table.read())


def approx_listening_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 time per listener in each genre, to show the spread that the mean hides."""
    return estimate_time_quantiles(read_play_log(spark, data_dir).listener_totals())


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users and tracks that account for at least 0.2% of the raw play log, including duplicates."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "streams"), ["user_id", "track_id"]
    )


def sample_listeners(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return all raw plays for a deterministic sample of listeners. New data never changes a listener's membership."""
    return read_table(spark, data_dir, "streams").filter(
        in_sample("user_id", fraction, seed)
    )
