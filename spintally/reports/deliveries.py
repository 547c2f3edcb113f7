"""Play ingestion reports: arrival latency, delivery gaps and file header validation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lead,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from spintally.functions.csv_fields import parse_header, split_fields, strip_trailing_cr
from spintally.functions.times import (
    arrival_date,
    listen_date,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from spintally.operators.dedup import distinct_plays
from spintally.operators.quality import drop_null_rows
from spintally.schemas import PLAY_KEY, STREAMS
from spintally.sources.dataset import read_table
from spintally.sources.landing import find_missing_columns

DELIVERY_INTERVAL = timedelta(minutes=15)


def compute_daily_lateness(streams: DataFrame) -> DataFrame:
    """Compute late, early and resent play counts and first-arrival delay percentiles per listen date.

    The percentiles are exact. They are computed from a histogram with one-second buckets, whose size depends on
    the range of delays rather than the number of plays.
    """
    plays = (
        drop_null_rows(streams, PLAY_KEY)
        .groupBy(*PLAY_KEY)
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .select(
            listen_date(),
            floor(seconds_between("listen_time", "arrived_at"))
            .cast("long")
            .alias("delay"),
            (arrival_date() > listen_date()).alias("late"),
            (col("last_arrival") > col("arrived_at")).alias("resent"),
        )
    )
    cumulative_window = Window.partitionBy("listen_date").orderBy("delay")
    day_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    delay_histogram = (
        plays.groupBy("listen_date", "delay")
        .agg(
            count("*").alias("count"),
            count_if("late").alias("late"),
            count_if("resent").alias("resent"),
        )
        .withColumns(
            {
                "reached": F.sum("count").over(cumulative_window),
                "plays": F.sum("count").over(day_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("reached") * 100 >= col("plays") * percent
        return F.min(when(reaches_percentile, col("delay"))).alias(
            f"p{percent}_delay_s"
        )

    return delay_histogram.groupBy("listen_date", "plays").agg(
        F.sum("late").alias("late_plays"),
        F.sum(when(col("delay") < 0, col("count")).otherwise(0)).alias("early_plays"),
        F.sum("resent").alias("resent_plays"),
        percentile(50),
        percentile(99),
        F.max("delay").alias("max_delay_s"),
    )


def find_delivery_gaps(
    streams: DataFrame, interval: timedelta = DELIVERY_INTERVAL
) -> DataFrame:
    """Find gaps of at least one full ``interval`` with no arrivals. The window processes one row per interval.

    ``catch_up_ratio`` is the row count of the first interval after the gap divided by that of the last one before it.
    """
    slot_window = Window.orderBy("slot")
    return (
        streams.groupBy(time_bucket_index("arrived_at", interval).alias("slot"))
        .agg(
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
            count("*").alias("rows"),
        )
        .select(
            lag("last").over(slot_window).alias("silent_from"),
            col("first").alias("silent_until"),
            (col("slot") - lag("slot").over(slot_window) - 1).alias(
                "missed_deliveries"
            ),
            (col("rows") / lag("rows").over(slot_window)).alias("catch_up_ratio"),
        )
        .filter(col("missed_deliveries") > 0)
    )


def estimate_stall_losses(
    streams: DataFrame, interval: timedelta = DELIVERY_INTERVAL
) -> DataFrame:
    """Compare received and expected play counts, by listen time, for each run of intervals with no delivery.

    The expected count is the mean for the same time of day over intervals with a delivery. A ``received_share``
    near 1 means the backlog was delivered later; near 0 means it was lost. The windows process one row per interval.
    """
    step, slot = lit(interval), col("slot")
    deliveries = streams.select(
        time_bucket_start("arrived_at", interval).alias("last_delivery")
    ).distinct()
    until = coalesce(
        lead("last_delivery").over(Window.orderBy("last_delivery")) - step,
        "last_delivery",
    )
    slots = explode(sequence("last_delivery", "until", step))
    counts = (
        distinct_plays(streams)
        .groupBy(time_bucket_start("listen_time", interval).alias("slot"))
        .count()
    )
    timeline = (
        deliveries.withColumn("until", until)
        .withColumn("slot", slots)
        .join(counts, "slot", "left")
        .fillna(0)
    )

    has_delivery = slot == col("last_delivery")
    time_of_day = slot - time_bucket_start("slot", timedelta(days=1))
    return (
        timeline.withColumn(
            "usual",
            avg(when(has_delivery, col("count"))).over(Window.partitionBy(time_of_day)),
        )
        .filter(~has_delivery)
        .groupBy(
            (col("last_delivery") + step).alias("stalled_from"),
            (col("until") + step).alias("stalled_until"),
        )
        .agg(
            count("*").alias("missed_deliveries"),
            F.sum("count").alias("received_plays"),
            F.sum("usual").alias("usual_plays"),
        )
        .withColumn("received_share", try_divide("received_plays", "usual_plays"))
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Validate headers and field counts in ``lines`` (``file_path``, ``line_no``, ``line_text``), one row per file.

    Trailing carriage returns and the header's byte-order mark are ignored, matching the file reader.
    """
    text = strip_trailing_cr(col("line_text"))
    header = regexp_replace(text, r"\A\uFEFF", "")
    is_play_file = col("file_path").rlike(r"(?:\A|/)stream_data_[^/]*\.csv\z")
    headers = lines.filter(
        (col("line_no") == 1) & (header != "") & is_play_file
    ).select("file_path", parse_header(header).alias("names"))
    field_count = when((col("line_no") > 1) & (text != ""), size(split_fields(text)))
    field_count_histogram = lines.groupBy(
        "file_path", field_count.alias("width")
    ).count()

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    names = col("names")
    empty_array = array().cast("array<string>")
    status = (
        when(~is_play_file, "ignored")
        .when(names.isNull(), "empty")
        .when(size(find_missing_columns(names)) > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        field_count_histogram.join(headers, "file_path", "left")
        .groupBy("file_path", "names")
        .agg(
            count_records_where(col("width").isNotNull()).alias("record_count"),
            count_records_where(col("width") != array_size(names)).alias(
                "ragged_records"
            ),
        )
        .select(
            "file_path",
            status.alias("verdict"),
            coalesce(find_missing_columns(names), empty_array).alias("missing_columns"),
            coalesce(
                sort_array(array_except(names, lit([*STREAMS.columns, ""]))),
                empty_array,
            ).alias("extra_columns"),
            "record_count",
            "ragged_records",
        )
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays and resent plays, to help determine when a day's data is complete."""
    return compute_daily_lateness(read_table(spark, data_dir, "streams"))


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages in the 15-minute deliveries and the catch-up ratio after each one."""
    return find_delivery_gaps(read_table(spark, data_dir, "streams"))


def relay_stall_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each relay stall and whether its backlog arrived later or needs a backfill."""
    return estimate_stall_losses(read_table(spark, data_dir, "relay_streams"))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's validation status, missing and extra columns, and ragged record count."""
    return validate_headers(read_table(spark, data_dir, "stream_lines"))
