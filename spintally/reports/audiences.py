"""Genre audience reports: breakdown by country and age, rolling active listeners, and overlap between genres."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from spintally.operators.metrics import genre_metric_aggregates, rollup_aggregates
from spintally.scratch import save
from spintally.sources.dataset import read_play_log

ROLLING_WINDOW_DAYS = (1, 7, 28)


def compute_audience_breakdown(listener_totals: DataFrame) -> DataFrame:
    """Aggregate totals per genre and listener into genre metrics by country and ten-year age band, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for country and 1 for age band. Each listener
    has one country and one age, so only rolling up genre needs a separate distinct count; other subtotals are sums.
    """
    listener_columns = ["user_id", "user_country", "age_band"]
    segment_metrics = (
        listener_totals.withColumn("age_band", col("user_age") - col("user_age") % 10)
        .groupingSets(
            [[*listener_columns, "track_genre"], listener_columns],
            *listener_columns,
            "track_genre",
        )
        .agg(*rollup_aggregates())
        .groupBy("track_genre", "user_country", "age_band")
        .agg(*genre_metric_aggregates())
    )
    grouping_sets = [
        ["track_genre", *dims]
        for dims in (["user_country", "age_band"], ["user_country"], ["age_band"], [])
    ]
    sum_columns = ["listen_count", "unique_listeners", "total_listening_time_ms"]
    return (
        segment_metrics.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grouping_id().alias("left_out"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .select(
            (col("left_out") + 4 * col("track_genre").isNull().cast("int"))
            .cast("int")
            .alias("rolled_up"),
            *grouping_sets[0],
            *sum_columns,
            (col("total_listening_time_ms") / col("unique_listeners")).alias(
                "avg_listening_time_per_user_ms"
            ),
        )
    )


def compute_rolling_audiences(daily_audiences: DataFrame) -> DataFrame:
    """Compute exact 1, 7 and 28-day listener counts from distinct rows of ``listen_date``, genre and listener.

    An active day counts a listener until the window expires or until their next active day. Each day therefore
    emits a +1 and a -1 delta, and a running sum gives the count without exploding each row into 28 windows.
    ``stickiness`` is the ratio of daily to 28-day listeners.
    """
    listener_window = Window.partitionBy("track_genre", "user_id").orderBy(
        "listen_date"
    )
    gap = least(
        datediff(lead("listen_date").over(listener_window), "listen_date"),
        lit(max(ROLLING_WINDOW_DAYS)),
    )
    gap_counts = (
        daily_audiences.withColumn("gap", gap)
        .groupBy("track_genre", "listen_date", "gap")
        .count()
    )

    def build_delta(window_days: int, offset_days: Column, sign: int) -> Column:
        effective_date = date_add("listen_date", offset_days).alias("listen_date")
        return struct(
            effective_date,
            lit(window_days).alias("span"),
            (col("count") * sign).alias("change"),
        )

    def sum_deltas(window_days: int) -> Column:
        return F.sum(when(col("span") == window_days, col("change")).otherwise(0))

    increments = [
        build_delta(window_days, lit(0), 1) for window_days in ROLLING_WINDOW_DAYS
    ]
    decrements = [
        build_delta(window_days, least("gap", lit(window_days)), -1)
        for window_days in ROLLING_WINDOW_DAYS
    ]
    column_names = {
        window_days: f"listeners_{window_days}d" for window_days in ROLLING_WINDOW_DAYS
    }
    cumulative_window = Window.partitionBy("track_genre").orderBy("listen_date")
    return (
        gap_counts.select("track_genre", inline(array(*increments, *decrements)))
        .groupBy("track_genre", "listen_date")
        .agg(
            *(
                sum_deltas(window_days).alias(name)
                for window_days, name in column_names.items()
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in column_names.values()
            }
        )
        .filter(col("listeners_1d") > 0)
        .withColumn("stickiness", col("listeners_1d") / col("listeners_28d"))
    )


def collect_listener_genres(audiences: DataFrame) -> DataFrame:
    """Collect each listener's ``genres`` into a sorted array, whose size is bounded by the number of genres."""
    return audiences.groupBy("user_id").agg(
        sort_array(collect_list("track_genre")).alias("genres")
    )


def compute_audience_overlap(audiences: DataFrame) -> DataFrame:
    """Compute the listener overlap for each pair of genres from distinct rows of genre and listener.

    Listeners with the same genre set are pre-aggregated. Each task then multiplies its listener-by-genre matrix by
    its transpose to get co-occurrence counts, which avoids exploding into one row per listener and genre pair.
    """

    def count_cooccurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            genres = batch["genres"].flatten().dictionary_encode()
            # Add a null sentinel genre to every listener, so its diagonal entry is the total listener count.
            names = pa.concat_arrays(
                [genres.dictionary, pa.nulls(1, genres.dictionary.type)]
            )
            membership = np.zeros((batch.num_rows, len(names)))
            membership[
                batch["genres"].value_parent_indices().to_numpy(),
                genres.indices.to_numpy(),
            ] = 1
            membership[:, -1] = 1
            cooccurrence = (
                (membership.T * batch["count"].to_numpy()) @ membership
            ).astype("int64")
            a, b = cooccurrence.nonzero()
            yield pa.record_batch(
                [names.take(a), names.take(b), cooccurrence[a, b]],
                ["genre_a", "genre_b", "part"],
            )

    genre_set_counts = collect_listener_genres(audiences).groupBy("genres").count()
    partial_counts = genre_set_counts.mapInArrow(
        count_cooccurrences, "genre_a string, genre_b string, part bigint"
    )
    pair_counts = partial_counts.groupBy("genre_a", "genre_b").agg(
        F.sum("part").alias("shared_listeners")
    )
    overlap = col("shared_listeners")
    size_a = col("size_a")
    size_b = col("size_b")
    matrix = save(pair_counts, "overlap", everyone=coalesce(F.max(overlap), lit(0)))

    diagonal = matrix.rows.filter(col("genre_a") == col("genre_b"))
    return (
        matrix.rows.filter(col("genre_a") < col("genre_b"))
        .join(diagonal.select("genre_a", overlap.alias("size_a")), "genre_a")
        .join(diagonal.select("genre_b", overlap.alias("size_b")), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            overlap,
            (overlap / (size_a + size_b - overlap)).alias("jaccard"),
            (
                overlap.cast("double")
                * matrix.figures["everyone"]
                / (size_a.cast("double") * size_b)
            ).alias("lift"),
        )
    )


def genre_metrics_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre metrics by listener country and age band, with all subtotals."""
    return compute_audience_breakdown(read_play_log(spark, data_dir).listener_totals())


def rolling_genre_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, 7-day and 28-day active listeners and stickiness for each genre."""
    return compute_rolling_audiences(
        read_play_log(spark, data_dir).audiences(["listen_date"])
    )


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared listener count, Jaccard index and lift for each pair of overlapping genres."""
    return compute_audience_overlap(read_play_log(spark, data_dir).audiences())
