"""Genre reports by listen time: period metrics, play concentration, anomalies and skip rates.

Genres that differ in case, whitespace or Unicode form are treated as distinct, and the empty genre is included.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from spintally.functions.times import (
    date_literal,
    listen_date,
    explode_periods,
    seconds_between,
)
from spintally.operators.dedup import distinct_plays, min_row, valid_dimension_rows
from spintally.operators.joins import join_songs, lookup_as_of
from spintally.operators.metrics import (
    genre_metric_aggregates,
    genre_metrics,
    rollup_aggregates,
)
from spintally.operators.quality import drop_null_rows
from spintally.operators.sequences import sum_with_next_play
from spintally.schemas import DEFAULT_RUN_DATE, SONGS
from spintally.sources.dataset import read_play_log, read_table, read_valid_plays

BASELINE_DAYS = 14
SKIP_THRESHOLD_MS = 30_000


def aggregate_metrics_by_period(daily_totals: DataFrame) -> DataFrame:
    """Roll up totals per ``listen_date``, genre and listener into daily, weekly and monthly genre metrics."""
    group_keys = ["grain", "period_start", "track_genre"]
    return (
        daily_totals.select("*", explode_periods("listen_date"))
        .groupBy(*group_keys, "user_id")
        .agg(*rollup_aggregates())
        .groupBy(*group_keys)
        .agg(*genre_metric_aggregates())
    )


def compute_play_concentration(song_counts: DataFrame) -> DataFrame:
    """Compute each genre's top-three play share and the number of tracks covering 50% and 90% of its plays.

    Tracks with equal play counts are grouped into one tier. N plays produce at most about sqrt(2N) tiers, so the
    window partition stays small even for the largest genre.
    """
    song_plays = col("song_plays")
    track_count = col("count")
    cumulative_window = Window.partitionBy("track_genre").orderBy(song_plays.desc())
    genre_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_totals = {
        "tracks_above": F.sum(track_count).over(cumulative_window) - track_count,
        "plays_above": F.sum(song_plays * track_count).over(cumulative_window)
        - song_plays * track_count,
        "listen_count": F.sum(song_plays * track_count).over(genre_window),
    }
    tiers = (
        song_counts.groupBy("track_genre", "song_plays")
        .count()
        .withColumns(window_totals)
    )

    def count_tracks_to_cover(percent: int) -> Column:
        # Scale by 100 so the ceiling division uses exact integer arithmetic.
        shortfall = col("listen_count") * percent - col("plays_above") * 100
        per_track = song_plays * 100
        tracks_needed = call_function("div", shortfall + per_track - 1, per_track)
        return F.min(
            when(
                tracks_needed.between(1, track_count),
                col("tracks_above") + tracks_needed,
            )
        )

    tracks_in_top_three = greatest(least(track_count, 3 - col("tracks_above")), lit(0))
    return tiers.groupBy("track_genre", "listen_count").agg(
        F.sum(track_count).alias("played_tracks"),
        (F.sum(tracks_in_top_three * song_plays) / col("listen_count")).alias(
            "top3_share"
        ),
        count_tracks_to_cover(50).alias("tracks_for_half"),
        count_tracks_to_cover(90).alias("tracks_for_90pct"),
    )


def compute_anomaly_scores(
    daily_genre_counts: DataFrame, end_date: date, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute z-scores of each genre's daily plays against the preceding ``baseline_days``, through ``end_date``.

    Days with no plays count as 0. Each daily count is exploded into the following days, which also generates rows
    for dates with missing data.
    """
    plays = col("total_genre_listens")
    is_current_day = col("days_later") == 0
    baseline_plays = when(~is_current_day, plays.cast("decimal(18,0)"))
    daily_stats = (
        daily_genre_counts.withColumn(
            "days_later", explode(sequence(lit(0), lit(baseline_days)))
        )
        .withColumn("listen_date", date_add("listen_date", "days_later"))
        .filter(col("listen_date") <= date_literal(end_date))
        .groupBy("track_genre", "listen_date")
        .agg(
            F.sum(when(is_current_day, plays).otherwise(0)).alias("listen_count"),
            F.sum(baseline_plays).alias("total"),
            F.sum(baseline_plays * baseline_plays).alias("squares"),
        )
        .filter(col("total") > 0)
    )
    # Exact integer sums ensure the standard deviation is exactly 0 for a constant baseline.
    mean = col("total").cast("double") / baseline_days
    stddev = (
        sqrt(baseline_days * col("squares") - col("total") * col("total"))
        / baseline_days
    )
    return daily_stats.select(
        "track_genre",
        "listen_date",
        "listen_count",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_sd"),
        try_divide(col("listen_count") - mean, stddev).alias("z_score"),
    )


def compute_actual_listening_time(
    valid_plays: DataFrame, skip_threshold_ms: int = SKIP_THRESHOLD_MS
) -> DataFrame:
    """Compute credited time, actual listening time (capped at the next play's start) and skips per day and genre.

    A skip is a play interrupted before ``skip_threshold_ms``. A listener's last play is assumed to be complete.
    """
    duration = col("duration_ms")
    played_ms = least(
        duration, (seconds_between("listen_time", "next_time") * 1000).cast("long")
    )
    daily_totals = sum_with_next_play(
        valid_plays.withColumn("listen_date", listen_date()),
        ["listen_date", "track_genre"],
        totals={"listen_count": lit(1), "total_listening_time_ms": duration},
        followed={
            "unheard_ms": duration - played_ms,
            "skips": (played_ms < least(duration, lit(skip_threshold_ms))).cast("int"),
        },
        uses=["duration_ms"],
    )
    return daily_totals.select(
        "listen_date",
        "track_genre",
        "listen_count",
        "total_listening_time_ms",
        (col("total_listening_time_ms") - col("unheard_ms")).alias("heard_time_ms"),
        "skips",
        (col("skips") / col("listen_count")).alias("skip_rate"),
    )


def join_songs_as_of_play(
    streams: DataFrame, songs: DataFrame, song_updates: DataFrame
) -> DataFrame:
    """Deduplicate plays and join each to its song's genre and duration as of the listen time.

    Plays without a positive duration are dropped. Song updates take effect on delivery and are never retroactive.
    """
    updates = drop_null_rows(song_updates, SONGS.mandatory)
    versions = (
        updates.groupBy("track_id", "delivered_at")
        .agg(
            min_row(updates, ["track_name", "track_genre", "duration_ms"]).alias("kept")
        )
        .select("track_id", "delivered_at", "kept.track_genre", "kept.duration_ms")
    )
    plays = distinct_plays(streams)
    versioned_plays = lookup_as_of(
        plays, versions, "track_id", "listen_time", "delivered_at", raw_facts=streams
    )
    as_of_columns = {
        name: coalesce(col("version")[name], name)
        for name in ("track_genre", "duration_ms")
    }
    enriched_plays = join_songs(
        versioned_plays, valid_dimension_rows(songs, SONGS), "left"
    ).withColumns(as_of_columns)
    return enriched_plays.filter(col("duration_ms") > 0).select(
        *plays.columns, *as_of_columns
    )


def genre_metrics_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, weekly and monthly genre metrics by listen date."""
    return aggregate_metrics_by_period(
        read_play_log(spark, data_dir).listener_totals(["listen_date"])
    )


def genre_play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each genre's plays are distributed between its top tracks and its long tail."""
    return compute_play_concentration(read_play_log(spark, data_dir).song_counts())


def genre_anomaly_days(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score each genre's daily plays against the previous two weeks to detect spikes and missing data."""
    return compute_anomaly_scores(
        read_play_log(spark, data_dir).genre_counts(["listen_date"]), run_date
    )


def heard_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual versus credited listening time and the skip rate per day and genre."""
    return compute_actual_listening_time(read_valid_plays(spark, data_dir))


def genre_metrics_as_of_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily genre metrics using song attributes as of each play. Users are not validated."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("streams", "songs", "song_updates")
    )
    enriched_plays = join_songs_as_of_play(*tables)
    return genre_metrics(enriched_plays.select("*", listen_date()), ["listen_date"])
