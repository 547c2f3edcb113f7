"""Song and genre charts by date and country, and per-song performance metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    try_divide,
    when,
)

from spintally.functions.times import listen_date, week_start
from spintally.operators.joins import join_songs, join_users, lookup
from spintally.operators.metrics import (
    GENRES_IN_CHART,
    SONGS_PER_GENRE,
    rank_genres,
    rank_songs_in_genre,
)
from spintally.operators.playlog import PlayLog
from spintally.operators.ranking import top_k
from spintally.operators.sequences import with_streak
from spintally.schemas import SONGS
from spintally.scratch import materialize
from spintally.sources.dataset import (
    read_complete_rows,
    read_play_log,
    read_clean_dimension,
)


def build_daily_song_chart(
    daily_song_counts: DataFrame, k: int = SONGS_PER_GENRE
) -> DataFrame:
    """Return the ``k`` most played songs per genre and ``listen_date``."""
    chart = rank_songs_in_genre(daily_song_counts, ["listen_date"]).filter(
        col("rank") <= k
    )
    return chart.select(
        "listen_date", "track_genre", "rank", "track_id", "track_name", "song_plays"
    )


def compute_chart_movement(
    daily_genre_counts: DataFrame, k: int = GENRES_IN_CHART
) -> DataFrame:
    """Return the daily top ``k`` genres with their previous-day rank (even beyond ``k``) and consecutive chart days."""
    genre_window = Window.partitionBy("track_genre").orderBy("listen_date")
    played_yesterday = (
        datediff("listen_date", lag("listen_date").over(genre_window)) == 1
    )
    chart = (
        rank_genres(daily_genre_counts, ["listen_date"])
        .withColumn(
            "previous_rank", when(played_yesterday, lag("rank").over(genre_window))
        )
        .filter(col("rank") <= k)
    )
    days_in_chart = col("streak").alias("days_in_chart")
    return with_streak(chart, "track_genre").select(
        "listen_date",
        "rank",
        "track_genre",
        "total_genre_listens",
        "previous_rank",
        days_in_chart,
    )


def build_country_charts(play_log: PlayLog, k: int = 10) -> DataFrame:
    """Return the top ``k`` songs per country by unique listeners. Listeners without a country form their own group."""
    counts = (
        join_users(play_log.plays, play_log.users)
        .groupBy("user_country", "track_id")
        .agg(
            count_distinct("user_id").alias("unique_listeners"),
            count("*").alias("song_plays"),
        )
    )
    chart = top_k(
        join_songs(counts, play_log.songs),
        ["user_country"],
        "unique_listeners",
        "track_id",
        k,
    )
    return chart.select(
        "user_country",
        "rank",
        "track_id",
        "track_name",
        "unique_listeners",
        "song_plays",
    )


def rank_weekly_trending_tracks(plays: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` tracks per calendar week by positive week-over-week ``gain`` in listeners."""
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    played_last_week = datediff("week_start", lag("week_start").over(track_window)) == 7
    trending_tracks = (
        plays.groupBy("track_id", week_start(listen_date()).alias("week_start"))
        .agg(count_distinct("user_id").alias("listeners"))
        .withColumn(
            "previous_listeners",
            when(played_last_week, lag("listeners").over(track_window)).otherwise(0),
        )
        .withColumn("gain", col("listeners") - col("previous_listeners"))
        .filter(col("gain") > 0)
    )
    chart = top_k(trending_tracks, ["week_start"], "gain", "track_id", k)
    return chart.select(
        "week_start", "rank", "track_id", "listeners", "previous_listeners", "gain"
    )


def compute_catalog_performance(play_log: PlayLog, catalog: DataFrame) -> DataFrame:
    """Compute plays, listeners and genre share for each song in ``catalog``, which has one valid row per track.

    Plays are aggregated to one row per track before the join with songs, which saves a shuffle of all plays.
    """
    listener_totals = play_log.plays.groupBy("track_id", "user_id").agg(
        count("*").alias("plays"), F.max("listen_time").alias("last_listen")
    )
    track_totals = (
        join_users(listener_totals, play_log.users)
        .groupBy("track_id")
        .agg(
            F.sum("plays").alias("song_plays"),
            count("*").alias("unique_listeners"),
            count_if(col("plays") > 1).alias("repeat_listeners"),
            F.max("last_listen").alias("last_listen"),
        )
    )
    count_columns = ["song_plays", "unique_listeners", "repeat_listeners"]
    joined_df = lookup(
        catalog, track_totals, "track_id", "left", col("duration_ms") > 0
    )
    songs = materialize(joined_df.fillna(0, count_columns), "song-totals")
    genre_totals = songs.groupBy("track_genre").agg(
        F.sum("song_plays").alias("genre_plays")
    )
    return lookup(songs, genre_totals, "track_genre").select(
        "track_id",
        "track_name",
        "track_genre",
        *count_columns,
        (col("song_plays") * col("duration_ms")).alias("total_listening_time_ms"),
        "last_listen",
        try_divide("song_plays", "genre_plays").alias("genre_share"),
    )


def top_songs_by_listen_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played songs per genre and listen date, including late-arriving plays."""
    return build_daily_song_chart(
        read_play_log(spark, data_dir).song_counts(["listen_date"])
    )


def genre_chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top five genres with their previous-day rank and consecutive chart days."""
    return compute_chart_movement(
        read_play_log(spark, data_dir).genre_counts(["listen_date"])
    )


def top_songs_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs per country by unique listeners, so repeat plays cannot inflate a song's rank."""
    return build_country_charts(read_play_log(spark, data_dir))


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty tracks that gained the most listeners each week."""
    return rank_weekly_trending_tracks(read_complete_rows(spark, data_dir))


def song_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics for every valid song, including songs with no plays."""
    return compute_catalog_performance(
        read_play_log(spark, data_dir), read_clean_dimension(spark, data_dir, SONGS)
    )
