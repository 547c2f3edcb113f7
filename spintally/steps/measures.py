"""Queries for each aggregation in the metrics job. No output tables are written."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spintally.operators import metrics
from spintally.schemas import DEFAULT_RUN_DATE
from spintally.scratch import materialize
from spintally.sources.dataset import read_play_log, read_valid_plays


def plays_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid plays per genre."""
    return metrics.genre_listen_count(read_valid_plays(spark, data_dir))


def listeners_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct listener count per genre."""
    return metrics.genre_unique_listeners(read_play_log(spark, data_dir).audiences())


def time_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total listening time per genre."""
    return metrics.genre_listening_time(read_valid_plays(spark, data_dir))


def time_per_genre_and_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the play count and total listening time per genre and listener."""
    return (
        read_play_log(spark, data_dir)
        .listener_totals()
        .select("track_genre", "user_id", "plays", "user_total")
    )


def average_time_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average listening time per listener for each genre."""
    return metrics.genre_avg_time_per_user(time_per_genre_and_listener(spark, data_dir))


def separately_computed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four genre metrics in separate aggregations to cross-check the single-pass report."""
    columns = ["user_id", "track_id", "track_genre", "duration_ms"]
    plays = materialize(read_valid_plays(spark, data_dir).select(*columns), "plays")
    return metrics.join_genre_aggregates(
        metrics.genre_listen_count(plays),
        metrics.genre_unique_listeners(plays),
        metrics.genre_listening_time(plays),
        metrics.genre_avg_time_per_user(metrics.user_genre_totals(plays)),
    )


def plays_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play counts used to rank songs."""
    return (
        read_play_log(spark, data_dir)
        .song_counts()
        .select("track_genre", "track_id", "track_name", "song_plays")
    )


def genre_chart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play counts used to rank genres."""
    return metrics.genre_play_counts(read_valid_plays(spark, data_dir))


def full_song_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every played song within its genre, before the top-three filter."""
    return metrics.rank_all_songs_in_genre(plays_per_song(spark, data_dir))


def full_genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every played genre, before the top-five filter."""
    return metrics.rank_genres(genre_chart_counts(spark, data_dir))


def dated_song_counts(
    spark: SparkSession, data_dir: str, run_timestamp: str | date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the play counts per song with the run date as the metric date, regardless of event time."""
    return metrics.with_metric_date(plays_per_song(spark, data_dir), run_timestamp)


def published_song_ranks(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top three songs per genre in the published report's schema."""
    ranked_df = metrics.rank_songs_in_genre(plays_per_song(spark, data_dir))
    return metrics.project_report(
        ranked_df, metrics.SONGS_PER_GENRE, run_date, metrics.TOP_SONGS_COLUMNS
    )
