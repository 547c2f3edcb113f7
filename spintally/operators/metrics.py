"""The three daily reports, and the aggregates they are built from.

Where accepted, ``by`` adds grouping columns such as the listen date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from spintally.functions.times import date_literal, parse_run_date
from spintally.operators.ranking import with_distributed_rank, with_rank

METRIC_INPUT_COLUMNS = (
    "user_id",
    "track_id",
    "track_name",
    "track_genre",
    "duration_ms",
)
GENRE_MEASURES = (
    "listen_count",
    "unique_listeners",
    "total_listening_time_ms",
    "avg_listening_time_per_user_ms",
)

SONGS_PER_GENRE = 3
GENRES_IN_CHART = 5

TOP_SONGS_COLUMNS = ("metric_date", "track_genre", "track_name", "song_plays", "rank")
TOP_GENRES_COLUMNS = ("metric_date", "track_genre", "total_genre_listens", "rank")


def with_metric_date(rows: DataFrame, run_timestamp: str | date) -> DataFrame:
    """Add the run date as ``metric_date``, regardless of the plays' event time."""
    return rows.withColumn("metric_date", date_literal(parse_run_date(run_timestamp)))


def user_genre_totals(valid_plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``plays`` and listening time (``user_total``) per genre and listener, using full track durations."""
    return valid_plays.groupBy(*by, "track_genre", "user_id").agg(
        count("track_id").alias("plays"), F.sum("duration_ms").alias("user_total")
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up :func:`user_genre_totals` to a coarser grain."""
    return [F.sum("plays").alias("plays"), F.sum("user_total").alias("user_total")]


def genre_metric_aggregates() -> list[Column]:
    """Return the aggregates for the four genre measures. They expect one input row per listener and group."""
    return [
        F.sum("plays").alias("listen_count"),
        count("user_id").alias("unique_listeners"),
        F.sum("user_total").alias("total_listening_time_ms"),
        _average_user_total(),
    ]


def genre_metrics(valid_plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute play count, exact unique listeners, total time and time per listener for each genre in one pass.

    Grouping by genre and listener first spreads a skewed genre over all tasks; the second stage then shuffles
    one row per genre and task.
    """
    return genre_metrics_from_totals(user_genre_totals(valid_plays, by), by)


def genre_metrics_from_totals(
    user_totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the genre measures from totals with one row per genre and listener."""
    return user_totals.groupBy(*by, "track_genre").agg(*genre_metric_aggregates())


def genre_listen_count(valid_plays: DataFrame) -> DataFrame:
    return valid_plays.groupBy("track_genre").agg(
        count("track_id").alias("listen_count")
    )


def genre_unique_listeners(valid_plays: DataFrame) -> DataFrame:
    return valid_plays.groupBy("track_genre").agg(
        count_distinct("user_id").alias("unique_listeners")
    )


def genre_listening_time(valid_plays: DataFrame) -> DataFrame:
    return valid_plays.groupBy("track_genre").agg(
        F.sum("duration_ms").alias("total_listening_time_ms")
    )


def genre_avg_time_per_user(user_totals: DataFrame) -> DataFrame:
    """Compute each genre's unrounded mean listening time over the listeners who played it."""
    return user_totals.groupBy("track_genre").agg(_average_user_total())


def join_genre_aggregates(left: DataFrame, *others: DataFrame) -> DataFrame:
    """Join separately computed measures on genre. :func:`genre_metrics` computes all four without a join."""
    for right in others:
        left = left.join(right, "track_genre")
    return left


def song_play_counts(valid_plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return valid_plays.groupBy(*by, "track_genre", "track_id", "track_name").agg(
        count("track_id").alias("song_plays")
    )


def genre_play_counts(valid_plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return valid_plays.groupBy(*by, "track_genre").agg(
        count("track_id").alias("total_genre_listens")
    )


def rank_songs_in_genre(song_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank each genre's songs. Filter on ``rank`` immediately, so that Spark applies the limit before the shuffle."""
    return with_rank(song_counts, [*by, "track_genre"], "song_plays", "track_id")


def rank_all_songs_in_genre(song_counts: DataFrame) -> DataFrame:
    """Rank each genre's songs for a report that keeps them all. A genre's ranking is distributed across tasks."""
    return with_distributed_rank(song_counts, ["track_genre"], "song_plays", "track_id")


def rank_genres(genre_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return with_rank(genre_counts, by, "total_genre_listens", "track_genre")


def project_report(
    ranked: DataFrame, k: int, run_date: date, columns: Sequence[str]
) -> DataFrame:
    """Keep the top ``k`` ranks, add ``metric_date`` and select ``columns`` in order."""
    return with_metric_date(ranked.filter(col("rank") <= k), run_date).select(*columns)


def top_songs_report(
    song_counts: DataFrame, run_date: date, k: int = SONGS_PER_GENRE
) -> DataFrame:
    """Return each genre's ``k`` most played songs. Songs are identified by id, so a title can appear twice."""
    return project_report(
        rank_songs_in_genre(song_counts), k, run_date, TOP_SONGS_COLUMNS
    )


def top_genres_report(
    genre_counts: DataFrame, run_date: date, k: int = GENRES_IN_CHART
) -> DataFrame:
    """Return the ``k`` most played genres. Ties never add extra rows."""
    return project_report(rank_genres(genre_counts), k, run_date, TOP_GENRES_COLUMNS)


def _average_user_total() -> Column:
    # Dividing the exact integer sum keeps the result independent of the order in which tasks finish.
    return try_divide(F.sum("user_total"), count("user_total")).alias(
        "avg_listening_time_per_user_ms"
    )
