"""Listener behaviour reports: sessions, activity, retention, personal recaps and implausible accounts.

Plays are always pre-aggregated by listener and a finer-grained key, so a very active account cannot skew one task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    datediff,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from spintally.functions.times import listen_date, week_start
from spintally.operators.joins import lookup
from spintally.operators.quality import drop_null_rows
from spintally.operators.ranking import most_frequent, top_k, with_overall_rank
from spintally.operators.sequences import (
    SESSION_GAP,
    session_extent,
    session_fragments,
    with_session_no,
    with_streak,
)
from spintally.operators.spread import estimate_task_count
from spintally.scratch import materialize, save
from spintally.sources.dataset import (
    read_complete_rows,
    read_play_log,
    read_table,
    read_valid_plays,
)

DAY_MS = 86_400_000
LOOP_PLAY_THRESHOLD = 50

LISTENING_TIME_COLUMN = "total_listening_time_ms"


def sessions(valid: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session's play count, credited time and main genre. Inactivity longer than ``gap`` ends a session."""
    fragments = session_fragments(
        valid,
        F.sum("duration_ms").alias(LISTENING_TIME_COLUMN),
        by=["track_genre"],
        gap=gap,
    )
    aggregates = [
        *session_extent(),
        F.sum(LISTENING_TIME_COLUMN).alias(LISTENING_TIME_COLUMN),
    ]
    return (
        with_session_no(fragments, gap)
        .groupBy("user_id", "session_no", "track_genre")
        .agg(*aggregates)
        .groupBy("user_id", "session_no")
        .agg(*aggregates, most_frequent("track_genre", "plays").alias("main_genre"))
    )


def compute_daily_activity(plays: DataFrame) -> DataFrame:
    """Count daily active listeners: new, continuing, returning, and those on a streak of at least seven days."""
    is_new = col("previous_day").isNull()
    streak = col("streak")
    return (
        with_streak(plays.select("user_id", listen_date()).distinct(), "user_id")
        .groupBy("listen_date")
        .agg(
            F.count("*").alias("active_listeners"),
            count_if(is_new).alias("new_listeners"),
            count_if(streak > 1).alias("continuing_listeners"),
            count_if(~is_new & (streak == 1)).alias("returning_listeners"),
            count_if(streak >= 7).alias("week_streak_listeners"),
        )
    )


def compute_cohort_retention(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Compute weekly retention by sign-up cohort. A user's cohort is the week of their earliest ``created_at``."""
    signups = drop_null_rows(users, ["user_id", "created_at"])
    cohorts = signups.groupBy("user_id").agg(
        week_start(F.min("created_at")).alias("cohort_week")
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active_weeks = plays.select(
        "user_id", week_start(listen_date()).alias("week")
    ).distinct()
    retention = (col("active_listeners") / col("cohort_size")).alias("retention")
    return (
        lookup(
            active_weeks, cohorts, "user_id", where=col("week") >= col("cohort_week")
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_listeners"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_no", "cohort_size", "active_listeners", retention)
    )


def daily_track_totals(valid: DataFrame) -> DataFrame:
    """Aggregate ``plays`` and listening time per listener, ``listen_date`` and track, keeping the track's genre."""
    return valid.groupBy("user_id", listen_date(), "track_id", "track_genre").agg(
        F.count("*").alias("plays"), F.sum("duration_ms").alias(LISTENING_TIME_COLUMN)
    )


def recaps(valid: DataFrame, top_n: int = 3) -> DataFrame:
    """Summarise each listener's listening time and rank, active days, longest streak, top genre and top tracks."""
    columns = [
        "user_id",
        "track_id",
        "track_genre",
        col("duration_ms").alias(LISTENING_TIME_COLUMN),
        listen_date(),
    ]
    plays = materialize(valid.select(*columns), "recap-plays").withColumn(
        "plays", lit(1)
    )

    totals = (
        plays.groupBy("user_id", "track_genre")
        .agg(*_total_aggregates())
        .groupBy("user_id")
        .agg(
            *_total_aggregates(),
            most_frequent("track_genre", "plays").alias("top_genre"),
        )
    )
    activity = (
        with_streak(plays.select("user_id", "listen_date").distinct(), "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.max("streak").alias("longest_streak_days"),
        )
    )
    top_tracks = (
        top_k(
            plays.groupBy("user_id", "track_id").count(),
            ["user_id"],
            "count",
            "track_id",
            top_n,
        )
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct("rank", "track_id")))["track_id"].alias(
                "top_tracks"
            )
        )
    )
    unranked = materialize(
        totals.join(activity, "user_id").join(top_tracks, "user_id"), "recaps"
    )
    return with_overall_rank(unranked, LISTENING_TIME_COLUMN, "time_rank").select(
        "user_id",
        "plays",
        LISTENING_TIME_COLUMN,
        "active_days",
        "longest_streak_days",
        "top_genre",
        "top_tracks",
        "time_rank",
    )


def implausible_days(
    track_totals: DataFrame, loop_threshold: int = LOOP_PLAY_THRESHOLD
) -> DataFrame:
    """Find listener days in :func:`daily_track_totals` output with over 24 credited hours or a looped track."""
    return (
        track_totals.groupBy("user_id", "listen_date")
        .agg(
            *_total_aggregates(),
            most_frequent("track_id", "plays").alias("top_track_id"),
            F.max("plays").alias("top_track_plays"),
        )
        .withColumn("over_full_day", col(LISTENING_TIME_COLUMN) > DAY_MS)
        .withColumn("looping", col("top_track_plays") >= loop_threshold)
        .filter(col("over_full_day") | col("looping"))
    )


def compute_genre_inflation(track_totals: DataFrame) -> DataFrame:
    """Compute each genre's plays and share of time from implausible days, and its rank with and without them.

    ``track_totals`` is the output of :func:`daily_track_totals`.
    """
    totals = save(track_totals, "track-totals")
    repartitioned = totals.rows.repartition(
        estimate_task_count(track_totals.sparkSession, totals.row_count),
        "user_id",
        "listen_date",
    )
    flagged_days = materialize(
        implausible_days(repartitioned).select("user_id", "listen_date"),
        "implausible-days",
    )

    def sum_suspect(column: str) -> Column:
        return F.sum(when(col("suspect"), col(column)).otherwise(0))

    def rank_by(count: Column) -> Column:
        return row_number().over(Window.orderBy(count.desc(), "track_genre"))

    genre_totals = (
        lookup(
            totals.rows,
            flagged_days.withColumn("suspect", lit(True)),
            ["user_id", "listen_date"],
            "left",
        )
        .groupBy("track_genre")
        .agg(
            F.sum("plays").alias("listen_count"),
            sum_suspect("plays").alias("suspect_plays"),
            (sum_suspect(LISTENING_TIME_COLUMN) / F.sum(LISTENING_TIME_COLUMN)).alias(
                "suspect_time_share"
            ),
        )
    )
    plays = col("listen_count")
    return genre_totals.withColumns(
        {"rank": rank_by(plays), "clean_rank": rank_by(plays - col("suspect_plays"))}
    )


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's sessions. A session ends after more than 30 minutes without a play."""
    return sessions(read_valid_plays(spark, data_dir))


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily new, continuing and returning listeners, including those missing from the users table."""
    return compute_daily_activity(read_complete_rows(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each weekly cohort that is active in its sign-up week and in each later week."""
    return compute_cohort_retention(
        read_complete_rows(spark, data_dir), read_table(spark, data_dir, "users")
    )


def listener_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a personal listening summary for every listener."""
    return recaps(read_valid_plays(spark, data_dir))


def implausible_listener_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which an account was credited over 24 hours or played one track at least 50 times."""
    return read_play_log(spark, data_dir).per_listener_day(
        lambda valid: implausible_days(daily_track_totals(valid))
    )


def genre_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how implausible listener days inflate each genre's totals and affect its rank."""
    return compute_genre_inflation(
        read_play_log(spark, data_dir).per_listener_day(daily_track_totals)
    )


def _total_aggregates() -> list[Column]:
    return [
        F.sum("plays").alias("plays"),
        F.sum(LISTENING_TIME_COLUMN).alias(LISTENING_TIME_COLUMN),
    ]
