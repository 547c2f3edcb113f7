"""The metrics job: genre metrics, top songs and top genres from one day's validated plays."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spintally.functions.times import utc_today
from spintally.operators.metrics import (
    METRIC_INPUT_COLUMNS,
    genre_metrics,
    song_play_counts,
    with_metric_date,
    top_genres_report,
    top_songs_report,
)
from spintally.operators.quality import has_data, require_columns
from spintally.plans.outputs import MetricTables, ProgressListener, ignore_progress
from spintally.schemas import DEFAULT_RUN_DATE
from spintally.scratch import create_scratch_dir
from spintally.session import run_concurrently
from spintally.sinks.status import (
    FAILED,
    SUCCESS,
    SUCCESS_NO_DATA,
    JobOutcome,
    StatusLog,
)
from spintally.sinks.table import Table
from spintally.sources.dataset import read_play_log

JOB = "metrics"
COMPUTING_REPORTS = "computing the reports"


def latest_partition(table: Table) -> date | None:
    """Return the latest non-empty partition date, the latest date if all are empty, or None if there are none."""
    dates = [
        date.fromisoformat(value) for value in reversed(table.partitions()) if value
    ]
    non_empty_dates = (day for day in dates if has_data(table.read([day])))
    return next(non_empty_dates, dates[0] if dates else None)


def write_metrics(table: Table, report: DataFrame, run_date: date) -> DataFrame:
    """Overwrite only the ``run_date`` partition of a report table and return the written rows."""
    table.replace_partition(report, run_date)
    return table.read([run_date])


def write_genre_reports(tables: MetricTables, genres: DataFrame, run_date: date) -> int:
    """Write the genre metrics and top genres reports, and return the total play count."""
    write_stats = tables.genre_metrics.replace_partition(
        genres, run_date, F.sum("listen_count").alias("plays")
    )
    stored_metrics = tables.genre_metrics.read([run_date])
    genre_counts = stored_metrics.select(
        "track_genre", col("listen_count").alias("total_genre_listens")
    )
    tables.top_genres.replace_partition(
        top_genres_report(genre_counts, run_date), run_date
    )
    return write_stats["plays"] or 0


def write_song_report(
    tables: MetricTables, song_counts: DataFrame, run_date: date
) -> None:
    tables.top_songs.replace_partition(
        top_songs_report(song_counts, run_date), run_date
    )


def write_reports(
    tables: MetricTables, genres: DataFrame, song_counts: DataFrame, run_date: date
) -> int:
    """Write the three reports from genre metrics and song counts, and return the total play count."""
    write_genres = partial(write_genre_reports, tables, genres, run_date)
    return run_concurrently(
        genres.sparkSession,
        write_genres,
        partial(write_song_report, tables, song_counts, run_date),
    )[0]


def run_metrics(
    validated: Table,
    tables: MetricTables,
    status: StatusLog,
    run_date: date | None = None,
    on_progress: ProgressListener = ignore_progress,
) -> JobOutcome:
    """Compute the reports for one processed date (default: the latest non-empty one) and record the outcome.

    An empty date results in SUCCESS_NO_DATA. The job fails if no date is given and the table has no partitions.
    """
    metric_date = run_date or latest_partition(validated)

    def run_job() -> JobOutcome:
        if metric_date is None:
            return JobOutcome(
                FAILED, f"{validated.root.path} has no processed_date partition"
            )
        plays = validated.read([metric_date])
        if not has_data(plays):
            return JobOutcome(SUCCESS_NO_DATA, f"no validated plays for {metric_date}")
        require_columns(plays, METRIC_INPUT_COLUMNS, "validated")
        on_progress(COMPUTING_REPORTS)
        play_count = write_reports(
            tables, genre_metrics(plays), song_play_counts(plays), metric_date
        )
        return JobOutcome(
            SUCCESS, f"reports computed from {play_count} plays", play_count
        )

    return status.run(JOB, metric_date or utc_today(), run_job)


def union_reports(tables: MetricTables) -> DataFrame:
    """Union the three reports, with the report name in ``report`` and the play count in ``plays``."""
    reports = (
        ("top_songs_per_genre", tables.top_songs, "song_plays"),
        ("top_genres", tables.top_genres, "total_genre_listens"),
        ("daily_genre_metrics", tables.genre_metrics, "listen_count"),
    )
    songs_df, genres_df, metrics_df = (
        table.read()
        .withColumnRenamed(count_column, "plays")
        .withColumn("report", lit(name))
        for name, table, count_column in reports
    )
    base_df = songs_df.select(
        "report", "metric_date", "track_genre", "rank", "track_name", "plays"
    )
    return base_df.unionByName(genres_df, allowMissingColumns=True).unionByName(
        metrics_df, allowMissingColumns=True
    )


def daily_genre_metrics(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    metrics_root: str | None = None,
) -> DataFrame:
    """Write and return the main report for ``data_dir``: plays, listeners and listening time per genre."""
    report = with_metric_date(read_play_log(spark, data_dir).genre_metrics(), run_date)
    return write_metrics(
        _metric_tables(spark, metrics_root).genre_metrics, report, run_date
    )


def top_songs_per_genre(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    metrics_root: str | None = None,
) -> DataFrame:
    """Write and return the three most played songs per genre in ``data_dir``."""
    report = top_songs_report(read_play_log(spark, data_dir).song_counts(), run_date)
    return write_metrics(
        _metric_tables(spark, metrics_root).top_songs, report, run_date
    )


def top_genres(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    metrics_root: str | None = None,
) -> DataFrame:
    """Write and return the five most played genres in ``data_dir``."""
    report = top_genres_report(read_play_log(spark, data_dir).genre_counts(), run_date)
    return write_metrics(
        _metric_tables(spark, metrics_root).top_genres, report, run_date
    )


def _metric_tables(spark: SparkSession, root: str | None) -> MetricTables:
    return MetricTables(spark, root or create_scratch_dir(spark, "metrics").path)
