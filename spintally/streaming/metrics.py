"""Incrementally refresh the three reports and the serving table as plays arrive."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from spintally.operators.items import AVERAGE_COLUMN, COUNT_COLUMNS
from spintally.operators.metrics import (
    GENRE_MEASURES,
    SONGS_PER_GENRE,
    rank_songs_in_genre,
)
from spintally.operators.validation import VALID
from spintally.plans.metrics import write_genre_reports, write_song_report
from spintally.plans.publish import publish_metrics
from spintally.plans.validation import write_processed
from spintally.plans.verdicts import StoredVerdicts
from spintally.schemas import DEFAULT_RUN_DATE
from spintally.scratch import create_scratch_dir
from spintally.session import run_concurrently
from spintally.sinks.keyed import KeyedTable
from spintally.sinks.status import JobFailed, JobOutcome
from spintally.sources.dataset import Dimensions, read_dimensions, read_table
from spintally.streaming.replay import replay
from spintally.streaming.validation import ValidatePlays

JOB = "metrics-refresh"


class RefreshMetrics(ValidatePlays):
    """After each batch, overwrite the day's reports and upsert the genre metrics into the serving table.

    Each batch updates only the affected totals, but the reports match a full recompute over all plays. The refresh
    is logged with the status of its load. If every item fails, the status is FAILED but the stream keeps running.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimensions: Dimensions,
        run_date: date | None = None,
    ):
        super().__init__(spark, root, dimensions, run_date)
        self.audiences = KeyedTable(
            spark, f"{root}/totals/audiences", ["track_genre", "user_id"]
        )
        self.genres = KeyedTable(spark, f"{root}/totals/genres", ["track_genre"])
        self.songs = KeyedTable(
            spark, f"{root}/totals/songs", ["track_genre", "track_id"]
        )
        self.contenders = KeyedTable(
            spark, f"{root}/totals/contenders", ["track_genre", "track_id"]
        )
        self._quarantined_on: date | None = None

    def accept(self, plays: StoredVerdicts, day: date, batch_id: int) -> None:
        def refresh() -> JobOutcome:
            tasks = (
                partial(step, plays.read(VALID), day, batch_id)
                for step in (self._by_genre, self._by_song)
            )
            return run_concurrently(
                self.spark, *tasks, partial(self._quarantine_dimensions, day)
            )[0]

        with suppress(JobFailed):
            self.outputs.status.run(JOB, day, refresh)

    def _by_genre(self, valid_df: DataFrame, day: date, batch_id: int) -> JobOutcome:
        new_listeners = self.audiences.add_keys(valid_df, batch_id).select(
            "track_genre", lit(1).alias("unique_listeners")
        )
        genre_plays = valid_df.select("track_genre", lit(1), "duration_ms")
        increments = genre_plays.toDF(
            "track_genre", "listen_count", "total_listening_time_ms"
        )
        agg_exprs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
        self.genres.accumulate(
            increments.unionByName(new_listeners, allowMissingColumns=True),
            agg_exprs,
            batch_id,
        )

        average = try_divide("total_listening_time_ms", "unique_listeners")
        total = write_genre_reports(
            self.outputs.metrics,
            self.genres.read().withColumn(AVERAGE_COLUMN, average),
            day,
        )
        load = publish_metrics(
            self.outputs.metrics.genre_metrics, self.outputs.serving, day
        )
        counts = {"batch_id": batch_id, "items_loaded": load.row_count}
        return JobOutcome(
            load.status,
            f"reports cover {total} plays; {load.message}",
            total,
            load.error_count,
            counts,
        )

    def _by_song(self, valid_df: DataFrame, day: date, batch_id: int) -> None:
        """Update the song play counts and write the top songs report.

        Counts only increase, so a song can be in its genre's top N only if it was in the top N of the updated songs
        when it was last updated.
        """
        increments = valid_df.select(
            *self.songs.keys, "track_name", lit(1).alias("song_plays")
        )
        agg_exprs = [
            F.max("track_name").alias("track_name"),
            F.sum("song_plays").alias("song_plays"),
        ]
        self.songs.accumulate(increments, agg_exprs, batch_id)
        candidates = rank_songs_in_genre(self.songs.changed_in(batch_id)).filter(
            col("rank") <= SONGS_PER_GENRE
        )
        self.contenders.upsert(candidates.drop("rank"), batch_id)
        write_song_report(self.outputs.metrics, self.contenders.read(), day)

    def _quarantine_dimensions(self, day: date) -> None:
        if self._quarantined_on != day:
            for name, rejected_df in self.dimensions.rejects.items():
                write_processed(self.outputs.rejects[name], rejected_df, day)
            self._quarantined_on = day


def stream_refresh_metrics(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Replay a data folder's plays through :class:`RefreshMetrics` and return the genre metrics."""
    job = RefreshMetrics(
        spark,
        create_scratch_dir(spark, "run").path,
        read_dimensions(spark, data_dir),
        run_date,
    )
    replay(job, read_table(spark, data_dir, "streams"))
    return job.outputs.metrics.genre_metrics.read().select(
        "metric_date", "track_genre", *GENRE_MEASURES
    )
