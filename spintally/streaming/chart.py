"""Maintain a live chart of the top songs per genre over a rolling window of days."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spintally.functions.times import date_literal, start_of_day
from spintally.operators.joins import join_songs
from spintally.operators.metrics import SONGS_PER_GENRE, rank_songs_in_genre
from spintally.plans.incremental import play_ledger, valid_for_ledger
from spintally.scratch import create_scratch_dir
from spintally.sinks.keyed import KeyedTable
from spintally.sinks.table import Table
from spintally.sources.dataset import Dimensions, read_dimensions, read_table
from spintally.streaming.replay import replay
from spintally.streaming.runtime import StreamJob

CHART_DAYS = 7
CHART_SCHEMA = "chart_date date, track_genre string, rank int, track_id string, track_name string, song_plays bigint"


class TopSongsChart(StreamJob):
    """Overwrite the chart after each batch. The window ends on the latest arrival date, not a device-reported date.

    The chart is built from counts pre-aggregated by day and track, so earlier plays are never recounted. Late plays
    from before the window are not stored, and counts for expired days are eventually evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimensions: Dimensions,
        days: int = CHART_DAYS,
        k: int = SONGS_PER_GENRE,
    ):
        super().__init__(spark)
        self.dimensions = dimensions
        self.days = days
        self.k = k
        self.ledger = play_ledger(spark, root)
        self.counts = KeyedTable(spark, f"{root}/counts", ["listen_date", "track_id"])
        self.chart = Table(spark, f"{root}/chart", schema=CHART_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Duplicate and incomplete rows are not counted as plays, but they still advance the window.
        arrival_times = [
            *self.ledger.arrivals(batch_id - 1),
            batch.agg(F.max("arrived_at")).first()[0],
        ]
        if not any(arrival_times):
            return
        end_date = max(filter(None, arrival_times)).date()
        start_date = end_date - timedelta(days=self.days - 1)

        def filter_eligible_plays(plays: DataFrame) -> DataFrame:
            return valid_for_ledger(
                plays.filter(col("listen_time") >= start_of_day(start_date)),
                self.dimensions,
            )

        new_plays = self.ledger.admit(batch, batch_id, filter_eligible_plays)
        day = col("listen_date")
        total_plays = F.sum("song_plays").alias("song_plays")
        increments = new_plays.select(*self.counts.keys, lit(1).alias("song_plays"))
        self.counts.accumulate(
            increments, [total_plays], batch_id, retain=day >= date_literal(start_date)
        )

        window_counts = self.counts.read(
            lambda df: df.filter(
                day.between(*map(date_literal, (start_date, end_date)))
            )
        )
        song_counts = join_songs(
            window_counts.groupBy("track_id").agg(total_plays), self.dimensions.songs
        )
        top_df = rank_songs_in_genre(song_counts).filter(col("rank") <= self.k)
        chart_date = date_literal(end_date).alias("chart_date")
        self.chart.overwrite(
            top_df.select(
                chart_date,
                "track_genre",
                "rank",
                "track_id",
                "track_name",
                "song_plays",
            )
        )


def stream_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a data folder's plays through :class:`TopSongsChart` and return the final chart."""
    job = TopSongsChart(
        spark, create_scratch_dir(spark, "chart").path, read_dimensions(spark, data_dir)
    )
    replay(job, read_table(spark, data_dir, "streams"))
    return job.chart.read()
