"""Streaming genre metrics over 15-minute tumbling windows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spintally.functions.times import time_bucket_start
from spintally.operators.items import AVERAGE_COLUMN
from spintally.operators.joins import lookup
from spintally.operators.metrics import genre_metrics
from spintally.plans.incremental import play_ledger, valid_for_ledger
from spintally.scratch import saved, create_scratch_dir
from spintally.sinks.keyed import KeyedTable
from spintally.sinks.ledger import compute_day_spans, build_span_filter
from spintally.sources.dataset import Dimensions, read_dimensions, read_table
from spintally.streaming.replay import replay
from spintally.streaming.runtime import StreamJob

WINDOW_DURATION = timedelta(minutes=15)


class GenreWindows(StreamJob):
    """Aggregate plays, distinct listeners and listening time by window and genre. Late plays update their window.

    Exact distinct counts require a window's earlier plays. Each batch reads these from the ledger for its own
    time ranges only, then recomputes and upserts only the (window, genre) keys that received new plays.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimensions: Dimensions,
        window: timedelta = WINDOW_DURATION,
    ):
        super().__init__(spark)
        if timedelta(days=1) % window:
            raise ValueError(f"windows of {window} would span midnight")
        self.dimensions = dimensions
        self.window = window
        self.ledger = play_ledger(spark, root)
        self.windows = KeyedTable(
            spark, f"{root}/windows", ["window_start", "track_genre"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = time_bucket_start("listen_time", self.window).alias(
            "window_start"
        )
        new_plays_df = self.ledger.admit(
            batch_df, batch_id, partial(valid_for_ledger, dimensions=self.dimensions)
        )
        spans = compute_day_spans(new_plays_df)
        candidates_df = self.ledger.plays.read(span.day for span in spans).filter(
            build_span_filter(spans, self.window)
        )
        with saved(
            new_plays_df.select(window_start, "track_genre").distinct(),
            "touched-windows",
        ) as affected_keys:
            plays_df = lookup(
                candidates_df.select("*", window_start),
                affected_keys.rows,
                self.windows.keys,
                "left_semi",
            )
            self.windows.upsert(
                genre_metrics(plays_df, ["window_start"]).drop(AVERAGE_COLUMN), batch_id
            )


def stream_genre_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays in ``data_dir`` through :class:`GenreWindows` and return the windowed metrics."""
    job = GenreWindows(
        spark,
        create_scratch_dir(spark, "windows").path,
        read_dimensions(spark, data_dir),
    )
    replay(job, read_table(spark, data_dir, "streams"))
    return job.windows.read()
