"""Split the play stream into deduplicated live rows and rows that need a batch repair."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spintally.operators.quality import is_complete
from spintally.schemas import PLAY_KEY, TABLE_SCHEMAS
from spintally.scratch import create_scratch_dir
from spintally.session import run_concurrently
from spintally.sinks.batches import BatchLog
from spintally.sinks.ledger import PlayLedger
from spintally.sinks.table import Table
from spintally.sources.dataset import read_table
from spintally.streaming.replay import replay
from spintally.streaming.runtime import FEED_COLUMNS, StreamJob

LIVE = "live"
LATENESS_THRESHOLD = timedelta(hours=24)


class RouteLatePlays(StreamJob):
    """Deduplicate live plays and quarantine incomplete, future-dated or late rows unchanged.

    Routing depends only on the row itself, so device clock skew and out-of-order files cannot affect other
    plays. The live table is the only state, and each batch reads only the rows within ``horizon`` of its own
    arrival times.
    """

    def __init__(
        self, spark: SparkSession, root: str, horizon: timedelta = LATENESS_THRESHOLD
    ):
        super().__init__(spark)
        self.horizon = horizon
        self.live = PlayLedger(spark, f"{root}/live")
        self.set_aside = Table(
            spark,
            f"{root}/set_aside",
            "route",
            f"{TABLE_SCHEMAS['streams']}, route string",
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        event_time = col("listen_time")
        arrival_time = col("arrived_at")
        route = (
            when(~is_complete(PLAY_KEY), "incomplete")
            .when(event_time > arrival_time, "future")
            .when(arrival_time > event_time + lit(self.horizon), "late")
            .otherwise(LIVE)
        )
        return super().plan(stream_df).withColumn("route", route)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.live.admit(batch_df.filter(col("route") == LIVE), batch_id),
            lambda: BatchLog(self.set_aside).append(
                batch_df.filter(col("route") != LIVE), batch_id
            ),
        )


def stream_route_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays in ``data_dir`` through :class:`RouteLatePlays` and return the rows from all routes."""
    job = RouteLatePlays(spark, create_scratch_dir(spark, "routes").path)
    replay(job, read_table(spark, data_dir, "streams"))
    live_df = job.live.plays.read().select(lit(LIVE).alias("route"), *FEED_COLUMNS)
    return live_df.unionByName(job.set_aside.read())
