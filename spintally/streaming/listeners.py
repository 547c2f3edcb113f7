"""Incrementally update sessions and running totals per listener. Plays are not validated against users or songs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)

from spintally.operators.joins import lookup
from spintally.operators.quality import drop_null_rows
from spintally.operators.sequences import (
    SESSION_GAP,
    session_extent,
    session_fragments,
    with_session_no,
)
from spintally.schemas import PLAY_KEY
from spintally.scratch import create_scratch_dir
from spintally.sinks.keyed import KeyedTable
from spintally.sinks.ledger import PlayLedger, compute_day_spans, build_span_filter
from spintally.sources.dataset import read_table
from spintally.streaming.replay import replay
from spintally.streaming.runtime import StreamJob


class ListeningSessions(StreamJob):
    """Create, extend and merge stored sessions. A late play is never dropped and may merge two sessions.

    Each batch upserts only the changed sessions. A superseded session gets a tombstone: a version with zero plays.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.ledger = PlayLedger(spark, f"{root}/plays")
        self.versions = KeyedTable(
            spark, f"{root}/sessions", ["user_id", "session_start"]
        )

    def sessions(self) -> DataFrame:
        return self.versions.read().filter(col("plays") > 0)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_plays = self.ledger.admit(drop_null_rows(batch, PLAY_KEY), batch_id)
        fragments = session_fragments(new_plays).withColumn(
            "stored_start", lit(None).cast("timestamp_ntz")
        )
        if self.versions.version() >= 0:
            fragments = fragments.unionByName(
                self._stored_near(new_plays).withColumn(
                    "stored_start", col("session_start")
                )
            )

        is_changed = F.max(col("stored_start").isNull()).alias("is_changed")
        merged_df = (
            with_session_no(fragments)
            .groupBy("user_id", "session_no")
            .agg(
                *session_extent(),
                collect_set("stored_start").alias("stored_starts"),
                is_changed,
            )
            .filter("is_changed")
            .withColumn(
                "start", explode(array_union("stored_starts", array("session_start")))
            )
        )
        play_count = (
            when(col("start") == col("session_start"), col("plays"))
            .otherwise(0)
            .alias("plays")
        )
        updates_df = merged_df.select(
            "user_id", col("start").alias("session_start"), "session_end", play_count
        )
        self.versions.upsert(updates_df, batch_id, retain=col("plays") > 0)

    def _stored_near(self, plays: DataFrame) -> DataFrame:
        """Return the stored sessions that ``plays`` may extend or merge.

        A session's end never decreases between versions, so the filter cannot miss one.
        """
        gap = lit(SESSION_GAP)
        bounds = plays.groupBy("user_id").agg(
            (F.min("listen_time") - gap).alias("since"),
            (F.max("listen_time") + gap).alias("until"),
        )
        time_filter = build_span_filter(
            compute_day_spans(plays), SESSION_GAP, "session_start", "session_end"
        )
        overlaps = (col("session_end") >= col("since")) & (
            col("session_start") <= col("until")
        )
        candidates = self.versions.read(
            lambda df: lookup(
                df.filter(time_filter), bounds, "user_id", "left_semi", overlaps
            )
        )
        return candidates.filter(col("plays") > 0)


class ListenerTotals(StreamJob):
    """Maintain each listener's play count, exact distinct track count, first and last listen times, and last track.

    Each batch updates only the listeners with new plays.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.ledger = PlayLedger(spark, f"{root}/plays")
        self.tracks = KeyedTable(spark, f"{root}/tracks", ["user_id", "track_id"])
        self.totals = KeyedTable(spark, f"{root}/totals", ["user_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_plays = self.ledger.admit(drop_null_rows(batch, PLAY_KEY), batch_id)
        new_tracks = self.tracks.add_keys(new_plays, batch_id).select(
            "user_id", lit(1).alias("distinct_tracks")
        )
        increments = new_plays.select(
            "user_id",
            lit(1).alias("plays"),
            col("listen_time").alias("first_listen"),
            col("listen_time").alias("last_listen"),
            col("track_id").alias("last_track_id"),
        )
        agg_exprs = [
            F.sum("plays").alias("plays"),
            F.sum("distinct_tracks").alias("distinct_tracks"),
            F.min("first_listen").alias("first_listen"),
            F.max("last_listen").alias("last_listen"),
            F.max(struct("last_listen", "last_track_id"))["last_track_id"].alias(
                "last_track_id"
            ),
        ]
        self.totals.accumulate(
            increments.unionByName(new_tracks, allowMissingColumns=True),
            agg_exprs,
            batch_id,
        )


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a data folder's plays through :class:`ListeningSessions` and return all sessions, including open ones."""
    job = ListeningSessions(spark, create_scratch_dir(spark, "sessions").path)
    replay(job, read_table(spark, data_dir, "streams"))
    return job.sessions()


def stream_listener_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a data folder's plays through :class:`ListenerTotals` and return the totals per listener."""
    job = ListenerTotals(spark, create_scratch_dir(spark, "listener-totals").path)
    replay(job, read_table(spark, data_dir, "streams"))
    return job.totals.read()
