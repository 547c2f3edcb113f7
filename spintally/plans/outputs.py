"""The tables that a daily run writes under its output root."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from spintally.schemas import SONGS, STREAMS, USERS
from spintally.scratch import create_scratch_dir
from spintally.sinks.lock import RunLock
from spintally.sinks.serving import SEND_RESULT_SCHEMA, get_serving_table
from spintally.sinks.status import StatusLog
from spintally.sinks.table import Table

ENRICHED_TYPES = STREAMS.types | SONGS.types | USERS.types
_ENRICHED_SCHEMA = ", ".join(
    f"{column} {dtype}" for column, dtype in ENRICHED_TYPES.items()
)

# The minimum schema of each reject set.
REJECT_SCHEMAS = {
    "users": USERS.ddl,
    "songs": SONGS.ddl,
    "streams": STREAMS.ddl,
    "joined": _ENRICHED_SCHEMA,
}

GENRE_METRICS_SCHEMA = (
    "track_genre string, listen_count bigint, unique_listeners bigint, total_listening_time_ms bigint, "
    "avg_listening_time_per_user_ms double, metric_date date"
)
TOP_SONGS_SCHEMA = "metric_date date, track_genre string, track_name string, song_plays bigint, rank int"
TOP_GENRES_SCHEMA = (
    "metric_date date, track_genre string, total_genre_listens bigint, rank int"
)

# Logging callback, invoked with the name of each milestone a run reaches. Any exception it raises fails the stage.
ProgressListener = Callable[[str], None]


def ignore_progress(milestone: str) -> None:
    """No-op progress listener."""


class MetricTables:
    """The three report tables, each partitioned by ``metric_date``."""

    def __init__(self, spark: SparkSession, root: str):
        self.genre_metrics = Table(
            spark, f"{root}/daily_genre_metrics", "metric_date", GENRE_METRICS_SCHEMA
        )
        self.top_songs = Table(
            spark, f"{root}/top_songs_per_genre", "metric_date", TOP_SONGS_SCHEMA
        )
        self.top_genres = Table(
            spark, f"{root}/top_genres", "metric_date", TOP_GENRES_SCHEMA
        )


class Outputs:
    """All outputs of a pipeline run. ``root`` defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or create_scratch_dir(spark, "run").path).rstrip("/")
        self.validated = self._by_processed_date("validated", _ENRICHED_SCHEMA)
        self.rejects = {
            name: self._by_processed_date(f"bad-records/{name}", ddl)
            for name, ddl in REJECT_SCHEMAS.items()
        }
        self.refused_files = self._by_processed_date(
            "bad-records/files", "file_uri string"
        )
        self.archive = self._by_processed_date("archive/validated", _ENRICHED_SCHEMA)
        self.metrics = MetricTables(spark, f"{self.root}/metrics")
        self.serving = get_serving_table(spark, f"{self.root}/serving/genre_metrics")
        self.sent_items = Table(
            spark,
            f"{self.root}/serving/sent_items",
            "run_date",
            f"{SEND_RESULT_SCHEMA}, run_date date",
        )
        self.status = StatusLog(spark, f"{self.root}/status")
        self.lock = RunLock(spark, f"{self.root}/_lock")

    def plays_of(self, run_date: date) -> Table:
        """Return the archive table if the date's plays have been moved there, otherwise the validated table."""
        return (
            self.archive
            if self.archive.has(run_date) and not self.validated.has(run_date)
            else self.validated
        )

    def _by_processed_date(self, name: str, columns_ddl: str) -> Table:
        schema = f"{columns_ddl}, processed_date date"
        return Table(
            self.spark, f"{self.root}/{name}", "processed_date", schema, extensible=True
        )
