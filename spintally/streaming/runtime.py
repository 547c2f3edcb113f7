"""Base class and file source shared by all streaming jobs.

State is stored in tables rather than on executors: see :mod:`spintally.sinks.ledger`. Streaming state does not grow
with history, no watermark drops late plays, and the checkpoint does not fix the partition count. On restart, Spark
replays the unfinished micro-batch with the same batch ID, and each table skips batches it has already committed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spintally.operators.quality import require_columns
from spintally.schemas import PLAY_KEY, TABLE_SCHEMAS

FEED_COLUMNS = (*PLAY_KEY, "arrived_at")
DEFAULT_TRIGGER_INTERVAL = "15 minutes"

# By default, Spark ignores files modified more than a week before the newest file.
UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Base class for jobs that transform the play stream and update stored tables in ``foreachBatch``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan. By default, check for the required play columns before startup and select them."""
        return require_columns(stream_df, FEED_COLUMNS, "streams").select(*FEED_COLUMNS)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the plan's output. Implementations must be idempotent."""

    def start(
        self, stream_df: DataFrame, checkpoint_path: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``. If unset, process the available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.plan(stream_df).writeStream.foreachBatch(self.apply).trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint_path)


def read_play_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = TABLE_SCHEMAS["streams"],
    **options: str
) -> DataFrame:
    """Stream plays from Parquet files under ``folder``, searching recursively and skipping hidden directories."""
    reader = spark.readStream.schema(schema).options(
        maxFileAge=UNLIMITED_FILE_AGE, **options
    )
    return reader.parquet(folder, recursiveFileLookup=True)
