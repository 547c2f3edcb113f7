"""Ingest raw CSV play files as they arrive in the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from spintally.plans.ingest import LandedTables
from spintally.session import run_concurrently
from spintally.sinks.batches import BatchLog
from spintally.sources.landing import (
    DATE_FOLDER_GLOB,
    LINE_END,
    PLAY_FILE_GLOB,
    CsvFiles,
    select_lines_with_metadata,
)
from spintally.streaming.runtime import UNLIMITED_FILE_AGE, StreamJob


def ingest_arriving_files(
    spark: SparkSession, landing_root: str, **options: str
) -> DataFrame:
    """Read the landing folder as a text stream, discovering new date partitions and late files in existing ones.

    Pass ``maxBytesPerTrigger`` to process a backlog in batches of bounded size.
    """
    reader = spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, lineSep=LINE_END, **options
    )
    return reader.text(
        f"{landing_root}/{DATE_FOLDER_GLOB}",
        pathGlobFilter=PLAY_FILE_GLOB,
        recursiveFileLookup=True,
    )


class IngestFiles(StreamJob):
    """Append the typed rows of each landed file exactly once, and record the files rejected for missing columns."""

    def __init__(self, landed_tables: LandedTables):
        super().__init__(landed_tables.spark)
        self.landed = landed_tables

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return select_lines_with_metadata(stream_df)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        csv_files = CsvFiles.of(batch)
        with csv_files.described.folder:
            run_concurrently(
                self.spark,
                lambda: BatchLog(self.landed.plays).append(
                    csv_files.plays(), batch_id, cluster=False
                ),
                lambda: BatchLog(self.landed.refused).append(
                    csv_files.refused(), batch_id
                ),
            )
