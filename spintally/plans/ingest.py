"""Ingestion jobs for raw files: CSV plays in the landing zone, and Parquet directories with corrupt files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spintally.session import run_concurrently
from spintally.sinks.status import SUCCESS, SUCCESS_NO_DATA, JobOutcome, StatusLog
from spintally.sinks.table import Table
from spintally.sources.landing import (
    DATE_COLUMNS,
    LANDED_SCHEMA,
    CsvFiles,
    list_date_folders,
    folder_numbers,
    scan_lines,
)
from spintally.sources.parquet import report_scan, scan_parquet_tolerant

JOB = "ingest"
SALVAGE_JOB = "salvage"

REJECTED_FILES_SCHEMA = "file_uri string, missing_columns array<string>, record_count bigint, year int, month int, day int"


class LandedTables:
    """Tables of typed plays and of files rejected for missing columns, both partitioned like the landing zone."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.plays = Table(spark, f"{root}/plays", DATE_COLUMNS, LANDED_SCHEMA)
        self.refused = Table(
            spark, f"{root}/refused_files", DATE_COLUMNS, REJECTED_FILES_SCHEMA
        )
        self.status = StatusLog(spark, f"{root}/status")


def run_ingest(
    landing_root: str,
    tables: LandedTables,
    run_date: date,
    first: date | None = None,
    last: date | None = None,
) -> JobOutcome:
    """Parse the CSV plays in all date folders, or those from ``first`` to ``last``, and overwrite their partitions.

    The source files already group rows by date, so they are written without a shuffle.
    """

    def run_job() -> JobOutcome:
        folders = list_date_folders(tables.spark, landing_root, first, last)
        csv_files = CsvFiles.of(scan_lines(tables.spark, landing_root, folders))

        def overwrite(table: Table, df: DataFrame) -> int:
            return table.replace_partitions(
                df, map(folder_numbers, folders), cluster=False
            )

        play_count, rejected_count = run_concurrently(
            tables.spark,
            lambda: overwrite(tables.plays, csv_files.plays()),
            lambda: overwrite(tables.refused, csv_files.refused()),
        )
        message = f"{play_count} rows read; {rejected_count} refused files are named in {tables.refused.root.path}"
        return JobOutcome(
            SUCCESS if play_count else SUCCESS_NO_DATA,
            message,
            play_count,
            counts={"refused_files": rejected_count},
        )

    return tables.status.run(JOB, run_date, run_job)


def salvage_parquet(
    spark: SparkSession, root: str, schema: str, status: StatusLog, run_date: date
) -> DataFrame:
    """Return all rows from the readable Parquet files under ``root`` and record how many files yielded no rows."""
    df = scan_parquet_tolerant(spark, root, schema)

    def run_job() -> JobOutcome:
        scan = report_scan(df)
        message = f"{scan.row_count} rows read; {scan.files_without_rows} of {scan.files} files gave none"
        counts = {"files": scan.files, "files_without_rows": scan.files_without_rows}
        return JobOutcome(
            SUCCESS if scan.row_count else SUCCESS_NO_DATA,
            message,
            scan.row_count,
            counts=counts,
        )

    status.run(SALVAGE_JOB, run_date, run_job)
    return df
