"""Read folders of Parquet files written by external systems, which may contain corrupt files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, lit, regexp_extract
from pyspark.sql.types import StructType

from spintally.folders import Folder

TOLERANT_READ_OPTIONS = {"pathGlobFilter": "*.parquet", "ignoreCorruptFiles": "true"}


@dataclass(frozen=True)
class ScanReport:
    """Counts from a tolerant read: rows, ``*.parquet`` files and files that returned no rows."""

    row_count: int
    files: int
    files_without_rows: int


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def scan_dimension_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so missing and extra columns can be detected."""
    return spark.read.parquet(path)


def scan_parquet_tolerant(
    spark: SparkSession, root: str, schema: StructType | str
) -> DataFrame:
    """Recursively read ``*.parquet`` files under ``root``, skipping corrupt ones. A missing folder yields no rows."""
    if not Folder(spark, root).has():
        return create_empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .options(recursiveFileLookup="true", **TOLERANT_READ_OPTIONS)
        .parquet(root)
    )


def report_scan(df: DataFrame) -> ScanReport:
    """Count the rows and skipped files of a file scan, reading only footers and no column data."""
    rows_per_file = df.select(input_file_name().alias("file")).groupBy("file").count()
    row_count, files_with_rows = rows_per_file.agg(F.sum("count"), count("*")).first()
    total_files = file_count(df)
    return ScanReport(row_count or 0, total_files, total_files - files_with_rows)


def partition_value_from_path(df: DataFrame, column: str) -> DataFrame:
    """Extract the distinct ``column=`` partition values, as strings, from the paths of files that return rows."""
    files = df.select(input_file_name().alias("file")).distinct()
    return files.select(
        regexp_extract("file", f".*/{column}=([^/]*)/", 1).alias(column)
    ).distinct()


def file_count(df: DataFrame) -> int:
    """Count a scan's input files, including zero-byte files, without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())
