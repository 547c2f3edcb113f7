"""Migrate raw files from plain ``YYYY/MM/DD`` folders to Hive-style ``year=/month=/day=`` partitions.

Tasks list and copy the files directly, because Spark's readers skip names that begin with a dot or an
underscore. The landing zone must therefore be on a file system that PyArrow can also access.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    format_string,
    least,
    regexp_replace,
    when,
)

from spintally.folders import Folder
from spintally.operators.ranking import explode_range
from spintally.schemas import STREAMS
from spintally.sources.landing import DATE_COLUMNS, folder_date, scan_partitioned_csv

logger = logging.getLogger(__name__)

PLAIN_DATE_FOLDERS = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
MIGRATED_FILES = "*.migrated-*.csv"

# The split size determines which output file each record goes to, so it must be the same across runs.
PIECE_BYTES = 128 * 1024 * 1024

_BUFFER_BYTES = 1024 * 1024


@dataclass(frozen=True)
class MigrationResult:
    files_written: int
    impossible_folders: list[str]


def migrate_date_layout(spark: SparkSession, root: str) -> MigrationResult:
    """Copy all CSV records from plain date folders to the matching ``year=/month=/day=`` partitions.

    Lines are copied byte for byte under their file's header. Large files are split by byte offset, regardless of
    line content, and copied in parallel. A split's name and content depend only on its source, and existing files
    are never overwritten, so a rerun writes only the missing splits. Copies of hidden files get names visible to
    Spark. Source folders are left in place and ignored by all readers; those with invalid dates are reported.
    """
    landing = Folder(spark, root)
    folders = landing.glob(PLAIN_DATE_FOLDERS)
    invalid_folders = [folder for folder in folders if folder_date(folder) is None]
    for folder in invalid_folders:
        logger.warning("%s/%s is no calendar date and is not migrated", root, folder)

    files = _list_files(landing, [folder for folder in folders if folder_date(folder)])
    csv_files = files.filter(col("name").endswith(".csv")).withColumn(
        "pieces", ceil(col("size") / PIECE_BYTES)
    )
    stem = regexp_replace("name", r"\.csv\z", "")
    date_parts = F.split("folder", "/")
    new_name = when(
        stem.rlike(r"\A[^._]"), format_string("%s.migrated-%d.csv", stem, "piece")
    ).otherwise(format_string("hidden%s.migrated-hidden-%d.csv", stem, "piece"))
    splits = explode_range(csv_files, "pieces", "piece").select(
        concat_ws("/", "folder", "name").alias("source"),
        format_string(
            "year=%s/month=%s/day=%s/%s",
            date_parts[0],
            date_parts[1],
            date_parts[2],
            new_name,
        ).alias("target"),
        ((col("piece") - 1) * PIECE_BYTES).alias("start"),
        least(col("piece") * PIECE_BYTES, "size").alias("end"),
    )
    copy_results = _copy_file_splits(
        landing, splits.repartition(spark.sparkContext.defaultParallelism)
    )
    return MigrationResult(copy_results.filter("is_new").count(), invalid_folders)


def read_migrated_records(spark: SparkSession, root: str) -> DataFrame:
    """Read all migrated records from the partitioned layout, with the play fields as unparsed strings."""
    csv_files = scan_partitioned_csv(spark, root, pattern=MIGRATED_FILES)
    return csv_files.columns(dict.fromkeys(STREAMS.columns, "string")).select(
        *DATE_COLUMNS, *STREAMS.columns
    )


def _list_files(root: Folder, folders: list[str]) -> DataFrame:
    """List the ``folder``, ``name`` and ``size`` of every file in ``folders``, non-recursively."""
    uri = root.uri

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(uri)
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            entries = fs.get_file_info(FileSelector(f"{base}/{folder}"))
            if files := [
                {"folder": folder, "name": e.base_name, "size": e.size}
                for e in entries
                if e.is_file
            ]:
                yield pa.RecordBatch.from_pylist(files)

    folders_df = root.spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    return folders_df.mapInArrow(list_files, "folder string, name string, size long")


def _copy_file_splits(root: Folder, splits: DataFrame) -> DataFrame:
    """Copy to each ``target`` its ``source`` header and the lines that begin in the byte range ``(start, end]``."""
    uri = root.uri

    def find_line_end(file: BufferedReader, offset: int) -> int:
        file.seek(offset)
        while (chunk := file.readline(_BUFFER_BYTES)) and not chunk.endswith(b"\n"):
            pass
        return file.tell()

    def copy_split(source: str, target: str, start: int, end: int) -> bool:
        fs, base = FileSystem.from_uri(uri)
        if fs.get_file_info(f"{base}/{target}").is_file:
            return False
        target_dir = f"{base}/{target.rpartition('/')[0]}"
        temp_path = f"{target_dir}/.{uuid4().hex}"
        fs.create_dir(target_dir)
        with BufferedReader(
            fs.open_input_file(f"{base}/{source}")
        ) as src, fs.open_output_stream(temp_path) as dst:
            for range_start, range_end in (
                (0, find_line_end(src, 0)),
                (find_line_end(src, start), find_line_end(src, end)),
            ):
                src.seek(range_start)
                for offset in range(range_start, range_end, _BUFFER_BYTES):
                    dst.write(src.read(min(_BUFFER_BYTES, range_end - offset)))
        fs.move(temp_path, f"{base}/{target}")
        return True

    def copy_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "is_new": pa.array(
                        [copy_split(**split) for split in batch.to_pylist()], pa.bool_()
                    )
                }
            )

    return splits.mapInArrow(copy_splits, "is_new boolean")
