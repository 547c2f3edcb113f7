"""Read CSV play files from the landing folder's ``year=YYYY/month=MM/day=DD`` partitions, each using its own header.

Files are read as text, so large files are split across tasks and a malformed line cannot fail the job. A first pass
aggregates one metadata row per file. The metadata is then joined back to the lines, which avoids shuffling them
unless there are too many files to broadcast.

Lines are delimited by a line feed. Trailing carriage returns and a byte-order mark before the header are stripped.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    col,
    concat_ws,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    size,
    url_decode,
    when,
)

from spintally.folders import Folder
from spintally.functions.csv_fields import (
    field_at,
    parse_header,
    parse_as,
    split_fields,
    strip_trailing_cr,
)
from spintally.functions.times import to_utc_ntz
from spintally.operators.joins import lookup
from spintally.operators.ranking import explode_range
from spintally.schemas import STREAMS
from spintally.scratch import MaterializedResult, save
from spintally.sources.parquet import create_empty_dataframe

LINE_END = "\n"
PLAY_FILE_GLOB = "stream_data_*.csv"
DATE_FOLDER_GLOB = "year=[0-9][0-9][0-9][0-9]/month=[0-9][0-9]/day=[0-9][0-9]"
DATE_COLUMNS = ("year", "month", "day")
LANDED_SCHEMA = f"{STREAMS.ddl}, year int, month int, day int, file_name string, arrived_at timestamp_ntz"

_DATE_PATH_PATTERN = (
    r"/(?:year=)?([0-9]{4})/(?:month=)?([0-9]{2})/(?:day=)?([0-9]{2})/([^/]+)\z"
)
# Maximum number of files to list in an IN filter, which lets the scan skip all other files.
_MAX_NAMED_FILES = 1000
_LINE_SCHEMA = "file_uri string, file_size bigint, modified timestamp, in_first_split boolean, line string"


def folder_numbers(folder: str) -> tuple[int, ...]:
    """Extract the year, month and day from a Hive-style or plain date folder path."""
    return tuple(map(int, re.findall("[0-9]+", folder)))


def folder_date(folder: str) -> date | None:
    """Parse a folder path as a date, returning None if the date is invalid."""
    try:
        return date(*folder_numbers(folder))
    except ValueError:
        return None


def list_date_folders(
    spark: SparkSession, root: str, start: date | None = None, end: date | None = None
) -> list[str]:
    """List the ``year=/month=/day=`` folders under ``root``, optionally from ``start`` to ``end`` inclusive."""
    folders = Folder(spark, root).glob(DATE_FOLDER_GLOB)
    if not (start or end):
        return folders
    folder_dates = {folder: folder_date(folder) for folder in folders}
    return [
        folder
        for folder, day in folder_dates.items()
        if day and (start or day) <= day <= (end or day)
    ]


def select_lines_with_metadata(text_scan: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text scan along with its source file metadata."""
    return text_scan.select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_modification_time").alias("modified"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        strip_trailing_cr(col("value")).alias("line"),
    )


def scan_lines(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    pattern: str = PLAY_FILE_GLOB,
) -> DataFrame:
    """Read the lines of files matching ``pattern`` in the given folders under ``root``."""
    if not folders:
        return create_empty_dataframe(spark, _LINE_SCHEMA)
    paths = [f"{root}/{folder}" for folder in folders]
    return select_lines_with_metadata(
        spark.read.text(
            paths, lineSep=LINE_END, pathGlobFilter=pattern, recursiveFileLookup=True
        )
    )


def with_file_location(files: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and ``file_name`` from ``file_uri``. The date is null outside date folders."""

    def extract_group(group: int) -> Column:
        return regexp_extract("file_uri", _DATE_PATH_PATTERN, group)

    location_cols = {
        name: extract_group(group).try_cast("int")
        for group, name in enumerate(DATE_COLUMNS, 1)
    }
    location_cols["file_name"] = url_decode(
        replace(extract_group(4), lit("+"), lit("%2B"))
    )
    return files.withColumns(location_cols)


def describe_files(lines: DataFrame, file_subset: DataFrame | None = None) -> DataFrame:
    """Return each non-empty file's location, ``header``, ``names``, ``record_count`` and ``header_repeats``.

    Lines that are empty or contain a play column name are grouped by their text. All others share a single group,
    so only a few rows per file are shuffled. If a file starts with one of those other lines, its header is null.
    Pass such files as ``file_subset`` for a second pass that groups every line by its text.
    """
    line, line_count = col("line"), col("copies")
    # A task reads its split in order, so the header is the line with the lowest position in the first split.
    indexed_df = lines.withColumn(
        "position", when(col("in_first_split"), monotonically_increasing_id())
    )
    if file_subset is None:
        is_header_candidate = reduce(
            or_, map(line.contains, STREAMS.columns), line == ""
        )
        indexed_df = indexed_df.withColumn("line", when(is_header_candidate, line))
    else:
        indexed_df = lookup(indexed_df, file_subset, "file_uri", "left_semi")
    files = (
        indexed_df.groupBy("file_uri", "file_size", "modified", "line")
        .agg(
            F.min("position").alias("position"),
            count_if(~line.eqNullSafe("")).alias("copies"),
        )
        .groupBy("file_uri", "file_size", "modified")
        .agg(
            min_by(line, "position").alias("header"),
            greatest(min_by(line_count, "position") - 1, lit(0)).alias(
                "header_repeats"
            ),
            (F.sum(line_count) - least(min_by(line_count, "position"), lit(1))).alias(
                "record_count"
            ),
        )
    )
    return with_file_location(files).withColumn("names", parse_header(col("header")))


def find_missing_columns(
    column_names: Column, required: Sequence[str] = STREAMS.columns
) -> Column:
    return array_sort(array_except(lit(list(required)), column_names))


@dataclass(frozen=True)
class CsvFiles:
    """Raw CSV lines and their materialized per-file metadata."""

    lines: DataFrame
    described: MaterializedResult

    @classmethod
    def of(cls, lines: DataFrame) -> "CsvFiles":
        header = col("header")
        # Estimate the metadata row size: at most two copies of the URI and header, plus per-value overhead.
        row_bytes = 2 * (octet_length("file_uri") + octet_length(header)) + 16 * (
            size("names") + 10
        )
        persist = partial(
            save,
            purpose="file-headers",
            bytes=F.sum(row_bytes),
            unusual=count_if(header.isNull()),
        )
        metadata = persist(describe_files(lines))
        if metadata.figures["unusual"]:
            with metadata.folder:
                rescan_files, rescan_lines = (
                    metadata.rows.filter(header.isNull()).select("file_uri"),
                    lines,
                )
                if metadata.figures["unusual"] <= _MAX_NAMED_FILES:
                    rescan_lines = lines.filter(
                        col("file_uri").isin(
                            [row.file_uri for row in rescan_files.collect()]
                        )
                    )
                rescanned_df = describe_files(rescan_lines, rescan_files)
                metadata = persist(
                    metadata.rows.filter(header.isNotNull()).unionByName(rescanned_df)
                )
        return cls(lines, metadata)

    @property
    def files(self) -> DataFrame:
        """Metadata for files directly inside a date folder. Filtering earlier would parse the path for every line."""
        return self.described.rows.filter(col("year").isNotNull())

    def records(
        self, *file_cols: Column | str, files: DataFrame | None = None
    ) -> DataFrame:
        """Return each non-empty ``line`` after the header with ``file_cols``, optionally limited to ``files``.

        A header repeated later in the file counts as a record. All lines matching the header are filtered out and
        the counted repeats are added back, so the result does not depend on how Spark splits the files on this pass.
        """
        files_df = (self.files if files is None else files).select(
            "file_uri", "header", "header_repeats", *file_cols
        )
        line, header = col("line"), col("header")
        non_empty_df = self.lines.select("file_uri", "line").filter(line != "")
        data_df = lookup(
            non_empty_df,
            files_df,
            "file_uri",
            where=line != header,
            keyed_bytes=self.described.figures["bytes"],
        )
        repeated_headers = (
            explode_range(files_df, "header_repeats", "_copy")
            .drop("_copy")
            .withColumn("line", header)
        )
        return data_df.unionByName(repeated_headers).drop(
            "file_uri", "header", "header_repeats"
        )

    def columns(
        self,
        types: Mapping[str, str],
        *file_cols: Column,
        files: DataFrame | None = None,
        line_as: str | None = None,
    ) -> DataFrame:
        """Parse each record into the columns in ``types``, followed by its file location and ``file_cols``.

        If ``line_as`` is set, append the raw line as a column with that name.
        """
        positions = array(*(array_position("names", name) for name in types)).alias(
            "positions"
        )
        records = self.records(
            positions, *DATE_COLUMNS, "file_name", *file_cols, files=files
        )
        raw_cols = {
            f"_text_{i}": field_at(col("fields"), col("positions")[i])
            for i in range(len(types))
        }
        typed_cols = [
            parse_as(col(raw), dtype).alias(name)
            for raw, (name, dtype) in zip(raw_cols, types.items())
        ]
        split_df = records.withColumn("fields", split_fields(col("line")))
        line_col = [col("line").alias(line_as)] if line_as else []
        return split_df.withColumns(raw_cols).select(
            *typed_cols, *records.drop("line", "positions").columns, *line_col
        )

    def plays(self) -> DataFrame:
        """Return typed rows from files whose header has all three play columns. Unparsable fields are null.

        ``arrived_at`` is the file's modification time, clamped to its partition date in case it was copied in later.
        """
        day_start = concat_ws("-", *DATE_COLUMNS).try_cast("timestamp_ntz")
        day_end = day_start + lit(timedelta(days=1, seconds=-1))
        arrived_at = least(
            greatest(to_utc_ntz(col("modified")), day_start), day_end
        ).alias("arrived_at")
        valid_files = self.files.filter(size(find_missing_columns(col("names"))) == 0)
        return self.columns(STREAMS.types, arrived_at, files=valid_files)

    def refused(self) -> DataFrame:
        """Return the files that fail header validation, with their ``missing_columns``."""
        missing_columns = find_missing_columns(col("names")).alias("missing_columns")
        files = self.files.select(
            "file_uri", missing_columns, "record_count", *DATE_COLUMNS
        )
        return files.filter(size("missing_columns") > 0)


def scan_partitioned_csv(
    spark: SparkSession,
    root: str,
    start: date | None = None,
    end: date | None = None,
    pattern: str = PLAY_FILE_GLOB,
) -> CsvFiles:
    """Scan the play files under ``root``, pruning date partitions by ``start`` and ``end`` if given."""
    return CsvFiles.of(
        scan_lines(spark, root, list_date_folders(spark, root, start, end), pattern)
    )
