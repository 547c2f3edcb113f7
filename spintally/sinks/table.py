"""Output tables: plain Parquet in Hive-style ``<column>=<value>`` folders, which any engine can read by path.

A new partition is written to a hidden staging folder and renamed into place. An existing one is replaced using dynamic
partition overwrite, so a job can read the same partitions it replaces. A table supports one writer at a time.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, struct
from pyspark.sql.types import StructType

from spintally.folders import Folder, OwnFolder
from spintally.functions.names import quoted
from spintally.session import compact_writer
from spintally.sources.parquet import create_empty_dataframe

# The placeholder for null in partition folder names, and the characters that are percent-encoded in them.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


@dataclass(frozen=True)
class _WrittenPartition:
    """A partition written by this run, with its file schema (``columns``) and its fingerprint at write time."""

    folder: OwnFolder
    columns: StructType
    contents: tuple[int, str | None]


class Table:
    """A Parquet table at ``root`` with the declared ``schema``.

    If no schema is given or the table is ``extensible``, the schema is inferred from its files when it has any.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | Sequence[str] = (),
        schema: str | None = None,
        extensible: bool = False,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.partition_by = (
            [partition_by] if isinstance(partition_by, str) else list(partition_by)
        )
        self._ddl = schema
        self._is_fixed = bool(schema) and not extensible
        self._own: dict[str, _WrittenPartition] = {}

    def folder_of(self, partition: object) -> str:
        """Return a partition's folder name. With multiple partition columns, ``partition`` is a tuple."""
        values = partition if isinstance(partition, tuple) else (partition,)
        escaped_values = (
            _NULL_PARTITION if value is None else _escape_partition_value(str(value))
            for value in values
        )
        return "/".join(
            f"{column}={text}"
            for column, text in zip(self.partition_by, escaped_values, strict=True)
        )

    def has(self, partition: object) -> bool:
        return self.root.has(self.folder_of(partition))

    def partitions(self) -> list[str | None]:
        """Return the sorted values of the first partition column as strings."""
        values = (
            unquote(folder.partition("=")[2])
            for folder in self.root.glob(f"{self.partition_by[0]}=*")
        )
        return [None if value == _NULL_PARTITION else value for value in values]

    def read(
        self, partitions: Iterable | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other folder.

        Passing the files' ``schema`` avoids reading their footers to infer it.
        """
        return self.scan(self._existing(partitions), schema)

    def read_as_stored(self, partitions: Iterable, **options: str) -> DataFrame:
        """Like :meth:`read`, but use the schema of the files regardless of the declared schema."""
        names = self._existing(partitions)
        return self.scan(names, self._schema_of_files(names), **options)

    def scan(
        self, names: Sequence[str], schema: StructType | None = None, **options: str
    ) -> DataFrame:
        """Read the given folders or files under the table root."""
        schema = schema or (
            self._declared if self._is_fixed else self._schema_of_files(names)
        )
        if not names:
            return create_empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            basePath=self.root.path, **options
        )
        return reader.parquet(*map(self.root.at, names)).select(
            *map(quoted, schema.names)
        )

    def append(self, rows: DataFrame) -> None:
        compact_writer(self.clustered(rows)).partitionBy(self.partition_by).parquet(
            self.root.path, mode="append"
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table. ``rows`` must not read from it."""
        compact_writer(rows).parquet(self.root.path, mode="overwrite")

    def replace_partition(
        self, rows: DataFrame, partition: object, *metric_exprs: Column
    ) -> dict:
        """Overwrite one partition with ``rows``, without a shuffle. Empty input removes the partition.

        Returns the row count under ``rows`` and the values of ``metric_exprs``, all observed during the write.
        """
        (column,), folder = self.partition_by, self.folder_of(partition)
        observed_df, observation = _observe_metrics(rows.drop(column), *metric_exprs)
        if self.root.has(folder):
            # Spark sorts all rows by a partition column unless it sees a constant, which an observation would hide.
            partition_value = lit(None if partition is None else str(partition)).cast(
                "string"
            )
            self._overwrite_touched(observed_df.withColumn(column, partition_value))
            if (metrics := observation.get)["rows"]:
                self._note_own(
                    OwnFolder.written_anew(self.root, folder), observed_df.schema
                )
            else:
                self._replace_with_nothing(folder)
            return metrics
        with self.staging() as staging:
            compact_writer(observed_df).parquet(staging.at("rows"))
            if (metrics := observation.get)["rows"]:
                self.move_in(staging, "rows", observed_df.schema, partition)
        return metrics

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable = (),
        cluster: bool = True,
        **options,
    ) -> int:
        """Overwrite the partitions present in ``rows``, and clear any of ``partitions`` that receive no rows.

        Returns the row count. Rows are first rebalanced by the partition columns unless ``cluster`` is false.
        """
        stale_folders = set(self._existing(partitions))
        partition_values = struct(
            *(col(column).cast("string") for column in self.partition_by)
        )
        metric_exprs = (
            [collect_set(partition_values).alias("filled")] if stale_folders else []
        )
        observed_df, observation = _observe_metrics(
            self.clustered(rows) if cluster else rows, *metric_exprs
        )
        self._overwrite_touched(observed_df, **options)
        metrics = observation.get
        for folder in stale_folders - set(
            map(self.folder_of, metrics.get("filled", ()))
        ):
            self._replace_with_nothing(folder)
        return metrics["rows"]

    def move_in(
        self, source: OwnFolder, name: str, columns: StructType, partition: object
    ) -> None:
        """Move a subfolder of ``source`` into the table as a new partition, without rewriting its rows."""
        self._note_own(
            source.hand_over(name, self.root, self.folder_of(partition)), columns
        )

    def remove_if_own(self, partition: object) -> bool:
        """Remove a partition only if this run wrote it and it has not been modified since."""
        if owned := self._still_own(self.folder_of(partition)):
            self._own.pop(owned.folder.name).folder.remove()
        return bool(owned)

    def staging(self) -> OwnFolder:
        """Return a new staging folder on the table's file system, hidden from readers."""
        return OwnFolder(self.spark, self.root.path, "_staging")

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by the partition columns. Spark coalesces small partitions and splits large ones."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _overwrite_touched(self, rows: DataFrame, **options: object) -> None:
        writer = compact_writer(rows).options(
            partitionOverwriteMode="dynamic", **options
        )
        writer.partitionBy(self.partition_by).parquet(self.root.path, mode="overwrite")

    def _replace_with_nothing(self, folder: str) -> None:
        """Clear a partition on an empty rerun, which dynamic overwrite ignores. The partitioned write emits no file."""
        writer = create_empty_dataframe(
            self.spark, "nothing int, part int"
        ).write.option("partitionOverwriteMode", "static")
        writer.partitionBy("part").parquet(self.root.at(folder), mode="overwrite")
        OwnFolder.written_anew(self.root, folder).remove()

    def _existing(self, partitions: Iterable | None) -> list[str]:
        names = (
            [""]
            if partitions is None
            else dict.fromkeys(map(self.folder_of, partitions))
        )
        return list(filter(self.root.has, names))

    def _note_own(self, folder: OwnFolder, columns: StructType) -> None:
        self._own[folder.name] = _WrittenPartition(
            folder, columns, _fingerprint_folder(folder)
        )

    def _still_own(self, name: str) -> _WrittenPartition | None:
        owned = self._own.get(name)
        return (
            owned
            if owned and _fingerprint_folder(owned.folder) == owned.contents
            else None
        )

    @cached_property
    def _declared(self) -> StructType:
        return StructType.fromDDL(self._ddl) if self._ddl else StructType()

    def _schema_of_files(self, names: Sequence[str]) -> StructType:
        """Merge the schemas of all readable files. Zero-byte files add no columns; corrupt ones fail later, on read."""
        if self._ddl and len(names) == 1 and (owned := self._still_own(names[0])):
            return StructType(
                [
                    *owned.columns,
                    *(self._declared[column] for column in self.partition_by),
                ]
            )
        reader = self.spark.read.options(
            basePath=self.root.path, mergeSchema=True, ignoreCorruptFiles=True
        )
        try:
            return (
                reader.parquet(*map(self.root.at, names)).schema
                if names
                else self._declared
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self._declared


def _observe_metrics(
    rows: DataFrame, *metric_exprs: Column
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(observation, count("*").alias("rows"), *metric_exprs),
        observation,
    )


def _fingerprint_folder(folder: Folder) -> tuple[int, str | None]:
    """Return the file count and last file name. These detect appends and overwrites, as every write uses new names."""
    return folder.count("*"), folder.last("*")


def _escape_partition_value(value: str) -> str:
    return _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
