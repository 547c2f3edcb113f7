"""Merge-on-read keyed tables for frequent small upserts.

An upsert appends only the changed rows as the delta folder ``change=N``, with ``_version`` N on each row. For this
library and any other reader, a key's current row is the one with the highest version. Periodically an upsert compacts
the table by writing a full snapshot instead, after which earlier folders are no longer read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from spintally.folders import Folder, OwnFolder
from spintally.functions.names import quoted
from spintally.sources.parquet import create_empty_dataframe

VERSION_COLUMN = "_version"

# Compact from the lower folder count if the deltas are at least as large as the snapshot, and always at the higher.
FOLD_AFTER, FOLD_AT_THE_LATEST = 16, 512

_WHOLE = "_WHOLE"


class KeyedTable:
    """A table at ``root`` with one current row per non-null ``keys``. Each version is committed atomically."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = Folder(spark, root)
        self.keys = list(keys)
        self._schema: StructType | None = None
        self._own: list[OwnFolder] = []

    def version(self) -> int:
        """Return the latest version, or -1 if there is none."""
        latest_folder = self.root.last("change=*")
        return int(latest_folder.partition("=")[2]) if latest_folder else -1

    def is_pending(self, version: int) -> bool:
        latest_version = self.version()
        if version < latest_version:
            raise RuntimeError(
                f"{self.root.path} is past batch {version}: the checkpoint is not its own"
            )
        return version > latest_version

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows. ``prefilter`` runs pre-shuffle and must keep all later versions of a row it keeps."""
        folders = self._folders()
        rows = prefilter(self._scan(folders))
        return (self._latest(rows) if len(folders) > 1 else rows).drop(VERSION_COLUMN)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        return self.read(
            lambda rows: rows.join(
                keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        )

    def changed_in(self, version: int) -> DataFrame:
        return (
            self._scan([_version_folder_name(version)])
            .filter(col(VERSION_COLUMN) == version)
            .drop(VERSION_COLUMN)
        )

    def reset(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing ``rows`` as a full snapshot at the next version."""
        version = self.version() + 1
        self._write(_with_version(rows, version), version, is_whole=True)

    def upsert(
        self, rows: DataFrame, version: int, retain: Column | None = None
    ) -> None:
        """Upsert ``rows`` by key, unless this version is already committed.

        Rows that do not satisfy ``retain`` are dropped at the next compaction.
        """
        if not self.is_pending(version):
            return
        folders = self._folders()
        changes_df = _with_version(rows, version)
        if self._is_worth_folding(folders):
            snapshot_df = self._latest(self._scan(folders).unionByName(changes_df))
            self._write(
                snapshot_df if retain is None else snapshot_df.filter(retain),
                version,
                is_whole=True,
            )
        else:
            self._write(changes_df, version, is_whole=not folders)

    def accumulate(
        self,
        rows: DataFrame,
        agg_exprs: Sequence[Column],
        version: int,
        retain: Column | None = None,
    ) -> None:
        """Apply ``agg_exprs`` to ``rows`` and the current rows for their keys, then upsert the result."""
        if self.version() >= 0:
            rows = rows.unionByName(self.rows_of(rows))
        self.upsert(rows.groupBy(*self.keys).agg(*agg_exprs), version, retain)

    def add_keys(self, rows: DataFrame, version: int) -> DataFrame:
        """Use the table as a set: store the keys of ``rows`` and return those not present in any earlier version."""
        keys_df = rows.select(*self.keys).distinct()
        if folders := self._folders():
            keys_df = keys_df.join(
                self._scan(folders).join(keys_df, self.keys, "left_semi"),
                self.keys,
                "left_anti",
            )
        self.upsert(keys_df, version)
        return self.changed_in(version)

    def _folders(self) -> list[str]:
        """Return the latest snapshot folder and the delta folders after it."""
        folders = self.root.glob("change=*")
        snapshot_indices = (
            i
            for i in reversed(range(len(folders)))
            if self.root.has(f"{folders[i]}/{_WHOLE}")
        )
        return folders[next(snapshot_indices, 0) :]

    def _is_worth_folding(self, folders: list[str]) -> bool:
        if len(folders) < FOLD_AFTER:
            return False
        snapshot_size, *delta_sizes = map(self.root.size, folders)
        return sum(delta_sizes) >= snapshot_size or len(folders) >= FOLD_AT_THE_LATEST

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_struct = struct(*map(quoted, rows.drop(*self.keys).columns))
        latest_df = rows.groupBy(*self.keys).agg(
            max_by(value_struct, VERSION_COLUMN).alias("latest")
        )
        return latest_df.select(*self.keys, "latest.*")

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self.spark, StructType())
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*map(self.root.at, folders))

    def _write(self, rows: DataFrame, version: int, is_whole: bool) -> None:
        with OwnFolder(self.spark, self.root.path, "_staging") as staging:
            rows.write.parquet(staging.at("rows"))
            if is_whole:
                staging.write_text(f"rows/{_WHOLE}", "")
            version_folder = staging.hand_over(
                "rows", self.root, _version_folder_name(version)
            )
        while is_whole and self._own:
            self._own.pop().remove()
        self._own.append(version_folder)
        self._schema = rows.schema


def _with_version(rows: DataFrame, version: int) -> DataFrame:
    return rows.withColumn(VERSION_COLUMN, lit(version).cast("long"))


def _version_folder_name(version: int) -> str:
    return f"change={version:09d}"
