"""Append numbered batches to a plain table with exactly-once semantics.

A batch is written to a hidden staging folder. A small commit marker then lists its files, and they are moved into
their partitions. A job that stopped before writing the marker rewrites the batch; one that stopped after it only
finishes the moves. As a result no reader, including a file stream on the table, ever sees a row twice.
"""

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from spintally.folders import OwnFolder
from spintally.session import compact_writer
from spintally.sinks.table import Table

# Renames block on the file system, which is slow on object stores.
MAX_PARALLEL_RENAMES = 16


class BatchLog:
    """Commit log for the consecutively numbered batches of ``table``."""

    def __init__(self, table: Table):
        self.table = table

    def exist(self) -> bool:
        return self.table.root.has("_batches")

    def last(self) -> int:
        """Return the latest batch number, or -1 if there is none. Finishes that batch's interrupted file moves."""
        marker_path = self.table.root.last("_batches/*.json")
        if not marker_path:
            return -1
        batch_number = int(marker_path.removeprefix("_batches/").removesuffix(".json"))
        self._move_files(self._read_marker(batch_number))
        return batch_number

    def is_pending(self, batch_number: int) -> bool:
        """Return whether the batch is uncommitted. For a committed batch, finishes any interrupted file moves."""
        root = self.table.root
        if root.has(_marker_path(batch_number + 1)):
            raise RuntimeError(
                f"{root.path} is past batch {batch_number}: the checkpoint is not its own"
            )
        if not root.has(_marker_path(batch_number)):
            return True
        self._move_files(self._read_marker(batch_number))
        return False

    def append(
        self, df: DataFrame, batch_number: int, cluster: bool = True, **notes: object
    ) -> None:
        """Append ``df`` unless the batch is already committed. ``notes`` are stored in its commit marker."""
        if self.is_pending(batch_number):
            staging = self.table.staging()
            output_df = self.table.clustered(df) if cluster else df
            compact_writer(output_df).partitionBy(self.table.partition_by).parquet(
                staging.path
            )
            self.commit(staging, batch_number, **notes)

    def commit(self, staging: OwnFolder, batch_number: int, **notes: object) -> None:
        """Commit a pending batch whose files are in partition folders under ``staging``."""
        files = staging.glob("*/" * len(self.table.partition_by) + "*.parquet")
        marker = {"staging": staging.name, "files": files, "notes": notes}
        staging.write_text("marker", json.dumps(marker))
        if not self.table.root.take(staging.at("marker"), _marker_path(batch_number)):
            raise RuntimeError(
                f"another job has added batch {batch_number} to {self.table.root.path}"
            )
        self._move_files(marker)
        staging.remove()

    def read(self, batch_numbers: Iterable[int]) -> DataFrame:
        """Read the given batches without listing or opening any other files."""
        return self.table.scan(
            [
                file
                for number in batch_numbers
                for file in self._read_marker(number)["files"]
            ]
        )

    def notes(self, batch_number: int) -> dict:
        return (
            self._read_marker(batch_number)["notes"]
            if self.table.root.has(_marker_path(batch_number))
            else {}
        )

    def _read_marker(self, batch_number: int) -> dict:
        return json.loads(self.table.root.read_text(_marker_path(batch_number)))

    def _move_files(self, marker: dict) -> None:
        root, staging = self.table.root, marker["staging"]

        def move_file(file: str) -> None:
            if root.has(f"{staging}/{file}"):
                root.take(root.at(f"{staging}/{file}"), file)

        if root.has(staging):
            with ThreadPoolExecutor(MAX_PARALLEL_RENAMES) as pool:
                list(pool.map(move_file, marker["files"]))


def _marker_path(batch_number: int) -> str:
    return f"_batches/{batch_number:09d}.json"
