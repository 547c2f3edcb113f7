"""Directory operations and small text file I/O on any Hadoop-compatible file system. Not used to read table data."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which PyArrow can resolve on any node regardless of its default file system."""
        qualified_uri = (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )
        return re.sub("^s3[an]:", "s3:", qualified_uri)

    def at(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def has(self, name: str = "") -> bool:
        return self._fs.exists(self._hadoop_path(self.at(name)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names matching ``pattern``, or an empty list if the directory does not exist."""
        return [
            self._name(file_status, pattern) for file_status in self._matches(pattern)
        ]

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching ``pattern``, or None if nothing matches."""
        matches = self._matches(pattern)
        return self._name(matches[len(matches) - 1], pattern) if len(matches) else None

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the files under ``name``."""
        return self._fs.getContentSummary(self._hadoop_path(self.at(name))).getLength()

    def modified(self, name: str) -> float:
        """Return the file's modification time in seconds since the Unix epoch."""
        return (
            self._fs.getFileStatus(
                self._hadoop_path(self.at(name))
            ).getModificationTime()
            / 1000
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self.at(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._hadoop_path(self.at(name)), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._hadoop_path(self.at(name)))

    def take(self, source: str, name: str) -> bool:
        """Move a fully written file or directory to ``name``. Return False without overwriting if the target exists."""
        target = self._hadoop_path(self.at(name))
        if self._fs.exists(target):
            return False
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._hadoop_path(source), target):
            raise OSError(f"could not move {source} to {self.at(name)}")
        return True

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self.at(pattern))) or []

    @staticmethod
    def _name(file_status, pattern: str) -> str:
        return "/".join(
            file_status.getPath().toString().split("/")[-1 - pattern.count("/") :]
        )


class OwnFolder(Folder):
    """A directory created by the current run, usually with a random name. The library can delete only these.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:12]}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    @classmethod
    def written_anew(cls, parent: Folder, name: str) -> "OwnFolder":
        """Wrap the directory ``name``, which this run has just created through a rename or a Spark write."""
        folder = cls(parent.spark, parent.path, name)
        folder.name, folder.path = name, parent.at(name)
        return folder

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def hand_over(self, name: str, target: Folder, new_name: str) -> "OwnFolder":
        """Move the subdirectory ``name`` into ``target`` with a single rename. The current run retains ownership."""
        if not target.take(self.at(name), new_name):
            raise FileExistsError(f"another job has written {target.at(new_name)}")
        return OwnFolder.written_anew(target, new_name)
