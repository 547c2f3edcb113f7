"""Scratch directories on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from spintally.folders import OwnFolder

_open_scopes: list[list[OwnFolder]] = []


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spintally-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> OwnFolder:
    """Allocate a new, empty scratch directory on shared storage."""
    scratch_dir = OwnFolder(spark, get_scratch_root(spark), purpose)
    if _open_scopes:
        _open_scopes[-1].append(scratch_dir)
    return scratch_dir


@contextmanager
def temporary_workspaces() -> Iterator[None]:
    """On exit, delete the scratch directories that this process created inside the block.

    DataFrames are lazily evaluated and may read from these directories, so consume them inside the block.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for scratch_dir in _open_scopes.pop():
            scratch_dir.remove()


@dataclass(frozen=True)
class MaterializedResult:
    """An intermediate result on shared storage, with the metrics observed during the write."""

    rows: DataFrame
    row_count: int
    figures: dict
    folder: OwnFolder


def save(rows: DataFrame, purpose: str, **figures: Column) -> MaterializedResult:
    """Write ``rows`` to Parquet to truncate its lineage, computing the ``figures`` aggregates in the same pass.

    Spark has accurate size statistics for the data it reads back, so it broadcasts the result only if it is small.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, purpose)
    observation = Observation()
    aggregates = [expr.alias(name) for name, expr in figures.items()]
    rows.observe(observation, count("*").alias("row_count"), *aggregates).write.parquet(
        scratch_dir.path
    )
    metrics = dict(observation.get)
    return MaterializedResult(
        spark.read.schema(rows.schema).parquet(scratch_dir.path),
        metrics.pop("row_count"),
        metrics,
        scratch_dir,
    )


@contextmanager
def saved(
    rows: DataFrame, purpose: str, **figures: Column
) -> Iterator[MaterializedResult]:
    """Like :func:`save`, but delete the result when the block exits."""
    result = save(rows, purpose, **figures)
    with result.folder:
        yield result


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage so it can be reused without recomputation."""
    return save(rows, purpose).rows
