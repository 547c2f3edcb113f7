"""Estimate key skew so that plays can be partitioned into tasks of bounded size."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, grouping_id, lit

# Tasks are sized by row count. Spark would use compressed bytes, which underestimate the size of similar rows.
MIN_PLAYS_PER_TASK = 10_000
MAX_PLAYS_PER_TASK = 500_000

# Fraction of rows sampled to estimate row counts. It only affects partitioning, never the results.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1024


def estimate_task_count(
    spark: SparkSession, row_count: float, max_rows: int = MAX_PLAYS_PER_TASK
) -> int:
    """Return a task count that allows at most ``max_rows`` per task and uses every core unless the input is small."""
    return max(
        1,
        ceil(row_count / max_rows),
        min(
            spark.sparkContext.defaultParallelism, ceil(row_count / MIN_PLAYS_PER_TASK)
        ),
    )


@dataclass(frozen=True)
class Spread:
    """Skew statistics for ``key``: ``hot`` values that could each fill a task, and estimated hot and total rows."""

    key: str
    hot: list
    hot_rows: float
    rows: float

    @classmethod
    def of(cls, plays: DataFrame, key: str) -> "Spread":
        top_counts = (
            plays.select(key)
            .sample(_SAMPLE_FRACTION, seed=0)
            .rollup(key)
            .agg(
                grouping_id().alias("is_total"),
                (count("*") / _SAMPLE_FRACTION).alias("rows"),
            )
            .filter(col("rows") >= MIN_PLAYS_PER_TASK)
            .orderBy(desc("rows"))
            .take(_MAX_HOT_KEYS + 1)
        )
        hot_counts = {row[key]: row.rows for row in top_counts if not row.is_total}
        return cls(
            key,
            list(hot_counts),
            sum(hot_counts.values()),
            sum(row.rows for row in top_counts if row.is_total),
        )

    @property
    def other_rows(self) -> float:
        return self.rows - self.hot_rows

    def is_hot(self) -> Column:
        is_hot_key = coalesce(
            col(self.key).isin([value for value in self.hot if value is not None]),
            lit(False),
        )
        return is_hot_key | col(self.key).isNull() if None in self.hot else is_hot_key
