"""Ranking operators that avoid sorting an entire table or large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from spintally.operators.joins import lookup
from spintally.scratch import materialize


def with_rank(
    df: DataFrame, partition_by: Sequence[str], measure: str, tie_breaker: str
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, ordered by ``measure`` descending, then ``tie_breaker`` ascending."""
    window = Window.partitionBy(*partition_by).orderBy(desc(measure), tie_breaker)
    return df.withColumn("rank", row_number().over(window))


def top_k(
    df: DataFrame, partition_by: Sequence[str], measure: str, tie_breaker: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most ``k`` rows per group,
    regardless of group size.
    """
    return with_rank(df, partition_by, measure, tie_breaker).filter(col("rank") <= k)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the mode of pre-counted values, breaking ties by the smallest value."""
    return F.min(struct(-col(count_col), col(value_col).alias("value")))["value"]


def with_prefix_sum(
    df: DataFrame,
    weight: Column,
    order_by: Sequence[Column],
    output_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each non-null group, ordered by ``order_by``.

    Rows are range-partitioned into similar-sized partitions, regardless of their values. Each partition is summed
    independently, so a group's task only processes one total per partition. Range boundaries are based on sampling,
    so the partitioned data is materialized before use.
    """
    repartitioned = df.withColumn("_weight", weight).repartitionByRange(
        *partition_by, *order_by
    )
    ranges_df = materialize(
        repartitioned.withColumn("_band", spark_partition_id()), "ranges"
    )
    range_keys = [*partition_by, "_band"]

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_weight")

    offsets = (
        ranges_df.groupBy(*range_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *range_keys,
            sum_preceding(Window.partitionBy(*partition_by).orderBy("_band")).alias(
                "_offset"
            )
        )
    )
    local_sums = ranges_df.withColumn(
        output_col, sum_preceding(Window.partitionBy(*range_keys).orderBy(*order_by))
    )
    joined = lookup(local_sums, materialize(offsets, "offsets"), range_keys)
    return joined.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_band", "_weight", "_offset"
    )


def with_distributed_rank(
    df: DataFrame, partition_by: Sequence[str], measure: str, tie_breaker: str
) -> DataFrame:
    """Like :func:`with_rank`, but for fully ranking groups that are too large for a single task."""
    ranked = with_prefix_sum(
        df, lit(1), [desc(measure), col(tie_breaker)], "rank", partition_by
    )
    return ranked.withColumn("rank", (col("rank") + 1).cast("int"))


def with_overall_rank(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add a global rank by ``measure`` descending, computed from value counts. Ties share a rank, as in SQL RANK."""
    value_counts = df.groupBy(measure).agg(count("*").alias("_rows"))
    ranks = with_prefix_sum(value_counts, col("_rows"), [desc(measure)], output_col)
    return lookup(
        df, ranks.select(measure, (col(output_col) + 1).alias(output_col)), measure
    )


def explode_range(
    df: DataFrame, limit_col: str, output_col: str, chunk_size: int = 4096
) -> DataFrame:
    """Repeat each row with ``output_col`` running from 1 to ``limit_col``, capping arrays at ``chunk_size`` items."""
    chunk_starts = sequence(
        lit(1).cast("long"), col(limit_col), lit(chunk_size).cast("long")
    )
    chunk_values = sequence(
        col("_start"), least(col("_start") + chunk_size - 1, col(limit_col))
    )
    chunks = df.filter(col(limit_col) > 0).withColumn("_start", explode(chunk_starts))
    return chunks.withColumn(output_col, explode(chunk_values)).drop("_start")
