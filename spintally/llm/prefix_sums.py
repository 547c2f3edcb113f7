"""Distributed prefix sums that avoid sorting the whole table in a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from spintally.scratch import save


@dataclass(frozen=True)
class PrefixSums:
    """Rows with the exclusive prefix sum of each weight, plus each weight's grand total."""

    rows: DataFrame
    totals: dict[str, int]


def prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, Column]
) -> PrefixSums:
    """Add an exclusive prefix sum column for each named weight, ordered by ``order_by``.

    Rows are range-partitioned. Each partition computes local prefix sums and adds the total of the preceding
    partitions, taken from an offsets table with one row per partition. Range boundaries are sampled, so the
    partitioned data is materialized first to ensure retried tasks see the same ranges.
    """

    def exclusive_sum(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            name
        )

    weighted_df = df.withColumns(
        {name: weight.cast("long") for name, weight in weights.items()}
    )
    partitioned_df = weighted_df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    materialized = save(
        partitioned_df, "ranges", **{name: F.sum(name) for name in weights}
    )

    offsets_df = (
        materialized.rows.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in weights))
        .select(
            "_range",
            *(
                exclusive_sum(name, Window.orderBy("_range")).alias(f"_{name}_offset")
                for name in weights
            ),
        )
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    summed_df = materialized.rows.join(broadcast(offsets_df), "_range").withColumns(
        {
            name: col(f"_{name}_offset") + exclusive_sum(name, partition_window)
            for name in weights
        }
    )
    return PrefixSums(
        summed_df.drop(*offsets_df.columns),
        {name: materialized.figures[name] or 0 for name in weights},
    )
