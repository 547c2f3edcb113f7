"""Convert loosely typed metric records into items for a key-value store."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    map_filter,
    nullif,
    when,
)

ITEM_KEY = ("metric_date", "track_genre")
COUNT_COLUMNS = ("listen_count", "unique_listeners", "total_listening_time_ms")
AVERAGE_COLUMN = "avg_listening_time_per_user_ms"
ITEM_COLUMNS = (*ITEM_KEY, *COUNT_COLUMNS, AVERAGE_COLUMN)
ITEM_SCHEMA = (
    "metric_date string, track_genre string, listen_count bigint, unique_listeners bigint, "
    "total_listening_time_ms bigint, avg_listening_time_per_user_ms decimal(38,18)"
)

LOADED, FAILED = "loaded", "failed"


def average_to_decimal(average: Column) -> Column:
    """Cast to decimal via string to preserve the printed digits. Returns 0 if missing and null if non-numeric."""
    return _text_or_zero(average).try_cast("decimal(38,18)")


def count_to_integer(count: Column) -> Column:
    """Truncate to a bigint. Returns 0 if the value is missing, and null if it is non-numeric or overflows 64 bits."""
    return _text_or_zero(count).try_cast("decimal(38,18)").try_cast("bigint")


def coerce_serving_item(records: DataFrame, run_date: date) -> DataFrame:
    """Convert records to items and add ``problem``: the validation error, or null if the item is valid.

    A missing date defaults to the run date, and a null or absent measure defaults to 0. An item without a genre has
    no key, and one with an unconvertible measure would publish a wrong value; both fail without affecting other items.
    """
    input_columns = records.columns

    def string_or_null(name: str) -> Column:
        return (
            col(name).cast("string")
            if name in input_columns
            else lit(None).cast("string")
        )

    items = records.select(
        coalesce(
            nullif(string_or_null("metric_date"), lit("")), lit(run_date.isoformat())
        ).alias("metric_date"),
        string_or_null("track_genre").alias("track_genre"),
        *(count_to_integer(string_or_null(name)).alias(name) for name in COUNT_COLUMNS),
        average_to_decimal(string_or_null(AVERAGE_COLUMN)).alias(AVERAGE_COLUMN),
    )
    failure_reason = when(
        col("track_genre").isNull() | (col("track_genre") == ""), "no genre"
    )
    for name in (*COUNT_COLUMNS, AVERAGE_COLUMN):
        failure_reason = failure_reason.when(
            col(name).isNull(), f"unconvertible {name}"
        )
    return items.withColumn("problem", failure_reason)


def prune_empty_attributes(items: DataFrame) -> DataFrame:
    """Add ``attributes``: the item as a string map without null or empty values. Zeros are kept."""
    map_args = (
        expr for name in ITEM_COLUMNS for expr in (lit(name), col(name).cast("string"))
    )
    return items.withColumn(
        "attributes", map_filter(create_map(*map_args), lambda _, value: value != "")
    )


def with_outcome(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "outcome", when(col("problem").isNull(), LOADED).otherwise(FAILED)
    )


def load_outcome_summary(outcomes: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate per-item outcomes into one row with the ``loaded`` and ``failed`` counts and the overall ``status``."""
    loaded, failed = col("loaded"), col("failed")
    status = (
        when(loaded + failed == 0, "SUCCESS_NO_DATA")
        .when(failed == 0, "SUCCESS")
        .when(loaded > 0, "PARTIAL_SUCCESS")
        .otherwise("FAILED")
    )
    counts = [
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in (LOADED, FAILED)
    ]
    return outcomes.agg(*counts, *extra_aggregates).withColumn("status", status)


def _text_or_zero(value: Column) -> Column:
    return coalesce(nullif(value.cast("string"), lit("")), lit("0"))
