"""Data quality issues in the raw tables and their impact on downstream reports."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collate,
    count,
    count_if,
    explode,
    first,
    grouping,
    lit,
    trim,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from spintally.functions.times import arrival_date
from spintally.operators.quality import is_complete
from spintally.operators.validation import (
    INCOMPLETE,
    LOST,
    NONPOSITIVE,
    VALID,
    VERDICT_COLUMN,
    validate,
)
from spintally.schemas import SONGS, STREAMS, USERS, InputSpec
from spintally.sources.dataset import read_play_log, read_plays, read_table


def reconcile_rows(streams: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Count raw play rows per arrival date in five outcome categories, which sum to ``raw_rows``."""
    classified_plays = validate(streams, users, songs).plays.rows.select(
        arrival_date(), VERDICT_COLUMN
    )
    combined = classified_plays.unionByName(
        streams.select(arrival_date()), allowMissingColumns=True
    )
    raw_count = count_if(col(VERDICT_COLUMN).isNull())
    statuses = {
        "null_rejects": INCOMPLETE,
        "lost_plays": LOST,
        "joined_rejects": NONPOSITIVE,
        "validated": VALID,
    }
    return combined.groupBy("arrival_date").agg(
        raw_count.alias("raw_rows"),
        (raw_count - count(VERDICT_COLUMN)).alias("duplicates"),
        *(
            count_if(col(VERDICT_COLUMN) == status).alias(name)
            for name, status in statuses.items()
        ),
    )


def find_unmatched_keys(
    plays: DataFrame, dimension: DataFrame, spec: InputSpec
) -> DataFrame:
    """Find join keys in deduplicated ``plays`` with no rows, or only quarantined rows, in a raw dimension table."""
    dimension_keys = dimension.groupBy(*spec.key).agg(
        F.max(is_complete(spec.mandatory)).alias("usable")
    )
    reason = when(col("usable").isNull(), "unknown").when(~col("usable"), "quarantined")
    return (
        plays.groupBy(*spec.key)
        .agg(
            count("*").alias("plays"),
            F.min("listen_time").alias("first_listen"),
            F.max("listen_time").alias("last_listen"),
        )
        .join(dimension_keys, list(spec.key), "left")
        .select(
            *_dimension_key_columns(spec),
            reason.alias("reason"),
            "plays",
            "first_listen",
            "last_listen",
        )
        .filter(col("reason").isNotNull())
    )


def find_conflicting_keys(
    plays: DataFrame, dimension: DataFrame, spec: InputSpec
) -> DataFrame:
    """Find keys with conflicting rows in a raw dimension table, along with their differing columns and play counts."""

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | count(column).between(
            1, count("*") - 1
        )

    value_columns = [column for column in spec.columns if column not in spec.key]
    conflicts = array_compact(
        array(*(when(has_conflict(column), column) for column in value_columns))
    )
    play_count = coalesce("count", lit(0)).alias("plays")
    return (
        dimension.filter(is_complete(spec.key))
        .groupBy(*spec.columns)
        .count()
        .groupBy(*spec.key)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            conflicts.alias("differing_columns"),
        )
        .filter(col("versions") > 1)
        .join(plays.groupBy(*spec.key).count(), list(spec.key), "left")
        .select(
            *_dimension_key_columns(spec),
            "row_count",
            "versions",
            "differing_columns",
            play_count,
        )
    )


def find_spelling_variants(genre_counts: DataFrame) -> DataFrame:
    """Find genres that differ only in case, surrounding spaces or Unicode form.

    Each variant is returned with its group's most played spelling and its own share of the group's plays.
    """
    plays = col("total_genre_listens")
    genre_window = Window.partitionBy(collate(trim("track_genre"), "UNICODE_CI"))
    spellings = genre_counts.select(
        first("track_genre")
        .over(genre_window.orderBy(plays.desc(), "track_genre"))
        .alias("usual_spelling"),
        "track_genre",
        plays.alias("listen_count"),
        (plays / F.sum(plays).over(genre_window)).alias("share"),
    )
    return spellings.filter(col("share") < 1)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each column: nulls, empty strings, non-positive integers, exact cardinality and top value frequency.

    Values are counted for all columns in a single scan, preserving each column's data type.
    """
    columns = df.columns

    def any_column_matches(
        data_type: type[DataType], predicate: Callable[[Column], Column]
    ) -> Column:
        conditions = (
            predicate(col(field.name))
            for field in df.schema
            if isinstance(field.dataType, data_type)
        )
        return coalesce(*conditions, lit(False))

    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    value_counts = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(column_name.alias("column_name"), count("*").alias("rows"))
        .select(
            "column_name",
            "rows",
            any_column_matches(
                DataType, lambda value: when(value.isNotNull(), True)
            ).alias("is_set"),
            any_column_matches(StringType, lambda value: value == "").alias("is_empty"),
            any_column_matches(IntegralType, lambda value: value <= 0).alias(
                "is_nonpositive"
            ),
        )
    )
    # Placeholder rows ensure every column appears in the result, even for an empty table.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(columns)).alias("column_name")
    )

    def row_count_if(condition: Column) -> Column:
        return coalesce(when(condition, col("rows")), lit(0))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum(row_count_if(lit(True))).alias("row_count"),
            F.sum(row_count_if(~col("is_set"))).alias("null_count"),
            F.sum(row_count_if(col("is_empty"))).alias("empty_count"),
            F.sum(row_count_if(col("is_nonpositive"))).alias("nonpositive_count"),
            count_if("is_set").alias("distinct_count"),
            F.max(row_count_if(col("is_set"))).alias("top_value_rows"),
        )
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw play rows by outcome: duplicate, incomplete, unmatched in joins, rejected after joins, or valid."""
    return reconcile_rows(
        *(read_table(spark, data_dir, spec.name) for spec in (STREAMS, USERS, SONGS))
    )


def lost_play_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user and track ids whose plays are dropped by the joins without being rejected, with the reason."""
    plays = read_plays(spark, data_dir)
    users, songs = (
        find_unmatched_keys(plays, read_table(spark, data_dir, spec.name), spec)
        for spec in (USERS, SONGS)
    )
    return users.unionByName(songs)


def conflicting_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users and songs with conflicting rows, and how many plays depend on which row deduplication keeps."""
    plays = read_plays(spark, data_dir)
    users, songs = (
        find_conflicting_keys(plays, read_table(spark, data_dir, spec.name), spec)
        for spec in (USERS, SONGS)
    )
    return users.unionByName(songs)


def genre_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants that other reports treat as separate genres."""
    return find_spelling_variants(read_play_log(spark, data_dir).genre_counts())


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the raw plays, users and songs, before any cleaning."""
    profiles = (
        profile_columns(read_table(spark, data_dir, spec.name), spec.name)
        for spec in (STREAMS, USERS, SONGS)
    )
    return reduce(DataFrame.unionByName, profiles)


def _dimension_key_columns(spec: InputSpec) -> list[Column]:
    return [
        lit(spec.name).alias("dimension"),
        col(*spec.key).cast("string").alias("key_value"),
    ]
