"""Read-only queries for each step of the validation job."""

from pyspark.sql import DataFrame, SparkSession

from spintally.operators import dedup, joins, quality
from spintally.operators.validation import validate
from spintally.plans.validation import ENRICHED_COLUMNS
from spintally.schemas import SONGS, STREAMS, USERS
from spintally.sources.catalog import scan_catalog_table
from spintally.sources.dataset import (
    read_plays,
    read_table,
    read_clean_dimension,
    table_path,
)
from spintally.sources.inputs import register_inputs
from spintally.sources.parquet import scan_dimension_parquet


def catalog_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw plays from the catalog table."""
    return scan_catalog_table(spark, register_inputs(spark, data_dir).streams)


def stored_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw songs with the schema inferred from their files."""
    return scan_dimension_parquet(spark, table_path(data_dir, SONGS.name))


def checked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw users and validate that the required columns are present."""
    users = scan_dimension_parquet(spark, table_path(data_dir, USERS.name))
    return quality.require_columns(users, USERS.columns, USERS.name)


def deduplicated_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs deduplicated by track ID, before the null check."""
    return dedup.dedup_dimension(read_table(spark, data_dir, SONGS.name), SONGS)


def deduplicated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated plays, keeping the earliest arrival of each, before the null check."""
    return dedup.dedup_events(read_table(spark, data_dir, STREAMS.name))


def incomplete_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays rejected for a null in a mandatory column."""
    return quality.reject_null_rows(
        deduplicated_plays(spark, data_dir), STREAMS.mandatory
    )


def complete_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays with no nulls in mandatory columns."""
    return quality.drop_null_rows(
        deduplicated_plays(spark, data_dir), STREAMS.mandatory
    )


def plays_with_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the complete plays to the cleaned song dimension, dropping unmatched plays."""
    return joins.join_songs(
        read_plays(spark, data_dir), read_clean_dimension(spark, data_dir, SONGS)
    )


def plays_with_songs_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the complete plays to the cleaned song and user dimensions, dropping unmatched plays."""
    enriched_df = joins.join_users(
        plays_with_songs(spark, data_dir), read_clean_dimension(spark, data_dir, USERS)
    )
    return enriched_df.select(*ENRICHED_COLUMNS)


def positive_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated plays: enriched plays with a positive track duration and user age."""
    return quality.keep_positive_rows(plays_with_songs_and_users(spark, data_dir))


def nonpositive_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched plays rejected for a non-positive track duration or user age."""
    return quality.reject_nonpositive_rows(plays_with_songs_and_users(spark, data_dir))


def validation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run validation and return the row counts of the validated table and each reject set."""
    return validate(
        *(read_table(spark, data_dir, spec.name) for spec in (STREAMS, USERS, SONGS))
    ).sizes()
