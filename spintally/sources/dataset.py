"""Read a data folder that holds each input table as ``<name>.parquet``."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spintally.operators.dedup import (
    distinct_plays,
    quarantined_dimension_rows,
    valid_dimension_rows,
)
from spintally.operators.playlog import PlayLog
from spintally.operators.quality import drop_null_rows
from spintally.operators.validation import prepare_input
from spintally.schemas import PLAY_KEY, SONGS, TABLE_SCHEMAS, USERS, InputSpec
from spintally.scratch import materialize
from spintally.session import run_concurrently


@dataclass(frozen=True)
class Dimensions:
    """Valid users and songs, cleaned and materialized once for jobs that join many batches against them.

    Each table's quarantined ``rejects`` are computed only if a job reads them.
    """

    users: DataFrame
    songs: DataFrame
    rejects: dict[str, DataFrame]

    @classmethod
    def clean(cls, users: DataFrame, songs: DataFrame) -> "Dimensions":
        tables = [
            (prepare_input(users, USERS), USERS),
            (prepare_input(songs, SONGS), SONGS),
        ]
        write_tasks = [
            partial(materialize, valid_dimension_rows(df, spec), spec.name)
            for df, spec in tables
        ]
        rejects = {
            spec.name: quarantined_dimension_rows(df, spec) for df, spec in tables
        }
        return cls(*run_concurrently(users.sparkSession, *write_tasks), rejects)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_clean_dimension(
    spark: SparkSession, data_dir: str, spec: InputSpec
) -> DataFrame:
    """Read a dimension table with one valid row per user or song, for joining to plays."""
    return valid_dimension_rows(read_table(spark, data_dir, spec.name), spec)


def read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plays with non-null keys, without deduplicating. Sufficient for results that duplicates cannot affect."""
    return drop_null_rows(read_table(spark, data_dir, "streams"), PLAY_KEY)


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete, deduplicated plays, including those with an unknown user or song."""
    return distinct_plays(read_table(spark, data_dir, "streams"))


def read_play_log(spark: SparkSession, data_dir: str) -> PlayLog:
    return PlayLog.of(
        *(read_table(spark, data_dir, name) for name in ("streams", "users", "songs"))
    )


def read_valid_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated plays enriched with their song, user and ``listen_date``."""
    return read_play_log(spark, data_dir).valid()


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    return Dimensions.clean(
        *(spark.read.parquet(table_path(data_dir, name)) for name in ("users", "songs"))
    )
