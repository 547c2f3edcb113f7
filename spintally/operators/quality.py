"""Schema and row-level data quality checks that separate valid rows from quarantined ones."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table} lacks required columns: {', '.join(missing)}")
        self.table = table
        self.missing = missing


def require_columns(rows: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """Return ``rows``, or raise if any required column is missing. Names are case-sensitive; no data is read."""
    actual_columns = rows.columns
    missing = [column for column in required if column not in actual_columns]
    if missing:
        raise MissingColumnsError(table, missing)
    return rows


def is_complete(columns: Iterable[str]) -> Column:
    """Build a predicate that is true if none of ``columns`` is null. Empty strings count as present."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def drop_null_rows(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return rows.filter(is_complete(columns))


def reject_null_rows(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return rows.filter(~is_complete(columns))


def has_positive_values() -> Column:
    """Build a predicate that is true if an enriched play has a positive track duration and user age."""
    return (col("duration_ms") > 0) & (col("user_age") > 0)


def keep_positive_rows(enriched_plays: DataFrame) -> DataFrame:
    return enriched_plays.filter(has_positive_values())


def reject_nonpositive_rows(enriched_plays: DataFrame) -> DataFrame:
    return enriched_plays.filter(~has_positive_values())


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (table_name, row_count) row per table, computed in a single job."""
    row_count = count("*").alias("row_count")
    counts = (
        rows.select(lit(name).alias("table_name"), row_count)
        for name, rows in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def has_data(rows: DataFrame) -> bool:
    """Return whether there is data to process. False for missing files, zero-byte files and empty tables."""
    return bool(rows.columns) and not rows.isEmpty()
