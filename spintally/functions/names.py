"""Quoting and conflict resolution for column names that come from source data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Return a reference to the column ``name``, quoted so that it may contain dots or spaces."""
    return col(quote_identifier(name))


def rename_conflicting_columns(
    df: DataFrame, columns: Sequence[str], reserved: Sequence[str], prefix: str
) -> DataFrame:
    """Prepend ``prefix`` to any of ``columns`` found in ``reserved`` (case-insensitive) until the name is unique."""
    reserved_lower = {name.lower() for name in reserved}
    used_lower = reserved_lower | {name.lower() for name in df.columns}
    renames = {}
    for column in columns:
        if column.lower() in reserved_lower:
            name = prefix + column
            while name.lower() in used_lower:
                name = prefix + name
            used_lower.add(name.lower())
            renames[column] = name
    return df.withColumnsRenamed(renames) if renames else df
