"""Deterministic deduplication: the retained row does not depend on row order or partitioning.

Deduplication is implemented as an aggregation, so each task removes its own duplicates before the shuffle. Even a
key with billions of duplicates shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from spintally.functions.names import quoted
from spintally.operators.quality import drop_null_rows, is_complete, reject_null_rows
from spintally.schemas import PLAY_KEY, InputSpec


def min_row(rows: DataFrame, columns: Sequence[str], *order_by: Column) -> Column:
    """Build an aggregate for the minimum struct of ``columns``, by ``order_by`` and then each column, nulls last."""
    dtypes = dict(rows.dtypes)
    sortable_columns = [
        name
        for name in columns
        if "map<" not in dtypes[name] and "variant" not in dtypes[name]
    ]
    sort_fields = {f"_first_by_{i}": value for i, value in enumerate(order_by)}
    for i, name in enumerate(sortable_columns):
        column = quoted(name)
        sort_fields |= {f"_is_null_{i}": column.isNull(), name: column}
    sort_key = struct(*(value.alias(name) for name, value in sort_fields.items()))
    if len(sortable_columns) < len(columns):
        return min_by(struct(*map(quoted, columns)), sort_key)
    # The sort key already contains every value, so nothing else has to be shuffled.
    return F.min(sort_key).dropFields(
        *(name for name in sort_fields if name not in columns)
    )


def dedup_dimension(rows: DataFrame, spec: InputSpec) -> DataFrame:
    """Keep one row per key, including null keys. Prefer rows with all mandatory values, then take the minimum."""
    declared_columns = [column for column in spec.columns if column not in spec.key]
    extra_columns = [column for column in rows.columns if column not in spec.columns]
    preferred_row = min_row(
        rows, declared_columns + extra_columns, ~is_complete(spec.mandatory)
    )
    return (
        rows.groupBy(*spec.key)
        .agg(preferred_row.alias("kept"))
        .select(*spec.key, "kept.*")
    )


def valid_dimension_rows(rows: DataFrame, spec: InputSpec) -> DataFrame:
    """Return the minimum complete row per key, for joining to plays. The null filter is pushed down to the scan."""
    return dedup_dimension(drop_null_rows(rows, spec.mandatory), spec)


def quarantined_dimension_rows(rows: DataFrame, spec: InputSpec) -> DataFrame:
    """Return the rows to quarantine: the minimum row of each key that has no complete row.

    For complete rows, only the keys are shuffled.
    """
    valid_keys = drop_null_rows(rows, spec.mandatory).select(*spec.key).distinct()
    return dedup_dimension(reject_null_rows(rows, spec.mandatory), spec).join(
        valid_keys, list(spec.key), "left_anti"
    )


def dedup_events(streams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per play, treating nulls as equal. Non-key columns come from the earliest-arriving duplicate.

    ``by`` names columns that are identical across duplicates. Input already partitioned by them needs no shuffle.
    """
    keys = [*by, *PLAY_KEY]
    extra_columns = sorted(
        (column for column in streams.columns if column not in keys),
        key=lambda c: c != "arrived_at",
    )
    if not extra_columns:
        return streams.select(*keys).distinct()
    grouped = streams.groupBy(*keys)
    if extra_columns == ["arrived_at"]:
        # The minimum of a fixed-width column uses a hash aggregate, whereas a struct forces a sort aggregate.
        return grouped.agg(F.min("arrived_at").alias("arrived_at"))
    return grouped.agg(min_row(streams, extra_columns).alias("kept")).select(
        *keys, "kept.*"
    )


def distinct_plays(streams: DataFrame) -> DataFrame:
    """Each complete (user_id, track_id, listen_time) once."""
    return drop_null_rows(streams, PLAY_KEY).select(*PLAY_KEY).distinct()
