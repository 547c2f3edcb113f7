"""Joins of large, skewed fact tables to dimension tables."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, last, lead, max_by, struct

from spintally.functions.names import quoted, rename_conflicting_columns
from spintally.functions.times import time_bucket_index
from spintally.operators.quality import drop_null_rows
from spintally.operators.spread import Spread, estimate_task_count
from spintally.schemas import PLAY_KEY
from spintally.scratch import materialize

# Size limit for explicit broadcast hints, which are only applied to tables whose size has been measured.
BROADCAST_BYTES = 64 * 1024 * 1024

_SONG_BYTES = _USER_BYTES = 1024


def lookup(
    facts: DataFrame,
    keyed: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    keyed_bytes: int | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``keyed``, staying parallel even when ``facts`` is heavily skewed on one key.

    Spark broadcasts ``keyed`` only if its size is under the session's threshold, and otherwise shuffles both sides
    and splits the skewed partitions. Splitting requires the join to have its own shuffles, which a plain
    equality loses as soon as an adjacent aggregate or window uses the same key. A null-safe equality is
    partitioned differently from adjacent operators, so it always keeps them. Null keys still never match, because
    they are removed from ``keyed``.

    Spark learns the size of a computed side only after it has shuffled ``facts`` too. If the size is already known,
    pass it as ``keyed_bytes`` so that a small side is broadcast without that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    right = drop_null_rows(keyed, join_keys).withColumnsRenamed(aliases)
    if (
        keyed_bytes is not None
        and keyed_bytes <= BROADCAST_BYTES
        and _is_broadcast_enabled(facts.sparkSession)
    ):
        right = broadcast(right)
        conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    else:
        conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(right, conditions, how).drop(*aliases.values())


def join_songs(
    plays: DataFrame,
    songs: DataFrame,
    how: str = "inner",
    dedup: Callable[[DataFrame], DataFrame] | None = None,
    track_stats: Spread | None = None,
) -> DataFrame:
    """Join plays to songs. Conflicting song columns get the prefix ``song_``.

    With ``dedup``, an aggregation whose keys include ``track_id``, this is equivalent to joining ``dedup(plays)``,
    but both steps share one shuffle by track. Hot tracks would skew that shuffle, so their plays are deduplicated
    separately and their songs are broadcast. ``plays`` is then read up to three times, so it should be a plain scan.
    Passing its precomputed key distribution as ``track_stats`` saves one read.
    """
    left = dedup(plays) if dedup else plays
    songs = prefix_conflicting_columns(songs, left.columns, "track_id", "song_")
    if not dedup:
        return lookup(plays, songs, "track_id", how)

    track_stats = track_stats or Spread.of(plays, "track_id")
    hot_keys = track_stats.hot
    is_hot = track_stats.is_hot()
    hot_tasks, cold_tasks = (
        estimate_task_count(plays.sparkSession, n)
        for n in (track_stats.hot_rows, track_stats.other_rows)
    )
    cold_joined = (
        dedup(plays.filter(~is_hot).repartition(cold_tasks, "track_id"))
        .join(songs.repartition(cold_tasks, "track_id"), "track_id", how)
        .select(*map(quoted, [*left.columns, *songs.drop("track_id").columns]))
    )
    if not hot_keys:
        return cold_joined
    hot_plays = dedup(plays.filter(is_hot)).repartition(
        hot_tasks, *(key for key in PLAY_KEY if key in left.columns)
    )
    return cold_joined.union(
        lookup(
            hot_plays,
            songs.filter(is_hot),
            "track_id",
            how,
            keyed_bytes=len(hot_keys) * _SONG_BYTES,
        )
    )


def join_users(plays: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Join plays to users. Conflicting user columns get the prefix ``user_``."""
    return lookup(
        plays,
        prefix_conflicting_columns(users, plays.columns, "user_id", "user_"),
        "user_id",
        how,
    )


def join_users_partitioned(
    plays: DataFrame, users: DataFrame, user_stats: Spread, split_key: Column
) -> list[DataFrame]:
    """Return the rows of :func:`join_users` in parts that can be grouped by user and ``split_key`` without a shuffle.

    Partitions are sized by play count. Plays are partitioned by user, and those of hot users also by ``split_key``.
    """
    spark = plays.sparkSession
    is_hot = user_stats.is_hot()
    users = prefix_conflicting_columns(users, plays.columns, "user_id", "user_")
    num_tasks = estimate_task_count(spark, user_stats.other_rows)
    cold_joined = (
        plays.filter(~is_hot)
        .repartition(num_tasks, "user_id")
        .join(users.repartition(num_tasks, "user_id"), "user_id")
    )
    if not user_stats.hot:
        return [cold_joined]
    hot_joined = lookup(
        plays.filter(is_hot),
        users.filter(is_hot),
        "user_id",
        keyed_bytes=len(user_stats.hot) * _USER_BYTES,
    )
    return [
        cold_joined,
        hot_joined.repartition(
            estimate_task_count(spark, user_stats.hot_rows), "user_id", split_key
        ),
    ]


def lookup_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    period: timedelta = timedelta(days=1),
    raw_facts: DataFrame | None = None,
) -> DataFrame:
    """As-of join that adds ``version``: a struct of the key's attributes in effect at ``time_col``, or null if none.

    ``versions`` holds one row per key and ``valid_from_col``; the latest at or before ``time_col`` applies. Time is
    bucketed into periods, and the opening version is forward-filled into each period in which a key has facts. A fact
    is then compared only with that version and the changes within its own period, so the facts of a hot key are never
    sorted together.

    Finding those periods takes an extra pass. It uses ``raw_facts`` if given: a superset that is cheaper to read.
    """
    attributes = struct(
        *(column for column in versions.columns if column not in (key, valid_from_col))
    )
    bucketed_facts = facts.withColumn("_period", time_bucket_index(time_col, period))
    changes = versions.select(
        key,
        time_bucket_index(valid_from_col, period).alias("_period"),
        col(valid_from_col).alias("_from"),
        attributes.alias("version"),
    )

    fact_periods = (facts if raw_facts is None else raw_facts).select(
        key, time_bucket_index(time_col, period).alias("_period")
    )
    required_periods = lookup(
        fact_periods.distinct(), versions.select(key).distinct(), key
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_versions = (
        changes.unionByName(required_periods, allowMissingColumns=True)
        .groupBy(key, "_period")
        .agg(max_by("version", "_from").alias("closing"))
        .select(
            key,
            "_period",
            last("closing", ignorenulls=True).over(preceding_window).alias("version"),
        )
        .filter(col("version").isNotNull())
    )

    valid_until = lead("_from").over(
        Window.partitionBy(key, "_period").orderBy(col("_from").asc_nulls_first())
    )
    intervals = materialize(
        changes.unionByName(opening_versions, allowMissingColumns=True).withColumn(
            "_until", valid_until
        ),
        "spans",
    )
    has_started = col("_from").isNull() | (col("_from") <= col(time_col))
    not_ended = col("_until").isNull() | (col(time_col) < col("_until"))
    return lookup(
        bucketed_facts, intervals, [key, "_period"], "left", has_started & not_ended
    ).drop("_period", "_from", "_until")


def prefix_conflicting_columns(
    dimension: DataFrame, existing_columns: Sequence[str], key: str, prefix: str
) -> DataFrame:
    """Add ``prefix`` to every non-key column of ``dimension`` that conflicts with ``existing_columns``."""
    return rename_conflicting_columns(
        dimension,
        [column for column in dimension.columns if column != key],
        existing_columns,
        prefix,
    )


def _is_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
