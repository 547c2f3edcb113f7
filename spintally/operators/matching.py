"""Enrich plays with all song and user columns, redistributing a large log only once.

Shuffle joins move the plays twice, row by row, the second time with their song columns. A large log is instead
written once, as a Parquet table bucketed by track, and the matching songs and users are co-located with each bucket.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    size,
    when,
)

from spintally.folders import OwnFolder
from spintally.functions.names import quoted
from spintally.operators.dedup import dedup_events
from spintally.operators.joins import join_songs, join_users, prefix_conflicting_columns
from spintally.operators.spread import Spread, estimate_task_count
from spintally.schemas import PLAY_KEY
from spintally.session import compact_writer, run_concurrently, scoped_settings

# Below this range, shuffling is faster. Above it, bucketing creates too many files (one per task and bucket).
MIN_BUCKETED_PLAYS = 10_000_000
MAX_BUCKETED_PLAYS = 500_000_000
PLAYS_PER_BUCKET = 1_000_000

_BUCKET = "_play_bucket"
_BUCKETS_PER_USER_TASK = 4


@contextmanager
def bucket_space(spark: SparkSession, parent: str) -> Iterator[OwnFolder]:
    """Yield a hidden staging folder for :func:`join_play_dimensions`. Its result is only readable within the block."""
    bucketed_join_conf = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    with OwnFolder(spark, parent, "_buckets") as folder, scoped_settings(
        spark, bucketed_join_conf
    ):
        yield folder


def join_play_dimensions(
    streams: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    how: str = "inner",
    space: OwnFolder | None = None,
) -> DataFrame:
    """Deduplicate ``streams`` and join each play to its song and user. ``how`` is ``inner`` or ``left``.

    Given a :func:`bucket_space`, a large log is eagerly bucketed there. ``streams`` should be a plain scan.
    """
    track_stats = Spread.of(streams, "track_id")
    key_types_match = (
        streams.select("track_id").dtypes == songs.select("track_id").dtypes
    )
    if (
        space is None
        or not key_types_match
        or not MIN_BUCKETED_PLAYS <= track_stats.rows <= MAX_BUCKETED_PLAYS
    ):
        return join_users(
            join_songs(streams, songs, how, dedup_events, track_stats), users, how
        )

    columns = list(dedup_events(streams).columns)
    songs = prefix_conflicting_columns(songs, columns, "track_id", "song_")
    columns += songs.drop("track_id").columns
    users = prefix_conflicting_columns(users, columns, "user_id", "user_")
    columns += users.drop("user_id").columns

    buckets = _Buckets(
        space, estimate_task_count(space.spark, track_stats.rows, PLAYS_PER_BUCKET)
    )
    is_hot = track_stats.is_hot()
    track_bucket = buckets.label("track_id")
    # To avoid skew, deduplicate a hot track's plays, spread them over all buckets and replicate its song to each.
    plays = streams.filter(~is_hot).unionByName(dedup_events(streams.filter(is_hot)))
    play_bucket = when(is_hot, buckets.label(*PLAY_KEY)).otherwise(track_bucket)
    song_bucket = explode(when(is_hot, buckets.labels).otherwise(array(track_bucket)))
    bucketed_plays, bucketed_songs = run_concurrently(
        space.spark,
        lambda: buckets.store(plays.withColumn(_BUCKET, play_bucket)),
        lambda: buckets.store(songs.withColumn(_BUCKET, song_bucket)),
    )

    num_tasks = ceil(buckets.count / _BUCKETS_PER_USER_TASK)
    user_bucket_pairs = (
        bucketed_plays.select(_BUCKET, "user_id")
        .distinct()
        .repartition(num_tasks, "user_id")
    )
    buckets_by_user = user_bucket_pairs.groupBy("user_id").agg(
        collect_list(_BUCKET).alias(_BUCKET)
    )
    matched_users = buckets_by_user.join(
        users.repartition(num_tasks, "user_id").hint("merge"), "user_id"
    )
    bucketed_users = buckets.store(matched_users.withColumn(_BUCKET, explode(_BUCKET)))

    # A bucket has no more users than plays, so they fit in a hash table. Songs are unbounded, so use sort-merge.
    return (
        dedup_events(bucketed_plays, by=[_BUCKET])
        .join(bucketed_songs.hint("merge"), [_BUCKET, "track_id"], how)
        .join(bucketed_users.hint("shuffle_hash"), [_BUCKET, "user_id"], how)
        .select(*map(quoted, columns))
    )


class _Buckets:
    """Identically bucketed tables that Spark can group and join without a shuffle."""

    def __init__(self, space: OwnFolder, num_buckets: int):
        self.space, self.count = space, num_buckets
        # Spark hashes the bucket column, so consecutive labels would collide in some buckets and leave others empty.
        candidates = space.spark.range(32 * num_buckets).select(col("id").cast("int"))
        label_per_bucket = candidates.groupBy(pmod(F.hash("id"), lit(num_buckets))).agg(
            F.min("id")
        )
        self.labels = lit(sorted(label for _, label in label_per_bucket.collect()))

    def label(self, *keys: str) -> Column:
        return get(self.labels, pmod(F.hash(*keys), size(self.labels)))

    def store(self, rows: DataFrame) -> DataFrame:
        """Write labelled rows as a bucketed table and read it back. The catalog entry is dropped before returning."""
        spark = self.space.spark
        name = f"spintally_buckets_{uuid4().hex}"
        try:
            compact_writer(rows).bucketBy(self.count, _BUCKET).saveAsTable(
                name, "parquet", path=self.space.at(name)
            )
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
