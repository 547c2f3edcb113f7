"""Derive valid plays directly from raw tables, for reports that need neither rejected rows nor a persisted copy.

When users and songs are too large to broadcast, each join shuffles its whole input. Most reports count by listener
or by song, so they aggregate between the two joins and only the totals pass through the second one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spintally.folders import OwnFolder
from spintally.functions.times import listen_date
from spintally.operators.dedup import dedup_events, valid_dimension_rows
from spintally.operators.joins import join_songs, join_users, join_users_partitioned
from spintally.operators.matching import join_play_dimensions
from spintally.operators.metrics import genre_metrics_from_totals, user_genre_totals
from spintally.operators.quality import drop_null_rows
from spintally.operators.spread import Spread
from spintally.schemas import PLAY_KEY, SONGS, USERS


@dataclass(frozen=True)
class PlayLog:
    """A play log's ``rows`` with non-null keys, its deduplicated ``plays``, and the valid users and songs to join.

    Rows and plays include ``listen_date``. In every method, ``by`` names additional columns of theirs to group by.
    """

    rows: DataFrame
    plays: DataFrame
    users: DataFrame
    songs: DataFrame

    @classmethod
    def of(cls, streams: DataFrame, users: DataFrame, songs: DataFrame) -> "PlayLog":
        complete_rows = drop_null_rows(streams, PLAY_KEY)
        return cls(
            complete_rows.withColumn("listen_date", listen_date()),
            _dated_plays(complete_rows),
            valid_dimension_rows(users, USERS).filter(col("user_age") > 0),
            valid_dimension_rows(songs, SONGS).filter(col("duration_ms") > 0),
        )

    def valid(self) -> DataFrame:
        """Return the deduplicated valid plays, joined to their songs and users."""
        return join_users(
            join_songs(self.rows, self.songs, dedup=_dated_plays), self.users
        )

    def valid_in(self, space: OwnFolder) -> DataFrame:
        """Like :meth:`valid`, for jobs that persist every column. A large log uses a bucketed join in ``space``."""
        enriched_plays = join_play_dimensions(
            self.rows.drop("listen_date"), self.users, self.songs, space=space
        )
        return enriched_plays.withColumn("listen_date", listen_date())

    def per_listener_day(
        self, summarize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate the valid plays with ``summarize``, whose groups must not span listeners or days.

        It runs in the tasks of the user join, which hold a bounded number of plays regardless of the log's size.
        """
        plays_with_songs = join_songs(self.rows, self.songs, dedup=_dated_plays)
        parts = join_users_partitioned(
            plays_with_songs, self.users, Spread.of(self.rows, "user_id"), listen_date()
        )
        return reduce(DataFrame.unionByName, map(summarize, parts))

    def audiences(self, by: Sequence[str] = ()) -> DataFrame:
        """Return distinct (genre, listener) pairs. Play counts are irrelevant, so per-play deduplication is skipped."""
        columns = [*by, "track_genre", "user_id"]
        user_songs = join_songs(
            self.rows.select(*by, "track_id", "user_id"),
            self.songs,
            dedup=lambda rows: rows.distinct(),
        )
        return join_users(user_songs.select(*columns).distinct(), self.users).select(
            *columns
        )

    def listener_totals(
        self, by: Sequence[str] = (), once_per_group: bool = False
    ) -> DataFrame:
        """Aggregate ``plays`` and ``user_total`` per genre and listener, and add the user columns.

        With ``once_per_group``, plays are deduplicated within each group, so one play can count in several groups.
        """
        if once_per_group:
            plays_with_songs = join_songs(
                self.rows.select(*PLAY_KEY, *by),
                self.songs,
                dedup=lambda rows: rows.distinct(),
            )
        else:
            plays_with_songs = join_songs(self.plays, self.songs)
        return join_users(user_genre_totals(plays_with_songs, by), self.users)

    def genre_metrics(
        self, by: Sequence[str] = (), once_per_group: bool = False
    ) -> DataFrame:
        """Compute play count, exact unique listeners, total time and time per listener for each genre."""
        return genre_metrics_from_totals(self.listener_totals(by, once_per_group), by)

    def song_counts(self, by: Sequence[str] = ()) -> DataFrame:
        """Count ``song_plays`` per played track, and add the song columns."""
        counts = (
            join_users(self.plays, self.users)
            .groupBy(*by, "track_id")
            .agg(count("*").alias("song_plays"))
        )
        return join_songs(counts, self.songs)

    def genre_counts(self, by: Sequence[str] = ()) -> DataFrame:
        """Count the plays of each played genre as ``total_genre_listens``."""
        return (
            self.song_counts(by)
            .groupBy(*by, "track_genre")
            .agg(F.sum("song_plays").alias("total_genre_listens"))
        )


def _dated_plays(rows: DataFrame) -> DataFrame:
    return dedup_events(rows.drop("listen_date")).withColumn(
        "listen_date", listen_date()
    )
