"""Validate raw plays, users and songs, producing valid plays and rejected rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from spintally.folders import OwnFolder
from spintally.functions.names import quoted, rename_conflicting_columns
from spintally.operators.dedup import (
    dedup_events,
    quarantined_dimension_rows,
    valid_dimension_rows,
)
from spintally.operators.joins import join_songs, join_users
from spintally.operators.matching import join_play_dimensions
from spintally.operators.quality import (
    drop_null_rows,
    has_positive_values,
    is_complete,
    keep_positive_rows,
    require_columns,
    row_counts,
)
from spintally.schemas import PLAY_KEY, SONGS, STREAMS, USERS, InputSpec

# Validation outcome of a deduplicated play.
VERDICT_COLUMN = "_verdict"
INCOMPLETE, LOST, NONPOSITIVE, VALID = VERDICTS = (
    "incomplete",
    "lost",
    "nonpositive",
    "valid",
)
MATCHED_VERDICTS = (NONPOSITIVE, VALID)

# Maps each reject set of plays to the verdict routed to it.
PLAY_REJECTS = {"streams": INCOMPLETE, "joined": NONPOSITIVE}

_RESERVED_COLUMNS = (*STREAMS.columns, *SONGS.columns, *USERS.columns, "processed_date")
_NUMERIC_COLUMNS = ("user_age", "duration_ms")


def prepare_input(df: DataFrame, spec: InputSpec) -> DataFrame:
    """Check for required columns and prefix extra columns that would collide with those of the validated table.

    String ages and durations are cast to numbers. Unparseable values become null, so their rows are quarantined.
    """
    require_columns(df, spec.columns, spec.name)
    for column, dtype in df.dtypes:
        if dtype == "string" and column in _NUMERIC_COLUMNS and column in spec.columns:
            df = df.withColumn(column, col(column).try_cast(spec.types[column]))
    extra_columns = [column for column in df.columns if column not in spec.columns]
    return rename_conflicting_columns(
        df, extra_columns, _RESERVED_COLUMNS, f"{spec.name.removesuffix('s')}_"
    )


def enrich_plays(plays: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Join deduplicated ``plays`` to songs and users and keep the valid rows. Both dimensions must be cleaned first."""
    return keep_positive_rows(
        join_users(join_songs(drop_null_rows(plays, PLAY_KEY), songs), users)
    )


@dataclass(frozen=True)
class ClassifiedPlays:
    """Deduplicated plays with their song, user and verdict. If ``rows`` is lazy, each subset recomputes the joins."""

    rows: DataFrame
    play_columns: list[str]

    def having(self, verdict: str) -> DataFrame:
        """Return the plays with the given verdict. Unmatched plays keep only their original columns."""
        filtered = self.rows.filter(col(VERDICT_COLUMN) == verdict).drop(VERDICT_COLUMN)
        return (
            filtered
            if verdict in MATCHED_VERDICTS
            else filtered.select(*map(quoted, self.play_columns))
        )


def classify_plays(
    plays: DataFrame, users: DataFrame, songs: DataFrame
) -> ClassifiedPlays:
    """Assign a verdict to each deduplicated play in one pass. ``users`` and ``songs`` must contain only valid rows."""
    return _assign_verdicts(
        join_users(join_songs(plays, songs, "left"), users, "left"), plays.columns
    )


def classify_play_log(
    streams: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    bucket_dir: OwnFolder | None = None,
) -> ClassifiedPlays:
    """Deduplicate and classify a stored play log. See :func:`join_play_dimensions` for the bucket directory."""
    return _assign_verdicts(
        join_play_dimensions(streams, users, songs, "left", bucket_dir),
        dedup_events(streams).columns,
    )


@dataclass(frozen=True)
class ValidationResult:
    """Classified plays and the rejected rows of the ``users`` and ``songs`` tables."""

    plays: ClassifiedPlays
    dimension_rejects: dict[str, DataFrame]

    @property
    def validated(self) -> DataFrame:
        return self.plays.having(VALID)

    @property
    def rejects(self) -> dict[str, DataFrame]:
        """The four reject sets. Plays with an unknown or rejected user or song (``LOST``) appear in none of them."""
        return self.dimension_rejects | {
            name: self.plays.having(verdict) for name, verdict in PLAY_REJECTS.items()
        }

    def sizes(self) -> DataFrame:
        """Return the ``row_count`` of the validated table and of each reject set, scanning the plays once."""
        verdicts = {"validated": VALID, **PLAY_REJECTS}
        counts = self.plays.rows.agg(
            *(
                count_if(col(VERDICT_COLUMN) == verdicts[name]).alias(name)
                for name in verdicts
            )
        )
        return counts.unpivot([], list(verdicts), "table_name", "row_count").union(
            row_counts(self.dimension_rejects)
        )


def validate(
    streams: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    bucket_dir: OwnFolder | None = None,
) -> ValidationResult:
    """Validate, deduplicate and join the three raw tables. Extra columns are preserved.

    Jobs that persist the plays should pass a :func:`bucket_space`, which greatly reduces disk usage on large logs.
    """
    streams = prepare_input(streams, STREAMS)
    users = prepare_input(users, USERS)
    songs = prepare_input(songs, SONGS)
    streams = _align_join_key_type(
        _align_join_key_type(streams, users, "user_id"), songs, "track_id"
    )
    classified = classify_play_log(
        streams,
        valid_dimension_rows(users, USERS),
        valid_dimension_rows(songs, SONGS),
        bucket_dir,
    )
    return ValidationResult(
        classified,
        {
            USERS.name: quarantined_dimension_rows(users, USERS),
            SONGS.name: quarantined_dimension_rows(songs, SONGS),
        },
    )


def _assign_verdicts(joined: DataFrame, play_columns: list[str]) -> ClassifiedPlays:
    verdict = (
        when(~is_complete(PLAY_KEY), INCOMPLETE)
        .when(~is_complete(["duration_ms", "user_age"]), LOST)
        .when(has_positive_values(), VALID)
        .otherwise(NONPOSITIVE)
    )
    return ClassifiedPlays(joined.withColumn(VERDICT_COLUMN, verdict), play_columns)


def _align_join_key_type(
    streams: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Cast ``key`` to the dimension's type if only one side is a string, so a malformed ID cannot fail the join."""
    source_type = dict(streams.dtypes)[key]
    target_type = dict(dimension.dtypes)[key]
    if source_type == target_type or "string" not in (source_type, target_type):
        return streams
    return streams.withColumn(key, col(key).try_cast(target_type))
