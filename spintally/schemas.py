"""Schemas, keys and constraints for the input tables."""

from dataclasses import dataclass
from datetime import date

# Default report date for standalone queries. Scheduled jobs always pass an explicit date.
DEFAULT_RUN_DATE = date(2025, 6, 25)


@dataclass(frozen=True)
class InputSpec:
    """Expected schema of an input table: column types, key columns and required (non-null) columns."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    mandatory: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


PLAY_KEY = ("user_id", "track_id", "listen_time")

# This sort order keeps repeated values adjacent, so song columns and repeat listeners' columns compress well.
STORAGE_SORT_COLUMNS = ("track_id", "user_id", "listen_time")

STREAMS = InputSpec(
    name="streams",
    types={"user_id": "bigint", "track_id": "string", "listen_time": "timestamp_ntz"},
    key=PLAY_KEY,
    mandatory=PLAY_KEY,
)

USERS = InputSpec(
    name="users",
    types={
        "user_id": "bigint",
        "user_name": "string",
        "user_age": "int",
        "user_country": "string",
        "created_at": "date",
    },
    key=("user_id",),
    mandatory=("user_id", "user_name", "user_age"),
)

SONGS = InputSpec(
    name="songs",
    types={
        "track_id": "string",
        "track_name": "string",
        "track_genre": "string",
        "duration_ms": "bigint",
    },
    key=("track_id",),
    mandatory=("track_id", "track_genre", "duration_ms"),
)

TABLE_SCHEMAS = {
    "streams": f"{STREAMS.ddl}, arrived_at timestamp_ntz",
    "relay_streams": f"{STREAMS.ddl}, arrived_at timestamp_ntz",
    "users": USERS.ddl,
    "songs": SONGS.ddl,
    "user_updates": f"{USERS.ddl}, delivered_at timestamp_ntz",
    "song_updates": f"{SONGS.ddl}, delivered_at timestamp_ntz",
    "stream_lines": "file_path string, line_no bigint, line_text string",
    "status_writes": "file_path string, written_at timestamp_ntz, payload string",
}
