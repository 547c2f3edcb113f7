"""Synthetic edge-case rows: boundary values, ties, extreme values and malformed text."""

import random
from datetime import date, datetime, timedelta

MAX_ID = 2**63 - 1
MICROSECOND = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)

# The last two values sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
GENRES = ["", "Café", "Café", "café ", "～", "\U0001f3b5"]
TRACKS = ["", "a", "A", "b,c", "～", "\U0001f3b5"]
LISTENERS = [0, -1, 1, 2, 3, MAX_ID]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "streams": _streams(),
        "relay_streams": _streams(),
        "users": _users(),
        "songs": _songs(),
        "user_updates": _user_updates(),
        "song_updates": _song_updates(),
        "stream_lines": _stream_lines(),
        "status_writes": _status_writes(),
    }


def _users() -> list[tuple]:
    return [
        (user_id, "", 9 + i, [None, "", "de"][i % 3], date(2025, 6, 1 + i))
        for i, user_id in enumerate(LISTENERS)
    ] + [
        (1, "", 11, None, None),
        (1, None, 1, "aa", date(1999, 1, 1)),
        (4, "a", 0, "de", None),
        (4, "b", 50, "de", None),
        (5, None, None, None, None),
        (None, None, None, None, None),
    ]


def _songs() -> list[tuple]:
    durations_ms = [1, 29_999, 30_000, 200_000, 43_200_000, 90_000_000]
    return [
        (track_id, "same", genre, duration_ms)
        for track_id, genre, duration_ms in zip(TRACKS, GENRES, durations_ms)
    ] + [
        ("a", None, "", 5),
        ("a", "same", None, 5),
        ("silent", "a", "x", 0),
        ("silent", "b", "x", 10),
        ("never played", None, "unheard", 10),
        (None, None, None, None),
    ]


def _streams() -> list[tuple]:
    rng = random.Random(7)
    gaps = [
        timedelta(),
        MICROSECOND,
        timedelta(seconds=30) - MICROSECOND,
        timedelta(seconds=30),
        HALF_HOUR,
        HALF_HOUR + MICROSECOND,
        DAY,
    ]
    delays = [timedelta(), -MICROSECOND, timedelta(seconds=1.5), DAY, DAY + MICROSECOND]
    rows = []
    for user_id in [*LISTENERS, 4, 5, 6]:
        listen_time = datetime(2025, 6, 10, 23, 30)
        for _ in range(60):
            listen_time += rng.choice(gaps)
            play = (user_id, rng.choice([*TRACKS, "silent", "unlisted"]), listen_time)
            rows += [
                (*play, listen_time + rng.choice(delays))
                for _ in range(rng.choice([1, 1, 3]))
            ]

    noon = datetime(2025, 6, 3, 12)
    arrived_at = datetime(2025, 6, 20)
    rows += [(1, "", noon + timedelta(seconds=i), arrived_at) for i in range(50)]
    rows += [(2, "", noon + timedelta(seconds=i // 2), arrived_at) for i in range(98)]
    rows += [(3, "～", noon, arrived_at), (3, "～", noon + MICROSECOND, arrived_at)]
    # Cover the Unix epoch and the DST gap and overlap in the test session's time zone.
    for listen_time in (
        datetime(1970, 1, 1) - MICROSECOND,
        datetime(2025, 3, 9, 1, 50),
        datetime(2024, 11, 3, 0, 50),
    ):
        rows += [
            (0, TRACKS[i], listen_time + i * HALF_HOUR, arrived_at) for i in range(5)
        ]
    return (
        rows
        + [(None, None, None, arrived_at)] * 3
        + [(1, "a", None, arrived_at), (1, "a", None, arrived_at + DAY)]
    )


def _user_updates() -> list[tuple]:
    noon = datetime(2025, 6, 12, 12)
    return [
        (1, "z", -1, None, None, noon),
        (1, None, 30, "de", None, noon + DAY),
        (4, "b", 20, None, None, noon),
        (4, "b", 20, "de", None, noon),
        (4, "a", 0, "de", None, noon - MICROSECOND),
        (6, "", 1, None, None, noon),
        (None, "nobody", 1, None, None, noon),
    ]


def _song_updates() -> list[tuple]:
    noon = datetime(2025, 6, 3, 12)
    return [
        ("", "same", "early", 2, noon + timedelta(seconds=10)),
        ("", "same", "muted", 0, noon + timedelta(seconds=20)),
        ("", None, "tie", 3, noon + timedelta(seconds=30)),
        ("", "same", "winner", 4, noon + timedelta(seconds=30)),
        ("", "same", None, 5, noon + timedelta(seconds=40)),
        ("unlisted", "new", "x", 7, datetime(2025, 6, 14)),
        ("silent", "a", "x", 8, datetime(1969, 1, 1)),
    ]


def _stream_lines() -> list[tuple]:
    partition_dir = "raw/streams/year=2025/month=06/day=28"
    header = "user_id,track_id,listen_time"
    play = "1,a,2025-06-28 10:00:00"
    quoted_play = '+2,"b,c","2025-03-09 02:30:00"'
    files = {
        f"{partition_dir}/stream_data_a b+%.csv": [
            header,
            play,
            header,
            header,
            " ",
            ",",
            quoted_play,
            None,
        ],
        f"{partition_dir}/stream_data_quoted.csv": [
            '"track_id",,"listen_time",user_id,user_id, x',
            '"say ""hi""",1,,-1,2,3',
        ],
        f"{partition_dir}/stream_data_limits.csv": [
            header,
            f"{MAX_ID},A,2025-06-28 24:00:00",
            f"{MAX_ID + 1},A,",
        ],
        f"{partition_dir}/stream_data_blank.csv": ["", header, play],
        f"{partition_dir}/stream_data_null.csv": [None, play],
        f"{partition_dir}/stream_data_foreign.csv": [
            "who,what",
            "1,a",
            "who,what",
            header,
        ],
        f"{partition_dir}/deeper/stream_data_nested.csv": [header, play],
        f"{partition_dir}/other.csv": [header, play],
        "raw/streams/year=2025/month=02/day=30/stream_data_impossible.csv": [
            header,
            play,
        ],
        "raw/streams/2025/06/28/any name.csv": [
            "listen_time,user_id",
            "soon,x",
            "soon,x",
            "",
            "listen_time,user_id",
        ],
        "raw/streams/2025/06/28/stream_data_blank.csv": ["", play],
        "raw/streams/2025/06/28/stream_data_headless.csv": [play, play, header, play],
        "raw/streams/2025/02/29/stream_data_leap.csv": [header, play],
    }
    return [
        (path, line_number, line)
        for path, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _status_writes() -> list[tuple]:
    noon = datetime(2025, 1, 1, 12)
    payloads = [
        '{"status": "FAILED"} and more',
        '{"status": "FAILED"},0]',
        '{"status": 1}',
        '[{"status": "SUCCESS"}]',
        '{"message": "no status"}',
        ' {"status": "", "message": null} ',
        '{"status": "FAILED", "message": "tab\\t\\u00e9"}',
        "null",
    ]
    return [
        (f"odd_{i}_status_2025-01-01.json", noon, payload)
        for i, payload in enumerate(payloads)
    ] + [
        ("a/tie_status_2025-01-01.json", noon, None),
        ("b/tie_status_2025-01-01.json", noon, '{"status": "FAILED"}'),
        ("a/tie_status_2025-01-01.json", noon, '{"status": "FAILED"}'),
        ("a/tie_status_2025-01-01.json", noon, '{"status": "SUCCESS"}'),
        ("status/metrics_status_2025-02-30.json", noon, '{"status": "SUCCESS"}'),
        ("status/metrics_STATUS_2025-01-01.json", noon, '{"status": "SUCCESS"}'),
    ]
