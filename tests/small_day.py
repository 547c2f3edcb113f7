"""A synthetic one-day dataset of 23 play rows with hand-calculated expected results."""

from datetime import date, datetime

RUN_DATE = date(2024, 6, 25)
ARRIVED = datetime(2024, 6, 25, 16, 0)


def at(hour: int, minute: int) -> datetime:
    return datetime(2024, 6, 25, hour, minute)


USERS = [
    (1, "Ana", 30, "PT", date(2023, 1, 1)),
    (1, "Ana", 30, "PT", date(2023, 1, 1)),
    (2, "Bo", 25, None, None),
    (3, "Cy", 41, "US", date(2023, 3, 1)),
    (4, None, 22, "US", date(2023, 4, 1)),
    (5, "Di", None, "GH", date(2023, 5, 1)),
    (6, "Ed", 0, "GH", date(2023, 6, 1)),
    (None, "Fi", 33, "FR", date(2023, 7, 1)),
    (None, "Gus", 34, "FR", date(2023, 8, 1)),
]

SONGS = [
    ("T1", "Echo", "rock", 100),
    ("T1", "Echo", "rock", 100),
    ("T2", "Echo", "rock", 200),
    ("T3", None, "rock", 300),
    ("T4", "Dune", "rock", 400),
    ("T5", "Mist", "jazz", 500),
    ("T6", "Glow", "pop", 600),
    ("T7", "Reed", "folk", 700),
    ("T8", "Iron", "metal", 800),
    ("T9", "Warm", "soul", 900),
    ("T10", "Zero", "pop", 0),
    ("T11", "Lost", None, 100),
    ("T12", "Open", "pop", None),
]

VALID_PLAYS = [
    (1, "T1", at(10, 0)),
    (1, "T1", at(10, 5)),
    (2, "T1", datetime(2024, 6, 24, 23, 59, 59)),
    (2, "T2", at(11, 0)),
    (3, "T2", at(11, 5)),
    (3, "T3", at(11, 10)),
    (1, "T4", at(11, 15)),
    (1, "T5", at(12, 0)),
    (1, "T5", at(12, 10)),
    (2, "T6", at(13, 0)),
    (2, "T7", at(13, 10)),
    (3, "T8", at(13, 20)),
    (3, "T9", at(13, 30)),
]
NONPOSITIVE_PLAYS = [(1, "T10", at(14, 0)), (6, "T1", at(14, 10))]
UNMATCHED_PLAYS = [
    (4, "T1", at(14, 20)),
    (1, "T11", at(14, 30)),
    (99, "T1", at(14, 40)),
    (1, "T99", at(14, 50)),
]
INCOMPLETE_PLAYS = [(None, "T1", at(15, 0)), (1, None, at(15, 10)), (1, "T1", None)]
DUPLICATE_PLAYS = VALID_PLAYS[:1]

STREAMS = [
    (*play, ARRIVED)
    for play in VALID_PLAYS
    + NONPOSITIVE_PLAYS
    + UNMATCHED_PLAYS
    + INCOMPLETE_PLAYS
    + DUPLICATE_PLAYS
]

GENRE_METRICS = [
    ("folk", 1, 1, 700, 700.0),
    ("jazz", 2, 1, 1000, 1000.0),
    ("metal", 1, 1, 800, 800.0),
    ("pop", 1, 1, 600, 600.0),
    ("rock", 7, 3, 1400, 1400 / 3),
    ("soul", 1, 1, 900, 900.0),
]
TOP_SONGS = [
    ("folk", "Reed", 1, 1),
    ("jazz", "Mist", 2, 1),
    ("metal", "Iron", 1, 1),
    ("pop", "Glow", 1, 1),
    ("rock", "Echo", 3, 1),
    ("rock", "Echo", 2, 2),
    ("rock", None, 1, 3),
    ("soul", "Warm", 1, 1),
]
TOP_GENRES = [
    ("rock", 7, 1),
    ("jazz", 2, 2),
    ("folk", 1, 3),
    ("metal", 1, 4),
    ("pop", 1, 5),
]
