"""Reference SQL for the queries, in DuckDB's dialect.

Each ``.sql`` file is stored next to the code it describes. The jobs never run them; the tests compare against them.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

# Relations that a statement can reference by file name, each listed after its dependencies.
SHARED_RELATIONS = (
    "operators/distinct_plays",
    "operators/kept_users",
    "operators/kept_songs",
    "operators/usable_users",
    "operators/usable_songs",
    "operators/matched_plays",
    "operators/valid_plays",
    "operators/genre_totals",
    "operators/track_transitions",
    "sources/csv_lines",
    "sources/csv_records",
    "sources/landed_plays",
)


def with_shared_relations(statement: str) -> str:
    """Make ``statement`` self-contained by prepending CTEs for the shared relations it depends on."""
    ctes: list[str] = []
    for relation in reversed(SHARED_RELATIONS):
        name = relation.split("/")[-1]
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read(relation)})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` as a runnable statement, given a name such as ``reports/trending_songs``."""
    return with_shared_relations(_read(name))


def _read(name: str) -> str:
    return (PACKAGE_DIR / f"{name}.sql").read_text(encoding="utf-8")
