"""Synthetic corpus helpers and Spark config overrides for operator tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spintally.llm.tables import CORPUS_SCHEMAS
from spintally.sqltext import load_sql
from tests.support import make_arrow_table, rows_of, sample_dir

DOCS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = CORPUS_SCHEMAS["pages"]

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic lowercase words, deterministically for a given seed."""
    word_ids = random.Random(str(seed)).choices(range(vocab_size), k=num_words)
    return " ".join(
        "".join("bdfgklmnrv"[int(digit)] + "aou"[n % 3] for digit in str(n))
        for n in word_ids
    )


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[tuple]:
    return rows_of(pq.read_table(f"{sample_dir(scale)}/{table}.parquet"))


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``data_dir``. Omitted tables are empty, and short rows are right-padded with nulls."""
    for name, ddl in CORPUS_SCHEMAS.items():
        rows = [
            (*row, *[None] * (ddl.count(",") + 1 - len(row)))
            for row in tables.get(name, [])
        ]
        pq.write_table(make_arrow_table(rows, ddl), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_corpus_sql(query_name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in CORPUS_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return rows_of(pa.table(conn.sql(load_sql(f"llm/{query_name}"))))
