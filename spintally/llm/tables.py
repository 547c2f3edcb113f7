"""Corpus table schemas, and helpers for joining results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from spintally.operators.joins import lookup
from spintally.scratch import MaterializedResult, save
from spintally.sources.dataset import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Per-row overhead in a join's hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def coalesce_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def text_key() -> Column:
    """Return a 128-bit content hash of ``text``, treating null as empty.

    Used as the join key for results, so identical texts share them and null or duplicate ids cannot cause mismatches.
    """
    return unhex(substring(sha2(coalesce_empty("text"), 256), 1, 32)).alias("text_key")


def with_text_key(docs_df: DataFrame) -> DataFrame:
    """Add ``text_key`` and nest the original row in a ``doc`` struct to avoid column name collisions."""
    return docs_df.select(struct("*").alias("doc"), text_key())


def materialize_with_size(df: DataFrame, purpose: str) -> MaterializedResult:
    """Materialize ``df`` and estimate its in-memory size, so :func:`join_by_size` can decide whether to broadcast it."""
    return save(
        df,
        purpose,
        bytes=F.sum(octet_length(to_json(struct(*df.columns))) + _ROW_OVERHEAD_BYTES),
    )


def join_by_size(
    df: DataFrame, lookup_table: MaterializedResult, on: str, how: str = "inner"
) -> DataFrame:
    """Join a :func:`materialize_with_size` result: broadcast it if small, otherwise shuffle and split hot keys."""
    return lookup(
        df, lookup_table.rows, on, how, keyed_bytes=lookup_table.figures["bytes"] or 0
    )
