"""Load CSV exports of users and songs into the typed catalog tables that the daily run reads."""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spintally.operators.quality import require_columns
from spintally.schemas import SONGS, USERS, InputSpec
from spintally.session import run_concurrently
from spintally.sinks.catalog import redefine_external_table
from spintally.sinks.table import Table

# CSV dialect of the exports: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
# An empty field is null, and ``""`` is an empty string.
EXPORT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export(spark: SparkSession, path: str, spec: InputSpec) -> DataFrame:
    """Read a CSV export and cast it to the declared types. Extra columns remain strings, and no cleaning is applied.

    Malformed numbers and dates become null, for validation to quarantine. Values may span lines, so each file is
    read by one task: export large tables as multiple files. All files must have the same header, or the job fails.
    """
    # Spark reads ``nullValue`` as null even when quoted, so use a sentinel that cannot occur in an export.
    reader = spark.read.options(
        **EXPORT_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid4().hex
    )
    raw_df = require_columns(reader.csv(path), spec.columns, spec.name)
    return raw_df.withColumns(
        {column: col(column).try_cast(dtype) for column, dtype in spec.types.items()}
    )


def prepare_static_tables(
    spark: SparkSession,
    export_paths: Mapping[str, str],
    output_root: str,
    catalog_names: Mapping[str, str],
) -> None:
    """Write the users and songs exports as Parquet under ``output_root`` and register them as ``catalog_names``.

    An export missing a required column fails the job before either table is written. A rerun overwrites both.
    """
    typed_dfs = {
        spec.name: read_export(spark, export_paths[spec.name], spec)
        for spec in (USERS, SONGS)
    }

    def overwrite_table(table_name: str, df: DataFrame) -> None:
        table = Table(
            spark, f"{output_root}/static/{table_name}", schema=df.schema.toDDL()
        )
        table.overwrite(df)
        redefine_external_table(table, catalog_names[table_name])

    run_concurrently(
        spark, *(partial(overwrite_table, *export) for export in typed_dfs.items())
    )
