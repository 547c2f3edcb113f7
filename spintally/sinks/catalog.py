"""Register output tables in the Spark catalog."""

from pyspark.sql import SparkSession

from spintally.sinks.table import Table


def register_external_table(table: Table, name: str) -> None:
    """Create an external catalog table over ``table``, or sync its partitions if it already exists.

    Only catalog metadata changes; no data files are modified.
    """
    spark = table.spark
    if not spark.catalog.tableExists(name):
        ddl = table.read().schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        table.root.make()
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet {partition_clause} LOCATION {_quote_sql_literal(table.root.path)}"
        )
    _require_external(spark, name)
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def redefine_external_table(table: Table, name: str) -> None:
    """Like :func:`register_external_table`, but drop any existing definition first to pick up schema changes."""
    if table.spark.catalog.tableExists(name):
        _require_external(table.spark, name)
        table.spark.sql(f"DROP TABLE {name}")
    register_external_table(table, name)


def _require_external(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is managed by the catalog, which would delete files along with its entries"
        )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
