"""Shared test helpers for building sessions, writing small datasets and comparing results with reference SQL."""

import os
from collections import Counter
from collections.abc import Iterable
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spintally.schemas import TABLE_SCHEMAS
from spintally.session import build_session
from spintally.sqltext import with_shared_relations

# On tiny datasets, fast JIT compilation matters more than fully optimized code.
_TEST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(BaseException):
    """Simulates a killed process. Bypasses the library's exception handlers, so nothing is retried or recorded."""


def simulate_crash(*args: object, **kwargs: object) -> None:
    raise SimulatedCrash


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def build_local_session(shared_dir: Path) -> SparkSession:
    """Build a local session for tiny datasets, using a time zone with DST to expose time zone dependencies."""
    spark = build_session(
        "spintally-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table to a Parquet file in ``folder``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write text files from a mapping of relative paths to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def list_data_files(root: Path | str) -> set[Path]:
    """Return the Parquet files under ``root``, excluding hidden paths that readers ignore."""
    files = Path(root).rglob("*.parquet")
    return {
        file
        for file in files
        if not any(part[0] in "._" for part in file.relative_to(root).parts)
    }


def count_stored_rows(root: Path | str) -> int:
    """Count the rows on disk from Parquet metadata, independently of this library."""
    return sum(pq.read_metadata(file).num_rows for file in list_data_files(root))


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[type_name])
            for column, type_name in map(str.split, ddl.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query and return its rows. The query may reference shared relations such as ``valid_plays``."""
    return rows_of(run_sql(with_shared_relations(query), data_dir))


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(query))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted so that the order is independent of the engine and floating-point error."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        [tuple(v) if isinstance(v, list) else v for v in column.to_pylist()]
        for column in table.columns
    )
    non_float_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    return sorted(
        zip(*columns),
        key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices],
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    assert Counter(rows_of(result)) == Counter(expected)


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query's output, within floating-point tolerance."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(query, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows_of(actual), rows_of(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
