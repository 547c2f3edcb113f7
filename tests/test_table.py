"""Tests for output tables: plain Parquet storage, exactly-once batch commits and incremental writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from spintally.sinks import keyed
from spintally.sinks.batches import BatchLog
from spintally.sinks.catalog import register_external_table
from spintally.sinks.keyed import KeyedTable
from spintally.sinks.table import Table
from tests.support import (
    SimulatedCrash,
    assert_rows,
    list_data_files,
    make_dataframe,
    count_stored_rows,
)

TABLE_SCHEMA = "key string, amount bigint, part string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, values, TABLE_SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table to simulate separate job runs."""
    return lambda: Table(spark, str(tmp_path / "table"), "part", TABLE_SCHEMA)


@pytest.fixture
def by_path(spark, tmp_path):
    """Return a helper that reads the table directly as Parquet, as an external Spark reader would."""
    return lambda: spark.read.parquet(str(tmp_path / "table"))


def test_unwritten_table_reads_as_empty_with_schema(open_table):
    assert (
        open_table().read().columns == ["key", "amount", "part"]
        and open_table().read().isEmpty()
    )


def test_replace_partition_overwrites_only_target_and_drops_it_when_empty(
    open_table, rows, by_path
):
    open_table().append(rows(("a", 1, "x"), ("b", 2, "y"), ("c", 3, None)))
    open_table().replace_partition(rows(("d", 4, "x")), "x")
    open_table().replace_partition(rows(), "y")

    assert_rows(by_path(), [("d", 4, "x"), ("c", 3, None)])
    assert set(open_table().partitions()) == {"x", None}


def test_failed_write_leaves_partition_unchanged(open_table, rows, by_path):
    open_table().append(rows(("a", 1, "x")))
    for partition in ("x", "y"):
        with pytest.raises(Exception, match="disk is full"):
            failing_df = rows(("b", 2, partition)).withColumn(
                "key", raise_error("disk is full").cast("string")
            )
            open_table().replace_partition(failing_df, partition)
    assert_rows(by_path(), [("a", 1, "x")])


def test_removes_only_unmodified_partitions_written_by_current_run(open_table, rows):
    table = open_table()
    open_table().replace_partition(rows(("a", 1, "earlier")), "earlier")
    for partition in ("own", "added to"):
        table.replace_partition(rows(("b", 2, partition)), partition)
    open_table().append(rows(("c", 3, "added to")))

    assert [
        table.remove_if_own(partition) for partition in ("earlier", "own", "added to")
    ] == [False, True, False]
    assert table.partitions() == ["added to", "earlier"]


def test_reregistering_external_table_syncs_catalog_partitions(spark, open_table, rows):
    open_table().append(rows(("a", 1, "x"), ("b", 2, "y")))
    register_external_table(open_table(), "exposed")
    open_table().replace_partitions(rows(("c", 3, "x"), ("d", 4, "z")), ["y"])
    register_external_table(open_table(), "exposed")

    assert_rows(spark.table("exposed"), [("c", 3, "x"), ("d", 4, "z")])


@pytest.mark.parametrize(("stop_at", "visible"), [("_batches", 1), ("part=y", 2)])
def test_batch_is_written_exactly_once_on_crash_before_or_after_commit_marker(
    open_table, rows, by_path, stop_at, visible
):
    batch = [("b", 2, "x"), ("c", 3, "y")]
    table = open_table()
    BatchLog(table).append(rows(("a", 1, "x")), 0)
    original_move = table.root.take

    def move_or_crash(source: str, name: str) -> bool:
        if name.startswith(stop_at):
            raise SimulatedCrash
        return original_move(source, name)

    table.root.take = move_or_crash
    with pytest.raises(SimulatedCrash):
        BatchLog(table).append(rows(*batch), 1)
    files_after_crash = list_data_files(table.root.path)
    assert by_path().count() == visible

    for _ in range(2):
        BatchLog(open_table()).append(rows(*batch), 1)
    assert_rows(by_path(), [("a", 1, "x"), *batch])
    assert_rows(BatchLog(open_table()).read([1]), batch)
    assert files_after_crash < list_data_files(table.root.path)
    with pytest.raises(RuntimeError, match="the checkpoint is not its own"):
        BatchLog(open_table()).append(rows(), 0)


def test_concurrent_commit_of_same_batch_fails_for_second_writer(open_table, rows):
    second_writer = open_table()
    BatchLog(open_table()).append(rows(("b", 2, "x")), 0)
    with pytest.raises(RuntimeError, match="another job"):
        BatchLog(second_writer).commit(second_writer.staging(), 0)
    assert_rows(second_writer.read(), [("b", 2, "x")])


def test_keyed_table_appends_changed_keys_and_compacts_periodically(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_AFTER", 3)
    previous_run_table, totals_table = (
        KeyedTable(spark, str(tmp_path), ["key"]) for _ in range(2)
    )

    def add_amounts(table: KeyedTable, version: int, **amounts: int) -> None:
        deltas_df = rows(
            *((key, amount, None) for key, amount in amounts.items())
        ).drop("part")
        table.accumulate(
            deltas_df,
            [F.sum("amount").alias("amount")],
            version,
            retain=col("amount") != 0,
        )

    add_amounts(previous_run_table, 0, a=1, b=2, c=3)
    for _ in range(2):
        add_amounts(totals_table, 1, b=5)
    add_amounts(totals_table, 2, c=-3)
    assert count_stored_rows(tmp_path) == 5
    add_amounts(totals_table, 3, d=7)

    assert_rows(
        KeyedTable(spark, str(tmp_path), ["key"]).read(), [("a", 1), ("b", 7), ("d", 7)]
    )
    assert_rows(totals_table.changed_in(3), [("d", 7)])
    assert sorted(version_dir.name[-1] for version_dir in Path(tmp_path).iterdir()) == [
        "0",
        "3",
    ]
