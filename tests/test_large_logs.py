"""Exercise the join and storage code paths for large play logs using small datasets."""

import re
from contextlib import ExitStack
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from spintally.operators import dedup, matching
from spintally.plans import corrections
from spintally.plans.validation import quarantine_rejects, validate_and_enrich
from spintally.reports.listeners import implausible_listener_days
from spintally.schemas import SONGS
from spintally.session import compact_writer, scoped_settings
from spintally.sinks import table
from spintally.sqltext import load_sql
from tests.support import assert_matches_sql, assert_rows, make_dataframe, rows_of

DAY = date(2025, 6, 25)
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def bucketed(monkeypatch) -> list[list[str]]:
    """Force bucketing regardless of log size and record the columns of each bucketed table."""
    table_columns = []
    original_store = matching._Buckets.store
    monkeypatch.setattr(matching, "MIN_BUCKETED_PLAYS", 0)
    monkeypatch.setattr(
        matching._Buckets,
        "store",
        lambda self, df: table_columns.append(df.columns) or original_store(self, df),
    )
    return table_columns


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("job", [validate_and_enrich, quarantine_rejects])
def test_validation_buckets_large_log_only_once(
    spark, data_dir, outputs, bucketed, job
):
    assert_matches_sql(
        job(spark, data_dir, DAY, outputs.root),
        load_sql(f"plans/{job.__name__}"),
        data_dir,
    )
    assert sum("listen_time" in columns for columns in bucketed) == 1
    assert not list(Path(outputs.root).glob("_buckets*"))


def test_scoped_settings_persist_until_last_overlapping_scope_exits(spark):
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    with ExitStack() as first_scope:
        first_scope.enter_context(scoped_settings(spark, {key: "false"}))
        with scoped_settings(spark, {key: "false"}):
            first_scope.close()
            assert spark.conf.get(key, None) == "false"
    assert spark.conf.get(key, None) is None


def test_partition_overwrite_does_not_sort_rows(spark, tmp_path, monkeypatch, plan_of):
    daily_table = table.Table(spark, str(tmp_path), "day")
    written_dfs = []
    daily_table.replace_partition(spark.range(3), DAY)
    monkeypatch.setattr(
        table, "compact_writer", lambda df: written_dfs.append(df) or compact_writer(df)
    )

    assert daily_table.replace_partition(spark.range(2), DAY) == {"rows": 2}
    assert_rows(daily_table.read(), [(0, DAY), (1, DAY)])
    assert "Sort" not in plan_of(written_dfs[0].sortWithinPartitions("day"))


def test_replay_shuffles_only_affected_plays(
    spark, data_dir, bucketed, monkeypatch, plan_of
):
    plans, original_lookup = [], corrections.lookup

    def spy_lookup(*args, **kwargs):
        plans.append(plan_of(joined_df := original_lookup(*args, **kwargs)))
        return joined_df

    monkeypatch.setattr(corrections, "lookup", spy_lookup)
    with scoped_settings(spark, dict.fromkeys(NO_BROADCAST_CONF, "1")):
        changes_df = corrections.replay_after_corrections(spark, data_dir)
    assert_matches_sql(changes_df, load_sql("plans/replay_after_corrections"), data_dir)
    assert plans and not any("Exchange hashpartitioning" in plan for plan in plans)
    assert sum("listen_time" in columns for columns in bucketed) == 2


def test_implausible_listener_days_shuffles_with_explicit_partition_counts(
    spark, small_dir, capsys
):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        implausible_listener_days(spark, small_dir).explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput .*listen_(?:time|date).*\n(.*)", capsys.readouterr().out
    )
    assert len(shuffles) == 2 and all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in shuffles
    )


def test_quarantine_deduplicates_only_incomplete_songs(spark, monkeypatch):
    quarantined_rows = [("b", "A", None, 1), (None, "A", "pop", 1)]
    dropped_duplicates = [
        ("a", "A", None, 1),
        ("b", "B", "pop", None),
        (None, "B", "pop", 1),
    ]
    songs_df = make_dataframe(
        spark,
        [
            ("a", "Z", "pop", 1),
            ("c", None, "pop", 1),
            *dropped_duplicates,
            *quarantined_rows,
        ],
        SONGS.ddl,
    )
    input_counts = []
    original_dedup = dedup.dedup_dimension
    monkeypatch.setattr(
        dedup,
        "dedup_dimension",
        lambda df, spec: input_counts.append(df.count()) or original_dedup(df, spec),
    )

    assert_rows(dedup.quarantined_dimension_rows(songs_df, SONGS), quarantined_rows)
    assert input_counts == [5]
