"""Scalability tests that reproduce large-data behaviour on small inputs by lowering Spark's size thresholds."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    current_date,
    desc,
    lit,
    make_dt_interval,
    rank,
    row_number,
    when,
    xxhash64,
)

from spintally.functions.times import timestamp_literal
from spintally.operators.joins import BROADCAST_BYTES, lookup
from spintally.operators.metrics import top_songs_report
from spintally.operators.playlog import PlayLog
from spintally.operators.ranking import with_overall_rank, with_distributed_rank
from spintally.schemas import DEFAULT_RUN_DATE, SONGS, STREAMS, USERS
from spintally.scratch import (
    materialize,
    get_scratch_root,
    temporary_workspaces,
    create_scratch_dir,
)
from spintally.session import scoped_settings
from spintally.sources.dataset import read_play_log
from tests.support import rows_of

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_skewed_track_and_user_join_keys_are_split_across_tasks(spark, plan_of):
    row_id = col("id")
    user_id = when(row_id % 3 == 0, 0).otherwise(row_id % 1000)
    track_id = when(row_id % 3 == 1, 0).otherwise(row_id % 997).cast("string")
    listen_time = timestamp_literal(datetime(2025, 6, 1)) + make_dt_interval(
        secs=row_id
    )
    play_log = PlayLog.of(
        spark.range(90_000)
        .select(user_id, track_id, listen_time)
        .toDF(*STREAMS.columns),
        spark.range(1000)
        .select(row_id, lit("name"), lit(30), lit("PT"), current_date())
        .toDF(*USERS.columns),
        spark.range(997)
        .select(row_id.cast("string"), lit("title"), lit("pop"), lit(2))
        .toDF(*SONGS.columns),
    )
    with scoped_settings(spark, LARGE_TABLE_CONF):
        checksum = bit_xor(xxhash64(*STREAMS.columns))
        per_listener_df = play_log.valid().groupBy("user_id").agg(count("*"), checksum)
        assert sum(plays for _, plays, _ in rows_of(per_listener_df)) == 90_000
    assert plan_of(per_listener_df).count("skew=true") == 2


def test_lookup_broadcasts_only_when_measured_size_is_within_threshold(spark, plan_of):
    def uses_broadcast(size_bytes: int | None) -> bool:
        return "Broadcast" in plan_of(
            lookup(spark.range(10**9), spark.range(10**9), "id", keyed_bytes=size_bytes)
        )

    assert (
        uses_broadcast(BROADCAST_BYTES)
        and not uses_broadcast(BROADCAST_BYTES + 1)
        and not uses_broadcast(None)
    )
    with scoped_settings(spark, LARGE_TABLE_CONF):
        assert not uses_broadcast(1)


def test_genre_metrics_scans_each_table_once_with_column_pruning_and_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(read_play_log(spark, small_dir).genre_metrics(), "formatted")
    read_schemas = re.findall("ReadSchema: (.*)", plan)

    assert (
        len(read_schemas) == 3
        and "struct<user_id:bigint,track_id:string,listen_time:timestamp_ntz>"
        in read_schemas
    )
    assert all(
        "IsNotNull" in pushed_filters
        for pushed_filters in re.findall("PushedFilters: (.*)", plan)
    )


def test_top_songs_applies_partial_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        top_songs_report(
            read_play_log(spark, small_dir).song_counts(), DEFAULT_RUN_DATE
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(track_genre.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_range_partitioned_ranks_match_window_functions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 7) AS genre", "id % 5 AS plays", "id"
    )
    sort_order = [desc("plays"), "id"]
    row_number_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy("genre").orderBy(*sort_order))
    )
    rank_df = df.withColumn("rank", rank().over(Window.orderBy(desc("plays"))))

    with scoped_settings(spark, LARGE_TABLE_CONF):
        assert rows_of(with_distributed_rank(df, ["genre"], "plays", "id")) == rows_of(
            row_number_df
        )
        assert rows_of(with_overall_rank(df, "plays", "rank")) == rows_of(rank_df)


def test_scratch_data_uses_checkpoint_dir_and_is_cleaned_up_on_exit(spark):
    with temporary_workspaces():
        scratch_dir = create_scratch_dir(spark, "scoped")
        scratch_dir.make()
        files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    assert not scratch_dir.has()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
