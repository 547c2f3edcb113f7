"""Small-scale tests of how much data jobs shuffle, broadcast, store and process in a single task."""

import re
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spintally.models import recommendations
from spintally.operators import playlog
from spintally.operators.dedup import dedup_events
from spintally.operators.graph import page_rank
from spintally.operators.joins import join_songs
from spintally.plans.compaction import compact_by_listen_date
from spintally.plans.validation import run_validation
from spintally.session import scoped_settings
from spintally.sinks import ledger
from spintally.sinks.table import Table
from tests.support import assert_rows, make_dataframe, rows_of

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def broadcasts(monkeypatch) -> list:
    """Record the DataFrames that the library passes to ``F.broadcast``."""
    broadcast_dfs = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or df.hint("broadcast")
    )
    return broadcast_dfs


def test_page_rank_does_not_broadcast_scores(spark, broadcasts):
    edges_df = make_dataframe(
        spark, [("a", "b", 1), ("b", "a", 1)], "src string, dst string, weight bigint"
    )
    assert dict(rows_of(page_rank(edges_df).select("node", "score"))) == pytest.approx(
        {"a": 0.5, "b": 0.5}
    )
    assert not broadcasts


def test_prunes_candidates_that_cannot_reach_top_k(spark, monkeypatch):
    played_df = spark.range(50).selectExpr(
        "0L AS user_id", "id AS track_id", "1D AS liking"
    )
    neighbours_df = spark.range(300).selectExpr(
        "id div 6 AS track_id",
        "100 + id AS dst",
        "double(1000 - id) AS affinity",
        "int(id % 6 + 1) AS rank",
    )
    candidate_counts = []
    original_best_new = recommendations._best_new

    def spy_best_new(candidates_df, known, k):
        candidate_counts.append(candidates_df.count())
        return original_best_new(candidates_df, known, k)

    monkeypatch.setattr(recommendations, "_best_new", spy_best_new)
    top_k_df = recommendations._top_k_neighbours(played_df, neighbours_df, 3)
    assert_rows(top_k_df.select("rank", "track_id"), [(1, 100), (2, 101), (3, 102)])
    assert sum(candidate_counts) <= 12


@pytest.fixture
def busiest_tasks(spark, monkeypatch) -> list[int]:
    """Record the row count of the largest output partition for each join of a play log with songs."""
    max_partition_sizes = []

    def spy_join_songs(*args, **kwargs):
        joined_df = join_songs(*args, **kwargs)
        with scoped_settings(spark, dict.fromkeys(NO_BROADCAST_CONF, "1")):
            max_partition_sizes.append(
                max(
                    row_count
                    for _, row_count in joined_df.groupBy(spark_partition_id())
                    .count()
                    .collect()
                )
            )
        return joined_df

    monkeypatch.setattr(playlog, "join_songs", spy_join_songs)
    return max_partition_sizes


def test_compaction_allows_enough_concurrent_writers_to_write_a_week_without_sorting(
    spark, tmp_path, monkeypatch
):
    landed = Table(spark, str(tmp_path / "landed"))
    compacted = Table(spark, str(tmp_path / "compacted"), "listen_date")
    landed.append(
        spark.range(70).selectExpr(
            "TIMESTAMP_NTZ '2025-06-01' + make_dt_interval(id % 7) AS listen_time"
        )
    )
    writer_limits = []
    original_replace_partitions = compacted.replace_partitions

    def spy_replace_partitions(*args, **kwargs):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return original_replace_partitions(*args, **kwargs)

    monkeypatch.setattr(compacted, "replace_partitions", spy_replace_partitions)
    assert compact_by_listen_date(landed, compacted) == 70
    assert min(writer_limits) > len(compacted.partitions()) == 7
