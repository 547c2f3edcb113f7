"""Tests that approximate reports stay within their documented error bounds."""

from collections import defaultdict
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql.functions import col, length, lit, when

from spintally.functions.times import date_literal, timestamp_literal
from spintally.reports import sketches
from spintally.sinks.table import Table
from tests.support import assert_rows, rows_of, fetch_sql_rows


def assert_close(
    estimates: list[tuple], exact: list[tuple], rel_tol: float = 0.05
) -> None:
    """Assert that rows match, allowing a relative error of ``rel_tol`` or an absolute error of 1 in the last column."""
    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact]
    assert all(
        abs(actual[-1] - expected[-1]) <= max(rel_tol * expected[-1], 1)
        for actual, expected in zip(estimates, exact)
    )


def test_weekly_listener_counts_are_exact_at_low_cardinality(spark, data_dir):
    expected_sql = """SELECT track_id, date_trunc('week', listen_time)::DATE, count(DISTINCT user_id)
               FROM distinct_plays GROUP BY ALL"""
    assert_rows(
        sketches.approx_track_listeners(spark, data_dir),
        fetch_sql_rows(expected_sql, data_dir),
    )


def test_large_weekly_listener_count_is_within_tolerance_and_ignores_duplicates(spark):
    listen_time = timestamp_literal(datetime(2025, 6, 8, 23, 59, 59))
    plays_df = (
        spark.range(200_000)
        .select("id", lit("hit"), listen_time)
        .toDF("user_id", "track_id", "listen_time")
    )
    estimates = rows_of(sketches.estimate_weekly_audiences(plays_df))
    duplicated_df = plays_df.union(plays_df.filter("user_id < 70000")).repartition(5)

    assert_close(estimates, [("hit", date(2025, 6, 2), 200_000)])
    assert rows_of(sketches.estimate_weekly_audiences(duplicated_df)) == estimates


def test_sketch_rollup_has_exact_play_counts_and_approximate_listener_counts(
    spark, data_dir
):
    period_starts = {
        grain: f"date_trunc('{grain}', listen_time)::DATE"
        for grain in ("day", "week", "month")
    }
    expected_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start}, track_genre, count(*), count(DISTINCT user_id) FROM valid_plays GROUP BY ALL"
        for grain, start in {**period_starts, "all": "NULL"}.items()
    )
    assert_close(
        rows_of(sketches.listener_sketch_rollup(spark, data_dir)),
        fetch_sql_rows(expected_sql, data_dir),
    )


def test_stored_sketches_have_bounded_size_and_daily_writes_are_idempotent(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), "month")
    for day, first_user_id in (
        ("2025-06-02", 0),
        ("2025-06-03", 50_000),
        ("2025-06-03", 50_000),
    ):
        listeners_df = spark.range(first_user_id, first_user_id + 100_000)
        totals_df = listeners_df.select(date_literal(day), lit("pop"), "id", lit(2))
        sketches.store_audience_sketches(
            totals_df.toDF("listen_date", "track_genre", "user_id", "plays"), table
        )

    all_time_df = sketches.roll_up_sketches(table.read()).filter("grain = 'all'")
    assert_close(rows_of(all_time_df), [("all", None, "pop", 400_000, 150_000)])
    assert table.read().filter(length("listeners") > 17_000).isEmpty()


def test_time_quantiles_are_observed_totals_within_rank_error(spark, data_dir):
    totals = defaultdict(list)
    totals_sql = "SELECT track_genre, sum(duration_ms)::BIGINT FROM valid_plays GROUP BY track_genre, user_id"
    for genre, total in fetch_sql_rows(totals_sql, data_dir):
        totals[genre].append(total)
    estimates = rows_of(sketches.approx_listening_time_quantiles(spark, data_dir))

    assert [(genre, size) for genre, size, *_ in estimates] == [
        (genre, len(values)) for genre, values in totals.items()
    ]
    for genre, size, *quantiles in estimates:
        for prob, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank for rank, total in enumerate(totals[genre], 1) if total == value
            ]
            assert any(abs(rank - prob * size) <= 0.005 * size + 1 for rank in ranks)


def test_time_quantiles_stay_within_rank_error_for_large_genre(spark):
    totals_df = (
        spark.range(1, 300_001)
        .repartition(16)
        .select(lit("pop"), "id")
        .toDF("track_genre", "user_total")
    )
    _, size, *quantiles = sketches.estimate_time_quantiles(totals_df).first()
    assert all(
        abs(value - prob * size) <= size / 2000 + 1
        for prob, value in zip((0.5, 0.9, 0.99), quantiles)
    )


def test_heavy_hitters_are_found_among_many_rare_keys_and_nulls(spark):
    row_id = col("id")
    key = (
        when(row_id % 100 == 0, -1)
        .when((row_id % 100 == 1) & (row_id > 1), -2)
        .otherwise(row_id)
    )
    df = spark.range(300_000, numPartitions=12).select(
        when(row_id < 100_000, key).alias("key")
    )
    assert_rows(
        sketches.find_heavy_hitters(df, ["key"], Fraction("0.01")),
        [("key", "-1", 1000)],
    )


def test_sample_keeps_full_listener_histories_including_duplicates(spark, data_dir):
    sampled_df = sketches.sample_listeners(spark, data_dir)
    sampled_users = {user for user, *_ in rows_of(sampled_df)}
    assert sampled_users and None not in sampled_users
    assert_rows(
        sampled_df,
        [
            row
            for row in fetch_sql_rows("SELECT * FROM streams", data_dir)
            if row[0] in sampled_users
        ],
    )


def test_sampling_is_deterministic_and_uniform_across_id_ranges(spark):
    def sample_ids(start: int, end: int) -> set[int]:
        return {
            key
            for (key,) in rows_of(
                spark.range(start, end).filter(sketches.in_sample("id", 0.1, seed=1))
            )
        }

    low_ids = sample_ids(-40_000, 0)
    high_ids = sample_ids(0, 40_000)
    assert abs(len(low_ids) - 4000) <= 300 and abs(len(high_ids) - 4000) <= 300
    assert sample_ids(-40_000, 40_000) == low_ids | high_ids
