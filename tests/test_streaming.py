"""Tests for how streaming jobs handle late data, duplicates, crashes and restarts."""

from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count
from math import sqrt
from statistics import fmean, pvariance

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from spintally.operators.quality import MissingColumnsError
from spintally.plans.ingest import LandedTables
from spintally.schemas import PLAY_KEY, TABLE_SCHEMAS
from spintally.session import scoped_settings
from spintally.sources.dataset import read_dimensions
from spintally.streaming import alerts
from spintally.streaming.chart import TopSongsChart
from spintally.streaming.ingest import IngestFiles, ingest_arriving_files
from spintally.streaming.listeners import ListenerTotals, ListeningSessions
from spintally.streaming.metrics import JOB as REFRESH_JOB
from spintally.streaming.metrics import RefreshMetrics
from spintally.streaming.routing import RouteLatePlays
from spintally.streaming.runtime import StreamJob, read_play_stream
from spintally.streaming.validation import ValidatePlays
from spintally.streaming.windows import GenreWindows
from tests import small_day
from tests.small_day import ARRIVED, RUN_DATE, at
from tests.support import (
    make_arrow_table,
    assert_rows,
    list_data_files,
    fetch_sql_rows,
    write_files,
)

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def dimensions(spark, small_dir):
    return read_dimensions(spark, small_dir)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "tables")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes rows as one input file and runs a job from its checkpoint on all available data."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def write_and_run(job: StreamJob, rows: list[tuple]):
        if rows:
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS["streams"]),
                input_dir / f"{next(file_ids)}.parquet",
            )
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = job.start(
                read_play_stream(spark, str(input_dir)), str(tmp_path / "checkpoint")
            )
        query.awaitTermination()
        return query

    return write_and_run


def crash_before_commit(job: StreamJob) -> StreamJob:
    """Patch the job to fail after writing a batch but before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id: int) -> None:
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        original_apply(batch_df, batch_id)
        raise OSError("crashed after writing")

    job.apply = apply_and_crash
    return job


def feed_with_crash(
    feed, job_factory, first_batch: list[tuple], second_batch: list[tuple]
) -> StreamJob:
    """Process two batches with a new job instance per run, replaying the second batch after a simulated crash."""
    feed(job_factory(), first_batch)
    with pytest.raises(StreamingQueryException, match="crashed after writing"):
        feed(crash_before_commit(job_factory()), second_batch)
    feed(job_factory(), [])
    return job_factory()


def test_validation_writes_valid_and_rejected_plays_exactly_once(
    spark, feed, root, dimensions
):
    rows = small_day.STREAMS
    job = feed_with_crash(
        feed, lambda: ValidatePlays(spark, root, dimensions, RUN_DATE), rows[::2], rows
    )

    assert_rows(job.outputs.validated.read().select(*PLAY_KEY), small_day.VALID_PLAYS)
    assert_rows(
        job.outputs.rejects["joined"].read().select(*PLAY_KEY),
        small_day.NONPOSITIVE_PLAYS,
    )
    assert_rows(
        job.outputs.rejects["streams"].read().select(*PLAY_KEY),
        small_day.INCOMPLETE_PLAYS,
    )


def test_missing_required_column_fails_before_stream_starts(
    spark, root, dimensions, tmp_path
):
    incomplete_df = read_play_stream(spark, str(tmp_path)).drop("track_id")
    with pytest.raises(MissingColumnsError, match="track_id"):
        ValidatePlays(spark, root, dimensions).start(
            incomplete_df, str(tmp_path / "checkpoint")
        )
    assert not (tmp_path / "checkpoint").exists()


def test_refreshed_reports_match_batch_results(spark, feed, root, dimensions):
    rows = small_day.STREAMS
    job = feed_with_crash(
        feed, lambda: RefreshMetrics(spark, root, dimensions, RUN_DATE), rows[::2], rows
    )
    reports = job.outputs.metrics

    assert_rows(
        reports.genre_metrics.read().drop("metric_date"), small_day.GENRE_METRICS
    )
    assert_rows(reports.top_songs.read().drop("metric_date"), small_day.TOP_SONGS)
    assert_rows(reports.top_genres.read().drop("metric_date"), small_day.TOP_GENRES)
    serving_df = job.outputs.serving.read().select("track_genre", "listen_count")
    assert_rows(serving_df, [row[:2] for row in small_day.GENRE_METRICS])
    assert [table.read().count() for table in job.outputs.rejects.values()] == [
        3,
        2,
        3,
        2,
    ]


def test_refresh_reports_failure_without_stopping_stream_when_all_items_fail(
    spark, feed, root, dimensions
):
    blank_genre_dimensions = replace(
        dimensions, songs=dimensions.songs.replace("rock", "")
    )
    job = RefreshMetrics(spark, root, blank_genre_dimensions, RUN_DATE)
    for rows, status in (
        (small_day.STREAMS[:2], "FAILED"),
        (small_day.STREAMS, "PARTIAL_SUCCESS"),
    ):
        feed(job, rows)
        assert job.outputs.status.last(REFRESH_JOB, RUN_DATE)["status"] == status


@pytest.mark.parametrize(
    "kind",
    [RefreshMetrics, GenreWindows, TopSongsChart, ListeningSessions, ListenerTotals],
)
def test_write_amplification_is_bounded_with_large_history(
    spark, feed, root, dimensions, kind
):
    users_df = spark.range(3000).select(
        col("id").alias("user_id"), lit(30).alias("user_age")
    )
    job_args = (
        []
        if kind in (ListeningSessions, ListenerTotals)
        else [replace(dimensions, users=users_df)]
    )
    job = kind(spark, root, *job_args)
    feed(
        job,
        [
            (user, f"T{1 + user % 9}", at(0, 0) + user % 900 * MINUTE, ARRIVED)
            for user in range(3000)
        ],
    )
    existing_files = list_data_files(root)
    feed(job, [(user, "T1", at(0, 20), ARRIVED) for user in range(10)])

    assert (
        10
        < sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(root) - existing_files
        )
        <= 60
    )


def test_deduplicates_after_thirty_days_and_restart_without_state_store(
    spark, feed, root, dimensions
):
    history = [
        (1, "T1", at(10, 0) + days * DAY, ARRIVED + days * DAY)
        for days in range(0, 30, 10)
    ]
    for rows in (
        history,
        [(1, "T1", at(10, minute), ARRIVED + 30 * DAY) for minute in (0, 1)],
    ):
        job = ValidatePlays(spark, root, dimensions, RUN_DATE)
        assert feed(job, rows).lastProgress.stateOperators == []
    assert_rows(
        job.outputs.validated.read().select("listen_time"),
        [(at(10, 1),), *(row[2:3] for row in history)],
    )


def test_late_play_updates_window_without_double_counting_listeners(
    spark, feed, root, dimensions
):
    first_batch = [(1, "T1", at(10, 0), ARRIVED), (1, "T1", at(10, 15), ARRIVED)]
    late_batch = [
        (1, "T2", at(10, 14), ARRIVED + 30 * DAY),
        (2, "T1", at(10, 1), ARRIVED + 30 * DAY),
        *first_batch,
    ]
    job = feed_with_crash(
        feed, lambda: GenreWindows(spark, root, dimensions), first_batch, late_batch
    )

    expected = [(at(10, 0), "rock", 3, 2, 400), (at(10, 15), "rock", 1, 1, 100)]
    assert_rows(job.windows.read(), expected)


def test_chart_expires_old_days_when_any_row_advances_arrival_time(
    spark, feed, root, dimensions
):
    first_batch = [
        (1, "T1", at(10, 0) - 6 * DAY, ARRIVED),
        (1, "T2", at(10, 0), ARRIVED),
        (1, "T5", at(1, 0) + DAY, ARRIVED),
    ]
    second_batch = [
        (None, None, None, ARRIVED + DAY),
        (2, "T2", at(0, 0) - 5 * DAY, ARRIVED),
    ]
    second_batch += [(2, "T2", at(0, 0) - days * DAY, ARRIVED) for days in (6, 9)]
    job = feed_with_crash(
        feed, lambda: TopSongsChart(spark, root, dimensions), first_batch, second_batch
    )

    expected = [
        (RUN_DATE + DAY, "jazz", 1, "T5", "Mist", 1),
        (RUN_DATE + DAY, "rock", 1, "T2", "Echo", 2),
    ]
    assert_rows(job.chart.read(), expected)
    assert job.ledger.plays.read().count() == 4


def test_late_play_merges_sessions_even_when_one_spans_multiple_days(spark, feed, root):
    long_session = [
        (1, "T1", at(11, 0) + step * 30 * MINUTE, ARRIVED) for step in range(4 * 48 + 1)
    ]
    first_batch = [
        (1, "T1", at(10, 0), ARRIVED),
        (1, "T1", at(9, 29), ARRIVED),
        (2, "T1", at(10, 30), ARRIVED),
        *long_session,
    ]
    job = feed_with_crash(
        feed,
        lambda: ListeningSessions(spark, root),
        first_batch,
        [(1, "T2", at(10, 30), ARRIVED)],
    )

    expected = [
        (1, at(9, 29), at(9, 29), 1),
        (1, at(10, 0), at(11, 0) + 4 * DAY, 195),
        (2, at(10, 30), at(10, 30), 1),
    ]
    assert_rows(job.sessions(), expected)


def test_late_play_updates_totals_without_replacing_latest_play(spark, feed, root):
    first_batch = [(1, "b", at(12, 0), ARRIVED)]
    second_batch = [
        (1, "z", at(9, 0), ARRIVED),
        (1, "b", at(10, 0), ARRIVED),
        (1, "a", at(12, 0), ARRIVED),
        *first_batch,
    ]
    job = feed_with_crash(
        feed, lambda: ListenerTotals(spark, root), first_batch, second_batch
    )

    assert_rows(job.totals.read(), [(1, 4, 3, at(9, 0), at(12, 0), "b")])
    with pytest.raises(RuntimeError, match="the checkpoint is not its own"):
        job.totals.is_pending(0)


def test_routing_handles_clock_skew_and_out_of_order_files_without_data_loss(
    spark, feed, root
):
    job = RouteLatePlays(spark, root)
    on_time = [
        [
            (user, "T1", at(10, 0) + days * DAY, ARRIVED + days * DAY)
            for user in range(5)
        ]
        for days in (0, 2, 4)
    ]
    epoch_play = (8, "T1", datetime(1970, 1, 1), datetime(1970, 1, 1))
    future_play = (9, "T1", datetime(2099, 1, 1), ARRIVED)
    feed(job, [epoch_play, *on_time[0], future_play, future_play])
    feed(job, on_time[1] * 2)
    feed(job, on_time[2])
    out_of_order = (7, "T1", ARRIVED - DAY + 30 * MINUTE, ARRIVED)
    query = feed(job, [out_of_order, *on_time[0]])

    assert_rows(
        job.live.plays.read().drop("listen_date"),
        [epoch_play, out_of_order, *on_time[0], *on_time[1], *on_time[2]],
    )
    assert_rows(job.set_aside.read(), [(*future_play, "future")] * 2)
    assert query.lastProgress.stateOperators == []


def test_downstream_file_stream_ignores_uncommitted_batches(spark, root, tmp_path):
    lines = [",".join(PLAY_KEY), "1,T1"]
    landing_dir = write_files(
        tmp_path / "landing", {"year=2024/month=06/day=25/stream_data_1.csv": lines}
    )
    failing_tables = LandedTables(spark, root)
    routing_job = RouteLatePlays(spark, str(tmp_path / "routes"))
    failing_tables.plays.root.take = lambda *args: False

    for tables in (failing_tables, LandedTables(spark, root)):
        with suppress(StreamingQueryException):
            IngestFiles(tables).start(
                ingest_arriving_files(spark, landing_dir), f"{tmp_path}/watched"
            ).awaitTermination()
        routing_job.start(
            read_play_stream(spark, tables.plays.root.path), f"{tmp_path}/routed"
        ).awaitTermination()
    assert (
        len(failing_tables.plays.root.glob("_staging*"))
        == routing_job.set_aside.read().count()
        == 1
    )


def test_landed_files_are_ingested_exactly_once_after_crash(spark, root, tmp_path):
    def run_ingest(job: StreamJob, files: dict[str, list[str]]) -> None:
        landing_dir = write_files(tmp_path / "landing", files)
        job.start(
            ingest_arriving_files(spark, landing_dir), str(tmp_path / "checkpoint")
        ).awaitTermination()

    partition_dir = "year=2024/month=06/day=25"
    header = ",".join(PLAY_KEY)
    initial_files = {
        f"{partition_dir}/stream_data_1.csv": [header, "1"],
        f"{partition_dir}/stream_data_2.csv": ["user_id", "2"],
    }
    tables = LandedTables(spark, root)
    with pytest.raises(StreamingQueryException, match="crashed after writing"):
        run_ingest(
            crash_before_commit(IngestFiles(LandedTables(spark, root))), initial_files
        )
    run_ingest(
        IngestFiles(tables), {f"{partition_dir}/stream_data_0.csv": [header, "3"]}
    )

    assert_rows(tables.plays.read().select("user_id"), [(1,), (3,)])
    assert tables.refused.read().count() == 1


def test_alerts_are_raised_early_and_then_confirmed_or_retracted(
    spark, feed, root, dimensions
):
    def make_plays(
        track: str, day: int, num_plays: int, arrival_minute: int
    ) -> list[tuple]:
        hour = at(10, 0) + day * DAY
        return [
            (1, track, hour + timedelta(seconds=i), hour + arrival_minute * MINUTE)
            for i in range(num_plays)
        ]

    job = alerts.SurgeAlerts(spark, root, dimensions)
    baseline_plays = [
        row
        for day in range(8)
        for row in make_plays("T1", day, 40, 15) + make_plays("T5", day, 2, 15)
    ]
    feed(job, baseline_plays + make_plays("T5", 8, 30, 15) + make_plays("T6", 8, 1, 21))
    feed(job, make_plays("T1", 8, 40, 75))

    assert_rows(
        job.notices.read().select("track_genre", "kind", "state", "noticed_at"),
        [
            ("jazz", "surge", "open", at(10, 21) + 8 * DAY),
            ("rock", "collapse", "open", at(10, 21) + 8 * DAY),
            ("jazz", "surge", "confirmed", at(11, 15) + 8 * DAY),
            ("rock", "collapse", "retracted", at(11, 15) + 8 * DAY),
        ],
    )


def test_batch_does_not_rewrite_finalized_alert_partitions(
    spark, feed, root, dimensions
):
    def make_surge(day: int) -> list[tuple]:
        hour = at(10, 0) + day * DAY
        return [
            (1, "T5", hour + timedelta(seconds=i), hour + 20 * MINUTE)
            for i in range(30)
        ]

    job = alerts.SurgeAlerts(spark, root, dimensions)
    feed(job, [*make_surge(0), *make_surge(10), *make_surge(29)])
    finalized_files = list_data_files(
        job.alerts.root.at(job.alerts.folder_of((at(10, 0) + 10 * DAY).date()))
    )
    with pytest.raises(StreamingQueryException, match="crashed after writing"):
        feed(
            crash_before_commit(alerts.SurgeAlerts(spark, root, dimensions)),
            make_surge(40),
        )
    feed(job, [])

    expected = [
        (at(10, 0) + day * DAY, state)
        for day, state in ((10, "confirmed"), (29, "confirmed"), (40, "open"))
    ]
    assert finalized_files and finalized_files <= list_data_files(job.alerts.root.path)
    assert_rows(job.alerts.read().select("hour_start", "state"), expected)
    assert_rows(
        job.notices.read().select("hour_start", "state"),
        [*expected, (at(10, 0) + 29 * DAY, "open")],
    )


def test_streaming_alerts_match_brute_force(spark, data_dir):
    plays = fetch_sql_rows(
        "SELECT track_genre, date_trunc('hour', listen_time), arrived_at FROM valid_plays",
        data_dir,
    )
    ((start, end),) = fetch_sql_rows(
        "SELECT min(arrived_at), max(arrived_at) FROM streams", data_dir
    )
    check_minutes = (*alerts.EARLY_CHECK_MINUTES, alerts.FINAL_CHECK_MINUTE)
    play_counts = Counter(
        (genre, hour, minute)
        for genre, hour, arrived_at in plays
        for minute in check_minutes
        if minute == alerts.FINAL_CHECK_MINUTE or arrived_at <= hour + minute * MINUTE
    )

    def detect_anomaly(genre: str, hour: datetime, minute: int) -> str | None:
        current, *history = (
            play_counts[genre, hour - days * DAY, minute] for days in range(8)
        )
        baseline = fmean(history)
        if abs(current - baseline) < 4 * sqrt(max(pvariance(history), baseline) + 1):
            return None
        return (
            "surge"
            if current >= 2 * baseline
            else "collapse" if 2 * current <= baseline else None
        )

    expected = []
    for genre, hour in {
        (genre, hour + days * DAY)
        for genre, hour, _ in play_counts
        for days in range(8)
    }:
        results = {
            minute: detect_anomaly(genre, hour, minute)
            for minute in check_minutes
            if start + 7 * DAY <= hour <= end - minute * MINUTE
        }
        for kind in {results.get(minute) for minute in alerts.EARLY_CHECK_MINUTES} - {
            None
        }:
            raised_at = (
                hour
                + min(minute for minute in results if results[minute] == kind) * MINUTE
            )
            state = "confirmed" if alerts.FINAL_CHECK_MINUTE in results else "open"
            expected.append(
                (
                    hour,
                    genre,
                    kind,
                    raised_at,
                    state if results[max(results)] == kind else "retracted",
                )
            )

    alerts_df = alerts.stream_surge_alerts(spark, data_dir)
    assert expected
    assert_rows(
        alerts_df.select("hour_start", "track_genre", "kind", "raised_at", "state"),
        expected,
    )
