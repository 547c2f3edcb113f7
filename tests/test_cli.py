"""End-to-end CLI tests that invoke commands as a scheduler would."""

import shlex

import pytest

from spintally.cli import main
from spintally.plans.corrections import StoredDimension
from spintally.plans.incremental import IncrementalTables
from spintally.plans.static_tables import EXPORT_CSV_OPTIONS
from spintally.schemas import USERS
from spintally.sinks.table import Table
from tests import small_day
from tests.small_day import ARRIVED, RUN_DATE
from tests.support import assert_rows, write_files, write_tables

EXPECTED_SERVING_ROWS = [row[:2] for row in small_day.GENRE_METRICS]


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command))


@pytest.fixture
def updates(tmp_path) -> str:
    return write_tables(
        tmp_path / "updates", user_updates=[(6, "Ed", 60, None, None, ARRIVED)]
    )


def test_stages_run_individually_and_replay_updates_serving_table(
    run, small_dir, updates, outputs
):
    root = outputs.root
    read_serving = lambda: outputs.serving.read().select("track_genre", "listen_count")
    path_args = f"--metrics {root}/metrics --status {root}/status"
    run(
        f"validate --data-dir {small_dir} --output-root {root} --run-timestamp {RUN_DATE}T23:59:59+00:00"
    )
    run(f"metrics --validated {root}/validated {path_args}")
    run(f"archive --output-root {root} --run-date {RUN_DATE}")
    run(
        f"publish --serving {root}/serving/genre_metrics {path_args} --run-date {RUN_DATE}"
    )
    assert_rows(read_serving(), EXPECTED_SERVING_ROWS)

    correction_paths = f"{updates}/user_updates.parquet {updates}/song_updates.parquet"
    run(
        f"replay --data-dir {small_dir} --output-root {root} --run-date {RUN_DATE} --corrections {correction_paths}"
    )
    assert_rows(read_serving(), (dict(EXPECTED_SERVING_ROWS) | {"rock": 8}).items())


def test_legacy_files_are_migrated_ingested_and_compacted(spark, run, tmp_path):
    lines = [
        "user_id,track_id,listen_time",
        "1,T1,2024-06-24 23:00:00",
        "2,T1,2024-06-25 01:00:00",
    ]
    landing = write_files(tmp_path / "landing", {"2024/06/25/stream_data_1.csv": lines})
    run(f"migrate --landing-root {landing}")
    run(f"watch --landing-root {landing} --output-root {tmp_path}/landed")
    run(
        f"compact --table {tmp_path}/landed/plays --partition-by year month day --target {tmp_path}/days"
    )
    assert Table(spark, f"{tmp_path}/days", "listen_date").partitions() == [
        "2024-06-24",
        "2024-06-25",
    ]


def test_landing_files_feed_backfill_and_streaming_chart(
    spark, run, small_dir, outputs, tmp_path
):
    lines = ["user_id,track_id,listen_time", "1,T1,2024-06-23 23:00:00"]
    files = {
        f"year=2024/month=06/day={day}/stream_data_1.csv": lines for day in (24, 25)
    }
    landing = write_files(tmp_path / "landing", files)
    dimension_paths = f"{small_dir}/users.parquet {small_dir}/songs.parquet"

    run(
        f"backfill --landing {landing} {dimension_paths} --output-root {outputs.root} --first {RUN_DATE}"
    )
    assert_rows(
        outputs.metrics.genre_metrics.read(), [("rock", 1, 1, 100, 100.0, RUN_DATE)]
    )

    run(f"watch --landing-root {landing} --output-root {tmp_path}/landed")
    run(
        f"stream chart --feed {tmp_path}/landed/plays --dimensions {dimension_paths} --output-root {tmp_path}/live"
    )
    assert_rows(
        Table(spark, f"{tmp_path}/live/chart").read(),
        [(RUN_DATE, "rock", 1, "T1", "Echo", 1)],
    )


def test_ingests_deliveries_and_applies_corrections(
    spark, run, small_dir, updates, tmp_path
):
    users_path = f"{small_dir}/users.parquet"
    root = str(tmp_path / "tables")
    dimension_args = f"--dimensions {users_path} {small_dir}/songs.parquet"
    run(
        f"deliver --plays {small_dir}/streams.parquet {dimension_args} --output-root {root}"
    )
    run(
        f"correct users --start-from {users_path} --corrections {updates}/user_updates.parquet --output-root {root}"
    )

    assert IncrementalTables(spark, root).metrics.partitions() == [
        "2024-06-24",
        "2024-06-25",
    ]
    assert_rows(
        StoredDimension(spark, root, USERS)
        .read()
        .filter("user_id = 6")
        .select("user_age"),
        [(60,)],
    )


def test_query_writes_plain_parquet_and_rejects_unknown_options(
    spark, run, small_dir, tmp_path
):
    run(
        f"query top_genres --data-dir {small_dir} --set run_date {RUN_DATE} --output {tmp_path}/chart"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/chart"),
        [(RUN_DATE, *row) for row in small_day.TOP_GENRES],
    )
    with pytest.raises(
        ValueError, match="no option day; it has: run_date, metrics_root"
    ):
        run(f"query top_genres --data-dir {small_dir} --set day {RUN_DATE}")


def test_stream_chart_requires_dimensions(run, tmp_path):
    with pytest.raises(SystemExit, match="needs --dimensions"):
        run(f"stream chart --feed {tmp_path} --output-root {tmp_path}/chart")
