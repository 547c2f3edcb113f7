"""Tests for reading, registering and migrating landing files. All malformed lines and files are synthetic."""

import os
import re
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from spintally.plans import migration
from spintally.plans.ingest import (
    SALVAGE_JOB,
    LandedTables,
    run_ingest,
    salvage_parquet,
)
from spintally.plans.static_tables import EXPORT_CSV_OPTIONS, prepare_static_tables
from spintally.reports.deliveries import validate_headers
from spintally.schemas import SONGS, TABLE_SCHEMAS
from spintally.session import scoped_settings
from spintally.sources.discovery import infer_columns, build_landing_calendar
from spintally.sources.landing import scan_partitioned_csv
from tests.small_day import RUN_DATE, USERS
from tests.support import assert_rows, make_dataframe, write_files

HEADER = "user_id,track_id,listen_time"
TEN = datetime(2024, 6, 25, 10)
TEN_TEXT = "2024-06-25 10:00:00"
EARLIER = "year=2024/month=06/day=23"
LATER = "year=2024/month=06/day=25"

EARLIER_FILES = {
    f"{EARLIER}/stream_data_1.csv": [
        HEADER,
        f"1,T1,{TEN_TEXT}",
        "",
        HEADER,
        "2,T1",
        "x,T1,2024-02-30 10:00:00,more",
    ],
    f"{EARLIER}/stream_data_1.csv.tmp": [HEADER, f"9,T9,{TEN_TEXT}"],
}
LATER_FILES = {
    f"{LATER}/stream_data_2.csv": [
        'listen_time,volume,"track_id",user_id',
        f'{TEN_TEXT},0.5,"T5",3',
    ],
    f"{LATER}/stream_data_3.csv": ["User_ID,track_id", "1,T1"],
    f"{LATER}/stream_data_4.csv": [],
    "year=2024/month=06/day=26/stream_data_5.csv": [HEADER],
}
PLAYS = [
    (1, "T1", TEN),
    (None, "track_id", None),
    (2, "T1", None),
    (None, "T1", None),
    (3, "T5", TEN),
]


@pytest.fixture
def landing(tmp_path) -> str:
    return write_files(tmp_path / "landing", EARLIER_FILES | LATER_FILES)


def test_ingest_maps_columns_by_file_header_and_reports_rejected_files(
    spark, landing, tmp_path
):
    landed = LandedTables(spark, str(tmp_path / "landed"))
    run_ingest(landing, landed, RUN_DATE)
    rerun_result = run_ingest(landing, landed, RUN_DATE, last=date(2024, 6, 24))

    assert rerun_result.row_count == 4
    assert_rows(landed.plays.read().select("user_id", "track_id", "listen_time"), PLAYS)
    (rejected,) = landed.refused.read().collect()
    assert rejected.file_uri.endswith(
        "stream_data_3.csv"
    ) and rejected.missing_columns == ["listen_time", "user_id"]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_skips_only_first_line_of_file_split_across_tasks(
    spark, tmp_path, broadcast_limit
):
    lines = [
        line for user_id in range(200) for line in (HEADER, f"{user_id},T1,{TEN_TEXT}")
    ]
    root = write_files(tmp_path, {f"{LATER}/stream_data_large.csv": lines})
    settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with scoped_settings(spark, settings):
        user_ids_df = scan_partitioned_csv(spark, root).plays().select("user_id")
        assert_rows(
            user_ids_df, [(user_id,) for user_id in range(200)] + [(None,)] * 199
        )


def test_arrival_time_is_file_mtime_clamped_to_partition_date(spark, landing):
    for path in Path(landing).rglob("*.csv"):
        os.utime(path, (0, TEN.replace(tzinfo=timezone.utc).timestamp()))
    arrivals_df = (
        scan_partitioned_csv(spark, landing)
        .plays()
        .select("day", "arrived_at")
        .distinct()
    )
    assert_rows(arrivals_df, [(23, datetime(2024, 6, 23, 23, 59, 59)), (25, TEN)])


def test_single_incompatible_value_widens_inferred_type(spark, tmp_path):
    lines = [
        "whole,huge,time,mixed,unset",
        f"1,1,{TEN_TEXT},1,",
        f"-2,{2**63},{TEN_TEXT},{TEN_TEXT},",
    ]
    columns_df = infer_columns(
        scan_partitioned_csv(
            spark, write_files(tmp_path, {f"{LATER}/stream_data_1.csv": lines})
        )
    )
    expected = {
        "whole": "bigint",
        "huge": "double",
        "time": "timestamp",
        "mixed": "string",
        "unset": "string",
    }
    assert_rows(columns_df.select("column_name", "inferred_type"), expected.items())


def test_calendar_distinguishes_missing_header_only_and_populated_days(spark, landing):
    expected = [
        (date(2024, 6, 23), 1, 0, 4, True, False),
        (date(2024, 6, 24), 0, 0, 0, False, False),
        (date(2024, 6, 25), 3, 1, 2, True, True),
        (date(2024, 6, 26), 1, 0, 0, False, False),
    ]
    assert_rows(build_landing_calendar(spark, landing), expected)
    assert build_landing_calendar(spark, f"{landing}/missing").isEmpty()


def test_reader_and_header_validation_agree_on_bom_and_carriage_returns(
    spark, tmp_path
):
    path = f"{LATER}/stream_data_1.csv"
    lines = [f"\ufeff{HEADER}\r", f"1,T\r1,{TEN_TEXT}\r", "\r"]
    plays_df = scan_partitioned_csv(spark, write_files(tmp_path, {path: lines})).plays()
    lines_df = make_dataframe(
        spark,
        [(path, *line) for line in enumerate(lines, 1)],
        TABLE_SCHEMAS["stream_lines"],
    )

    assert_rows(plays_df.select(*HEADER.split(",")), [(1, "T\r1", TEN)])
    assert_rows(validate_headers(lines_df), [(path, "ok", (), (), 1, 0)])


def test_migration_splits_duplicate_lines_across_files_and_includes_hidden_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(migration, "PIECE_BYTES", 20)
    legacy_files = {
        "2025/06/20/same.csv": ["user_id", *["1"] * 36],
        "2025/06/20/_late.csv": ["user_id", "2"],
    }
    root = write_files(
        tmp_path,
        legacy_files
        | {"2025/06/20/.csv": ["user_id", "3"], "2025/06/20/empty.csv": []},
    )
    migration.migrate_date_layout(spark, root)

    assert_rows(
        migration.read_migrated_records(spark, root).select("user_id"),
        [("1",)] * 36 + [("2",), ("3",)],
    )
    assert (
        max(
            len(part_file.read_text().split())
            for part_file in tmp_path.rglob("same.migrated-*")
        )
        == 11
    )


def test_migration_writes_each_record_once_and_reports_invalid_date_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(migration, "PIECE_BYTES", 300)
    legacy_files = {
        "2024/06/23/stream_data_1.csv": [
            HEADER,
            *(f"{i // 2 + 10},T1,{TEN_TEXT}" for i in range(40)),
        ],
        "2024/23/06/stream_data_1.csv": [HEADER, f"7,T7,{TEN_TEXT}"],
    }
    root = write_files(tmp_path, EARLIER_FILES | legacy_files)

    assert migration.migrate_date_layout(spark, root) == migration.MigrationResult(
        4, ["2024/23/06"]
    )
    assert migration.migrate_date_layout(spark, root).files_written == 0
    user_ids_df = scan_partitioned_csv(spark, root).plays().select("user_id").dropna()
    assert_rows(user_ids_df, [(1,), (2,), *((i // 2 + 10,) for i in range(40))])


def test_corrupt_parquet_files_are_skipped_and_counted(spark, tmp_path, outputs):
    def run_salvage() -> tuple:
        row_count = salvage_parquet(
            spark, root, "id bigint", outputs.status, RUN_DATE
        ).count()
        status_record = outputs.status.last(SALVAGE_JOB, RUN_DATE)
        return (
            row_count,
            status_record["status"],
            status_record["counts"]["files_without_rows"],
        )

    root = write_files(
        tmp_path / "files",
        {"a/cut.parquet": ["PAR1"], "empty.parquet": [], "notes.txt": ["text"]},
    )
    assert run_salvage() == (0, "SUCCESS_NO_DATA", 2)
    make_dataframe(spark, [(1,), (1,), (None,)], "id bigint").coalesce(1).write.parquet(
        f"{root}/b"
    )
    assert run_salvage() == (3, "SUCCESS", 2)
