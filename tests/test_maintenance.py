"""Tests for jobs that modify historical data: backfills, late plays, corrections, compaction and the audit export."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from spintally.operators.items import AVERAGE_COLUMN
from spintally.plans import audit
from spintally.plans.validation import run_validation
from spintally.schemas import TABLE_SCHEMAS, USERS
from spintally.sinks.table import Table
from spintally.sources.dataset import read_table
from spintally.steps.serving import audit_status_objects
from tests.small_day import ARRIVED, at
from tests.support import assert_rows, make_dataframe, rows_of

DAY = timedelta(days=1)


def test_audit_parses_status_with_duplicate_json_keys(spark):
    payloads = [
        '{"status": "FAILED", "more": {"a": 1, "a": 2}}',
        '{"n": 1, "n": 2, "status": "FAILED"}',
    ]
    writes = [
        ("metrics_status_2024-06-25.json", ARRIVED, payload) for payload in payloads
    ]
    audit_df = audit.audit_status_writes(
        make_dataframe(spark, writes, TABLE_SCHEMAS["status_writes"])
    )
    assert_rows(
        audit_df.select("status", "failed_writes", "unreadable_writes"),
        [("FAILED", 2, 0)],
    )


def test_exported_status_json_matches_audit_rows(spark, data_dir, tmp_path):
    for _ in range(2):
        audit_df = audit.write_run_audit(
            read_table(spark, data_dir, "status_writes"), str(tmp_path)
        )
    lines = rows_of(spark.read.text(f"{tmp_path}/run_audit_json"))

    def parse_status(
        job: str, run_date: str, status: str, message: str | None, recorded_at: str
    ) -> tuple:
        return (
            job,
            date.fromisoformat(run_date),
            status,
            message,
            datetime.fromisoformat(recorded_at),
        )

    stored_df = audit_df.select("job", "run_date", "status", "message", "recorded_at")
    assert_rows(stored_df, [parse_status(**json.loads(line)) for (line,) in lines])
    assert_rows(audit_status_objects(spark, data_dir).select("status_json"), lines)
