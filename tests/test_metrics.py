"""Tests for the metrics job: run date selection, outputs and final status."""

from datetime import timedelta

import pytest

from spintally.functions.times import utc_today
from spintally.plans.metrics import JOB, run_metrics
from spintally.plans.validation import write_processed
from spintally.sinks.status import JobFailed
from tests.small_day import RUN_DATE

DAY_BEFORE = RUN_DATE - timedelta(days=1)
DAY_AFTER = RUN_DATE + timedelta(days=1)


def run(outputs, run_date=None):
    return run_metrics(outputs.validated, outputs.metrics, outputs.status, run_date)


def test_partition_with_only_zero_byte_files_reports_no_data(outputs):
    outputs.validated.root.write_text(f"processed_date={RUN_DATE}/empty.parquet", "")
    run(outputs)
    assert outputs.status.last(JOB, RUN_DATE)["status"] == "SUCCESS_NO_DATA"
    assert outputs.metrics.genre_metrics.partitions() == []


def test_fails_when_no_partition_exists(outputs):
    with pytest.raises(JobFailed, match="no processed_date partition"):
        run(outputs)
    assert outputs.status.last(JOB, utc_today())["status"] == "FAILED"
