"""End-to-end tests for the daily run: failures, retries, restarts and archiving."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Barrier

import pytest

from spintally.plans import metrics
from spintally.plans.outputs import Outputs
from spintally.sinks.lock import MAX_MISSED_HEARTBEATS, RunLock, LockHeldError
from tests.small_day import RUN_DATE
from tests.support import SimulatedCrash, rows_of, count_stored_rows

EXPECTED_TABLE_SIZES = [
    ("validated", 0, 0),
    ("archive", 13, 13),
    ("daily_genre_metrics", 6, 13),
    ("top_songs_per_genre", 8, 12),
    ("top_genres", 5, 12),
    ("serving", 6, 13),
]


def read_job_statuses(outputs: Outputs) -> dict[str, str]:
    return dict(rows_of(outputs.status.read().select("job", "status")))


def summarize_notices(notices: list) -> list[tuple]:
    return [
        (notice.notice, notice.failed_stage, notice.validated_rows)
        for notice in notices
    ]


def count_output_rows(outputs: Outputs) -> list[int]:
    """Return row counts for the validated, archive, rejected, metrics and serving outputs, in that order."""
    output_dirs = ("validated", "archive", "bad-records", "metrics", "serving")
    return [
        count_stored_rows(f"{outputs.root}/{output_dir}") for output_dir in output_dirs
    ]


def inject_transient_failures(
    monkeypatch, module, name: str, num_failures: int
) -> list:
    """Patch a function to fail its first ``num_failures`` calls and return a list that records every call."""
    original, calls = getattr(module, name), []

    def flaky(*args):
        calls.append(args)
        if len(calls) <= num_failures:
            raise OSError("storage is away")
        return original(*args)

    monkeypatch.setattr(module, name, flaky)
    return calls


def test_exactly_one_concurrent_run_acquires_lock(spark, tmp_path):
    barrier = Barrier(8, timeout=60)

    def try_acquire_lock(run_id: str) -> bool:
        lock = RunLock(spark, str(tmp_path))
        barrier.wait()
        try:
            with lock.held(run_id, RUN_DATE):
                barrier.wait()
                return True
        except LockHeldError:
            barrier.wait()
            return False

    with ThreadPoolExecutor(8) as pool:
        assert [sum(pool.map(try_acquire_lock, "abcdefgh")) for _ in range(5)] == [
            1
        ] * 5


def test_heartbeat_renews_lock_and_stale_lock_is_taken_over(spark, tmp_path):
    lock = RunLock(spark, str(tmp_path), heartbeat_s=0.1)
    expiry_wait_s = 1.2 * MAX_MISSED_HEARTBEATS * lock.heartbeat_s
    with pytest.raises(SimulatedCrash), lock.held("first", RUN_DATE) as first_holder:
        time.sleep(expiry_wait_s)
        assert lock.holder() == first_holder
        raise SimulatedCrash

    time.sleep(expiry_wait_s)
    with lock.held("second", RUN_DATE), pytest.raises(
        LockHeldError, match="run second"
    ):
        lock.require_held(first_holder)
