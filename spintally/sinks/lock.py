"""A file-system lock that allows one run at a time per output root.

A run acquires the lock by renaming a folder to the next claim number, which only one contender can do. A background
thread renews its heartbeat, however slow the job is. Requires atomic folder renames, such as HDFS provides.
"""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass
from datetime import date
from threading import Event, Thread

from pyspark.sql import SparkSession

from spintally.folders import Folder, OwnFolder

logger = logging.getLogger(__name__)

HEARTBEAT_INTERVAL_S = 30.0
# A run is considered dead after this many consecutive missed heartbeats.
MAX_MISSED_HEARTBEATS = 20


@dataclass(frozen=True)
class LockClaim:
    number: int
    run_id: str
    run_date: str


class LockHeldError(RuntimeError):
    """Raised when another run holds the lock on the output root."""

    def __init__(self, holder: LockClaim):
        super().__init__(f"run {holder.run_id} for {holder.run_date} is alive")
        self.holder = holder


class RunLock:
    """A lock backed by claim folders under ``root``. All runs that share it must use the same ``heartbeat_s``."""

    def __init__(
        self, spark: SparkSession, root: str, heartbeat_s: float = HEARTBEAT_INTERVAL_S
    ):
        self.root = Folder(spark, root)
        self.heartbeat_s = heartbeat_s

    def holder(self) -> LockClaim | None:
        """Return the claim of the live run that holds the lock, if any."""
        latest = self._latest()
        return latest if latest and self._is_alive(latest) else None

    def declare_dead(self, run_id: str) -> None:
        """Force-release the lock of a run known to be dead, so the next run can start immediately."""
        holder = self.holder()
        if holder and holder.run_id != run_id:
            raise LockHeldError(holder)
        if holder:
            self._end(holder, "declared dead")

    @contextmanager
    def held(self, run_id: str, run_date: date) -> Iterator[LockClaim]:
        """Hold the lock for the block, or raise :class:`LockHeldError`. Only a killed run fails to release it."""
        claim = self._claim(run_id, run_date)
        stop_event = Event()
        heartbeat_thread = Thread(
            target=self._keep_beating, args=(claim, stop_event), daemon=True
        )
        heartbeat_thread.start()
        try:
            yield claim
        except Exception:
            self._end(claim, "failed")
            raise
        else:
            self._end(claim, "finished")
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def require_held(self, claim: LockClaim) -> None:
        """Raise if another run took over the lock while this process was stalled and presumed dead."""
        if self.root.has(_claim_folder_name(claim.number + 1)):
            raise LockHeldError(self._latest())

    def _claim(self, run_id: str, run_date: date) -> LockClaim:
        latest = self._latest()
        if latest and self._is_alive(latest):
            raise LockHeldError(latest)
        claim = LockClaim(latest.number + 1 if latest else 0, run_id, str(run_date))
        with OwnFolder(self.root.spark, self.root.path, "draft") as staging, suppress(
            OSError
        ):
            staging.write_text("claim.json", json.dumps(asdict(claim)))
            staging.write_text("heartbeat", "")
            self.root.take(staging.path, _claim_folder_name(claim.number))
        # A rename that loses the race may still report success, having moved its folder inside the winner's.
        if (holder := self._read(_claim_folder_name(claim.number))) != claim:
            raise LockHeldError(holder)
        return claim

    def _keep_beating(self, claim: LockClaim, stop_event: Event) -> None:
        while not stop_event.wait(self.heartbeat_s):
            try:
                self.root.write_text(
                    f"{_claim_folder_name(claim.number)}/heartbeat", ""
                )
            except Exception as error:
                logger.warning("run %s missed a heartbeat: %s", claim.run_id, error)

    def _is_alive(self, claim: LockClaim) -> bool:
        folder = _claim_folder_name(claim.number)
        heartbeat_age_s = time.time() - self.root.modified(f"{folder}/heartbeat")
        return (
            heartbeat_age_s < MAX_MISSED_HEARTBEATS * self.heartbeat_s
            and not self.root.has(f"{folder}/ended")
        )

    def _end(self, claim: LockClaim, reason: str) -> None:
        self.root.write_text(f"{_claim_folder_name(claim.number)}/ended", reason)

    def _latest(self) -> LockClaim | None:
        folder = self.root.last("claim-*")
        return self._read(folder) if folder else None

    def _read(self, folder: str) -> LockClaim:
        return LockClaim(**json.loads(self.root.read_text(f"{folder}/claim.json")))


def _claim_folder_name(claim_number: int) -> str:
    return f"claim-{claim_number:09d}"
