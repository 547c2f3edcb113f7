"""Record job statuses as one JSON file per job and date, with last-write-wins semantics."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spintally.folders import Folder
from spintally.sources.parquet import create_empty_dataframe

logger = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
SUCCESS_NO_DATA = "SUCCESS_NO_DATA"
PARTIAL_SUCCESS = "PARTIAL_SUCCESS"
FAILED = "FAILED"
RUNNING = "RUNNING"

STATUS_SCHEMA = (
    "job string, run_date date, status string, message string, row_count bigint, error_count bigint, "
    "counts map<string,bigint>, run_id string, recorded_at timestamp_ntz"
)


@dataclass(frozen=True)
class JobOutcome:
    """The result of a job, with its processed and rejected row counts and any additional named counts."""

    status: str
    message: str
    row_count: int = 0
    error_count: int = 0
    counts: dict[str, int] = field(default_factory=dict)


class JobFailed(RuntimeError):
    """Raised when a job runs to completion but reports a ``FAILED`` outcome."""

    def __init__(self, outcome: JobOutcome):
        super().__init__(outcome.message)
        self.outcome = outcome


class StatusLog:
    """A folder of job status entries. Each includes ``run_id`` so a restarted run can identify its own entries."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.root = Folder(spark, root)
        self.run_id = run_id

    def record(self, job: str, run_date: date, outcome: JobOutcome) -> JobOutcome:
        now = (
            datetime.now(timezone.utc)
            .replace(tzinfo=None)
            .isoformat(timespec="microseconds")
        )
        entry = {
            "job": job,
            "run_date": str(run_date),
            **asdict(outcome),
            "run_id": self.run_id,
            "recorded_at": now,
        }
        self.root.write_text(_status_file_name(job, run_date), json.dumps(entry))
        logger.info("%s for %s: %s, %s", job, run_date, outcome.status, outcome.message)
        return outcome

    def run(
        self, job: str, run_date: date, job_func: Callable[[], JobOutcome]
    ) -> JobOutcome:
        """Run ``job_func`` and record its outcome. A failure is recorded and then raised."""
        try:
            outcome = job_func()
        except Exception as error:
            self.record(job, run_date, JobOutcome(FAILED, str(error)))
            raise
        if self.record(job, run_date, outcome).status == FAILED:
            raise JobFailed(outcome)
        return outcome

    def last(self, job: str, run_date: date) -> dict:
        """Return the job's entry for a date, or an empty dict if it is missing or truncated."""
        file_name = _status_file_name(job, run_date)
        try:
            return (
                json.loads(self.root.read_text(file_name))
                if self.root.has(file_name)
                else {}
            )
        except json.JSONDecodeError:
            return {}

    def read(self) -> DataFrame:
        """Read all entries as a DataFrame."""
        spark = self.root.spark
        if not self.root.has():
            return create_empty_dataframe(spark, STATUS_SCHEMA)
        return spark.read.schema(STATUS_SCHEMA).json(
            self.root.path, pathGlobFilter="*_status_*.json"
        )


def _status_file_name(job: str, run_date: date) -> str:
    return f"{job}_status_{run_date}.json"
