"""Audit job: aggregate the history of JSON status writes into one row per job and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    lit,
    md5,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from spintally.scratch import create_scratch_dir
from spintally.sinks.status import FAILED
from spintally.sinks.table import Table
from spintally.sources.dataset import read_table

UNREADABLE = "UNREADABLE"

_STATUS_FILE = r"(?:\A|/)([^/]+)_status_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def audit_status_writes(writes: DataFrame) -> DataFrame:
    """Return the latest status for each job and date, with total, failed and unreadable write counts.

    Job and date are parsed from the file name, because the payload's date field is named differently across jobs. A
    payload is readable if it is one complete JSON object with a string ``status``. Duplicate keys use the last value.
    """
    # The parser stops after the first JSON value. To detect trailing content, wrap the payload in an array followed by
    # a sentinel it cannot contain. Anything after the object then either fails to parse or displaces the sentinel.
    sentinel = md5("payload")
    wrapped_json = concat(
        lit("["), "payload", lit(',{"message":"'), sentinel, lit('"}]')
    )
    parsed = writes.distinct().select(
        regexp_extract("file_path", _STATUS_FILE, 1).alias("job"),
        regexp_extract("file_path", _STATUS_FILE, 2).try_cast("date").alias("run_date"),
        "written_at",
        "payload",
        from_json(
            wrapped_json, "array<struct<status:variant,message:string>>", _STRICT_JSON
        ).alias("objects"),
    )
    fields = get("objects", 0)
    is_readable = (get("objects", 1)["message"] == sentinel) & (
        schema_of_variant(fields["status"]) == "STRING"
    )
    statuses = parsed.filter(col("run_date").isNotNull()).withColumns(
        {
            name: when(is_readable, fields[name].cast("string"))
            for name in ("status", "message")
        }
    )
    latest = F.max(struct("written_at", "payload", "status", "message"))
    return statuses.groupBy("job", "run_date").agg(
        coalesce(latest["status"], lit(UNREADABLE)).alias("status"),
        latest["message"].alias("message"),
        latest["written_at"].alias("recorded_at"),
        count("*").alias("write_count"),
        count_if(col("status") == FAILED).alias("failed_writes"),
        count_if(col("status").isNull()).alias("unreadable_writes"),
    )


def audit_to_json(audit: DataFrame) -> DataFrame:
    """Serialize each audit row to a JSON object, using the same field names as this library's status files."""
    fields = struct("job", "run_date", "status", "message", "recorded_at")
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return audit.select(
        "job", "run_date", to_json(fields, options).alias("status_json")
    )


def write_run_audit(writes: DataFrame, root: str) -> DataFrame:
    """Rebuild the table ``run_audit`` under ``root``, export it as JSON lines to ``run_audit_json``, and return it."""
    summary = audit_status_writes(writes)
    table = Table(writes.sparkSession, f"{root}/run_audit")
    table.overwrite(summary)
    audit = table.read(schema=summary.schema)
    audit_to_json(audit).select("status_json").write.mode("overwrite").text(
        f"{root}/run_audit_json"
    )
    return audit


def run_audit_table(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build and return the audit table for the ``status_writes`` in ``data_dir``."""
    root = output_root or create_scratch_dir(spark, "audit").path
    return write_run_audit(read_table(spark, data_dir, "status_writes"), root)
