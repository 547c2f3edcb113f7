"""Reconcile the serving table with the archived plays, to catch runs that reported success with incomplete output."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct, when

from spintally.operators.items import (
    AVERAGE_COLUMN,
    COUNT_COLUMNS,
    ITEM_KEY,
    average_to_decimal,
)
from spintally.operators.metrics import genre_metrics
from spintally.scratch import MaterializedResult, save
from spintally.sinks.status import (
    FAILED,
    SUCCESS,
    SUCCESS_NO_DATA,
    JobOutcome,
    StatusLog,
)
from spintally.sinks.table import Table

JOB_NAME = "verification"
OK, MISSING, ORPHANED, DIFFERS = FINDINGS = ("ok", "missing", "orphaned", "differs")

_MEASURES = dict(zip(COUNT_COLUMNS, ("plays", "listeners", "time_ms")))


def reconcile_serving_items(archived_plays: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per date and non-empty genre on either side, with its ``finding`` and both sides' measures.

    A genre found only in the archive is ``missing``; one found only in the serving table is ``orphaned``. Otherwise
    the item ``differs`` if any measure, including the average, does not match the value recomputed from the plays.
    """
    has_genre = col("track_genre") != ""
    expected_df = genre_metrics(
        archived_plays.filter(has_genre), ["processed_date"]
    ).select(
        col("processed_date").alias("metric_date"),
        "track_genre",
        struct(
            *COUNT_COLUMNS,
            average_to_decimal(col(AVERAGE_COLUMN)).alias(AVERAGE_COLUMN),
        ).alias("archived"),
    )
    metric_date = col("metric_date").try_cast("date").alias("metric_date")
    actual_df = items.filter(has_genre).select(
        metric_date,
        "track_genre",
        struct(*COUNT_COLUMNS, AVERAGE_COLUMN).alias("served"),
    )
    finding = (
        when(col("served").isNull(), MISSING)
        .when(col("archived").isNull(), ORPHANED)
        .when(col("archived") != col("served"), DIFFERS)
        .otherwise(OK)
    )
    sides = ("archived", "served")
    measures = (
        col(side)[column].alias(f"{side}_{name}")
        for column, name in _MEASURES.items()
        for side in sides
    )
    return expected_df.join(actual_df, list(ITEM_KEY), "full").select(
        *ITEM_KEY, finding.alias("finding"), *measures
    )


def run_verification(
    archive: Table, serving: Table, status: StatusLog, run_date: date
) -> tuple[DataFrame, JobOutcome]:
    """Reconcile the archive and serving tables without modifying them, and record the count of each finding.

    Any finding other than ``ok`` is recorded as FAILED. No exception is raised, so the caller still gets the rows.
    """
    count_exprs = {finding: count_if(col("finding") == finding) for finding in FINDINGS}
    result = save(
        reconcile_serving_items(archive.read(), serving.read()),
        "findings",
        **count_exprs,
    )
    return result.rows, status.record(JOB_NAME, run_date, _build_outcome(result))


def _build_outcome(result: MaterializedResult) -> JobOutcome:
    mismatch_count = result.row_count - result.figures[OK]
    status = (
        FAILED if mismatch_count else SUCCESS if result.row_count else SUCCESS_NO_DATA
    )
    message = ", ".join(f"{result.figures[finding]} {finding}" for finding in FINDINGS)
    return JobOutcome(status, message, result.row_count, mismatch_count, result.figures)
