"""Backfill job: compute historical genre metrics, treating each arrival date as an independent run."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spintally.functions.times import arrival_date, date_literal, start_of_day
from spintally.operators.metrics import GENRE_MEASURES
from spintally.operators.playlog import PlayLog
from spintally.operators.quality import require_columns
from spintally.operators.validation import prepare_input
from spintally.plans.outputs import Outputs
from spintally.schemas import PLAY_KEY, SONGS, USERS
from spintally.sinks.merge import partition_values
from spintally.sinks.status import FAILED, SUCCESS, SUCCESS_NO_DATA, JobOutcome
from spintally.sources.inputs import Inputs, RawInputs, register_inputs

JOB = "backfill"


def run_backfill(
    inputs: Inputs, outputs: Outputs, start_date: date, end_date: date | None = None
) -> dict[date, JobOutcome]:
    """Backfill one arrival date, or every date from ``start_date`` to ``end_date`` inclusive."""
    num_days = ((end_date or start_date) - start_date).days + 1
    if num_days < 1:
        raise ValueError(f"the range from {start_date} to {end_date} holds no date")
    return backfill_dates(
        inputs,
        outputs,
        [start_date + timedelta(days=offset) for offset in range(num_days)],
    )


def backfill_dates(
    inputs: Inputs, outputs: Outputs, dates: Sequence[date]
) -> dict[date, JobOutcome]:
    """Overwrite only the genre metrics partitions for ``dates``, and record a status for each date.

    All dates are processed in one Spark job, with the date as part of every key. Users and songs are cleaned once,
    and a play that arrives on two dates is counted on both.
    """
    table = outputs.metrics.genre_metrics
    if not dates:
        return {}
    try:
        table.replace_partitions(
            _metrics_by_arrival(inputs.load(outputs.spark), dates), dates
        )
        play_counts = dict(
            table.read(dates)
            .groupBy("metric_date")
            .agg(F.sum("listen_count"))
            .collect()
        )
    except Exception as error:
        for day in dates:
            outputs.status.record(JOB, day, JobOutcome(FAILED, str(error)))
        raise

    def build_outcome(count: int) -> JobOutcome:
        return JobOutcome(
            SUCCESS if count else SUCCESS_NO_DATA,
            f"metrics computed from {count} plays",
            count,
        )

    return {
        day: outputs.status.record(JOB, day, build_outcome(play_counts.get(day, 0)))
        for day in dates
    }


def backfill_arrival_dates(
    spark: SparkSession,
    data_dir: str,
    rerun_date: date = date(2025, 6, 23),
    output_root: str | None = None,
) -> DataFrame:
    """Backfill every arrival date, reprocess ``rerun_date``, and return the stored metrics history."""
    outputs = Outputs(spark, output_root)
    raw = register_inputs(spark, data_dir).load(spark)
    backfill_dates(
        raw,
        outputs,
        sorted(map(date.fromisoformat, partition_values(raw.streams, arrival_date()))),
    )
    run_backfill(raw, outputs, rerun_date)
    return outputs.metrics.genre_metrics.read().select(
        "metric_date", "track_genre", *GENRE_MEASURES
    )


def _metrics_by_arrival(raw: RawInputs, dates: Sequence[date]) -> DataFrame:
    streams = require_columns(raw.streams, [*PLAY_KEY, "arrived_at"], "streams")
    play_log = PlayLog.of(
        streams, prepare_input(raw.users, USERS), prepare_input(raw.songs, SONGS)
    )
    arrived_at = col("arrived_at")
    in_range = (arrived_at >= start_of_day(min(dates))) & (
        arrived_at < start_of_day(max(dates) + timedelta(days=1))
    )
    plays = (
        play_log.rows.filter(in_range)
        .select(*PLAY_KEY, arrival_date().alias("metric_date"))
        .filter(col("metric_date").isin([date_literal(day) for day in dates]))
    )
    metrics = replace(play_log, rows=plays).genre_metrics(
        ["metric_date"], once_per_group=True
    )
    return metrics.select("track_genre", *GENRE_MEASURES, "metric_date")
