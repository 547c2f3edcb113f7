"""Raise early alerts when a genre's play count surges or collapses during the current hour.

Each hour is checked a few minutes after each scheduled delivery. A check (the ``look`` column) counts the hour's
plays received so far and compares them with the same check for the same hour on each of the previous seven days, so
neither daily seasonality nor normal delivery lag triggers an alert. The current time is the stream's latest arrival
timestamp, not the wall clock.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    to_date,
    when,
)

from spintally.functions.times import time_bucket_start, timestamp_literal
from spintally.plans.incremental import play_ledger, valid_for_ledger
from spintally.scratch import saved, create_scratch_dir
from spintally.sinks.batches import BatchLog
from spintally.sinks.keyed import KeyedTable
from spintally.sinks.ledger import compute_day_spans
from spintally.sinks.table import Table
from spintally.sources.dataset import Dimensions, read_dimensions, read_table
from spintally.streaming.replay import replay
from spintally.streaming.runtime import StreamJob

HOUR, DAY = timedelta(hours=1), timedelta(days=1)

# Minutes from the start of the hour. The final check covers all of the hour's plays, including late arrivals.
EARLY_CHECK_MINUTES = (20, 35, 50)
FINAL_CHECK_MINUTE = 60

_ALERT_KEY = ["hour_start", "track_genre", "kind"]
_ALERT_SCHEMA = (
    "hour_start timestamp_ntz, track_genre string, kind string, raised_at timestamp_ntz, plays_when_raised bigint, "
    "usual_when_raised double, state string, plays bigint, usual_plays double"
)


@dataclass(frozen=True)
class AlertRule:
    """Anomaly thresholds: ``factor`` times above or below the baseline, and ``sigmas`` standard deviations from it."""

    baseline_days: int = 7
    factor: float = 2.0
    sigmas: float = 4.0


def count_plays_by_check(valid_plays: DataFrame) -> DataFrame:
    """Count the plays received by each check, per hour and genre."""
    check_time = col("hour_start") + lit(timedelta(minutes=1)) * col("look")
    return (
        valid_plays.withColumn("hour_start", time_bucket_start("listen_time", HOUR))
        .withColumn("look", explode(lit([*EARLY_CHECK_MINUTES, FINAL_CHECK_MINUTE])))
        .filter((col("arrived_at") <= check_time) | (col("look") == FINAL_CHECK_MINUTE))
        .groupBy("hour_start", "track_genre", "look")
        .agg(count("*").alias("plays"))
    )


def evaluate_hourly_alerts(
    counts: DataFrame, stream_start: datetime, as_of: datetime, rule: AlertRule
) -> DataFrame:
    """Return one row per hour, genre and ``kind`` (surge or collapse) flagged as anomalous by an early check.

    ``state`` reflects the latest check: 'retracted' if it no longer finds the anomaly, 'confirmed' if the hour has
    ended, and 'open' otherwise. Hours without a full baseline window after ``stream_start`` raise no alerts.
    """
    days = rule.baseline_days
    is_current_day = col("days_later") == 0
    plays = col("plays")
    past_plays = when(is_current_day, 0).otherwise(plays).cast("double")
    check_stats = (
        counts.withColumn("days_later", explode(sequence(lit(0), lit(days))))
        .withColumn(
            "hour_start", col("hour_start") + lit(timedelta(days=1)) * col("days_later")
        )
        .withColumn("due", col("hour_start") + lit(timedelta(minutes=1)) * col("look"))
        .filter(col("due") <= timestamp_literal(as_of))
        .filter(
            col("hour_start") >= timestamp_literal(stream_start + timedelta(days=days))
        )
        .groupBy("hour_start", "track_genre", "look", "due")
        .agg(
            F.sum(when(is_current_day, plays).otherwise(0)).alias("plays"),
            (F.sum(past_plays) / days).alias("usual"),
            (
                (
                    days * F.sum(past_plays * past_plays)
                    - F.sum(past_plays) * F.sum(past_plays)
                )
                / days**2
            ).alias("variance"),
        )
    )

    # Use the mean as a lower bound on the variance. Adding 1 stops a few plays in an inactive genre raising a surge.
    mean = col("usual")
    is_outlier = F.abs(plays - mean) >= rule.sigmas * sqrt(
        greatest("variance", mean) + 1
    )
    kind = when(is_outlier & (plays >= mean * rule.factor), "surge").when(
        is_outlier & (plays * rule.factor <= mean), "collapse"
    )
    check_result = struct("look", "due", "plays", "usual", kind.alias("kind"))

    def find_first_alert(alert_kind: str) -> Column:
        return F.min(
            when(
                (kind == alert_kind) & (col("look") < FINAL_CHECK_MINUTE), check_result
            )
        )

    hourly_df = check_stats.groupBy("hour_start", "track_genre").agg(
        array_compact(
            array(find_first_alert("surge"), find_first_alert("collapse"))
        ).alias("raised"),
        F.max(check_result).alias("latest"),
    )
    state = (
        when(~col("latest.kind").eqNullSafe(col("raised.kind")), "retracted")
        .when(col("latest.look") == FINAL_CHECK_MINUTE, "confirmed")
        .otherwise("open")
    )
    return hourly_df.withColumn("raised", explode("raised")).select(
        "hour_start",
        "track_genre",
        "raised.kind",
        col("raised.due").alias("raised_at"),
        col("raised.plays").alias("plays_when_raised"),
        col("raised.usual").alias("usual_when_raised"),
        state.alias("state"),
        "latest.plays",
        col("latest.usual").alias("usual_plays"),
    )


def get_affected_days(
    play_dates: Iterable[date], since: datetime, as_of: datetime, rule: AlertRule
) -> set[date]:
    """Return the days whose alerts may change, given new plays on ``play_dates`` between ``since`` and ``as_of``."""
    first_check_day = (since - HOUR).date()
    check_days = {
        first_check_day + offset * DAY
        for offset in range((as_of.date() - first_check_day).days + 1)
    }
    updated_days = (day for day in play_dates if day <= as_of.date())
    dependent_days = {
        day + offset * DAY
        for day in updated_days
        for offset in range(rule.baseline_days + 1)
    }
    return {day for day in check_days | dependent_days if day <= as_of.date()}


class SurgeAlerts(StreamJob):
    """Maintain the ``alerts`` table and append each state change to ``notices`` for the on-call engineer.

    The counts table holds at most four rows per genre and hour, regardless of play volume. Each batch re-evaluates
    and overwrites only the affected date partitions, regardless of how much history is stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimensions: Dimensions,
        rule: AlertRule = AlertRule(),
    ):
        super().__init__(spark)
        self.dimensions = dimensions
        self.rule = rule
        self.ledger = play_ledger(spark, root)
        self.counts = KeyedTable(
            spark, f"{root}/counts", ["hour_start", "track_genre", "look"]
        )
        self.alerts = Table(
            spark, f"{root}/alerts", "listen_date", f"{_ALERT_SCHEMA}, listen_date date"
        )
        self.notices = Table(
            spark,
            f"{root}/notices",
            schema=f"{_ALERT_SCHEMA}, noticed_at timestamp_ntz",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_plays = self.ledger.admit(
            batch, batch_id, partial(valid_for_ledger, dimensions=self.dimensions)
        )
        if not (arrival_range := self.ledger.arrivals(batch_id)):
            return
        start, as_of = arrival_range
        self.counts.accumulate(
            count_plays_by_check(new_plays), [F.sum("plays").alias("plays")], batch_id
        )

        # A file that predates the stream's start gives more hours a full baseline, so re-evaluate all of them.
        previous_start, previous_as_of = self.ledger.arrivals(batch_id - 1) or (
            None,
            None,
        )
        since = previous_as_of if previous_start == start else start
        lookback = self.rule.baseline_days * DAY
        play_dates = [
            date.fromisoformat(span.day) for span in compute_day_spans(new_plays)
        ]
        days = sorted(
            day
            for day in get_affected_days(play_dates, since, as_of, self.rule)
            if day >= start.date() + lookback
        )
        if not days:
            return

        baseline_start = timestamp_literal(datetime.combine(days[0] - lookback, time()))
        counts = self.counts.read(
            lambda df: df.filter(col("hour_start") >= baseline_start)
        )
        day = to_date("hour_start")
        with saved(
            evaluate_hourly_alerts(counts, start, as_of, self.rule).filter(
                day.isin(days)
            ),
            "alerts",
        ) as current:
            changed_df = current.rows.join(
                self.alerts.read(days), [*_ALERT_KEY, "state"], "left_anti"
            )
            BatchLog(self.notices).append(
                changed_df.withColumn("noticed_at", timestamp_literal(as_of)), batch_id
            )
            self.alerts.replace_partitions(
                current.rows.withColumn("listen_date", day), days
            )


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a data folder's plays through :class:`SurgeAlerts` and return every alert in its final state."""
    job = SurgeAlerts(
        spark,
        create_scratch_dir(spark, "alerts").path,
        read_dimensions(spark, data_dir),
    )
    replay(job, read_table(spark, data_dir, "streams"))
    return job.alerts.read().drop("listen_date")
