"""Tables that are updated incrementally with each delivery instead of being recomputed from the full history.

Deliveries overlap, so they are first deduplicated through a ledger that stores each valid play once, in numbered
batches. Each derived table checkpoints the last batch it processed. Every play is therefore counted exactly once, even
if a delivery is repeated or a job fails partway through.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spintally.functions.times import start_of_day
from spintally.operators.metrics import GENRE_MEASURES, genre_metrics, rollup_aggregates
from spintally.operators.validation import enrich_plays
from spintally.schemas import PLAY_KEY, TABLE_SCHEMAS
from spintally.scratch import materialize, create_scratch_dir
from spintally.sinks.keyed import KeyedTable
from spintally.sinks.ledger import PlayLedger
from spintally.sinks.merge import partition_values
from spintally.sinks.table import Table
from spintally.sources.dataset import Dimensions, read_dimensions, read_table

DAILY_METRICS_SCHEMA = (
    "metric_date date, track_genre string, listen_count bigint, unique_listeners bigint, "
    "total_listening_time_ms bigint, avg_listening_time_per_user_ms double"
)

# Checkpoint file holding the last batch included in the daily metrics. Losing it only causes more days to be restated.
_AFFECTED_COLUMN = "_reached"


def play_ledger(spark: SparkSession, root: str) -> PlayLedger:
    """Return a ledger for the plays produced by :func:`valid_for_ledger`."""
    return PlayLedger(
        spark,
        f"{root}/plays",
        f"{TABLE_SCHEMAS['streams']}, track_genre string, duration_ms bigint",
    )


def valid_for_ledger(plays: DataFrame, dimensions: Dimensions) -> DataFrame:
    valid_df = enrich_plays(plays, dimensions.users, dimensions.songs)
    return valid_df.select(*PLAY_KEY, "arrived_at", "track_genre", "duration_ms")


class IncrementalTables:
    """The ledger under ``root``, with the daily genre metrics and listener totals derived from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = play_ledger(spark, root)
        self.metrics = Table(
            spark, f"{root}/genre_metrics", "metric_date", DAILY_METRICS_SCHEMA
        )
        self.totals = KeyedTable(
            spark, f"{root}/user_genre_totals", ["track_genre", "user_id"]
        )

    def take_in(self, delivery: DataFrame, dimensions: Dimensions) -> list[str]:
        """Ingest a delivery of raw plays, update all three tables, and return the restated dates."""
        self.admit(delivery, dimensions)
        self.update_totals()
        return self.restate_days()

    def admit(self, delivery: DataFrame, dimensions: Dimensions) -> DataFrame:
        """Append the delivery's valid plays that are not yet in the ledger, and return them."""
        if "arrived_at" not in delivery.columns:
            delivery = delivery.withColumn(
                "arrived_at", lit(None).cast("timestamp_ntz")
            )
        batch_id = self.ledger.batches.last() + 1
        return self.ledger.admit(
            delivery, batch_id, partial(valid_for_ledger, dimensions=dimensions)
        )

    def restate_days(self) -> list[str]:
        """Recompute the metrics only for listen dates with new plays, and return those dates."""
        root = self.metrics.root
        last_batch = self.ledger.batches.last()
        checkpoint = int(
            (root.has(_AFFECTED_COLUMN) and root.read_text(_AFFECTED_COLUMN)) or -1
        )
        days = sorted(
            partition_values(
                self.ledger.batches.read(range(checkpoint + 1, last_batch + 1)),
                "listen_date",
            )
        )
        if days:
            plays = self.ledger.plays.read(days).withColumnRenamed(
                "listen_date", "metric_date"
            )
            self.metrics.replace_partitions(genre_metrics(plays, ["metric_date"]))
        root.write_text(_AFFECTED_COLUMN, str(last_batch))
        return days

    def update_totals(self) -> None:
        """Add new ledger plays to the totals per genre and listener, writing only the affected keys."""
        last_batch = self.ledger.batches.last()
        increments = self.ledger.batches.read(
            range(self.totals.version() + 1, last_batch + 1)
        ).select(
            *self.totals.keys,
            lit(1).alias("plays"),
            col("duration_ms").alias("user_total"),
            col("listen_time").alias("first_listen"),
            col("listen_time").alias("last_listen"),
        )
        time_range_aggs = [
            F.min("first_listen").alias("first_listen"),
            F.max("last_listen").alias("last_listen"),
        ]
        self.totals.accumulate(
            increments, [*rollup_aggregates(), *time_range_aggs], last_batch
        )


def split_by_arrival(streams: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows by arrival time: before the first cutoff, between consecutive cutoffs, and from the last onward."""
    deliveries = []
    for start, end in pairwise([None, *cutoffs, None]):
        df = (
            streams.filter(col("arrived_at") >= start_of_day(start))
            if start
            else streams
        )
        deliveries.append(
            df.filter(col("arrived_at") < start_of_day(end)) if end else df
        )
    return deliveries


def restate_late_days(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 19)
) -> DataFrame:
    """Build daily genre metrics from arrivals before ``cutoff``, ingest the later plays, and report the changes."""
    tables = IncrementalTables(spark, create_scratch_dir(spark, "restate").path)
    metrics = tables.metrics
    dimensions = read_dimensions(spark, data_dir)
    initial_plays, late_plays = split_by_arrival(
        read_table(spark, data_dir, "streams"), [cutoff]
    )

    tables.admit(initial_plays, dimensions)
    tables.restate_days()
    counts = metrics.read().select(
        "metric_date", "track_genre", col("listen_count").alias("previous_listen_count")
    )
    previous_counts = materialize(counts, "first-load")
    tables.admit(late_plays, dimensions)
    restated_dates = tables.restate_days()

    return (
        metrics.read()
        .join(previous_counts, ["metric_date", "track_genre"], "left")
        .select(
            "metric_date",
            "track_genre",
            *GENRE_MEASURES,
            coalesce("previous_listen_count", lit(0)).alias("previous_listen_count"),
            col("metric_date").cast("string").isin(restated_dates).alias("restated"),
        )
    )


def merge_user_genre_totals(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2025, 6, 1), date(2025, 6, 19)),
    delivery_order: Sequence[int] = (0, 1, 1, 2),
) -> DataFrame:
    """Split a play log into deliveries and merge them incrementally into listening totals per genre and listener.

    ``delivery_order`` lists the delivery indexes to ingest. Reordered or duplicate deliveries do not affect the result.
    """
    tables = IncrementalTables(spark, create_scratch_dir(spark, "totals").path)
    dimensions = read_dimensions(spark, data_dir)
    deliveries = split_by_arrival(read_table(spark, data_dir, "streams"), cutoffs)
    for index in delivery_order:
        tables.admit(deliveries[index], dimensions)
        tables.update_totals()
    return tables.totals.read()
