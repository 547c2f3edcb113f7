"""Deduplicate plays against stored ones, however late a duplicate arrives, without keeping state on executors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from spintally.functions.times import listen_date
from spintally.operators.joins import BROADCAST_BYTES, lookup
from spintally.schemas import PLAY_KEY, TABLE_SCHEMAS
from spintally.sinks.batches import BatchLog
from spintally.sinks.table import Table

# Size of one 64-bit key in a join's hash table.
_HASH_BYTES = 48
# Filtering on more time ranges than this costs more than it saves.
_MAX_TIME_RANGES = 16
# Approximate plays per Spark task in a large batch, and the play count at which a file is considered too small.
_PLAYS_PER_TASK = 1_500_000
MIN_PLAYS_PER_FILE = 20_000


@dataclass(frozen=True)
class DaySpan:
    """Row count and time ranges of the plays on one listen ``day``, which is null for plays without a listen time."""

    day: str | None
    rows: int
    first_listen: datetime | None
    last_listen: datetime | None
    first_arrival: datetime | None
    last_arrival: datetime | None


def compute_day_spans(plays: DataFrame) -> list[DaySpan]:
    """Collect one span per listen date, so the result size is bounded by the number of dates."""
    time_bounds = [
        agg_func(column)
        for column in ("listen_time", "arrived_at")
        for agg_func in (F.min, F.max)
    ]
    daily_df = plays.groupBy(listen_date()).agg(count("*"), *time_bounds)
    return [
        DaySpan(*row)
        for row in daily_df.withColumn(
            "listen_date", col("listen_date").cast("string")
        ).collect()
    ]


def build_span_filter(
    spans: Sequence[DaySpan],
    margin: timedelta = timedelta(),
    start_col: str = "listen_time",
    end_col: str = "listen_time",
) -> Column:
    """Build a predicate for Parquet pushdown that keeps at least the rows within ``margin`` of any span."""
    time_ranges = [(span.first_listen, span.last_listen) for span in spans if span.day]
    if len(time_ranges) > _MAX_TIME_RANGES:
        time_ranges = [(min(time_ranges)[0], max(time_ranges)[1])]
    interval = f"INTERVAL {margin.total_seconds()} SECONDS"
    predicates = (
        f"({end_col} >= TIMESTAMP_NTZ '{start}' - {interval} AND {start_col} <= TIMESTAMP_NTZ '{end}' + {interval})"
        for start, end in time_ranges
    )
    return expr(" OR ".join(predicates) or "false")


class PlayLedger:
    """Deduplicated plays with their earliest arrival, partitioned by listen date. Key comparison is null-safe."""

    def __init__(
        self, spark: SparkSession, root: str, columns: str = TABLE_SCHEMAS["streams"]
    ):
        self.plays = Table(spark, root, "listen_date", f"{columns}, listen_date date")
        self.batches = BatchLog(self.plays)

    def admit(
        self,
        batch_df: DataFrame,
        batch_number: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``transform`` to the batch's plays that are not yet in the ledger, then store and return them.

        Idempotent: replaying a batch returns the same plays. Only the time ranges covered by the batch are
        scanned.
        """
        if self.batches.is_pending(batch_number):
            spans = compute_day_spans(batch_df)
            stored_days = set(self.plays.partitions())
            keys_df = batch_df.select(*PLAY_KEY, "arrived_at", lit(False).alias("seen"))
            if overlapping_spans := [span for span in spans if span.day in stored_days]:
                seen_df = self._stored_among(batch_df, overlapping_spans).withColumn(
                    "seen", lit(True)
                )
                keys_df = keys_df.unionByName(seen_df, allowMissingColumns=True)
            # Flag stored keys within the deduplication aggregate to avoid a separate shuffle for an anti join.
            deduped_df = keys_df.groupBy(*PLAY_KEY).agg(
                F.min("arrived_at").alias("arrived_at"), F.max("seen").alias("seen")
            )
            plays = transform(deduped_df.filter(~col("seen")).drop("seen")).select(
                "*", listen_date()
            )
            arrivals = [
                time
                for span in spans
                for time in (span.first_arrival, span.last_arrival)
                if time
            ]
            bounds = sorted(
                map(datetime.isoformat, [*arrivals, *self.arrivals(batch_number - 1)])
            )
            self.batches.append(
                plays,
                batch_number,
                self._needs_gathering(spans),
                arrivals=bounds[:1] + bounds[-1:],
            )
        return self.batches.read([batch_number])

    def arrivals(self, batch_number: int) -> list[datetime]:
        """Return the earliest and latest arrival up to this batch, including duplicates; empty if there is none."""
        return [
            datetime.fromisoformat(time)
            for time in self.batches.notes(batch_number).get("arrivals", [])
        ]

    def _needs_gathering(self, spans: list[DaySpan]) -> bool:
        """Return whether a rebalance is needed to stop every task from writing a small file for each day."""
        cores = self.plays.spark.sparkContext.defaultParallelism
        return (
            min(sum(span.rows for span in spans) / cores, _PLAYS_PER_TASK)
            <= len(spans) * MIN_PLAYS_PER_FILE
        )

    def _stored_among(self, batch_df: DataFrame, spans: list[DaySpan]) -> DataFrame:
        """Return the stored keys that ``batch_df`` may duplicate.

        A few late plays can touch many earlier days. Their key hashes are broadcast for as many days as fit the
        broadcast threshold, so those days are scanned but not shuffled.
        """

        def read_stored_keys(selected_spans: list[DaySpan]) -> DataFrame:
            time_filter = (
                build_span_filter(selected_spans) | col("listen_time").isNull()
            )
            return (
                self.plays.read(span.day for span in selected_spans)
                .filter(time_filter)
                .select(*PLAY_KEY)
            )

        spans = sorted(spans, key=lambda span: span.rows)
        num_small = sum(
            size <= BROADCAST_BYTES
            for size in accumulate(span.rows * _HASH_BYTES for span in spans)
        )
        small_spans = spans[:num_small]
        large_spans = spans[num_small:]

        in_small_span = coalesce(listen_date().cast("string"), lit("")).isin(
            [span.day or "" for span in small_spans]
        )
        key_hash = xxhash64(*PLAY_KEY).alias("digest")
        hashes_df = batch_df.filter(in_small_span).select(key_hash)
        size = sum(span.rows for span in small_spans) * _HASH_BYTES
        matched_df = lookup(
            read_stored_keys(small_spans).select("*", key_hash),
            hashes_df,
            "digest",
            "left_semi",
            keyed_bytes=size,
        )
        return matched_df.drop("digest").union(read_stored_keys(large_spans))
