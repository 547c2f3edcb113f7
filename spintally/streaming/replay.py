"""Replay a stored play log through a streaming job in arrival order, e.g. to backfill its tables."""

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from spintally.folders import Folder
from spintally.functions.times import seconds_since_origin
from spintally.scratch import create_scratch_dir
from spintally.session import compact_writer
from spintally.streaming.runtime import StreamJob, read_play_stream


def replay(
    job: StreamJob, plays_df: DataFrame, batches_per_run: tuple[int, ...] = (2, 1)
) -> None:
    """Split ``plays_df`` into similarly sized micro-batches by ``arrived_at`` and run ``job`` over them.

    The job is stopped after each run of batches, and the next run resumes from its checkpoint.
    """
    spark = job.spark
    scratch_dir = create_scratch_dir(spark, "replay")
    source_dir = Folder(spark, scratch_dir.at("inbox"))
    source_dir.make()

    num_batches = sum(batches_per_run)
    batched_df = plays_df.withColumn(
        "batch", _assign_arrival_batch(plays_df, num_batches)
    )
    compact_writer(batched_df).partitionBy("batch").parquet(scratch_dir.at("outbox"))
    if not scratch_dir.has("outbox/batch=0"):
        # Write one batch even for empty input so that the job initializes its tables.
        plays_df.limit(0).write.parquet(scratch_dir.at("outbox/batch=0"))

    batch_paths = (f"outbox/batch={i}" for i in range(num_batches))
    for batch_count in batches_per_run:
        query = job.start(
            read_play_stream(spark, source_dir.path, plays_df.schema),
            scratch_dir.at("checkpoint"),
            every="0 seconds",
        )
        try:
            for batch_path in filter(scratch_dir.has, islice(batch_paths, batch_count)):
                source_dir.take(
                    scratch_dir.at(batch_path), batch_path.removeprefix("outbox/batch=")
                )
                query.processAllAvailable()
        finally:
            query.stop()


def _assign_arrival_batch(plays_df: DataFrame, num_batches: int) -> Column:
    """Return each row's batch index by approximate arrival-time quantile. Rows from the same second share a batch."""
    arrival_seconds = seconds_since_origin("arrived_at")
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = plays_df.select(arrival_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )[:-1]
    return sum(
        ((arrival_seconds > boundary).cast("int") for boundary in boundaries), lit(0)
    )
