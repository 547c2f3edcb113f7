"""Dry-run queries that preview the output of the load and audit jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from spintally.operators import items
from spintally.plans.audit import audit_status_writes, audit_to_json
from spintally.schemas import DEFAULT_RUN_DATE
from spintally.sources.dataset import read_play_log, read_table


def serving_items(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Convert the genre metrics to serving items, with any rejection reason in ``problem``."""
    return items.coerce_serving_item(
        read_play_log(spark, data_dir).genre_metrics(), run_date
    )


def decimal_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average time per listener by date and genre, with the decimal value that would be served."""
    daily_metrics = read_play_log(spark, data_dir).genre_metrics(["listen_date"])
    served_average = items.average_to_decimal(col(items.AVERAGE_COLUMN)).alias(
        "served_average"
    )
    return daily_metrics.select(
        "listen_date", "track_genre", items.AVERAGE_COLUMN, served_average
    )


def item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty attribute of each serving item."""
    pruned_df = items.prune_empty_attributes(serving_items(spark, data_dir))
    return pruned_df.select(
        "track_genre", explode("attributes").alias("attribute", "value")
    )


def expected_load_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of items a load would write and reject, and its final status."""
    return items.load_outcome_summary(
        items.with_outcome(serving_items(spark, data_dir))
    )


def audit_status_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON object that the audit job exports for each job and date."""
    return audit_to_json(
        audit_status_writes(read_table(spark, data_dir, "status_writes"))
    )
