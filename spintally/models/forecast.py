"""Forecast each genre's daily plays for the coming week, as a weekly level times a weekday share."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    try_divide,
    when,
)

from spintally.functions.times import date_literal
from spintally.sources.dataset import read_play_log

BASELINE_DAYS = 28
# Per-week exponential decay factors for the level and the weekday seasonality.
LEVEL_DECAY, PATTERN_DECAY = 0.6, 0.95
# Prior strength: above this many plays, a genre's own weekday seasonality outweighs the global one.
PRIOR_PLAYS = 30_000


def forecast_week(daily_genre_counts: DataFrame, start: date) -> DataFrame:
    """Return forecast, baseline and actual plays for the seven days from ``start``, per genre played before it.

    The level is an exponentially weighted mean of weekly plays since the genre's first week, skipping weeks with no
    plays in any genre. The genre's weekday shares are also exponentially weighted, and shrunk toward the global
    shares. The baseline is the simple mean of the last 28 days.
    """
    offset = col("offset")
    plays = col("total_genre_listens")
    weeks_ago = floor((-offset - 1) / 7)
    is_past = offset < 0
    seasonal_weight = F.pow(PATTERN_DECAY, weeks_ago)
    same_weekday = pmod(offset, lit(7)) == col("day")

    def sum_plays(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(when(condition, plays * weight).otherwise(0))

    genre_day_stats = (
        daily_genre_counts.withColumn(
            "offset", datediff("listen_date", date_literal(start))
        )
        .withColumn("day", explode(sequence(lit(0), lit(6))))
        .groupBy("track_genre", "day")
        .agg(
            sum_plays(is_past).alias("history"),
            sum_plays(is_past, seasonal_weight).alias("season"),
            sum_plays(is_past & same_weekday, seasonal_weight).alias("on_weekday"),
            sum_plays(is_past, F.pow(LEVEL_DECAY, weeks_ago)).alias("decayed"),
            collect_set(when(is_past, weeks_ago)).alias("weeks"),
            (sum_plays(offset.between(-BASELINE_DAYS, -1)) / BASELINE_DAYS).alias(
                "baseline_plays"
            ),
            sum_plays(offset == col("day")).alias("actual_plays"),
        )
        .filter(col("history") > 0)
    )
    day_window = Window.partitionBy("day")
    global_share = (F.sum("on_weekday").over(day_window) + 1) / (
        F.sum("season").over(day_window) + 7
    )
    weekday_share = (col("on_weekday") + PRIOR_PLAYS * global_share) / (
        col("season") + PRIOR_PLAYS
    )
    observed_weeks = array_distinct(flatten(collect_set("weeks").over(day_window)))
    genre_weeks = sort_array(
        F.filter("every_week", lambda week: week <= array_max("weeks"))
    )
    total_weight = aggregate(
        genre_weeks, lit(0.0), lambda acc, week: acc + F.pow(LEVEL_DECAY, week)
    )
    level = coalesce(try_divide("decayed", total_weight), lit(0.0))
    return genre_day_stats.withColumn("every_week", observed_weeks).select(
        "track_genre",
        date_add(date_literal(start), "day").alias("forecast_date"),
        (level * weekday_share).alias("forecast_plays"),
        "baseline_plays",
        "actual_plays",
    )


def forecast_genre_plays(
    spark: SparkSession, data_dir: str, start: date = date(2025, 6, 19)
) -> DataFrame:
    """Forecast the week from ``start`` for each genre in ``data_dir``, training only on earlier plays."""
    return forecast_week(
        read_play_log(spark, data_dir).genre_counts(["listen_date"]), start
    )
