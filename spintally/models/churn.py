"""Predict which recently active listeners will be inactive for the next two weeks."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, datediff, exp, lit, log, when

from spintally.functions.times import date_literal, listen_date, start_of_day
from spintally.scratch import save
from spintally.sources.dataset import read_complete_rows

LOOKBACK = timedelta(days=28)
HORIZON = timedelta(days=14)


def build_churn_features(plays: DataFrame, cutoff: date) -> DataFrame:
    """Compute recency, frequency and the ``churned`` label for listeners active in the 28 days before ``cutoff``."""
    listen_time = col("listen_time")
    days_before = col("days_before")
    return (
        plays.filter(
            (listen_time >= start_of_day(cutoff - LOOKBACK))
            & (listen_time < start_of_day(cutoff + HORIZON))
        )
        .select(
            "user_id",
            datediff(date_literal(cutoff), listen_date()).alias("days_before"),
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            F.min(when(days_before > 0, days_before)).alias("days_silent"),
            count_if(days_before > 0).alias("active_days"),
            (F.min(days_before) > 0).alias("churned"),
        )
        .filter(col("active_days") > 0)
    )


def predict_churn(plays: DataFrame, cutoff: date) -> DataFrame:
    """Return each recently active listener's ``churn_probability`` at ``cutoff``, with the actual outcome.

    A logistic regression is trained on recency and frequency as of one horizon earlier, so all training labels are
    known by the cutoff. Later plays are used only to populate ``churned``.
    """
    features = [log("days_silent"), log("active_days")]
    # Aggregate listeners with the same features and label into one weighted example to bound the training set size.
    examples = (
        build_churn_features(plays, cutoff - HORIZON)
        .groupBy("days_silent", "active_days", "churned")
        .count()
    )
    label = col("churned").cast("double")
    saved_examples = save(
        examples,
        "churn-cases",
        churned_share=F.sum(label * col("count")) / F.sum("count"),
    )
    churn_rate = saved_examples.figures["churned_share"]

    if churn_rate in (None, 0, 1):
        probability = lit(0.5 if churn_rate is None else churn_rate)
    else:
        training_data = saved_examples.rows.withColumns(
            {"features": array_to_vector(array(*features)), "label": label}
        )
        model = LogisticRegression(weightCol="count", regParam=1e-3).fit(training_data)
        terms = (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, model.intercept)))
    listeners = build_churn_features(plays, cutoff)
    return listeners.select(
        "user_id", "days_silent", probability.alias("churn_probability"), "churned"
    )


def predict_listener_churn(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 12)
) -> DataFrame:
    """Predict churn for the listeners in ``data_dir``."""
    return predict_churn(read_complete_rows(spark, data_dir), cutoff)
