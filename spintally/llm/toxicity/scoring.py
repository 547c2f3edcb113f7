"""Sample training data with Spark and apply the toxicity model to a corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, crc32, length, lit

from spintally.llm.tables import join_by_size, materialize_with_size, text_key
from spintally.llm.toxicity.model import ToxicityModel, TrainingConfig, fit
from spintally.llm.words import bounded_slices
from spintally.operators.joins import lookup
from spintally.scratch import save

THRESHOLD = 0.5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout. False for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a sample of the documents labelled ``toxic`` 0 or 1, excluding the holdout set.

    Sampling is by text hash, within the limits in ``config``. Other labels, null ids and empty texts are skipped.
    Texts are deduplicated, and a text is treated as toxic if any of its labels is 1.
    """
    train_labels = labels.filter(col("toxic").isin(0, 1) & ~is_held_out())
    max_label = F.max(col("toxic").cast("int")).alias("toxic")
    doc_lengths = docs.select("doc_id", text_key(), length("text").alias("chars"))
    labelled = lookup(
        doc_lengths, train_labels.groupBy("doc_id").agg(max_label), "doc_id"
    )
    eligible = labelled.filter(col("chars").between(1, config.max_text_chars))
    candidates = save(
        eligible.groupBy("text_key", "chars").agg(max_label),
        "labelled-texts",
        toxic=count_if(col("toxic") == 1),
    )
    odds = (candidates.figures["toxic"] + 1) / (
        candidates.row_count - candidates.figures["toxic"] + 1
    )

    # Spark applies each limit per partition before the shuffle, which avoids a global sort of either class.
    clean, toxic = (
        candidates.rows.filter(col("toxic") == label)
        .orderBy("text_key")
        .limit(config.max_documents)
        for label in (0, 1)
    )
    cumulative_chars = F.sum("chars").over(
        Window.partitionBy("toxic").orderBy("text_key")
    )
    sampled_keys = (
        clean.union(toxic)
        .withColumn("so_far", cumulative_chars)
        .filter(col("so_far") <= config.max_chars)
    )
    texts = join_by_size(
        docs.select(text_key(), "text"),
        materialize_with_size(sampled_keys.select("text_key", "toxic"), "sample"),
        "text_key",
    )
    sample = texts.distinct().toArrow().sort_by("text_key")
    return fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), odds, config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted``, ``n_windows`` and ``peak_word`` for each row of ``docs``.

    The score depends only on the text and comes from its most toxic windows, regardless of their position or the
    text's length. Null texts and texts without words score 0. Duplicate rows and null ids are scored normally,
    extra columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", _toxicity_column(model).alias("toxicity")).select(
        "doc_id", "toxicity.*"
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "n_windows", "peak_word")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(_toxicity_column(model)["score"] < threshold)


def _toxicity_column(model: ToxicityModel) -> Column:
    @arrow_udf("score double, n_windows long, peak_word long")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = bounded_slices([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [
                    pa.record_batch(model.score(batch["text"])).to_struct_array()
                    for batch in slices
                ]
            )

    return score_texts("text")
