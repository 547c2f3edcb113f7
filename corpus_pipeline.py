"""Build training batches from raw documents: filter out unsuitable documents, redact secrets, and pack sequences.

Each stage consumes the full output of the previous stage. Outputs are materialized to shared storage, so upstream
stages are never recomputed and an executor failure only reruns that executor's in-flight tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from spintally.llm.credentials import MASK, redact_secrets
from spintally.llm.decontamination import drop_contaminated
from spintally.llm.jaccard.join import drop_near_duplicates
from spintally.llm.jaccard.shingles import SimilarityConfig
from spintally.llm.packing import pack_documents
from spintally.llm.tables import read_corpus
from spintally.llm.toxicity.scoring import drop_toxic, train_toxicity
from spintally.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    model = train_toxicity(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. All null and empty texts are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for redacted texts. No documents are dropped."""
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's sequences into batches. A null or empty text becomes a single end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batches. Empty input yields an empty result."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
