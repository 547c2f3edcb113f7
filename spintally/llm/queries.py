"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size, transform

from spintally.llm.credentials import DETECTORS, find_secrets
from spintally.llm.decontamination import find_contamination
from spintally.llm.extraction.pages import extract_main_text
from spintally.llm.jaccard.join import jaccard_join
from spintally.llm.jaccard.shingles import SimilarityConfig
from spintally.llm.packing import pack_documents
from spintally.llm.quality import evaluate_quality
from spintally.llm.sharding import assign_shards, text_size_bytes
from spintally.llm.tables import coalesce_empty, read_corpus
from spintally.llm.toxicity.scoring import is_held_out, score_toxicity, train_toxicity
from spintally.llm.urls import apply_url_rules, build_rule_table
from spintally.llm.warc import read_chunks, summarise_records, write_archives
from spintally.scratch import materialize, create_scratch_dir

# The crawl's allowlist and blocklist rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    return find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule that applies to each page's URL. URLs that match no rule are allowed."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count, at 90% Jaccard similarity of 3-word shingles."""
    return jaccard_join(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(words=3, percent=90)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's boilerplate."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and summarize each record."""
    archives = write_archives(
        read_corpus(spark, data_dir, "pages"),
        create_scratch_dir(spark, "archives").path,
    )
    return summarise_records(read_chunks(archives))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length bucket, batch and slot for every sequence of every document."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its source pass the quality rules."""
    return evaluate_quality(
        read_corpus(spark, data_dir, "documents"), "source"
    ).documents


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of strong (standalone) matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    strong_kinds = [detector.kind for detector in DETECTORS if not detector.is_weak]
    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels``, flagging whether it was ``held_out``."""
    docs_df = read_corpus(spark, data_dir, "documents")
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, read_corpus(spark, data_dir, "labels"))
    )
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), *scores_df.drop("doc_id").columns
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot. Shards cover contiguous id ranges of roughly equal byte size."""
    checksum = crc32(coalesce_empty("text").cast("binary")).alias("text_crc32")
    sizes_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id", text_size_bytes().alias("size"), checksum
    )
    sharded_df = assign_shards(
        materialize(sizes_df, "sizes"), col("size"), ["doc_id"], shards
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(*sizes_df.columns, strategy, "shard", "slot", grown_shard)
