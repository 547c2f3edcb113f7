"""Batch documents for training, minimizing padding for a given number of length buckets.

Sequence lengths are aggregated into a histogram with at most one entry per possible length, regardless of corpus
size. Dynamic programming finds the bucket boundaries that minimize padding, and each bucket is then split into
batches that fill a token budget.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spintally.llm.prefix_sums import prefix_sums
from spintally.llm.words import Words, bounded_slices, lengths_to_offsets
from spintally.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Regex that byte-level BPE tokenizers use to split text before applying merges.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_CACHE_SIZE = 2**18
_SEQUENCE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "first_token": pa.int64(),
        "n_tokens": pa.int32(),
        "ids": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class BatchingConfig:
    """Batching settings: sequences have at most ``max_length`` tokens and are padded to one of ``buckets`` lengths.

    A batch holds at most ``token_budget`` tokens, including padding. ``vocabulary`` is the path to a tiktoken rank
    file on the driver, and defaults to a file in the ``TOKENIZER_DIR`` directory.
    """

    max_length: int = 2048
    buckets: int = 8
    token_budget: int = 32768
    vocabulary: str | None = None

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "there must be a bucket, and the token budget must hold a sequence of the greatest length"
            )

    def rank_file(self) -> bytes:
        return Path(
            self.vocabulary
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()


def pack_documents(
    docs_df: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Plan batches with :func:`bucket_batches`, shuffling only lengths, and return one row per sequence.

    Each document is its full tokenized text plus an EOS token, so null or empty text has length 1. Long documents
    are split into multiple sequences without truncation: each ``piece`` covers ``n_tokens`` tokens starting at
    ``first_token``. Duplicate rows and null ids get their own slots, extra columns are ignored, and empty input
    gives empty output.
    """
    rank_file = config.rank_file()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in bounded_slices(batches):
            counter = counter or TokenCounter(rank_file)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "total": counter.count(batch["text"]) + 1}
            )

    lengths_df = materialize(
        _select_texts(docs_df).mapInArrow(count_tokens, "doc_id long, total long"),
        "token-counts",
    )
    total = col("total")
    max_length = lit(config.max_length)
    chunks_df = lengths_df.select(
        "*",
        posexplode(sequence(lit(0), total - 1, max_length)).alias(
            "piece", "first_token"
        ),
    )
    n_tokens = least(total - col("first_token"), max_length).cast("int")
    return bucket_batches(
        chunks_df.withColumn("n_tokens", n_tokens).drop("total"), config
    )


def padded_batches(
    docs_df: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Build the training batches planned by :func:`pack_documents`: one row per batch, with arrays ordered by slot.

    ``input_ids`` are padded with the EOS token, whose id is the vocabulary size. ``n_tokens`` holds unpadded lengths.
    """
    rank_file = config.rank_file()
    max_length = config.max_length

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = TokenCounter(rank_file).encoding
        for batch in bounded_slices(batches):
            rows = []
            for doc in batch.to_pylist():
                token_ids = np.array(
                    [*encoding.encode_ordinary(doc["text"] or ""), encoding.n_vocab],
                    np.int32,
                )
                chunks = np.split(
                    token_ids, range(max_length, len(token_ids), max_length)
                )
                rows += [
                    (doc["doc_id"], i, i * max_length, len(chunk), chunk)
                    for i, chunk in enumerate(chunks)
                ]
            yield pa.record_batch(list(zip(*rows)), schema=_SEQUENCE_SCHEMA)

    sequences_df = materialize(
        _select_texts(docs_df).mapInArrow(
            tokenize, from_arrow_schema(_SEQUENCE_SCHEMA)
        ),
        "token-ids",
    )
    assigned_df = bucket_batches(sequences_df, config)
    padding = array_repeat(
        lit(len(rank_file.splitlines())), col("padded_length") - col("n_tokens")
    )
    slot = struct(
        "slot", "doc_id", "piece", "n_tokens", concat("ids", padding).alias("input_ids")
    )
    batches_df = assigned_df.groupBy("batch_id", "padded_length").agg(
        sort_array(collect_list(slot)).alias("slots")
    )
    return batches_df.select(
        "*", "slots.doc_id", "slots.piece", "slots.n_tokens", "slots.input_ids"
    ).drop("slots")


def bucket_batches(sequences_df: DataFrame, config: BatchingConfig) -> DataFrame:
    """Assign each sequence (``doc_id``, ``piece``, ``n_tokens``) a bucket, padded length, batch and slot.

    A batch holds as many sequences from a single bucket as fit the token budget; only a bucket's last batch may be
    partial. Within a bucket, sequences are ordered by a hash of their id, so the result is independent of input order.
    """
    histogram = sequences_df.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, counts = (column.to_numpy() for column in histogram.columns)
    splits = optimal_buckets(lengths, counts, config.buckets)
    boundaries = lengths[splits[1:] - 1]
    rank_offsets = lengths_to_offsets(counts)[splits]
    batch_sizes = config.token_budget // boundaries
    batch_offsets = lengths_to_offsets(-(-np.diff(rank_offsets) // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return _long_array_literal(values)[col("bucket")]

    bucket = size(
        F.filter(
            _long_array_literal(boundaries), lambda boundary: boundary < col("n_tokens")
        )
    )
    order_by = [
        "bucket",
        xxhash64("doc_id", "piece"),
        "doc_id",
        "piece",
        "n_tokens",
        "origin",
    ]
    bucketed_df = sequences_df.withColumns(
        {"bucket": bucket, "origin": spark_partition_id()}
    )
    rank_in_bucket = col("rank") - lookup_by_bucket(rank_offsets)
    return prefix_sums(bucketed_df, order_by, {"rank": lit(1)}).rows.select(
        *sequences_df.columns,
        "bucket",
        lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets)
            + call_function("div", rank_in_bucket, lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (rank_in_bucket % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )


def optimal_buckets(
    lengths: np.ndarray, counts: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Split a histogram of ascending ``lengths`` into buckets, minimizing padding to each bucket's maximum length.

    Bucket ``b`` holds entries ``result[b]`` to ``result[b + 1]`` (exclusive). Ties resolve to the earliest split.
    Fewer buckets are returned only if there are fewer distinct lengths than ``num_buckets``.
    """
    num_lengths = len(lengths)
    num_buckets = min(num_buckets, len(lengths))
    cumulative_counts = lengths_to_offsets(counts)
    # min_cost[b, end] is the minimum padded token count for the first ``end`` entries in ``b`` buckets.
    min_cost = np.full((num_buckets + 1, num_lengths + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    best_split = np.zeros_like(min_cost)
    for end in range(1, num_lengths + 1):
        costs = min_cost[:-1, :end] + lengths[end - 1] * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], best_split[1:, end] = costs.min(axis=1), costs.argmin(axis=1)
    splits = [num_lengths]
    for bucket in range(num_buckets, 0, -1):
        splits.append(best_split[bucket, splits[-1]])
    return np.array(splits[::-1])


class TokenCounter:
    """Exact token counter that caches per-word counts to avoid re-encoding repeated words.

    A single space always starts a new token, so a text's count is the sum over its space-prefixed words. Texts with
    a trailing space, or a space followed by more whitespace, fall back to full encoding.
    """

    def __init__(self, rank_file: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self.encoding = tiktoken.Encoding(
            "corpus",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        encode = self.encoding.encode_ordinary
        self._after_space = lru_cache(_WORD_CACHE_SIZE)(
            lambda word: len(encode(f" {word}"))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = texts.fill_null("")
        words = Words.of(pc.split_pattern(texts, " "))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        tokens_per_word = np.fromiter(
            map(self._after_space, vocabulary), np.int64, len(vocabulary)
        )
        starts_blank = pc.match_substring_regex(
            words.vocabulary, r"^([\pZ\pC]|$)"
        ).to_numpy(zero_copy_only=False)

        counts = words.sum_by_text(tokens_per_word)
        needs_fallback = words.sum_by_text(starts_blank)
        for row, first_word_id in enumerate(words.ids[words.offsets[:-1]]):
            if needs_fallback[row]:
                counts[row] = len(self.encoding.encode_ordinary(texts[row].as_py()))
            else:
                counts[row] += (
                    len(self.encoding.encode_ordinary(vocabulary[first_word_id]))
                    - tokens_per_word[first_word_id]
                )
        return counts


def _select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(col("doc_id").cast("long"), "text")


def _long_array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<long>")
