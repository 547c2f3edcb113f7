"""These tests load the tokenizer vocabulary from the directory set in ``TOKENIZER_DIR``."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spintally.llm.packing import (
    DEFAULT_VOCABULARY,
    BatchingConfig,
    TokenCounter,
    optimal_buckets,
    pack_documents,
    padded_batches,
)
from spintally.session import scoped_settings
from tests.llm.support import DOCS_SCHEMA, generate_text, read_sample_rows
from tests.support import assert_rows, make_dataframe


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes()
    )


def test_per_word_token_counts_match_full_text_encoding(counter):
    rng = random.Random(0)
    fragments = [
        " ",
        " a",
        " the",
        "\n",
        "\t",
        "\u00a0",
        "\u2028",
        "\x85",
        "'s",
        "12",
        "é",
        "😀",
        "!",
        "<|endoftext|>",
    ]
    texts = [row[1] for row in read_sample_rows("documents")] + [
        "".join(rng.choices(fragments, k=7)) for _ in range(5000)
    ]
    counts = counter.count(pa.array([*texts, "", None]))
    assert counts.tolist() == [
        len(counter.encoding.encode_ordinary(text)) for text in texts
    ] + [0, 0]


def test_bucket_boundaries_minimize_padding():
    rng = np.random.default_rng(0)
    for _ in range(200):
        num_sizes, num_buckets = rng.integers(1, 10), rng.integers(1, 5)
        sizes, counts = np.sort(
            rng.choice(99, num_sizes, replace=False)
        ) + 1, rng.integers(1, 10**12, num_sizes)

        def count_padded_tokens(boundaries) -> int:
            return sum(
                sizes[end - 1] * counts[start:end].sum()
                for start, end in pairwise(boundaries)
            )

        candidates = combinations(range(1, num_sizes), min(num_buckets, num_sizes) - 1)
        assert count_padded_tokens(optimal_buckets(sizes, counts, num_buckets)) == min(
            count_padded_tokens([0, *splits, num_sizes]) for splits in candidates
        )


def test_packs_each_token_once_and_fills_batches(spark, counter):
    rows = [row[:2] for row in read_sample_rows("documents")] + [
        (None, None),
        (None, ""),
        (900, generate_text(1, 40_000)),
    ]
    rows += [(901, "the same")] * 100 + [(902, " a" * 255), (903, " a" * 256)]
    docs_df = (
        make_dataframe(spark, rows, DOCS_SCHEMA)
        .repartition(3)
        .withColumns(dict.fromkeys(["bucket", "doc_tokens"], lit(7)))
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_rows = pack_documents(
            docs_df, BatchingConfig(max_length=256, buckets=4, token_budget=1000)
        ).collect()

    lengths = [
        (doc_id, len(counter.encoding.encode_ordinary(text or "")) + 1)
        for doc_id, text in rows
    ]
    expected_chunks = [
        (doc_id, offset // 256, offset, min(size - offset, 256))
        for doc_id, size in lengths
        for offset in range(0, size, 256)
    ]
    assert Counter(row[:4] for row in packed_rows) == Counter(expected_chunks)

    boundaries = sorted({row.padded_length for row in packed_rows})
    batches = defaultdict(list)
    for row in packed_rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert len(boundaries) == 4 and sorted(batch_id for batch_id, _ in batches) == list(
        range(len(batches))
    )
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 1000
        assert len(slots) == 1000 // length or (batch_id + 1, length) not in batches


def test_padded_batches_match_packing_plan_and_round_trip(spark, counter):
    texts = {1: generate_text(1, 70), 2: "é😀 <|endoftext|>", 3: "", 4: None}
    config = BatchingConfig(32, 2, 64)
    docs_df = make_dataframe(spark, texts.items(), DOCS_SCHEMA)
    eos_id = counter.encoding.n_vocab
    assignments, chunks = [], defaultdict(dict)
    for batch in padded_batches(docs_df, config).collect():
        for slot, (doc_id, chunk_index, length, token_ids) in enumerate(
            zip(*batch[2:])
        ):
            assert token_ids[length:] == [eos_id] * (batch.padded_length - length)
            assignments.append((doc_id, chunk_index, batch.batch_id, slot))
            chunks[doc_id][chunk_index] = token_ids[:length]

    assert_rows(
        pack_documents(docs_df, config).select("doc_id", "piece", "batch_id", "slot"),
        assignments,
    )
    for doc_id, text in texts.items():
        *token_ids, last_token = (
            token for _, chunk in sorted(chunks[doc_id].items()) for token in chunk
        )
        assert (counter.encoding.decode(token_ids), last_token) == (text or "", eos_id)
