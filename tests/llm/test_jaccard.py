import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spintally.llm.jaccard import join
from spintally.llm.jaccard.cores import Cliques
from spintally.llm.jaccard.join import drop_near_duplicates, jaccard_join
from spintally.llm.jaccard.shingles import SimilarityConfig, partition_signatures
from spintally.llm.jaccard.tiles import build_bitmap
from spintally.llm.queries import near_duplicate_groups
from spintally.session import scoped_settings
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import assert_rows, make_dataframe

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n",
    "a",
    "A",
    "é",
    "É",
    "a b",
    " a\x0bB\r",
    "a\u00a0b",
    "a a a a a",
    "a a a",
    "b a",
]


def brute_force_jaccard_clusters(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        width = similarity.words
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = {row[0]: extract_shingles(row[1]) for row in rows}
    clusters, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate chains of near-duplicate texts through small successive edits, with lengths near band boundaries."""
    rng, texts = random.Random(0), []
    for chain_id, length in enumerate([6, 10, 17, 33, 64, 66, 130, 258]):
        words = f"{generate_text('shared', length // 2)} {generate_text(chain_id, length - length // 2)}".split()
        for _ in range(25):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng.random(), rng.randint(0, 2)
            ).split()
            texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


def test_clusters_and_edge_counts_match_brute_force(spark, tmp_path):
    threshold_texts = [
        generate_text(7, num_words) for num_words in (11, 12, 91, 92, 102)
    ]
    long_pair = [generate_text(8, 120_000), generate_text(8, 110_000)]
    rows = read_sample_rows("documents") + list(
        enumerate(
            EDGE_CASE_TEXTS + threshold_texts + long_pair + make_near_duplicate_texts(),
            1000,
        )
    )
    clusters_df = near_duplicate_groups(spark, write_corpus(tmp_path, documents=rows))
    assert_rows(
        clusters_df, brute_force_jaccard_clusters(rows, SimilarityConfig(3, 90))
    )


def test_tiling_skewed_group_counts_each_edge_once(spark):
    skewed_texts = [
        f"{generate_text('hot', 60)} {generate_text(i % 50, i % 12)}"
        for i in range(120)
    ]
    rows = list(enumerate(skewed_texts + make_near_duplicate_texts()))
    similarity = SimilarityConfig(2, 70)
    with scoped_settings(spark, NO_BROADCAST_CONF):
        joined_df = jaccard_join(
            make_dataframe(spark, rows, DOCS_SCHEMA), similarity, chunk_sets=16
        )
        assert_rows(joined_df, brute_force_jaccard_clusters(rows, similarity))


def test_counts_large_clique_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_deal_tiles = join.deal_tiles

    def spy_deal_tiles(*args):
        tiles_df = original_deal_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(join, "deal_tiles", spy_deal_tiles)
    words = generate_text("crowd", 150).split()
    rows = [
        (i, " ".join([*words[: i % 150], f"visit{i}", *words[i % 150 + 1 :]]))
        for i in range(6000)
    ]
    assert_rows(
        jaccard_join(make_dataframe(spark, rows, DOCS_SCHEMA)),
        [(i, 146, 0, 5999) for i in range(6000)],
    )
    assert tile_row_counts == [0]


def test_deduplication_of_loosely_similar_texts_matches_brute_force(spark):
    similar_texts = [
        f"{generate_text('hot', 60 - i % 17)} {generate_text(i, i % 23)}"
        for i in range(200)
    ]
    rows = list(enumerate(make_near_duplicate_texts() + similar_texts))
    similarity = SimilarityConfig(2, 80)
    expected_ids = {
        (canonical_id,)
        for _, _, canonical_id, _ in brute_force_jaccard_clusters(rows, similarity)
    }
    assert_rows(
        drop_near_duplicates(
            make_dataframe(spark, rows, DOCS_SCHEMA), similarity, chunk_sets=8
        ).select("doc_id"),
        expected_ids,
    )


@pytest.mark.parametrize("percent", [30, 60, 80, 100])
def test_all_pairs_in_clique_meet_similarity_threshold(percent):
    cliques = Cliques(SimilarityConfig(percent=percent))
    subsets = [
        set(subset) for size in range(1, 12) for subset in combinations(range(11), size)
    ]
    for pivot in map(np.arange, range(12)):
        members = [
            subset
            for subset in subsets
            if cliques.admits(np.array(sorted(subset)), pivot)
        ]
        assert bool(members) == bool(len(pivot))
        assert all(
            100 * len(left & right) >= percent * len(left | right)
            for left, right in combinations(members, 2)
        )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    retained_rows = [
        (2, text),
        (None, other_text),
        (7, generate_text(3, 9)),
        (7, generate_text(4, 9)),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    duplicate_rows = [
        (2, text),
        (None, text),
        (3, text.upper()),
        (4, f"{text} more"),
        (None, other_text),
    ]
    docs_df = make_dataframe(
        spark, retained_rows + duplicate_rows, DOCS_SCHEMA
    ).withColumns(dict.fromkeys(["doc", "first", "text_key"], lit(7)))
    assert_rows(
        drop_near_duplicates(docs_df), [(*row, 7, 7, 7) for row in retained_rows]
    )


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_signature_and_bitmap_filters_have_no_false_negatives_at_threshold(percent):
    rng = np.random.default_rng(percent)
    similarity = SimilarityConfig(percent=percent)
    for overlap in range(1, 300):
        union = rng.integers(0, 2**64, similarity.largest_partner(overlap), np.uint64)
        offset = rng.integers(0, len(union) - overlap + 1)
        shingle_sets = [np.sort(union[: overlap + offset]), np.sort(union[offset:])]
        band = min(map(len, shingle_sets)).bit_length()
        left, right = (
            partition_signatures(shingles, band, similarity.parts(band))
            for shingles in shingle_sets
        )

        for shingles in shingle_sets:
            assert band in similarity.bands(len(shingles))
            assert (
                (left == right).sum() > similarity.spare_keys(len(shingles), band) >= 0
            )
        assert (
            np.bitwise_count(
                build_bitmap(shingle_sets[0], 64) ^ build_bitmap(shingle_sets[1], 64)
            ).sum()
            <= len(union) - overlap
        )
