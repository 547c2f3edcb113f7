"""Shingle sets, size bands and blocking keys for generating candidate pairs without false negatives.

For any partitioning of the hash range, two sets that differ in at most ``d`` shingles differ in at most ``d``
partitions. Given one key per partition's contents and any global key order, the first ``d + 1`` keys of the two sets
must therefore overlap (Arasu et al., "Efficient Exact Set-Similarity Joins", 2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spintally.llm.words import Words, hash_words, mix64

# A key is a 48-bit hash followed by the band number in the low bits.
BAND_BITS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their ``words``-word shingles is at least ``percent``.

    Band ``b`` contains the sets whose size has bit length ``b``. A pair belongs to the band of its smaller set.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be 1 to 100 percent"
            )

    def links(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sums - overlap)

    def largest_partner(self, size: int) -> int:
        return 100 * size // self.percent

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size can have a match."""
        min_match_size = -(-size * self.percent // 100)
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def parts(self, band: int) -> int:
        """Return the partition count for ``band``, with 25% headroom so a set can drop its most frequent keys."""
        return 5 * self._greatest_difference(2**band - 1) // 4 + 2

    def spare_keys(self, size: int, band: int) -> int:
        """Return how many keys a set can drop in ``band`` without missing a match."""
        return self.parts(band) - self._greatest_difference(min(size, 2**band - 1)) - 1

    def _greatest_difference(self, smaller_size: int) -> int:
        return self.largest_partner(smaller_size) - smaller_size


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words has a single shingle, or none if it has no words.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = hash_words(words.vocabulary)[words.ids]
    shingles = _window_hashes(hashes, width)
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start < width:
            yield _window_hashes(hashes[start:end], max(end - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[
                np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
            ]


def partition_signatures(
    shingles: np.ndarray, band: int, partition_count: int
) -> np.ndarray:
    """Split the hash range into ``partition_count`` equal partitions and return a key for the shingles in each."""
    boundaries = np.arange(partition_count, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // partition_count
    )
    prefix_sums = np.cumulative_sum(shingles, include_initial=True)
    partition_sums = np.diff(
        prefix_sums[shingles.searchsorted(boundaries)], append=prefix_sums[-1:]
    )
    return (mix64(partition_sums + boundaries) >> 16 << BAND_BITS | band).view(np.int64)


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + count]
        )
    return mix64(combined)
