"""Join the sets within a tile using a size filter, a bitmap filter and then exact verification.

Each shingle flips one bit of its set's bitmap. Shared shingles cancel out when two bitmaps are XORed, so the Hamming
distance never exceeds the size of the symmetric difference. This gives an upper bound on the overlap (Sandes et al.,
"Bitmap Filter", 2017).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from spintally.llm.jaccard.shingles import SimilarityConfig
from spintally.llm.words import lengths_to_offsets, ranges

TILE_RESULT_SCHEMA = "node long, root long, links long"


class SortedArrays:
    """Sorted arrays of distinct values, stored contiguously for vectorised one-to-many intersection."""

    def __init__(self, arrays: Sequence[np.ndarray]):
        self.sizes = np.array([len(array) for array in arrays])
        self.offsets = lengths_to_offsets(self.sizes)
        self.values = np.concatenate(arrays)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_values = self.values[self.offsets[probe] : self.offsets[probe + 1]]
        if not len(probe_values) or not len(candidates):
            return np.zeros(len(candidates), np.int64)
        candidate_values = self.values[
            ranges(self.offsets[candidates], self.sizes[candidates])
        ]
        is_shared = (
            probe_values.take(probe_values.searchsorted(candidate_values), mode="clip")
            == candidate_values
        )
        return np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(self.sizes[candidates])]
        )


def build_bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    flip_counts = np.bincount((shingles & (bits - 1)).view(np.int64), minlength=bits)
    return np.packbits(flip_counts & 1).view(np.uint64)


def join_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each linked ``node`` with its count of similar documents (``links``) and minimum reachable node id.

    A tile contains one or two chunks of a group; with two, only cross-chunk pairs are compared. Pairs that share an
    ``earlier`` group are handled by that group, and pairs in the same ``core`` are already resolved. Each link is
    therefore counted exactly once, without being materialized as its own row.
    """
    tile = tile.sort_by("n_shingles")
    nodes, sizes, copies, chunks = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "copies", "chunk")
    )
    cores = tile["core"].to_numpy()
    band = tile["band"][0].as_py()
    is_single_chunk = tile["low"][0] == tile["high"][0]
    sets = [
        np.frombuffer(serialized.as_buffer(), np.uint64)
        for serialized in tile["shingles"]
    ]
    bitmaps = np.stack([build_bitmap(shingles, max(2**band, 64)) for shingles in sets])
    earlier_groups = SortedArrays(tile["earlier"].to_numpy())
    diffs = SortedArrays(_diffs_from_majority(sets))

    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for probe in range(sizes.searchsorted(2**band)):
        candidates = np.arange(
            probe + 1,
            sizes.searchsorted(similarity.largest_partner(sizes[probe]), "right"),
        )
        candidates = candidates[
            (is_single_chunk | (chunks[candidates] != chunks[probe]))
            & (cores[candidates] != cores[probe])
        ]
        size_sums = sizes[probe] + sizes[candidates]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            similarity.links((size_sums - hamming_distances) // 2, size_sums)
        ]
        candidates = candidates[earlier_groups.overlaps(probe, candidates) == 0]

        size_sums = sizes[probe] + sizes[candidates]
        symmetric_diff_sizes = (
            diffs.sizes[probe]
            + diffs.sizes[candidates]
            - 2 * diffs.overlaps(probe, candidates)
        )
        candidates = candidates[
            similarity.links((size_sums - symmetric_diff_sizes) // 2, size_sums)
        ]
        link_counts[probe] += copies[candidates].sum()
        link_counts[candidates] += copies[probe]
        if (roots[candidates] != roots[probe]).any():
            roots_to_merge = np.append(roots[candidates], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted shingles that occur in more than half of ``sets``."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[2 * counts > len(sets)]


def _diffs_from_majority(sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return each set's symmetric difference with the majority shingles.

    Two diffs have the same symmetric difference as their original sets, but are much smaller for near duplicates.
    """
    majority = majority_shingles(sets)
    return [np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets]
