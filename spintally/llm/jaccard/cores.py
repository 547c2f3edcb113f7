"""Resolve links in large groups of near duplicates with one comparison per node instead of one per pair.

A *family* consists of nodes from groups that are too large for one tile. Its *core* is the subset similar enough to
a *pivot* set that its members need no pairwise comparison. The pivot is chosen from a sample. A poor choice only
shrinks the core and does not affect correctness: pairs that are not in the same core are still compared in tiles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, pmod, xxhash64

from spintally.llm.jaccard.shingles import SimilarityConfig, shingle_sets
from spintally.llm.jaccard.tiles import majority_shingles
from spintally.llm.tables import join_by_size, materialize_with_size
from spintally.llm.words import bounded_slices
from spintally.operators.joins import lookup
from spintally.scratch import materialize

# Sample about SAMPLE_SETS sets to choose a pivot, or fewer if their total size would exceed SAMPLE_SHINGLES.
SAMPLE_SETS = 32
SAMPLE_SHINGLES = 2**21


@dataclass(frozen=True)
class Cliques:
    """Core strategy in which every pair of members is linked, so link counts are exact.

    The overlap of two sets is at least the pivot size minus the pivot shingles missing from each. Applied to this
    bound, the similarity condition is a sum of one term per set. It therefore holds for any two sets that each
    satisfy it when paired with themselves.
    """

    similarity: SimilarityConfig

    def pivot(self, sample: Sequence[np.ndarray]) -> np.ndarray:
        return majority_shingles(sample)

    def admits(self, shingles: np.ndarray, pivot: np.ndarray) -> bool:
        return self.similarity.links(
            2 * _intersection_size(shingles, pivot) - len(pivot), 2 * len(shingles)
        )


@dataclass(frozen=True)
class Stars:
    """Core strategy linking each member to a representative set. Doubles the radius but only proves connectivity."""

    similarity: SimilarityConfig

    def pivot(self, sample: Sequence[np.ndarray]) -> np.ndarray:
        majority = majority_shingles(sample)
        return min(
            sample,
            key=lambda shingles: len(shingles)
            - 2 * _intersection_size(shingles, majority),
        )

    def admits(self, shingles: np.ndarray, pivot: np.ndarray) -> bool:
        return self.similarity.links(
            _intersection_size(shingles, pivot), len(shingles) + len(pivot)
        )


def find_cores(candidates: DataFrame, strategy: Cliques | Stars) -> DataFrame:
    """Return the ``candidates`` (``node``, ``family``, ``n_shingles``, ``copies``, ``text``) in their family's core.

    For each ``node``, ``root`` is the core's minimum node id and ``links`` is the document count of its other nodes.
    """

    def choose_pivot(sample: pa.Table) -> pa.Table:
        sets = list(
            shingle_sets(
                sample.sort_by("node")["text"].combine_chunks(),
                strategy.similarity.words,
            )
        )
        return pa.table(
            {
                "family": sample["family"][:1],
                "pivot": pa.array([strategy.pivot(sets).tobytes()], pa.binary()),
            }
        )

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            pivots = (
                np.frombuffer(serialized.as_buffer(), np.uint64)
                for serialized in batch["pivot"]
            )
            is_member = list(
                map(
                    strategy.admits,
                    shingle_sets(batch["text"], strategy.similarity.words),
                    pivots,
                )
            )
            yield batch.select(["node", "family", "copies"]).filter(
                pa.array(is_member, pa.bool_())
            )

    sample_modulus = ceil(
        greatest(count("*") / SAMPLE_SETS, F.sum("n_shingles") / SAMPLE_SHINGLES)
    ).alias("thinning")
    with_modulus = join_by_size(
        candidates,
        materialize_with_size(
            candidates.groupBy("family").agg(sample_modulus), "families"
        ),
        "family",
    )
    samples = with_modulus.filter(pmod(xxhash64("text"), col("thinning")) == 0).groupBy(
        "family"
    )
    pivots = materialize_with_size(
        samples.applyInArrow(choose_pivot, "family long, pivot binary"), "pivots"
    )

    members = join_by_size(candidates, pivots, "family").mapInArrow(
        filter_core_members, "node long, family long, copies long"
    )
    members = materialize(members, "core-members")
    totals = members.groupBy("family").agg(
        F.min("node").alias("root"), F.sum("copies").alias("documents")
    )
    return lookup(members, totals, "family").select(
        "node", "root", (col("documents") - col("copies")).alias("links")
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))
