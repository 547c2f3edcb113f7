"""Exact Jaccard similarity join that uses prefix filtering to avoid comparing all overlapping sets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spintally.operators.joins import lookup
from spintally.scratch import materialize

# Candidate sets per salt bucket. Salting keeps a frequent member's matches from landing in a single task.
SETS_PER_PIECE = 1024

# Prefixes are extended by one member per this many set members, which prunes most false positives between large sets.
MEMBERS_PER_EXTRA = 8


def similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``set_a`` < ``set_b`` with ``jaccard`` >= ``threshold``, and their ``shared`` member count.

    ``memberships`` must contain distinct (``set_id``, ``member``) rows. Uses prefix filtering (Bayardo et al.,
    "Scaling Up All Pairs Similarity Search", 2007): with members sorted by ascending frequency, the prefixes of two
    similar sets must overlap. Very frequent members sort last, so they count toward the similarity but rarely
    generate candidates. Candidate pairs are pruned by size and overlap bounds, then verified with an exact count.
    """
    memberships = materialize(memberships, "memberships")
    frequencies = materialize(
        memberships.groupBy("member").agg(count("*").alias("reach")), "reach"
    )
    rows = lookup(memberships, frequencies, "member")
    bounds = materialize(_prefix_bounds(rows, threshold, min_size), "prefix-ends")
    prefixes = lookup(
        rows.filter(col("reach") > 1),
        bounds,
        "set_id",
        where=col("reach") <= col("long.reach"),
    )
    candidates = materialize(
        _candidate_pairs(materialize(prefixes, "prefixes"), threshold), "candidates"
    )

    small_members = memberships.withColumnRenamed("set_id", "small")
    large_members = memberships.withColumnRenamed("set_id", "large")
    overlap = lookup(
        lookup(candidates, small_members, "small"),
        large_members,
        ["large", "member"],
        "left_semi",
    )
    intersection_size = col("shared")
    union_size = col("sizes") - col("shared")
    return (
        overlap.groupBy("small", "large", "sizes")
        .agg(count("*").alias("shared"))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            least("small", "large").alias("set_a"),
            greatest("small", "large").alias("set_b"),
            intersection_size,
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def _prefix_bounds(rows: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Return each set's ``size`` and, per prefix, its maximum member frequency (``reach``) and suffix size (``rest``).

    The ``short`` prefix is matched against larger sets and the ``long`` one against smaller sets. Members are grouped
    by frequency, so even a very large set only requires sorting a few thousand counts rather than every member.
    """
    window = Window.partitionBy("set_id").orderBy("reach")
    set_size = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    suffix_size = set_size - F.sum("count").over(window)
    frequency_groups = (
        rows.groupBy("set_id", "reach")
        .count()
        .withColumns({"size": set_size, "rest": suffix_size})
    )

    def compute_bound(min_overlap: Fraction) -> Column:
        padded = col("rest") + floor(col("size") / MEMBERS_PER_EXTRA)
        is_valid = (
            padded * min_overlap.denominator < col("size") * min_overlap.numerator
        ) | (col("rest") == 0)
        cutoff = F.min(when(is_valid, col("reach")))
        max_suffix_size = F.max(when(is_valid, col("rest")))
        return struct(cutoff.alias("reach"), max_suffix_size.alias("rest"))

    return (
        frequency_groups.filter(col("size") >= min_size)
        .groupBy("set_id", "size")
        .agg(
            compute_bound(2 * threshold / (1 + threshold)).alias("short"),
            compute_bound(threshold).alias("long"),
        )
    )


def _candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``small``, ``large``) pairs with sufficient prefix overlap, and their combined ``sizes``."""

    def select_prefix(side: str, prefix: str) -> DataFrame:
        return prefixes.filter(col("reach") <= col(f"{prefix}.reach")).select(
            "member",
            col("set_id").alias(side),
            col("size").alias(f"{side}_size"),
            col(f"{prefix}.reach").alias(f"{side}_end"),
            col(f"{prefix}.rest").alias(f"{side}_rest"),
        )

    small = select_prefix("small", "short")
    large = select_prefix("large", "long")
    salt_counts = small.groupBy("member").agg(
        ceil(count("*") / SETS_PER_PIECE).alias("pieces")
    )
    hot_keys = materialize(salt_counts.filter(col("pieces") > 1), "crowded")
    n_salts = coalesce("pieces", lit(1))
    small = lookup(small, hot_keys, "member", "left").withColumn(
        "piece", pmod(xxhash64("small"), n_salts)
    )
    large = lookup(large, hot_keys, "member", "left").withColumn(
        "piece", explode(sequence(lit(0), n_salts - 1))
    )

    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    size_filter = small_size * threshold.denominator >= large_size * threshold.numerator
    # The overlap is exact up to the end of whichever prefix ends first; only that set's suffix can add more matches.
    suffix_size = when(
        col("small_end") <= col("large_end"), col("small_rest")
    ).otherwise(col("large_rest"))
    max_overlap = col("count") + col("unseen")
    return (
        lookup(
            small,
            large.drop("pieces"),
            ["member", "piece"],
            where=is_ordered & size_filter,
        )
        .groupBy(
            "small",
            "large",
            (small_size + large_size).alias("sizes"),
            suffix_size.alias("unseen"),
        )
        .count()
        .filter(
            max_overlap * threshold.denominator
            >= (col("sizes") - max_overlap) * threshold.numerator
        )
        .select("small", "large", "sizes")
    )
