"""Item-to-item track recommendations based on which tracks are played consecutively.

The model is a sparse table of each track's neighbours, sorted by affinity. Listeners are joined to the top of each
neighbour list, and lower entries are read only where they could still change the top k. The result is exact without
scoring any listener against the whole catalog.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from spintally.functions.times import start_of_day
from spintally.operators.graph import symmetrize_edges
from spintally.operators.joins import lookup
from spintally.operators.numbering import TrackNumbers
from spintally.operators.ranking import explode_range, top_k, with_distributed_rank
from spintally.operators.sequences import track_transitions
from spintally.scratch import materialize, saved
from spintally.session import run_concurrently
from spintally.sources.dataset import read_complete_rows

# Smoothing term added to a track's transition count, so that a single transition does not get probability 1.
PRIOR_TRANSITIONS = 5
# Scores are quantised to integer multiples of this.
SCORE_UNIT = 1e-6


def recommend(plays: DataFrame, k: int = 10) -> DataFrame:
    """Recommend ``k`` unplayed tracks per listener from deduplicated ``plays``, or fewer if no more exist.

    A candidate's ``score`` is its maximum affinity to any track the listener played, weighted by log play count.
    Listeners with too few candidates are backfilled with the most popular tracks, which get negative scores.
    """
    with saved(plays, "history") as history:
        user_tracks = history.rows.groupBy("user_id", "track_id").agg(
            log1p(count("*")).alias("liking")
        )
        grouped_edges = symmetrize_edges(track_transitions(history.rows)).groupBy(
            "src", "dst"
        )
        interactions, edges = run_concurrently(
            plays.sparkSession,
            lambda: materialize(user_tracks, "played"),
            lambda: materialize(
                grouped_edges.agg(F.sum("weight").alias("weight")), "neighbours"
            ),
        )
    listener_counts = materialize(
        interactions.groupBy("track_id").agg(count("*").alias("listeners")), "audiences"
    )

    neighbours = materialize(
        with_distributed_rank(
            _affinities(edges, listener_counts), ["track_id"], "affinity", "dst"
        ),
        "lists",
    )
    personalised = materialize(
        _top_k_neighbours(interactions, neighbours, k), "learned"
    )

    recommendations = personalised.unionByName(
        _popularity_fallback(interactions, personalised, listener_counts, k)
    )
    return recommendations.select(
        "user_id", "rank", "track_id", (col("points") * SCORE_UNIT).alias("score")
    )


def recommend_tracks(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 19)
) -> DataFrame:
    """Recommend ten tracks per listener, using the plays in ``data_dir`` before ``cutoff``."""
    history = read_complete_rows(spark, data_dir).filter(
        col("listen_time") < start_of_day(cutoff)
    )
    track_index = TrackNumbers.of(history)
    return track_index.named(recommend(track_index.numbered(history)), "track_id")


def _affinities(edges: DataFrame, listener_counts: DataFrame) -> DataFrame:
    """Compute ``track_id`` to ``dst`` affinity: smoothed transition probability times sqrt(listeners of ``dst``)."""
    totals = edges.groupBy("src").agg(
        (F.sum("weight") + PRIOR_TRANSITIONS).alias("total")
    )
    transition_prob = col("weight") / col("total")
    return lookup(
        lookup(edges, totals, "src"),
        listener_counts.withColumnRenamed("track_id", "dst"),
        "dst",
    ).select(
        col("src").alias("track_id"),
        "dst",
        (transition_prob * sqrt("listeners")).alias("affinity"),
    )


def _top_k_neighbours(
    interactions: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unplayed neighbours of each listener's tracks, reading neighbour lists in pages of ``k``.

    The first pages of the ``k`` lists with the highest top scores set a threshold, and candidates below it are pruned
    before the shuffle. A list is read only if its top score meets the threshold, and only to a depth of n + ``k`` for
    a listener who played n tracks, since that many entries must include ``k`` unplayed ones.
    """

    def compute_score(affinity_col: str) -> Column:
        return (col("liking") * col(affinity_col) / SCORE_UNIT).cast("long")

    paged = neighbours.withColumn("page", floor((col("rank") - 1) / k))
    threshold = col("bar")

    def score_candidates(
        requested_pages: DataFrame, where: Column | None = None
    ) -> DataFrame:
        candidates = lookup(requested_pages, paged, ["track_id", "page"], where=where)
        return candidates.select(
            "user_id",
            col("dst").alias("track_id"),
            compute_score("affinity").alias("points"),
        )

    list_stats = paged.groupBy("track_id").agg(
        F.max("affinity").alias("opening"),
        F.max(when(col("page") > 0, col("affinity"))).alias("second_opening"),
        F.max("page").alias("last_page"),
    )
    list_stats = materialize(list_stats, "outlines")
    upper_bounds = lookup(interactions, list_stats, "track_id").select(
        *interactions.columns, compute_score("opening").alias("points")
    )
    seed_pages = top_k(upper_bounds, ["user_id"], "points", "track_id", k).select(
        *interactions.columns, lit(0).alias("page")
    )
    search_limits = (
        interactions.unionByName(
            _best_new(score_candidates(seed_pages), interactions, k).filter(
                col("rank") == k
            ),
            allowMissingColumns=True,
        )
        .groupBy("user_id")
        .agg(
            coalesce(F.max("points"), lit(0)).alias("bar"),
            ceil(count("liking") / k).alias("pages"),
        )
    )
    with_threshold = lookup(interactions, materialize(search_limits, "bars"), "user_id")
    extra_pages = when(
        compute_score("second_opening") >= threshold, least("pages", "last_page")
    ).otherwise(0)
    eligible_lists = lookup(
        with_threshold,
        list_stats,
        "track_id",
        where=compute_score("opening") >= threshold,
    )
    requested_pages = explode_range(
        eligible_lists.select(
            *interactions.columns, threshold, (1 + extra_pages).alias("pages")
        ),
        "pages",
        "page",
    )
    return _best_new(
        score_candidates(
            requested_pages.withColumn("page", col("page") - 1),
            compute_score("affinity") >= threshold,
        ),
        interactions,
        k,
    )


def _best_new(votes: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Return each listener's top ``k`` tracks by max ``points``, excluding ``known`` pairs in the same aggregation."""
    max_scores = (
        votes.unionByName(known.select("user_id", "track_id"), allowMissingColumns=True)
        .groupBy("user_id", "track_id")
        .agg(
            F.max("points").alias("points"),
            F.max(col("points").isNull()).alias("vetoed"),
        )
    )
    return top_k(
        max_scores.filter(~col("vetoed")).drop("vetoed"),
        ["user_id"],
        "points",
        "track_id",
        k,
    )


def _popularity_fallback(
    interactions: DataFrame, personalised: DataFrame, listener_counts: DataFrame, k: int
) -> DataFrame:
    """Backfill ranks missing from ``personalised`` by popularity. With n tracks played, the top n + ``k`` suffice."""
    popularity_ranks = with_distributed_rank(
        listener_counts, [], "listeners", "track_id"
    ).select("track_id", col("rank").alias("place"))
    excluded = interactions.unionByName(personalised, allowMissingColumns=True)
    counts = excluded.groupBy("user_id").agg(
        (count("liking") + k).alias("depth"), count("rank").alias("filled")
    )
    backfill_users = materialize(counts.filter(col("filled") < k), "short-lists")
    candidates = lookup(
        explode_range(backfill_users, "depth", "place"), popularity_ranks, "place"
    )
    scored = candidates.select("user_id", "track_id", (-col("place")).alias("points"))
    return (
        lookup(
            _best_new(
                scored, lookup(excluded, backfill_users, "user_id", "left_semi"), k
            ),
            backfill_users,
            "user_id",
        )
        .withColumn("rank", (col("rank") + col("filled")).cast("int"))
        .filter(col("rank") <= k)
        .drop("depth", "filled")
    )
