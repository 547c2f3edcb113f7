"""Iterative algorithms on a weighted edge table (``src``, ``dst``, ``weight``).

Every step is an aggregation, a splittable join or a tiled operation, so high-degree nodes cause no stragglers. Each
pass is checkpointed to shared storage, which truncates the lineage and lets a job survive executor loss. Only
convergence metrics are collected to the driver.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil, inf, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from spintally.operators.joins import lookup
from spintally.operators.ranking import most_frequent, with_prefix_sum
from spintally.operators.tiles import tiled
from spintally.scratch import MaterializedResult, save, saved


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(inline(both_directions), *edges.drop("src", "dst").columns)


@dataclass(frozen=True)
class NumberedGraph:
    """A graph whose nodes have consecutive ids from 0, assigned in hash order, for use as array indices.

    ``nodes`` holds each ``node`` with its ``id``, outgoing weight (``leaving``) and incoming weight (``entering``).
    In ``edges``, ``src`` and ``dst`` are structs of those three values. ``nodes.figures`` holds the total edge
    ``weight`` and the number of edge endpoints (``ends``).
    """

    nodes: MaterializedResult
    edges: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> "NumberedGraph":
        weight, zero = col("weight"), lit(0)
        endpoint_weights = array(
            struct(
                col("src").alias("node"),
                weight.alias("leaving"),
                zero.alias("entering"),
            ),
            struct(
                col("dst").alias("node"),
                zero.alias("leaving"),
                weight.alias("entering"),
            ),
        )
        degrees = (
            edges.select(inline(endpoint_weights))
            .groupBy("node")
            .agg(
                F.sum("leaving").alias("leaving"),
                F.sum("entering").alias("entering"),
                F.count("*").alias("ends"),
            )
        )
        indexed_nodes = with_prefix_sum(
            degrees, lit(1), [xxhash64("node"), col("node")], "id"
        )
        nodes = save(
            indexed_nodes,
            "nodes",
            weight=F.sum("entering"),
            ends=coalesce(F.sum("ends"), zero),
        )
        for side in ("src", "dst"):
            endpoints = nodes.rows.select(
                col("node").alias(side),
                struct("id", "leaving", "entering").alias("end"),
            )
            edges = (
                lookup(edges, endpoints, side).drop(side).withColumnRenamed("end", side)
            )
        return cls(nodes, edges)


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    steps_per_pass: int = 6,
) -> DataFrame:
    """Return each ``node``'s PageRank ``score``, within the relative ``tolerance``, and incoming weight (``entering``).

    The random walk restarts uniformly, both at random and at dangling nodes, so the scores are the normalized
    ``visits`` x that solve x = 1 + damping * P'x. Iteration stops once :func:`_score_error_bound` is within tolerance.
    """
    graph = NumberedGraph.of(edges)
    nodes = graph.nodes.rows
    num_nodes = graph.nodes.row_count
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"), "entering")

    transition_prob = damping * col("weight") / col("src.leaving")
    transitions = graph.edges.select("src.id", "dst.id", transition_prob).toDF(
        "src", "dst", "share"
    )

    visits = col("visits")
    delta = visits - col("before")
    metrics = {
        "greatest_move": F.max(
            F.abs(delta) / (1 + visits / _mean_age_bound(num_nodes, damping))
        ),
        "summed_move": F.sum(F.abs(delta)) / F.sum(visits),
        "gained": F.sum(delta),
        "total": F.sum(visits),
    }

    # The initial estimate distributes visits in proportion to incoming weight.
    visits_per_weight = (
        num_nodes * damping / (1 - damping) / graph.nodes.figures["weight"]
    )
    estimate = nodes.select("id", 1 + col("entering") * visits_per_weight).toDF(
        "id", "visits"
    )
    current, best_max_delta = None, inf
    with tiled(transitions, num_nodes, graph.nodes.figures["ends"] // 2) as matrix:

        def step(blocks: DataFrame) -> DataFrame:
            return matrix.step(blocks, lambda contributions: 1 + contributions)

        def unpack_visits(blocks: DataFrame, name: str) -> DataFrame:
            return matrix.unpack(blocks).select("id", col("values")[0].alias(name))

        while True:
            blocks = matrix.pack(estimate.select("id", array(visits).alias("values")))
            for _ in range(steps_per_pass - 1):
                blocks = step(blocks)
            with saved(blocks, "pages") as before:
                updated = unpack_visits(before.rows, "before").join(
                    unpack_visits(step(before.rows), "visits").hint("merge"), "id"
                )
                previous, current = current, save(updated, "visits", **metrics)
            if previous:
                previous.folder.remove()
            max_delta, l1_delta, net_delta, total_visits = (
                current.figures[name] for name in metrics
            )
            if _score_error_bound(max_delta, l1_delta, damping) <= tolerance:
                scores = current.rows.select(
                    "id", (visits / total_visits).alias("score")
                )
                return nodes.join(scores, "id").select("node", "score", "entering")
            # Rescale so that restarts balance the lost mass, which removes the slowest-decaying error component.
            # Only do so if the last pass made clear progress, because unscaled steps are guaranteed to converge.
            scale = (
                num_nodes / (num_nodes - net_delta)
                if max_delta < damping * best_max_delta
                else 1.0
            )
            estimate = current.rows.select(
                "id", (1 + scale * (visits - 1)).alias("visits")
            )
            best_max_delta = min(max_delta, best_max_delta)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node of its ``component``, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Long chains shrink geometrically, and the number of edges never grows.
    """

    def with_min_neighbour(pairs: DataFrame) -> DataFrame:
        return lookup(
            pairs,
            pairs.groupBy("src").agg(least(F.min("dst"), "src").alias("least")),
            "src",
        )

    # Orient each edge from the larger node to the smaller one.
    pairs = edges.select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    current = save(pairs.filter(col("src") != col("dst")), "stars")
    while not _is_star_forest(current.rows):
        large_star = (
            with_min_neighbour(symmetrize_edges(current.rows))
            .filter(col("dst") > col("src"))
            .select(col("dst").alias("src"), col("least").alias("dst"))
        )
        new_src = when(col("dst") == col("least"), col("src")).otherwise(col("dst"))
        small_star = (
            with_min_neighbour(large_star)
            .select(new_src.alias("src"), col("least").alias("dst"))
            .distinct()
        )
        previous = current
        current = save(small_star, "stars")
        previous.folder.remove()
    members = explode(array("src", "dst"))
    return current.rows.select(
        members.alias("node"), col("dst").alias("component")
    ).distinct()


def propagate_labels(edges: DataFrame, seed_labels: DataFrame) -> DataFrame:
    """Propagate ``seed_labels`` (``node``, ``label``) breadth-first to unlabelled nodes, ignoring edge direction.

    At each ``distance``, a node is permanently assigned the label with the highest total weight (``votes``) among
    its labelled neighbours, with ties going to the smallest label. Only the latest frontier can cast new votes, and
    its labelled neighbours all belong to the last two frontiers. Unreachable nodes are omitted.
    """
    frontiers: list[DataFrame] = []
    edges_to_unlabelled = lookup(
        symmetrize_edges(edges),
        seed_labels.select(col("node").alias("dst")),
        "dst",
        "left_anti",
    )
    with saved(edges_to_unlabelled, "open-edges") as candidate_edges:
        for distance in count(1):
            frontier = (frontiers[-1] if frontiers else seed_labels).select(
                col("node").alias("src"), "label"
            )
            votes = lookup(candidate_edges.rows, frontier, "src").withColumnRenamed(
                "dst", "node"
            )
            if frontiers:
                votes = lookup(
                    votes,
                    reduce(DataFrame.union, frontiers[-2:]).select("node"),
                    "node",
                    "left_anti",
                )
            new_labels = (
                votes.groupBy("node", "label")
                .agg(F.sum("weight").alias("votes"))
                .groupBy("node")
                .agg(most_frequent("label", "votes"), lit(distance), F.max("votes"))
            )
            next_frontier = save(
                new_labels.toDF("node", "label", "distance", "votes"), "labels"
            )
            frontiers.append(next_frontier.rows)
            if not next_frontier.row_count:
                return reduce(DataFrame.union, frontiers)


def _mean_age_bound(num_nodes: int, damping: float) -> int:
    """Return an upper bound on the mean age of any node's visits, in steps since the last restart, inclusive.

    At most ``num_nodes`` * damping^k visits have age k, so those older than the bound add less than one step.
    """
    return ceil(log((1 - damping) ** 2 / num_nodes, damping)) + 1


def _score_error_bound(max_delta: float, l1_delta: float, damping: float) -> float:
    """Return an upper bound on every score's relative error, given the last step's change in visits.

    The remaining error is the last delta propagated along the edges indefinitely. Under that propagation, a vector
    of ones sums to x, and x sums to at most x times the mean age. So if no node changed by more than
    m * (1 + x / age), each has a relative error of at most 2m / (1 - m). The error in the total is at most the
    damped sum of all absolute deltas.
    """
    total_error = l1_delta * damping / (1 - damping)
    if max(max_delta, total_error) >= 1:
        return inf
    return (1 + 2 * max_delta / (1 - max_delta)) / (1 - total_error) - 1


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has no other neighbour."""
    is_inner = (count_if(col("dst") < col("src")) > 0) & (F.count("*") > 1)
    return (
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
