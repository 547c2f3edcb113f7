"""Check the iterative graph algorithms and the similarity join against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, count

import numpy as np
import pytest

from spintally.operators import similarity
from spintally.operators.graph import connected_components, page_rank, propagate_labels
from spintally.session import scoped_settings
from tests.support import assert_rows, make_dataframe, rows_of

EDGES_SCHEMA = "src string, dst string, weight bigint"


def reference_page_rank(edges: list[tuple], damping: float = 0.85) -> dict[str, float]:
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transition_matrix[nodes.index(src), nodes.index(dst)] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T, teleport
            ),
        )
    )


def reference_label_propagation(
    edges: list[tuple], labels: dict[str, str]
) -> dict[str, tuple]:
    labels, assignments = dict(labels), {}
    for distance in count(1):
        votes = defaultdict(Counter)
        for src, dst, weight in edges:
            for neighbour, node in ((src, dst), (dst, src)):
                if neighbour in labels and node not in labels:
                    votes[node][labels[neighbour]] += weight
        if not votes:
            return assignments
        for node, label_weights in votes.items():
            labels[node] = min(
                label_weights, key=lambda label: (-label_weights[label], label)
            )
            assignments[node] = (labels[node], distance, label_weights[labels[node]])


def test_page_rank_converges_with_hub_spider_trap_and_dangling_node_without_broadcasts(
    spark,
):
    edges = [(f"fan {i}", "hub", 1 + i) for i in range(60)]
    edges += [
        ("hub", "trap a", 1),
        ("trap a", "trap b", 1),
        ("trap b", "trap a", 1),
        ("fan 0", "", 1000),
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = dict(
            rows_of(
                page_rank(make_dataframe(spark, edges, EDGES_SCHEMA)).select(
                    "node", "score"
                )
            )
        )
    assert scores == pytest.approx(reference_page_rank(edges), rel=0.01)


def test_long_randomly_ordered_chain_is_one_connected_component(spark):
    chain = [f"{i:03d}" for i in range(120)]
    random.Random(1).shuffle(chain)
    edges = [(a, b, 1) for a, b in zip(chain, chain[1:])] + [
        ("y", "x", 1),
        ("x", "y", 1),
        ("z", "x", 1),
        ("z", "z", 1),
    ]
    expected = [(node, "000") for node in chain] + [(node, "x") for node in "xyz"]
    assert_rows(
        connected_components(make_dataframe(spark, edges, EDGES_SCHEMA)), expected
    )


def test_label_propagation_handles_cycles_and_ties_and_skips_unreachable_nodes(spark):
    rng = random.Random(2)
    edges = [
        (f"n{i}", f"n{i + step}", rng.randint(1, 2))
        for i in range(24)
        for step in (1, 2)
    ]
    edges += [("n12", "n11", 1), ("island", "shore", 5)]
    labels = {"n0": "rock", "n1": "", "n25": "jazz", "unplayed": "pop"}

    propagated_df = propagate_labels(
        make_dataframe(spark, edges, EDGES_SCHEMA),
        make_dataframe(spark, labels.items(), "node string, label string"),
    )
    assert_rows(
        propagated_df,
        [
            (node, *assignment)
            for node, assignment in reference_label_propagation(edges, labels).items()
        ],
    )


@pytest.mark.parametrize("threshold", [Fraction("0.4"), Fraction("0.75")])
def test_similar_sets_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "SETS_PER_PIECE", 3)
    rng = random.Random(3)
    sets = {}
    for i in range(150):
        pool = range(i % 5 * 30, i % 5 * 30 + rng.choice([6, 12, 40]))
        sets[f"{i:03d}"] = {-1, 1000 + i, *rng.sample(pool, rng.randint(1, len(pool)))}
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]

    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 5], 2
        )
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    pairs_df = similarity.similar_sets(
        make_dataframe(spark, memberships, "set_id string, member bigint"),
        threshold,
        min_size=5,
    )
    assert expected
    assert_rows(pairs_df, expected)
