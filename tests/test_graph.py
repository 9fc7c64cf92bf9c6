"""Tests comparing the iterative graph algorithms with brute-force reference implementations."""

from __future__ import annotations

import random

import pytest

from postharbor.operators import graph
from postharbor.operators.graph import follow_links, find_nearest_marked, page_rank
from postharbor.workspace import stage
from tests.support import collect_sorted_rows, create_df


def test_follow_links_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = {node: node - 1 for node in range(1, 1026)}
    links = chain | {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2, -6: 5000}
    paths_df = follow_links(
        create_df(spark, "id bigint, next bigint", list(links.items()))
    )
    expected = (
        {node: (0, node) for node in chain}
        | dict.fromkeys(range(-5, 0), (None, None))
        | {-6: (5000, 1)}
    )
    assert {
        start: (end, hops) for start, end, hops in collect_sorted_rows(paths_df)
    } == expected


def reference_bfs(
    links: dict[int, list[int]], marked: set[int]
) -> dict[int, tuple[int, int]]:
    nearest = {node: (0, node) for node in marked}
    while frontier := {
        node: min(
            (nearest[target][0] + 1, nearest[target][1])
            for target in targets
            if target in nearest
        )
        for node, targets in links.items()
        if node not in nearest and any(target in nearest for target in targets)
    }:
        nearest |= frontier
    return {node: path for node, path in nearest.items() if node not in marked}


@pytest.mark.parametrize("seed", [1, 2])
def test_find_nearest_marked_matches_bfs_on_chains_and_branches(spark, seed):
    rng = random.Random(seed)
    links = {
        node: sorted(
            {node - 1, rng.randrange(220)} if rng.random() < 0.15 else {node - 1}
        )
        for node in range(200)
    }
    marked = set(rng.sample(range(200), 6))
    nodes_df = create_df(
        spark,
        "id bigint, marked boolean, links array<bigint>",
        [(node, node in marked, links[node]) for node in links],
    )
    assert {
        node: (hops, source)
        for node, hops, source in collect_sorted_rows(find_nearest_marked(nodes_df))
    } == reference_bfs(links, marked)


def test_long_chain_with_dead_end_links_converges_in_few_iterations(spark, monkeypatch):
    stage_calls = []
    monkeypatch.setattr(
        graph,
        "stage",
        lambda df, purpose: stage_calls.append(purpose) or stage(df, purpose),
    )
    nodes = [
        (0, True, []),
        (-1, False, []),
        *[(node, False, [node - 1, -1]) for node in range(1, 100)],
    ]
    paths_df = find_nearest_marked(
        create_df(spark, "id bigint, marked boolean, links array<bigint>", nodes)
    )
    assert sorted(collect_sorted_rows(paths_df)) == [
        (node, node, 0) for node in range(1, 100)
    ]
    assert len(stage_calls) < 15


def test_deep_branching_graph_converges_in_few_iterations(spark, monkeypatch):
    stage_calls = []
    monkeypatch.setattr(
        graph,
        "stage",
        lambda df, purpose: stage_calls.append(purpose) or stage(df, purpose),
    )
    links = {node: [node - 2, node - 1] for node in range(1000)}
    nodes = [(node, node < 2, links[node]) for node in links]
    paths_df = find_nearest_marked(
        create_df(spark, "id bigint, marked boolean, links array<bigint>", nodes)
    )
    assert {
        node: (hops, source) for node, hops, source in collect_sorted_rows(paths_df)
    } == reference_bfs(links, {0, 1})
    assert len(stage_calls) < 16


def test_layered_graph_wider_than_initial_capacity_converges_in_few_iterations(
    spark, monkeypatch
):
    stage_calls, width = [], 8
    monkeypatch.setattr(graph, "FIRST_ROOM", width // 2)
    monkeypatch.setattr(
        graph,
        "stage",
        lambda df, purpose: stage_calls.append(purpose) or stage(df, purpose),
    )
    links = {
        node: [
            node - node % width - width + (2 * node + offset) % width
            for offset in (0, 1)
        ]
        for node in range(1600)
    }
    nodes = [(node, node < width, links[node]) for node in links]
    paths_df = find_nearest_marked(
        create_df(spark, "id bigint, marked boolean, links array<bigint>", nodes)
    )
    expected = reference_bfs(links, set(range(width)))
    assert {
        node: (hops, source) for node, hops, source in collect_sorted_rows(paths_df)
    } == expected
    assert max(expected.values())[0] == 199 and len(stage_calls) < 18


def test_find_nearest_marked_handles_cycles_and_fan_out_above_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "FIRST_ROOM", 3)
    rng = random.Random(5)
    links = {node: rng.sample(range(60), 2) for node in range(60)} | {
        60: [61, 62],
        61: [60, 62],
        62: [60, 61],
    }
    nodes = [(node, node < 2, links[node]) for node in links]
    paths_df = find_nearest_marked(
        create_df(spark, "id bigint, marked boolean, links array<bigint>", nodes)
    )
    assert {
        node: (hops, source) for node, hops, source in collect_sorted_rows(paths_df)
    } == reference_bfs(links, {0, 1})


def test_page_rank_handles_skewed_source_and_dangling_nodes(spark, as_if_large):
    weights = {(0, target): target for target in range(1, 15)} | {
        (1, 0): 1,
        (2, 1): 3,
        (2, 0): 1,
        (20, 2): 5,
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    edges_df = create_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert dict(
        collect_sorted_rows(page_rank(edges_df, iterations=4), "node", "score")
    ) == pytest.approx(scores, rel=1e-12)
