"""Test cores, trusses, components, communities and rankings against brute-force results."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise
from math import comb

import pytest

from tests import brute_force
from tests.datasets import (
    clique_edges,
    create_df,
    create_graph,
    make_edge_case_links,
    read_rows,
    rows_of,
    parametrize_query,
    wheel_edges,
)
from tricorne.operators import components, depths, peeling
from tricorne.operators.components import connected_components
from tricorne.operators.modularity import triangle_partition
from tricorne.plans.concurrency import run_concurrently
from tricorne.queries import structure

DATASETS = ("small", "odd", "odd as if large")


@pytest.fixture
def links(result):
    return read_rows(result.data_dir, "raw_edges", "src", "dst")


@parametrize_query(structure.core_numbers, *DATASETS)
def test_core_numbers(result, links):
    assert result.rows == sorted(brute_force.core_numbers(links).items())


def test_core_numbers_handle_cascading_removals_next_to_large_clique(spark):
    links = [
        *clique_edges(range(60)),
        *pairwise(range(59, 72)),
        *clique_edges(range(100, 104)),
        (0, 100),
        (0, 101),
    ]
    assert rows_of(peeling.core_numbers(create_graph(spark, links))) == sorted(
        brute_force.core_numbers(links).items()
    )


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per peeling pass that lowers a depth."""
    calls, apply_changes = [], depths._apply_changes
    monkeypatch.setattr(
        depths, "_apply_changes", lambda *args: calls.append(1) or apply_changes(*args)
    )
    return calls


def test_peeling_removes_long_path_in_few_passes_and_preserves_cycle(spark, passes):
    ids = random.Random(0).sample(range(100, 10**9), 10_500)
    path = [0, *ids[:10_000]]
    cycle = [1, *ids[10_000:], 2]
    cores_df = peeling.core_numbers(
        create_graph(
            spark, [*clique_edges(range(20)), *pairwise(path), *pairwise(cycle)]
        )
    )
    assert dict(cores_df.collect()) == dict.fromkeys(path, 1) | dict.fromkeys(
        cycle, 2
    ) | dict.fromkeys(range(20), 19)
    assert len(passes) < 24


@parametrize_query(structure.truss_decomposition, *DATASETS)
def test_truss_numbers(result, links):
    expected = sorted(
        (*edge, k) for edge, k in brute_force.truss_numbers(links).items()
    )
    assert result.rows == expected


@parametrize_query(structure.k_truss, *DATASETS)
def test_four_truss(result, links):
    expected = sorted(
        (*edge, support)
        for edge, support in brute_force.k_truss_support(links, 4).items()
    )
    assert result.rows == expected


def test_chain_peeling_optimization_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(depths, "_PATIENCE", 0)
    triangle_strip = [
        (500 + i, 500 + i + step)
        for i in range(12)
        for step in (1, 2, 3)
        if i % 5 or step < 3
    ]
    links = [*make_edge_case_links(), *triangle_strip]
    graph = create_graph(spark, links)
    algorithms = (peeling.core_numbers, peeling.truss_numbers, peeling.k_truss)
    assert run_concurrently(
        spark,
        *(
            lambda algorithm=algorithm: rows_of(algorithm(graph))
            for algorithm in algorithms
        ),
    ) == [
        sorted(brute_force.core_numbers(links).items()),
        sorted((*edge, k) for edge, k in brute_force.truss_numbers(links).items()),
        sorted(
            (*edge, support)
            for edge, support in brute_force.k_truss_support(links, 4).items()
        ),
    ]


@pytest.mark.parametrize("k", [3, 6, 9])
def test_k_truss_with_custom_k(spark, k):
    expected = sorted(
        (*edge, support)
        for edge, support in brute_force.k_truss_support(
            make_edge_case_links(), k
        ).items()
    )
    assert (
        rows_of(peeling.k_truss(create_graph(spark, make_edge_case_links()), k))
        == expected
    )


@parametrize_query(structure.component_triangles, *DATASETS)
def test_component_triangles(result, links):
    labels = brute_force.components(links)
    edge_counts = Counter(labels[u] for u, _ in brute_force.simple_edges(links))
    triangle_counts = Counter(labels[a] for a, _, _ in brute_force.triangles(links))
    expected = sorted(
        (label, size, edge_counts[label], triangle_counts[label])
        for label, size in Counter(labels.values()).items()
    )
    assert result.rows == expected


def test_long_path_is_single_component(spark, settings, monkeypatch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    monkeypatch.setattr(components, "_CHUNK_EDGES", 8)
    path_df = create_df(spark, list(pairwise(range(500, 0, -1))), "u BIGINT, v BIGINT")
    assert rows_of(connected_components(path_df)) == [
        (vertex, 1) for vertex in range(1, 501)
    ]


@parametrize_query(structure.triangle_communities, *DATASETS)
def test_triangle_communities(result, links):
    triangles = brute_force.triangles(links)
    labels = brute_force.components(
        [pair for triangle in triangles for pair in pairwise(combinations(triangle, 2))]
    )
    member_counts = Counter(
        (*labels[triangle[:2]], vertex) for triangle in triangles for vertex in triangle
    )
    assert result.rows == sorted((*key, n) for key, n in member_counts.items())


@parametrize_query(structure.structural_clusters, *DATASETS)
def test_structural_clusters(result, links):
    adjacency = brute_force.build_adjacency(links)
    similar_neighbors = brute_force.build_adjacency(
        (u, v)
        for u, v in brute_force.simple_edges(links)
        if 4 * (len(adjacency[u] & adjacency[v]) + 2) ** 2
        >= (len(adjacency[u]) + 1) * (len(adjacency[v]) + 1)
    )
    cores = {
        vertex for vertex, neighbors in similar_neighbors.items() if len(neighbors) >= 3
    }
    clusters = brute_force.components(
        [
            (core, other)
            for core in cores
            for other in (similar_neighbors[core] & cores) | {core}
        ]
    )
    for vertex in similar_neighbors.keys() - cores:
        if similar_neighbors[vertex] & cores:
            clusters[vertex] = min(
                clusters[core] for core in similar_neighbors[vertex] & cores
            )

    def classify_vertex(vertex):
        if vertex in clusters:
            return "core" if vertex in cores else "border"
        return (
            "bridge"
            if len(
                {
                    clusters[neighbor]
                    for neighbor in adjacency[vertex]
                    if neighbor in clusters
                }
            )
            > 1
            else "outlier"
        )

    expected = [
        (vertex, classify_vertex(vertex), clusters.get(vertex))
        for vertex in sorted(brute_force.vertices(links))
    ]
    assert {role for _, role, _ in expected} == {"core", "border", "bridge", "outlier"}
    assert result.rows == expected


@parametrize_query(structure.triangle_pagerank, *DATASETS)
def test_pagerank_is_within_one_percent_for_every_vertex(result, links):
    scores = dict(result.rows)
    assert scores == pytest.approx(
        brute_force.pagerank(brute_force.count_edge_triangles(links)), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1)


@parametrize_query(structure.triangle_densest_subgraph, *DATASETS)
def test_densest_subgraph_reports_induced_triangle_counts(result, links):
    actual = result.rows
    subgraph_vertices = {vertex for vertex, _, _ in actual}
    counts = brute_force.count_vertex_triangles(
        [link for link in links if subgraph_vertices.issuperset(link)]
    )
    density = pytest.approx(counts.total() / 3 / len(subgraph_vertices))
    assert actual == [
        (vertex, count, density) for vertex, count in sorted(counts.items())
    ]


def test_densest_subgraph_prefers_clique_over_high_degree_hub(spark):
    links = [
        *wheel_edges(0, range(1, 2001)),
        *clique_edges(range(3000, 3012)),
        (0, 3000),
    ]
    expected = [(vertex, comb(11, 2), comb(12, 3) / 12) for vertex in range(3000, 3012)]
    assert rows_of(peeling.densest_subgraph(create_graph(spark, links))) == expected


def test_partition_recovers_a_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 60, 10)]
    ring_edges = [
        (clique[0], dst)
        for clique, next_clique in pairwise([*cliques, cliques[0]])
        for dst in next_clique[1:3]
    ]
    links = (
        [link for members in cliques for link in clique_edges(members)]
        + ring_edges
        + [(70, 71), (72, 72)]
    )
    expected = [(vertex, members[0]) for members in cliques for vertex in members] + [
        (70, 70),
        (71, 71),
        (72, 72),
    ]
    assert rows_of(triangle_partition(create_graph(spark, links))) == expected


@parametrize_query(structure.triangle_weighted_partition, *DATASETS)
def test_partition_modularity_is_close_to_greedy_baseline(result, links):
    assignments = result.rows
    assert [vertex for vertex, _ in assignments] == sorted(brute_force.vertices(links))
    weights = brute_force.count_edge_triangles(links)
    baseline = brute_force.modularity(weights, greedy_modularity_communities(weights))
    assert brute_force.modularity(weights, dict(assignments)) > baseline - 0.03


def test_partition_modularity_is_robust_across_seeds(spark, small_dir):
    links = read_rows(small_dir, "raw_edges", "src", "dst")
    graph = create_graph(spark, links)
    weights = brute_force.count_edge_triangles(links)

    def compute_modularity(seed):
        return brute_force.modularity(
            weights, dict(rows_of(triangle_partition(graph, seed=seed)))
        )

    scores = run_concurrently(
        spark, *(partial(compute_modularity, seed) for seed in range(4))
    )
    assert (
        min(scores)
        > brute_force.modularity(weights, greedy_modularity_communities(weights)) - 0.03
    )


def greedy_modularity_communities(weights):
    """Find communities by repeatedly merging the pair with the highest modularity gain (Clauset et al., 2004)."""
    volume = brute_force.weighted_degrees(weights)
    total_volume = 2 * sum(weights.values())
    community, cut_weights = {vertex: vertex for vertex in volume}, dict(weights)
    while cut_weights:
        gain, (target, source) = max(
            (w - volume[u] * volume[v] / total_volume, (u, v))
            for (u, v), w in cut_weights.items()
        )
        if gain <= 0:
            break
        volume[target] += volume[source]
        community = {
            vertex: target if label == source else label
            for vertex, label in community.items()
        }
        prev_cut_weights, cut_weights = cut_weights, defaultdict(int)
        for (u, v), weight in prev_cut_weights.items():
            if community[u] != community[v]:
                cut_weights[
                    min(community[u], community[v]), max(community[u], community[v])
                ] += weight
    return community
