"""Single-machine reference implementations used to verify the Spark results."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import comb, sqrt


def parse_edge_line(line):
    """Parse the first two tokens of a line as 64-bit vertex IDs. Return None if the line is not a valid edge."""
    ids = [
        int(token)
        for token in (line or "").encode().split()[:2]
        if re.fullmatch(rb"[+-]?[0-9]+", token)
    ]
    return (
        tuple(ids)
        if len(ids) == 2 and all(-(2**63) <= value < 2**63 for value in ids)
        else None
    )


def simple_edges(links):
    return {
        (min(link), max(link))
        for link in links
        if None not in link and link[0] != link[1]
    }


def vertices(links):
    return {endpoint for link in links if None not in link for endpoint in link}


def build_adjacency(links):
    adjacency = defaultdict(set)
    for u, v in simple_edges(links):
        adjacency[u].add(v)
        adjacency[v].add(u)
    return adjacency


def triangles(links):
    adjacency = build_adjacency(links)
    return sorted(
        (a, b, c)
        for a, b in simple_edges(links)
        for c in adjacency[a] & adjacency[b]
        if c > b
    )


def count_vertex_triangles(links):
    return Counter(vertex for triangle in triangles(links) for vertex in triangle)


def count_edge_triangles(links):
    return Counter(
        edge for triangle in triangles(links) for edge in combinations(triangle, 2)
    )


def components(links):
    """Map each vertex to the smallest vertex ID in its connected component."""
    adjacency, labels = build_adjacency(links), {}
    for start in sorted(vertices(links)):
        frontier = {start}.difference(labels)
        while frontier:
            labels.update(dict.fromkeys(frontier, start))
            frontier = {
                neighbor for vertex in frontier for neighbor in adjacency[vertex]
            }.difference(labels)
    return labels


def core_numbers(links):
    adjacency, remaining, coreness, k = build_adjacency(links), vertices(links), {}, 0
    while remaining:
        peeled = {
            vertex for vertex in remaining if len(adjacency[vertex] & remaining) <= k
        }
        coreness.update(dict.fromkeys(peeled, k))
        remaining -= peeled
        k += not peeled
    return coreness


def k_truss_support(links, k):
    """Return the support (triangle count) of each edge in the k-truss."""
    edges = simple_edges(links)
    while True:
        support = {
            edge: count
            for edge, count in count_edge_triangles(edges).items()
            if count >= k - 2
        }
        if support.keys() == edges:
            return support
        edges = set(support)


def truss_numbers(links):
    trussness, edges, k = {}, simple_edges(links), 2
    while edges:
        trussness.update(dict.fromkeys(edges, k))
        k += 1
        edges = k_truss_support(edges, k)
    return trussness


def weighted_degrees(weights):
    degrees = Counter()
    for edge, weight in weights.items():
        degrees.update(dict.fromkeys(edge, weight))
    return degrees


def pagerank(weights, damping=0.85):
    degrees = weighted_degrees(weights)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(200):
        prev_scores = scores
        scores = dict.fromkeys(degrees, (1 - damping) / len(degrees))
        for (u, v), weight in weights.items():
            scores[u] += damping * weight * prev_scores[v] / degrees[v]
            scores[v] += damping * weight * prev_scores[u] / degrees[u]
    return scores


def modularity(weights, community):
    total_weight = sum(weights.values())
    volumes = Counter()
    for vertex, degree in weighted_degrees(weights).items():
        volumes[community[vertex]] += degree
    internal_weight = sum(
        weight for (u, v), weight in weights.items() if community[u] == community[v]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def scale_factor(edges_seen, capacity):
    return max(1, comb(edges_seen, 3) / comb(capacity, 3))


def estimate_stddev(links, capacity):
    """Return the standard deviation of a triangle estimate from a uniform edge sample, or 0 if all edges fit."""
    support = count_edge_triangles(links).values()
    inverse_rate = max(1, len(simple_edges(links)) / capacity)
    return sqrt(
        sum(support) / 3 * (inverse_rate**3 - 1)
        + sum(n * (n - 1) for n in support) * (inverse_rate - 1)
    )


def is_plausible_estimate(estimate, links, capacity):
    return abs(estimate - len(triangles(links))) <= 4 * estimate_stddev(links, capacity)


def is_plausible_count(count, expected):
    return abs(count - expected) <= 4 * sqrt(expected) + 1
