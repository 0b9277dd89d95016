"""Check the built-in queries against plain Python reference implementations that are independent of their SQL."""

import hashlib
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from math import comb

import pytest

from tests import brute_force
from tests.datasets import create_df, read_rows, rows_of, parametrize_query, sort_rows
from tricorne.operators.sampling import coordinated_sample
from tricorne.queries.catalog import QUERIES

REFERENCE_IMPLEMENTATIONS = {}


def defines_query(function):
    REFERENCE_IMPLEMENTATIONS[QUERIES[function.__name__]] = function
    return function


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def safe_divide(numerator, denominator, default=None):
    return numerator / denominator if denominator else default


class ReferenceTables:
    """A dataset's raw edge feed in arrival order, with the derived adjacency sets, triangles and vertex statistics."""

    def __init__(self, folder):
        self.folder = folder
        self.feed = sorted(
            self.read("raw_edges", "batch_id", "arrival_no", "src", "dst", "created_at")
        )
        self.links = [row[2:4] for row in self.feed]
        self.rows_of = group_by_key(
            (edge, row)
            for row in self.feed
            for edge in brute_force.simple_edges([row[2:4]])
        )
        self.around, self.triangles = brute_force.build_adjacency(
            self.links
        ), brute_force.triangles(self.links)
        triangle_counts = brute_force.count_vertex_triangles(self.links)
        self.vertices = [
            (v, len(self.around[v]), triangle_counts[v])
            for v in brute_force.vertices(self.links)
        ]

    def read(self, table_name, *columns):
        return read_rows(self.folder, table_name, *columns)


@defines_query
def vertices(t):
    return [row[:1] for row in t.vertices]


@defines_query
def vertex_degrees(t):
    arcs = set(t.links)
    return [
        (
            v,
            degree,
            sum((v, w) in arcs for w in t.around[v]),
            sum((w, v) in arcs for w in t.around[v]),
        )
        for v, degree, _ in t.vertices
    ]


@defines_query
def closing_edge_counts(t):
    common_neighbors = (t.around[u] & t.around[v] for u, v in t.links if u != v)
    return Counter(
        vertex for neighbors in common_neighbors for vertex in neighbors
    ).items()


@defines_query
def edge_feed_profile(t):
    seen = set()
    counts_by_batch = defaultdict(Counter)
    for batch_id, _, src, dst, _ in t.feed:
        conditions = [
            None in (src, dst),
            src == dst,
            (src, dst) in seen,
            (dst, src) in seen,
            True,
        ]
        counts_by_batch[batch_id][conditions.index(True)] += 1
        seen.add((src, dst))
    return [
        (batch_id, counts.total(), *(counts[n] for n in range(5)))
        for batch_id, counts in counts_by_batch.items()
    ]


@defines_query
def validate_edge_files(t):
    lines = sorted(t.read("stream_lines", "line_id", "file_name", "line_text"))
    for file_name, texts in group_by_key(line[1:] for line in lines).items():
        invalid_lines = [
            n
            for n, text in enumerate(texts, 1)
            if not brute_force.parse_edge_line(text) or text.encode()[:1].isspace()
        ]
        yield file_name, len(texts), len(invalid_lines), min(
            invalid_lines, default=None
        ), not invalid_lines


@defines_query
def edge_support(t):
    for u, v in t.rows_of:
        support = len(t.around[u] & t.around[v])
        yield u, v, support, safe_divide(support, len(t.around[u] | t.around[v]) - 2)


@defines_query
def local_clustering(t):
    return [
        (v, degree, count, safe_divide(count, comb(degree, 2), 0))
        for v, degree, count in t.vertices
    ]


@defines_query
def global_clustering(t):
    _, degrees, _, coefficients = zip(*local_clustering(t))
    num_wedges = sum(comb(degree, 2) for degree in degrees)
    num_triangles = len(t.triangles)
    yield len(degrees), len(t.rows_of), max(
        degrees
    ), num_wedges, num_triangles, 3 * num_triangles / num_wedges, statistics.fmean(
        coefficients
    )


@defines_query
def clustering_by_degree(t):
    for degree, counts in group_by_key(row[1:] for row in t.vertices).items():
        mean_clustering = safe_divide(statistics.fmean(counts), comb(degree, 2), 0)
        yield degree, len(counts), sum(map(bool, counts)), sum(counts), mean_clustering


@defines_query
def top_triangle_vertices(t):
    top_rows = sorted(
        (row for row in t.vertices if row[2]), key=lambda row: (-row[2], row[0])
    )[:100]
    return [
        (rank, *row, row[2] / len(t.triangles)) for rank, row in enumerate(top_rows, 1)
    ]


@defines_query
def triangle_outliers(t):
    rows = [row for row in t.vertices if row[1] >= 2]
    slope, intercept = statistics.linear_regression(
        *zip(*((math.log(d), math.log1p(n)) for _, d, n in rows))
    )
    for vertex, degree, count in rows:
        fitted = math.exp(intercept) * degree**slope
        yield vertex, degree, count, fitted, (1 + count) / fitted


@defines_query
def directed_triangle_census(t):
    triad_types = "cycle transitive third_receives third_relays third_sends two_mutual all_mutual".split()
    arcs = set(t.links)
    counts = dict.fromkeys(triad_types, 0)
    for triangle in t.triangles:
        out_degrees = {
            v: sum((v, w) in arcs for w in triangle if w != v) for v in triangle
        }
        mutual = [
            pair for pair in combinations(triangle, 2) if {pair, pair[::-1]} <= arcs
        ]
        if not mutual:
            counts["transitive" if 2 in out_degrees.values() else "cycle"] += 1
        elif len(mutual) == 1:
            (third,) = set(triangle) - set(mutual[0])
            counts[
                ["third_receives", "third_relays", "third_sends"][out_degrees[third]]
            ] += 1
        else:
            counts["two_mutual" if len(mutual) == 2 else "all_mutual"] += 1
    return counts.items()


@defines_query
def strongest_triangles(t):
    weighted = [
        (
            *triangle,
            math.prod(len(t.rows_of[edge]) for edge in combinations(triangle, 2)),
        )
        for triangle in t.triangles
    ]
    return [
        (rank, *row)
        for rank, row in enumerate(sorted(weighted, key=lambda row: -row[3])[:100], 1)
    ]


@defines_query
def four_clique_counts(t):
    cliques = (
        (a, b, c, d)
        for a, b, c in t.triangles
        for d in t.around[a] & t.around[b] & t.around[c]
        if d > c
    )
    return Counter(vertex for clique in cliques for vertex in clique).items()


@defines_query
def triangle_closure_times(t):
    created_at = {
        edge: min(times)
        for edge, rows in t.rows_of.items()
        if (times := [row[4] for row in rows if row[4]])
    }
    times = (
        sorted(created_at[edge] for edge in combinations(triangle, 2))
        for triangle in brute_force.triangles(created_at)
    )
    for day, delays in group_by_key(
        (last.date(), (last - middle).total_seconds()) for _, middle, last in times
    ).items():
        yield day, len(delays), statistics.fmean(delays), statistics.median(
            delays
        ), max(delays)


@defines_query
def triangle_snapshot_diff(t):
    edges = set(t.rows_of)
    for _, op, *edge in sort_rows(
        t.read("edge_changes", "change_no", "op", "src", "dst")
    ):
        if op in ("add", "remove"):
            (edges.update if op == "add" else edges.difference_update)(
                brute_force.simple_edges([edge])
            )
    old = set(t.triangles)
    new = set(brute_force.triangles(edges))
    counts = [
        Counter(v for triangle in triangles for v in triangle)
        for triangles in (old, new, new - old, old - new)
    ]
    return [
        (vertex, *(count[vertex] for count in counts))
        for vertex in counts[2] + counts[3]
    ]


@defines_query
def ego_network_triangles(t):
    for ego_id, arcs in group_by_key(
        (row[0], row[1:]) for row in t.read("ego_edges", "ego_id", "src", "dst")
    ).items():
        edges, triangle_counts = brute_force.simple_edges(
            arcs
        ), brute_force.count_vertex_triangles(arcs)
        num_one_way = len(edges - {*arcs}.intersection(arc[::-1] for arc in arcs))
        top_vertex = min(
            triangle_counts,
            key=lambda vertex: (-triangle_counts[vertex], vertex),
            default=None,
        )
        yield ego_id, len(brute_force.vertices(arcs)), len(
            edges
        ), num_one_way, triangle_counts.total() // 3, top_vertex


@defines_query
def group_cohesion(t):
    for group_id, vertex_ids in group_by_key(
        t.read("group_members", "group_id", "vertex_id")
    ).items():
        members = set(vertex_ids) - {None}
        internal_edges = [edge for edge in t.rows_of if members.issuperset(edge)]
        triangle_counts = brute_force.count_vertex_triangles(internal_edges)
        yield group_id, len(members), len(
            internal_edges
        ), triangle_counts.total() // 3, len(triangle_counts), safe_divide(
            len(triangle_counts), len(members)
        )


@defines_query
def membership_butterflies(t):
    rows = t.read("group_members", "group_id", "vertex_id")
    adjacency = brute_force.build_adjacency(
        [(("group", g), ("account", a)) for g, a in rows if a is not None]
    )
    for node, neighbors in adjacency.items():
        wedge_counts = Counter(
            other
            for neighbor in neighbors
            for other in adjacency[neighbor]
            if other != node
        )
        yield *node, len(neighbors), sum(
            comb(count, 2) for count in wedge_counts.values()
        )


@defines_query
def score_candidate_pairs(t):
    for pair_id, u, v in t.read("candidate_pairs", "pair_id", "src", "dst"):
        if None in (u, v) or u == v:
            yield pair_id, None, None, None, None
            continue
        common, union = t.around[u] & t.around[v], t.around[u] | t.around[v]
        adamic_adar = sum(1 / math.log(len(t.around[w])) for w in common)
        yield pair_id, v in t.around[u], len(common), safe_divide(
            len(common), len(union), 0
        ), adamic_adar


@defines_query
def copurchase_triangle_count(t):
    orders = [
        set(parts) - {None}
        for parts in group_by_key(
            t.read("lineitem", "l_orderkey", "l_partkey")
        ).values()
    ]
    edges = brute_force.simple_edges(
        [pair for parts in orders for pair in combinations(parts, 2)]
    )
    yield len(set().union(*orders)), len(edges), len(brute_force.triangles(edges))


@defines_query
def coordinated_edge_sample(t):
    ranked_edges = sorted(
        (int(hashlib.md5(b"42:%d:%d" % edge).hexdigest()[:15], 16), *edge)
        for edge in t.rows_of
    )
    return [(u, v, priority) for priority, u, v in ranked_edges[: len(t.feed) // 4]]


@defines_query
def capacity_advice(t):
    num_edges = len(t.rows_of)
    num_triangles = len(t.triangles)
    shared_edge_pairs = sum(
        comb(support, 2)
        for support in brute_force.count_edge_triangles(t.links).values()
    )
    variances = {
        m: num_triangles * ((num_edges / m) ** 3 - 1)
        + 2 * shared_edge_pairs * (num_edges / m - 1)
        for m in range(3, num_edges + 1)
    }
    for percent in (1, 2, 5, 10):
        yield percent, num_edges, num_triangles, shared_edge_pairs, min(
            m for m in variances if variances[m] <= (num_triangles * percent / 100) ** 2
        )


@defines_query
def stream_closed_triangles(t):
    for triangle in t.triangles:
        batch_id, arrival_no, *endpoints, _ = max(
            t.rows_of[edge][0] for edge in combinations(triangle, 2)
        )
        yield *triangle, batch_id, arrival_no, *set(triangle).difference(endpoints)


@defines_query
def stream_sliding_triangles(t):
    dated_edges = [
        (row[4].date(), edge)
        for edge, rows in t.rows_of.items()
        for row in rows
        if row[4]
    ]
    for window_start, edges in group_by_key(
        (day - timedelta(offset), edge)
        for day, edge in dated_edges
        for offset in range(4)
    ).items():
        yield window_start, len(set(edges)), len(brute_force.triangles(edges))


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
@pytest.mark.parametrize("data", ["odd"])
def test_query_matches_reference(result, query):
    expected = sort_rows(
        REFERENCE_IMPLEMENTATIONS[query](ReferenceTables(result.data_dir))
    )
    assert expected
    assert result.rows == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]


@parametrize_query(QUERIES["membership_butterflies"], "small", "odd as if large")
def test_butterflies_match_reference_on_other_datasets(result):
    assert result.rows == sort_rows(
        membership_butterflies(ReferenceTables(result.data_dir))
    )


@parametrize_query(QUERIES["copurchase_triangle_count"], "small")
def test_copurchase_graph_matches_known_counts(result):
    assert result.rows == [(200, 8899, 125_968)]


def test_portable_sampling_priority_matches_known_value(spark):
    assert rows_of(
        coordinated_sample(create_df(spark, [(1, 2)], "u BIGINT, v BIGINT"), 3)
    ) == [(1, 2, 67544361172209746)]


@parametrize_query(QUERIES["rewired_triangle_baseline"], "small", "odd as if large")
def test_rewired_graphs_are_consistent_with_configuration_model(result):
    tables = ReferenceTables(result.data_dir)
    rng = random.Random(0)
    counts = []
    endpoints = [vertex for edge in tables.rows_of for vertex in edge]
    for _ in range(60):
        rng.shuffle(endpoints)
        edges = brute_force.simple_edges([*zip(endpoints[::2], endpoints[1::2])])
        counts.append((len(edges), len(brute_force.triangles(edges))))
    assert [row[:3] for row in result.rows] == [
        (n, len(tables.rows_of), len(tables.triangles)) for n in range(5)
    ]
    assert len({row[3:5] for row in result.rows}) > 2
    for row in result.rows:
        assert row.excess_ratio == row.triangles / row.rewired_triangles
        for actual, simulated in zip(row[3:5], zip(*counts)):
            assert abs(actual - statistics.mean(simulated)) < 4 * statistics.stdev(
                simulated
            )
