"""Test the streaming estimation, sketch and monitoring jobs against brute-force results."""

from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.brute_force import is_plausible_estimate
from tests.datasets import (
    clique_edges,
    create_df,
    read_rows,
    rows_of,
    parametrize_query,
)
from tricorne.operators.sampling import Reservoir
from tricorne.plans.joins import BROADCAST_ROWS_SETTING
from tricorne.queries import files, sampling, streams
from tricorne.sources.edge_list import stream_edges
from tricorne.streaming.estimates import (
    DynamicEstimate,
    DuplicateInvariantEstimate,
    WindowEstimate,
)
from tricorne.streaming.sketches import HeavyHitterVertices
from tricorne.streaming.stores import DynamicTriangles

CHANGES_SCHEMA = "change_no BIGINT, op STRING, src BIGINT, dst BIGINT"


@pytest.fixture
def data_dir(result):
    return result.data_dir


def cumulative_links_by_batch(data_dir):
    """Return the cumulative links for each batch ID, in ascending order, and the sample capacity the queries use."""
    rows = read_rows(data_dir, "raw_edges", "batch_id", "src", "dst")
    batch_ids = sorted({row[0] for row in rows})
    return {
        batch_id: [row[1:] for row in rows if row[0] <= batch_id]
        for batch_id in batch_ids
    }, len(rows) // 4


@parametrize_query(streams.stream_estimate_restart, "small", "odd")
def test_restarted_stream_matches_backfill(spark, result, data_dir):
    backfill_df = sampling.estimate_by_batch(spark, data_dir).select(*result.columns)
    assert result.rows == [
        pytest.approx(row, rel=1e-12) for row in rows_of(backfill_df)
    ]


def test_local_estimates_match_scaled_counts_of_final_sample(spark, odd_dir):
    cumulative_links, capacity = cumulative_links_by_batch(odd_dir)
    edges = brute_force.simple_edges(cumulative_links[max(cumulative_links)])
    sample = rows_of(
        Reservoir.draw(
            create_df(spark, edges, "u BIGINT, v BIGINT"), capacity
        ).rows.drop("priority")
    )
    scale_factor = brute_force.scale_factor(len(edges), capacity)
    counts = brute_force.count_vertex_triangles(sample)
    expected = [
        (vertex, n, pytest.approx(scale_factor * n))
        for vertex, n in sorted(counts.items())
    ]
    assert rows_of(streams.stream_local_estimates(spark, odd_dir)) == expected


@parametrize_query(streams.stream_low_variance_estimate, "small", "odd")
def test_low_variance_estimate_is_monotonic_and_exact_through_first_batch_over_capacity(
    result, data_dir
):
    cumulative_links, capacity = cumulative_links_by_batch(data_dir)
    prev_seen = prev_estimate = 0
    for batch_id, seen, estimate in result.rows:
        links = cumulative_links[batch_id]
        assert prev_seen < seen == len(brute_force.simple_edges(links))
        assert estimate >= prev_estimate
        assert is_plausible_estimate(
            estimate, links, seen if prev_seen <= capacity else capacity
        )
        prev_seen, prev_estimate = seen, estimate
    assert prev_seen == len(
        brute_force.simple_edges(cumulative_links[max(cumulative_links)])
    )


@parametrize_query(streams.stream_repeat_proof_estimate, "small", "odd")
def test_duplicate_invariant_estimate_tracks_distinct_edges(result, data_dir):
    cumulative_links, capacity = cumulative_links_by_batch(data_dir)
    assert [row.batch_id for row in result.rows] == list(cumulative_links)
    for row in result.rows:
        edge_count = len(brute_force.simple_edges(cumulative_links[row.batch_id]))
        assert row.sample_size == min(edge_count, capacity)
        assert row.edges == pytest.approx(edge_count, rel=4 / capacity**0.5)
        assert is_plausible_estimate(
            row.estimate, cumulative_links[row.batch_id], capacity
        )


def test_duplicate_invariant_estimate_ignores_reversed_duplicates(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, line_format in {"forward": "{0} {1}\n", "backward": "{1} {0}\n"}.items():
        (tmp_path / "in" / name).write_text(
            "".join(line_format.format(*link) for link in clique_edges(range(50)))
        )
    job = DuplicateInvariantEstimate(spark, str(tmp_path / "job"), capacity=600)
    job.start(
        stream_edges(spark, str(tmp_path / "in"), files_per_batch=1)
    ).awaitTermination()
    first, second = sorted(job.report().collect())
    assert first[1:] == second[1:]
    assert is_plausible_estimate(first.estimate, clique_edges(range(50)), 600)


@parametrize_query(streams.stream_window_estimate, "small", "odd")
def test_window_estimate_covers_last_four_batches(result, data_dir):
    rows = read_rows(data_dir, "raw_edges", "batch_id", "src", "dst")
    batch_ids = sorted({row[0] for row in rows})
    report = result.rows
    assert [row[:2] for row in report] == [
        (last_batch, batch_ids[max(0, i - 3)]) for i, last_batch in enumerate(batch_ids)
    ]
    for last_batch, first_batch, estimate in report:
        assert is_plausible_estimate(
            estimate,
            [row[1:] for row in rows if first_batch <= row[0] <= last_batch],
            len(rows) // 4,
        )


def test_window_estimate_ignores_duplicates_and_evicts_expired_batches(spark, tmp_path):
    job = WindowEstimate(spark, str(tmp_path), capacity=600, batches=2)
    large_clique = clique_edges(range(50))
    for batch_id, links in enumerate(
        [large_clique, large_clique, clique_edges(range(4)), clique_edges(range(3, 6))]
    ):
        job.process(create_df(spark, links), batch_id)
        assert job.state.size("samples") <= 2 * 600
    estimates = [estimate for _, _, estimate in rows_of(job.report())]
    assert estimates == [estimates[0]] * 3 + [5]
    assert is_plausible_estimate(estimates[0], large_clique, 600)


@parametrize_query(streams.stream_dynamic_estimate, "small", "odd")
def test_dynamic_estimate_tracks_active_edges(result, data_dir):
    rows = read_rows(
        data_dir, "edge_changes", "change_no", "batch_id", "op", "src", "dst"
    )
    valid_changes = sorted(
        row
        for row in rows
        if row[2] in ("add", "remove") and brute_force.simple_edges([row[3:]])
    )
    report = result.rows
    assert [row[0] for row in report] == sorted({row[1] for row in rows})
    for batch_id, changes_seen, estimate in report:
        cumulative_changes = [row for row in valid_changes if row[1] <= batch_id]
        latest_ops = {frozenset(link): op for _, _, op, *link in cumulative_changes}
        active_edges = [tuple(pair) for pair, op in latest_ops.items() if op == "add"]
        assert changes_seen == len(cumulative_changes)
        assert is_plausible_estimate(
            estimate, active_edges, len(rows) // 4 * len(active_edges) / len(latest_ops)
        )


def test_dynamic_estimate_retains_tombstones_within_capacity(spark, tmp_path):
    job = DynamicEstimate(spark, str(tmp_path), capacity=600)
    links = clique_edges(range(50))
    for batch_id, (first_change_no, op) in enumerate(
        [(0, "add"), (20_000, "remove"), (10_000, "add")]
    ):
        job.process(
            create_df(
                spark,
                [
                    (change_no, op, *link)
                    for change_no, link in enumerate(links, first_change_no)
                ],
                CHANGES_SCHEMA,
            ),
            batch_id,
        )
        assert job.state.size("pairs") == 600
    after_add, after_remove, after_late_add = (
        estimate for _, _, estimate in rows_of(job.report())
    )
    assert is_plausible_estimate(after_add, links, 600)
    assert after_remove == after_late_add == 0


def test_dynamic_triangles_applies_small_change_batches_to_large_graph(
    spark, settings, tmp_path
):
    settings({BROADCAST_ROWS_SETTING: "20"})
    job = DynamicTriangles(spark, str(tmp_path))
    job.load(create_df(spark, [*clique_edges(range(30)), (0, 50), (1, 50)]))
    changes = [
        (5, "remove", 1, 0),
        (6, "remove", 0, 2),
        (7, "add", 2, 50),
        (8, "Add", 3, 50),
        (9, "add", 4, 4),
    ]
    job.process(create_df(spark, changes, CHANGES_SCHEMA), 0)
    job.process(
        create_df(spark, [(4, "add", 0, 1), (10, "add", 0, 2)], CHANGES_SCHEMA), 1
    )
    assert rows_of(job.report()) == [(0, 436, 4006, 1, 56), (1, 437, 4034, 28, 0)]
    assert rows_of(job.quarantine().select("change_no", "reason")) == [
        (8, "unknown_op"),
        (9, "loop"),
    ]


@parametrize_query(streams.stream_graph_size_estimate, "small", "odd")
def test_graph_size_estimate(result, data_dir):
    def approx_count(items):
        return pytest.approx(len(items), rel=0.03)

    assert result.rows == [
        (
            batch_id,
            sum(None not in link for link in links),
            approx_count(brute_force.vertices(links)),
            approx_count(brute_force.simple_edges(links)),
        )
        for batch_id, links in cumulative_links_by_batch(data_dir)[0].items()
    ]


@parametrize_query(streams.stream_heavy_vertices, "medium", "odd")
def test_heavy_hitter_vertices(result, data_dir):
    links = read_rows(data_dir, "raw_edges", "src", "dst")
    frequencies = Counter(
        endpoint for link in links if None not in link for endpoint in link
    )
    total = frequencies.total()
    heavy_hitters = result.rows
    assert {vertex for vertex, _, _ in heavy_hitters} >= {
        vertex for vertex, n in frequencies.items() if n > total / 1000
    }
    for vertex, estimate, reported_total in heavy_hitters:
        assert (
            total / 2000
            < frequencies[vertex]
            <= estimate
            <= frequencies[vertex] + total / 4000
        )
        assert reported_total == total


def test_detects_heavy_hitter_after_dense_batch_with_bounded_state(spark, tmp_path):
    job = HeavyHitterVertices(spark, str(tmp_path), share=0.2)
    job.process(create_df(spark, [*clique_edges(range(1, 31)), (0, 1)]), 0)
    job.process(create_df(spark, [(0, leaf) for leaf in range(100, 400)]), 1)
    assert [vertex for vertex, _, _ in rows_of(job.heavy_vertices())] == [0]
    assert job.state.size("counters") <= 21


def test_batch_log(spark, odd_dir):
    files_by_interval = defaultdict(list)
    for name, landed_at in read_rows(odd_dir, "stream_lines", "file_name", "landed_at"):
        files_by_interval[
            landed_at.replace(second=landed_at.second // 4 * 4, microsecond=0)
        ].append(name)
    log = sorted(streams.stream_batch_log(spark, odd_dir).collect())
    expected = [
        (start, len(set(names)), len(names))
        for start, names in sorted(files_by_interval.items())
    ]
    assert [row[:3] for row in log] == expected
    assert [(row.batch_no, row.idle_before) for row in log] == [
        (0, 0),
        (1, 0),
        (None, 1),
        (2, 1),
    ]
    assert (
        sum(row.edge_rows for row in log)
        == files.parse_edges(spark, odd_dir).count() + 1
    )
    assert all(row.started_at <= row.finished_at for row in log)
