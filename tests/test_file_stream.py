"""Test the streaming triangle estimate over edge-list files and its CLI."""

import json
import logging
import statistics
from math import comb

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.datasets import clique_edges, read_rows, rows_of
from tricorne import cli, jobs
from tricorne.functions.times import interval_number
from tricorne.queries import files, streams
from tricorne.queries.replay import Replay
from tricorne.sources.edge_list import parse_edges, read_lines
from tricorne.sources.tables import read_table
from tricorne.streaming.edge_files import EdgeFileEstimate


def write_edges(path, edges):
    path.parent.mkdir(exist_ok=True)
    staging_path = path.with_name(f"_{path.name}")
    staging_path.write_text("".join(f"{src} {dst}\n" for src, dst in edges))
    return str(staging_path.rename(path))


def collect_sampled_links(job):
    return [row[1:] for row in rows_of(job.sample())]


def read_edge_batches(spark, data_dir):
    """Return the parsed edges of each non-empty 4-second interval, in read order."""
    edges_df = parse_edges(read_table(spark, data_dir, "stream_lines"), on_error="drop")
    batches = {}
    for _, _, landed_at, *edge in rows_of(edges_df):
        batches.setdefault(
            landed_at.replace(second=landed_at.second // 4 * 4, microsecond=0), []
        ).append(tuple(edge))
    return [edges for _, edges in sorted(batches.items())]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_report_is_exact_during_fill_phase(spark, request, data):
    data_dir = request.getfixturevalue(data)
    seen_edges = []
    expected = []
    for batch_no, edges in enumerate(read_edge_batches(spark, data_dir)):
        seen_edges += edges
        count = len(brute_force.triangles(seen_edges))
        expected.append(
            (
                batch_no,
                len(edges),
                len(seen_edges),
                len(seen_edges),
                "fill",
                len(edges),
                count,
                1.0,
                count,
            )
        )
    assert rows_of(streams.stream_triangle_estimate(spark, data_dir)) == expected


def test_fill_top_up_and_replace_phases(spark, settings, small_dir, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    capacity = 900
    batches = read_edge_batches(spark, small_dir)
    lines_df = read_table(spark, small_dir, "stream_lines")
    replay = Replay.of_lines(lines_df, interval_number(col("landed_at"), 4), "line_id")
    job = EdgeFileEstimate(spark, str(tmp_path), capacity)

    replay.feed(job, replay.deliveries[:2])
    assert collect_sampled_links(job) == (batches[0] + batches[1])[:capacity]
    before = set(rows_of(job.sample()))
    replay.feed(job, replay.deliveries[2:3])
    after = set(rows_of(job.sample()))

    fill, top_up, replace = sorted(job.report().collect())
    assert (fill.phase, top_up.phase, replace.phase) == ("fill", "top_up", "replace")
    assert top_up.admitted == capacity - len(batches[0])
    assert len(after - before) == len(before - after) == replace.admitted
    assert brute_force.is_plausible_count(
        replace.admitted, len(batches[2]) * capacity / replace.edges_seen
    )
    assert statistics.mean(row_no for row_no, _, _ in before - after) == pytest.approx(
        capacity / 2, rel=0.1
    )
    assert replace.sample_triangles == len(
        brute_force.triangles(collect_sampled_links(job))
    )
    assert replace.xi == pytest.approx(
        brute_force.scale_factor(sum(map(len, batches[:3])), capacity)
    )
    assert replace.estimate_rounded_xi == round(replace.xi) * replace.sample_triangles
    assert replace.started_at <= replace.sampled_at <= replace.finished_at


def test_small_reservoir_stays_full_and_warns_when_no_edges_are_admitted(
    spark, tmp_path, caplog
):
    job = EdgeFileEstimate(spark, str(tmp_path / "job"), capacity=3)
    with caplog.at_level(logging.WARNING, "tricorne"):
        for batch_id, size in enumerate([3, 12, 60, 300, 2]):
            job.process(
                read_lines(
                    spark,
                    write_edges(
                        tmp_path / f"file_{batch_id}", clique_edges(range(size))
                    ),
                ),
                batch_id,
            )
            assert len(collect_sampled_links(job)) == 3
    admitted = [row.admitted for row in sorted(job.report().collect())]
    assert (max(admitted[1:]), admitted[-1]) == (3, 0)
    assert "batch 4 admitted none" in caplog.text


def test_watch_folder_quarantines_malformed_lines_skips_empty_batches_and_resumes(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    job_dir = str(tmp_path / "job")
    write_edges(input_dir / "file_0", clique_edges(range(4)))
    query = jobs.watch_folder(
        spark, str(input_dir), job_dir, capacity=100, interval_seconds=0.2
    )
    try:
        query.processAllAvailable()
        write_edges(input_dir / "file_1", [("#", "note"), ("from", "to")])
        query.processAllAvailable()
    finally:
        query.stop()
    write_edges(input_dir / "file_2", clique_edges(range(5)))
    jobs.watch_folder(
        spark, str(input_dir), job_dir, capacity=100, interval_seconds=None
    ).awaitTermination()

    job = EdgeFileEstimate(spark, job_dir, capacity=100)
    assert rows_of(job.report().select("batch_no", "edges_seen", "estimate")) == [
        (0, 6, 4),
        (1, 16, 10),
    ]
    assert rows_of(job.malformed().drop("file_path")) == [("from to", "not_integer")]


def test_uniform_estimate_does_not_depend_on_batching(spark, tmp_path):
    source = write_edges(tmp_path / "edges.txt", clique_edges(range(40)))
    single_batch, multi_batch = (
        jobs.estimate_edge_list_triangles(
            spark, source, f"{tmp_path}/{n}", 300, lines_per_file=60, files_per_batch=n
        ).first()
        for n in (13, 4)
    )
    assert single_batch == multi_batch
    assert single_batch[:4] == (13, 780, 780, 300)
    assert single_batch.estimate == pytest.approx(comb(40, 3), rel=0.15)
    assert spark.read.json(f"{tmp_path}/4/estimate/report").count() == 4
    with pytest.raises(FileExistsError):
        jobs.estimate_edge_list_triangles(spark, source, str(tmp_path / "4"))


def test_end_to_end_estimate_matches_exact_count_on_edge_case_lines(spark, odd_dir):
    exact = files.edge_file_triangle_count(spark, odd_dir).first()
    line_count = len(read_rows(odd_dir, "edge_lines", "line_no"))
    expected = (
        1,
        line_count,
        exact.edge_rows,
        exact.edge_rows,
        exact.triangles,
        1.0,
        exact.triangles,
    )
    assert rows_of(files.edge_file_to_estimate(spark, odd_dir)) == [expected]


def test_cli_commands(spark, tmp_path, odd_dir, capsys):
    source = write_edges(tmp_path / "edges.txt", clique_edges(range(6)))
    cli.main(["split", source, f"{tmp_path}/pieces", "--lines-per-file", "10"])
    cli.main(["watch", f"{tmp_path}/pieces", f"{tmp_path}/job", "--once"])
    assert (
        json.loads((tmp_path / "job" / "report" / "rows_000000.json").read_text())[
            "estimate"
        ]
        == 20
    )

    cli.main(["count", source, f"{tmp_path}/counts"])
    assert rows_of(spark.read.parquet(f"{tmp_path}/counts/vertices")) == [
        (vertex, 5, 10) for vertex in range(6)
    ]
    cli.main(["ingest", source, f"{tmp_path}/table", "--strict"])
    assert spark.read.parquet(f"{tmp_path}/table/edges").count() == 15
    cli.main(["query", "batch_progress", odd_dir])
    assert "top_up" in capsys.readouterr().out
    cli.main(["queries"])
    assert "batch_progress" in capsys.readouterr().out

    with pytest.raises(SystemExit):
        cli.main(["estimate", source, f"{tmp_path}/run", "--capacity", "2"])
    assert "at least 3" in capsys.readouterr().err
