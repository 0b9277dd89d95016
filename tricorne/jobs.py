"""End-to-end jobs that read edge-list files and write results. Called by the CLI in ``tricorne.cli``."""

import math
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tricorne.functions.draws import DEFAULT_SEED
from tricorne.functions.estimator import DEFAULT_CAPACITY
from tricorne.operators.edges import undirected_pairs
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import vertex_degree_and_triangles
from tricorne.plans.materialize import materialize, store
from tricorne.sources.edge_list import read_edges, stream_lines
from tricorne.sources.filesystem import Folder
from tricorne.sources.splitter import DEFAULT_LINES_PER_FILE, split_file, split_lines
from tricorne.streaming.edge_files import EdgeFileEstimate
from tricorne.streaming.job import DEFAULT_INTERVAL_SECONDS, DEFAULT_WINDOW_SECONDS
from tricorne.streaming.monitor import Timeline

# Each report recounts the sample, so by default a run over a static file emits at most this many reports.
_NUM_PROGRESS_REPORTS = 8


def watch_folder(
    spark: SparkSession,
    input_folder: str,
    report_folder: str,
    capacity: int = DEFAULT_CAPACITY,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    seed: int = DEFAULT_SEED,
    policy: Literal["phased", "uniform"] = "phased",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a streaming triangle count estimate over the edge-list files in a folder; see ``EdgeFileEstimate``.

    New files are picked up every ``interval_seconds`` until the query is stopped. If it is None, the query processes
    the available files and terminates. Restarting with the same ``report_folder`` resumes where it stopped.
    """
    job = EdgeFileEstimate(spark, report_folder, capacity, seed, policy)
    return job.start(
        stream_lines(spark, input_folder, files_per_batch), interval_seconds
    )


def watch_timeline(
    spark: SparkSession,
    input_folder: str,
    report_folder: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    files_per_batch: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Start reporting a folder's incoming data, idle periods and current-window triangles; see ``Timeline``.

    With ``once``, the query processes the available files and terminates. Restarting with the same ``report_folder``
    resumes where it stopped.
    """
    job = Timeline(spark, report_folder, interval_seconds, window_seconds)
    return job.start(
        stream_lines(spark, input_folder, files_per_batch),
        None if once else interval_seconds,
    )


def estimate_edge_list_triangles(
    spark: SparkSession,
    edge_list: str | DataFrame,
    output: str,
    capacity: int = DEFAULT_CAPACITY,
    lines_per_file: int = DEFAULT_LINES_PER_FILE,
    files_per_batch: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split an edge list into files, stream them through a uniform sampler, and return the final estimate as one row.

    ``edge_list`` is a path or a DataFrame of ``line_no, line_text`` rows. ``output`` must be a new folder. The split
    files are written under ``files``, and the job state and per-batch report under ``estimate``.
    """
    folder = Folder(spark, output)
    if folder.exists("estimate"):
        raise FileExistsError(
            f"{output} holds an earlier run, whose stream would skip these files; use a new folder"
        )
    job = EdgeFileEstimate(
        spark, folder.child("estimate"), capacity, seed, policy="uniform"
    )
    if isinstance(edge_list, str):
        files_df = split_file(spark, edge_list, folder.child("files"), lines_per_file)
    else:
        files_df = split_lines(edge_list, folder.child("files"), lines_per_file)
    file_count, line_count = files_df.selectExpr(
        "count(*)", "coalesce(sum(line_count), 0)"
    ).first()

    if files_per_batch is None:
        files_per_batch = math.ceil(
            max(capacity / lines_per_file, file_count / _NUM_PROGRESS_REPORTS)
        )
    job.start(
        stream_lines(spark, folder.child("files"), files_per_batch)
    ).awaitTermination()

    def latest_value_sql(col_name: str, default: int = 0) -> str:
        return f"coalesce(max_by({col_name}, batch_no), {default}) AS {col_name}"

    return job.report().selectExpr(
        f"{file_count}L AS file_count",
        f"{line_count}L AS line_count",
        latest_value_sql("edges_seen"),
        latest_value_sql("sample_size"),
        latest_value_sql("sample_triangles"),
        latest_value_sql("xi", default=1),
        latest_value_sql("estimate"),
        latest_value_sql("estimate_rounded_xi"),
    )


def count_edge_list_triangles(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Count an edge list's triangles exactly, and write ``vertex, degree, triangles`` to a new ``<output>/vertices``.

    Returns one row: ``edge_rows, vertices, edges, triangles, max_vertex_triangles``. Malformed lines are skipped.
    """
    edges_df = read_edges(spark, path, on_error="drop")
    pairs = materialize(
        undirected_pairs(edges_df, copies="count(*)"),
        edge_rows="coalesce(sum(copies), 0)",
    )
    counts = store(
        vertex_degree_and_triangles(Graph(pairs.df, pairs.rows)),
        Folder(spark, output),
        "vertices",
    )
    return counts.df.selectExpr(
        f"{pairs.metrics['edge_rows']}L AS edge_rows",
        "count(*) AS vertices",
        "coalesce(sum(degree), 0) div 2 AS edges",
        "coalesce(sum(triangles), 0) div 3 AS triangles",
        "coalesce(max(triangles), 0) AS max_vertex_triangles",
    )
