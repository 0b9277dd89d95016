"""Streaming queries. Each replays a stored table as micro-batches and runs its job to completion."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tricorne.functions.estimator import default_capacity_for
from tricorne.functions.times import interval_number
from tricorne.plans.materialize import scratch_path
from tricorne.queries.inputs import feed, default_feed_capacity
from tricorne.queries.replay import Replay
from tricorne.sources.tables import read_table
from tricorne.streaming import estimates, exact, sketches, stores, windows
from tricorne.streaming.edge_files import EdgeFileEstimate
from tricorne.streaming.job import (
    DEFAULT_INTERVAL_SECONDS,
    DEFAULT_WINDOW_SECONDS,
    StreamJob,
)
from tricorne.streaming.monitor import BatchLog, Timeline

Job = TypeVar("Job", bound=StreamJob)

_WALL_CLOCK = ("started_at", "sampled_at", "finished_at")


def stream_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count of incoming text files after each 4-second batch, using a 400,000-line sample."""
    job = EdgeFileEstimate(spark, _new_job_path(spark))
    Replay.of_lines(
        read_table(spark, data_dir, "stream_lines"), _landing_interval(), "line_id"
    ).feed(job)
    return job.report().drop("estimate", *_WALL_CLOCK)


def stream_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input received in each 4-second interval of the file stream and when it was processed."""
    lines = read_table(spark, data_dir, "stream_lines").drop("line_id")
    return _run(
        BatchLog(spark, _new_job_path(spark)), lines, _landing_interval()
    ).report()


def stream_window_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact triangle count for each 16-second tumbling window of the file stream."""
    lines = read_table(spark, data_dir, "stream_lines").select("landed_at", "line_text")
    job = _run(
        windows.TumblingTriangles(spark, _new_job_path(spark)),
        lines,
        _landing_interval(),
    )
    job.flush()
    return job.windows()


def watch_folder_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a watched directory's arrivals per interval, idle periods and running triangle count per window."""
    lines = read_table(spark, data_dir, "stream_lines")
    # File modification times cannot precede 1970, so shift an earlier feed forward by a whole number of windows.
    (first_window,) = lines.select(
        F.min(interval_number(col("landed_at"), DEFAULT_WINDOW_SECONDS))
    ).first()
    shift = expr(
        f"INTERVAL '{DEFAULT_WINDOW_SECONDS * max(0, -(first_window or 0))}' SECOND"
    )
    job = Timeline(spark, _new_job_path(spark))
    Replay.of_files(
        lines.withColumn("landed_at", col("landed_at") + shift),
        _landing_interval(),
        "line_id",
    ).feed(job)
    return job.report().withColumns(
        {name: col(name) - shift for name in ("period_start", "period_end")}
    )


def stream_estimate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running triangle estimate over distinct edges, restarting the job midway."""
    job_path = _new_job_path(spark)
    capacity = default_feed_capacity(spark, data_dir)
    job = _run_with_restart(
        lambda: estimates.DistinctEdgeEstimate(spark, job_path, capacity),
        _read_feed_batches(spark, data_dir),
    )
    return job.report().drop("phase", "admitted", "estimate_rounded_xi", *_WALL_CLOCK)


def stream_local_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-vertex triangle counts from the stream's final sample."""
    job = estimates.LocalEstimates(
        spark, _new_job_path(spark), default_feed_capacity(spark, data_dir)
    )
    return _run(job, _read_feed_batches(spark, data_dir)).write_estimates(
        scratch_path(spark, "estimates")
    )


def stream_low_variance_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lower-variance running estimate that counts each new edge's triangles before sampling it."""
    job = estimates.LowVarianceEstimate(
        spark, _new_job_path(spark), default_feed_capacity(spark, data_dir)
    )
    return _run(job, _read_feed_batches(spark, data_dir)).report()


def stream_repeat_proof_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a running triangle estimate that uses fixed-size state and is not inflated by duplicate edges."""
    job = estimates.DuplicateInvariantEstimate(
        spark, _new_job_path(spark), default_feed_capacity(spark, data_dir)
    )
    return _run(job, _read_feed_batches(spark, data_dir)).report()


def stream_window_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count over a sliding window of the last four batches, after each batch."""
    job = estimates.WindowEstimate(
        spark, _new_job_path(spark), default_feed_capacity(spark, data_dir)
    )
    return _run(job, _read_feed_batches(spark, data_dir)).report()


def stream_dynamic_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running triangle estimate over the change feed only, which has both edge inserts and deletes."""
    changes = read_table(spark, data_dir, "edge_changes")
    return _run(
        estimates.DynamicEstimate(
            spark, _new_job_path(spark), default_capacity_for(changes.count())
        ),
        changes,
    ).report()


def stream_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate undirected edges across a job restart, keeping the first arrival of each."""
    job_path = _new_job_path(spark)
    rows = _read_feed_batches(spark, data_dir, "arrival_no")
    return _run_with_restart(lambda: exact.DistinctEdges(spark, job_path), rows).edges()


def stream_exact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cumulative triangle count after each batch, restarting the job midway."""
    job_path = _new_job_path(spark)
    return _run_with_restart(
        lambda: exact.ExactTriangles(spark, job_path),
        _read_feed_batches(spark, data_dir),
    ).report()


def stream_local_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained per-vertex triangle counts."""
    return _run(
        exact.LocalTriangles(spark, _new_job_path(spark)),
        _read_feed_batches(spark, data_dir),
    ).counts()


def stream_closed_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per triangle, identifying the row that closed it."""
    return _run(
        exact.ClosedTriangles(spark, _new_job_path(spark)),
        _read_feed_batches(spark, data_dir, "arrival_no"),
    ).triangles()


def stream_sliding_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact triangle count for each four-day sliding event-time window, including late data."""
    return _run(
        windows.SlidingTriangles(spark, _new_job_path(spark)),
        _read_feed_batches(spark, data_dir, "created_at"),
    ).windows()


def stream_heavy_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: vertices that account for more than 0.1% of all endpoint occurrences."""
    return _run(
        sketches.HeavyHitterVertices(spark, _new_job_path(spark)),
        _read_feed_batches(spark, data_dir),
    ).heavy_vertices()


def stream_graph_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vertex and edge counts after each batch."""
    return _run(
        sketches.GraphSizeEstimate(spark, _new_job_path(spark)),
        _read_feed_batches(spark, data_dir),
    ).report()


def upsert_edge_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into the edge table, restarting the job midway, and return the final table."""
    job_path = _new_job_path(spark)
    return _run_with_restart(
        lambda: stores.EdgeStore(spark, job_path),
        _read_feed_batches(spark, data_dir, "created_at"),
    ).edges()


def apply_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored graph and return the resulting edges."""
    job = stores.ChangingGraph(spark, _new_job_path(spark))
    job.load(feed(spark, data_dir))
    return _run(job, read_table(spark, data_dir, "edge_changes")).edges()


def stream_dynamic_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact triangle count after each batch of changes, with the number gained and lost."""
    job = stores.DynamicTriangles(spark, _new_job_path(spark))
    job.load(feed(spark, data_dir))
    return _run(job, read_table(spark, data_dir, "edge_changes")).report()


def _new_job_path(spark: SparkSession) -> str:
    return scratch_path(spark, "job")


def _read_feed_batches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return feed(spark, data_dir, "batch_id", *columns)


def _landing_interval() -> Column:
    return interval_number(col("landed_at"), DEFAULT_INTERVAL_SECONDS)


def _run(job: Job, rows: DataFrame, delivery: Column | str = "batch_id") -> Job:
    Replay.of_rows(rows, delivery).feed(job)
    return job


def _run_with_restart(job_factory: Callable[[], Job], rows: DataFrame) -> Job:
    """Run half of the batches on one job instance and the rest on a new instance restored from persisted state."""
    replay = Replay.of_rows(rows)
    midpoint = len(replay.deliveries) // 2
    replay.feed(job_factory(), replay.deliveries[:midpoint])
    resumed_job = job_factory()
    replay.feed(resumed_job, replay.deliveries[midpoint:])
    return resumed_job
