"""Running triangle count estimates over typed feeds. Each job counts triangles only in a bounded sample of edges."""

from math import perm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tricorne.functions.draws import DEFAULT_SEED, PRIORITY_RANGE, priority
from tricorne.functions.estimator import (
    DEFAULT_CAPACITY,
    validate_capacity,
    scale_factor,
)
from tricorne.operators.changes import IS_VALID_CHANGE, get_latest_changes
from tricorne.operators.edges import canonical_edges
from tricorne.operators.graph import Graph
from tricorne.operators.listing.colors import count_sample_triangles
from tricorne.operators.neighbors import new_triangles
from tricorne.operators.sampling import Reservoir
from tricorne.operators.triangles import vertex_triangles
from tricorne.plans.concurrency import run_concurrently
from tricorne.plans.materialize import Stored
from tricorne.plans.selection import PriorityHistogram
from tricorne.streaming.exact import EDGES, append_new_edges
from tricorne.streaming.job import Batch, FeedJob
from tricorne.streaming.reports import (
    ESTIMATE_REPORT_SCHEMA,
    build_estimate_row,
    log_event_time,
)
from tricorne.streaming.state import Table

_PAIR_SCHEMA = "u BIGINT, v BIGINT"


class _SamplingJob(FeedJob):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        capacity: int = DEFAULT_CAPACITY,
        seed: int = DEFAULT_SEED,
        **settings: int,
    ):
        super().__init__(
            spark, folder, capacity=validate_capacity(capacity), seed=seed, **settings
        )
        self.capacity, self.seed = capacity, seed

    def _with_priority(self, edges: DataFrame) -> DataFrame:
        return edges.withColumn("priority", priority(self.seed, "u", "v"))

    def _add_lowest(self, table: str, edges: DataFrame) -> tuple[Stored, int]:
        """Append the ``capacity`` lowest-priority edges to a table; return them and the lowest excluded priority."""
        candidates = self.state.add(table, edges)
        if candidates.rows <= self.capacity:
            return candidates, PRIORITY_RANGE
        (cutoff,) = PriorityHistogram(self._with_priority(candidates.df)).cutoffs(
            [self.capacity]
        )
        self.state.drop(table, candidates.name)
        return self.state.add(table, self._below(candidates.df, cutoff)), cutoff

    def _keep_lowest(self, table: str, edges: DataFrame) -> tuple[Stored, int]:
        """Overwrite a table using ``_add_lowest``, with a cutoff that never increases between batches."""
        previous_cutoff = self.state.counters.get("cutoff", PRIORITY_RANGE)
        self.state.clear(table)
        sample, cutoff = self._add_lowest(table, self._below(edges, previous_cutoff))
        self.state.counters["cutoff"] = min(previous_cutoff, cutoff)
        return sample, self.state.counters["cutoff"]

    def _below(self, edges: DataFrame, cutoff: int) -> DataFrame:
        return edges.filter(priority(self.seed, "u", "v") < cutoff)


class _DistinctSampleJob(_SamplingJob):
    """Maintains a uniform sample of the distinct edges.

    Duplicates do not bias the sample, at the cost of storing every edge seen and scanning that table to deduplicate.
    """

    tables = {"edges": EDGES, "sample": Table("u BIGINT, v BIGINT, batch_id BIGINT")}

    def sample(self) -> Graph:
        return Graph(self.state.read("sample"), self.state.size("sample"))

    def _offer(self, new: Graph, batch_id: int) -> int:
        """Update the sample with the edges just appended to ``edges``; return how many of this batch's are sampled."""
        rows = new.pairs.selectExpr("u", "v", f"{batch_id}L AS batch_id")
        total = self.state.size("edges")
        if total <= self.capacity:
            return self._count_in_batch("admitted", self.state.add("sample", rows).rows)
        current = Reservoir(
            self._with_priority(self.state.read("sample")),
            total - new.size,
            self.capacity,
            self.seed,
        )
        updated = current.add(rows, new.size).rows.drop("priority")
        return self.state.replace(
            "sample", updated, admitted=f"count_if(batch_id = {batch_id}L)"
        ).metrics["admitted"]


class DistinctEdgeEstimate(_DistinctSampleJob):
    """Reports the estimate after every batch that contains a new edge."""

    report_schema = ESTIMATE_REPORT_SCHEMA

    def _apply(self, batch: Batch) -> None:
        started_at = log_event_time("batch started")
        old, new = append_new_edges(self.state, canonical_edges(batch.rows), batch.size)
        if not new.size:
            return
        admitted = self._offer(new, batch.batch_id)
        sampled_at = log_event_time("batch sampled")
        triangles = count_sample_triangles(self.sample())
        batch_edges = self._count_in_batch("edges", new.size)
        row = build_estimate_row(
            self._number_batch(),
            batch_edges,
            old.size + new.size,
            self.capacity,
            admitted,
            triangles,
        )
        times = {
            "started_at": started_at,
            "sampled_at": sampled_at,
            "finished_at": log_event_time("batch finished"),
        }
        self.state.write_report(row | times)


class LocalEstimates(_DistinctSampleJob):
    """Maintains only the sample while streaming, and computes per-vertex estimates from it on demand."""

    def write_estimates(self, path: str) -> DataFrame:
        """Write ``vertex, sample_triangles, estimate`` for the vertices in a sampled triangle to a new table."""
        scale = scale_factor(lit(self.state.size("edges")), self.capacity)
        counts = vertex_triangles(self.sample(), include_zero=False).withColumnRenamed(
            "triangles", "sample_triangles"
        )
        counts.withColumn("estimate", scale * col("sample_triangles")).write.parquet(
            path
        )
        return counts.sparkSession.read.parquet(path)

    def _apply(self, batch: Batch) -> None:
        _, new = append_new_edges(self.state, canonical_edges(batch.rows), batch.size)
        if new.size:
            self._offer(new, batch.batch_id)


class LowVarianceEstimate(_DistinctSampleJob):
    """Reports a non-decreasing, lower-variance estimate by counting every new edge before sampling can reject it.

    Each triangle that a batch closes with the sample is weighted by the inverse probability that its older edges are
    sampled. At most two of its edges depend on sampling, rather than three (De Stefani et al., KDD 2016).
    """

    report_schema = "batch_id BIGINT, edges_seen BIGINT, estimate DOUBLE"

    def _apply(self, batch: Batch) -> None:
        old, new = append_new_edges(self.state, canonical_edges(batch.rows), batch.size)
        if not new.size:
            return
        sample = self.sample()
        old_edges_expr = "int(NOT ab_is_new) + int(NOT ac_is_new) + int(NOT bc_is_new)"
        counts_df = new_triangles(sample, new).selectExpr(
            *(f"count_if({old_edges_expr} = {n})" for n in range(3))
        )
        counts, _ = run_concurrently(
            self.spark, counts_df.first, lambda: self._offer(new, batch.batch_id)
        )
        delta = sum(
            triangles
            * perm(old.size, old_edge_count)
            / perm(sample.size, old_edge_count)
            for old_edge_count, triangles in enumerate(counts)
            if triangles
        )
        self.state.write_report(
            {
                "batch_id": batch.batch_id,
                "edges_seen": old.size + new.size,
                "estimate": self._count("estimate", delta),
            }
        )


class DuplicateInvariantEstimate(_SamplingJob):
    """Reports an estimate that is unaffected by duplicate edges, storing at most ``capacity`` edges.

    Duplicates of an edge have the same priority, so the edges below the cutoff are a uniform sample of the distinct
    edges. The cutoff gives the sampling rate, and hence the distinct edge count (Beyer et al., SIGMOD 2007).
    """

    tables = {"sample": Table(_PAIR_SCHEMA)}
    report_schema = "batch_id BIGINT, sample_size BIGINT, edges DOUBLE, estimate DOUBLE"

    def _apply(self, batch: Batch) -> None:
        rows = (
            self.state.read("sample")
            .toDF("src", "dst")
            .unionByName(batch.rows.select("src", "dst"))
        )
        sample, cutoff = self._keep_lowest("sample", canonical_edges(rows))
        self.state.write_report(
            {
                "batch_id": batch.batch_id,
                "sample_size": sample.rows,
                "edges": sample.rows * PRIORITY_RANGE / cutoff,
                "estimate": _estimate_from_sample(
                    Graph(sample.df, sample.rows), cutoff
                ),
            }
        )


class WindowEstimate(_SamplingJob):
    """Estimates the triangle count of the last ``batches`` batches, storing at most ``capacity`` edges per batch.

    An edge has the same priority in every batch. The union of the per-batch samples therefore contains every edge in
    the window below the minimum cutoff, regardless of duplicates. Those edges are a uniform sample with a known rate.
    """

    tables = {"samples": Table(_PAIR_SCHEMA, compacted=False)}
    report_schema = "batch_id BIGINT, first_batch BIGINT, estimate DOUBLE"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        capacity: int = DEFAULT_CAPACITY,
        seed: int = DEFAULT_SEED,
        batches: int = 4,
    ):
        if batches < 1:
            raise ValueError(f"a window needs at least one batch, got {batches}")
        super().__init__(spark, folder, capacity, seed, batches=batches)
        self.batches = batches

    def _apply(self, batch: Batch) -> None:
        window = self.state.counters.setdefault("window", [])
        edges = batch.rows.select("src", "dst")
        max_cutoff = PRIORITY_RANGE
        if batch.continues:
            last_entry = window.pop()
            edges = edges.union(self.state.read_parts("samples", [last_entry["part"]]))
            max_cutoff = last_entry["cutoff"]
            self.state.drop("samples", last_entry["part"])
        sample, cutoff = self._add_lowest(
            "samples", self._below(canonical_edges(edges), max_cutoff)
        )
        window.append(
            {
                "batch_id": batch.batch_id,
                "part": sample.name,
                "cutoff": min(cutoff, max_cutoff),
            }
        )
        if len(window) > self.batches:
            self.state.drop("samples", window.pop(0)["part"])

        window_cutoff = min(entry["cutoff"] for entry in window)
        rows = self._below(self.state.read("samples"), window_cutoff).toDF("src", "dst")
        estimate = _estimate_from_sample(
            Graph.view(rows, size=self.state.size("samples")), window_cutoff
        )
        first_batch = window[0]["batch_id"]
        self.state.write_report(
            {
                "batch_id": batch.batch_id,
                "first_batch": first_batch,
                "estimate": estimate,
            }
        )


class DynamicEstimate(_SamplingJob):
    """Estimates the triangle count under edge insertions and deletions, tracking at most ``capacity`` vertex pairs.

    The lowest-priority pairs are tracked even while their edge is deleted. The cutoff never increases, so a tracked
    pair has been tracked since its first change, and late or duplicate changes are resolved against its full history.
    """

    tables = {
        "pairs": Table("u BIGINT, v BIGINT, last_change_no BIGINT, present BOOLEAN")
    }
    measures = {"changes": f"count_if({IS_VALID_CHANGE})"}
    report_schema = "batch_id BIGINT, changes_seen BIGINT, estimate DOUBLE"

    def _apply(self, batch: Batch) -> None:
        history = self.state.read("pairs").selectExpr(
            "last_change_no AS change_no",
            "if(present, 'add', 'remove') AS op",
            "u AS src",
            "v AS dst",
        )
        pairs = get_latest_changes(
            history.unionByName(batch.rows.select(*history.columns))
        )
        sample, cutoff = self._keep_lowest("pairs", pairs)
        self.state.write_report(
            {
                "batch_id": batch.batch_id,
                "changes_seen": self._count("changes_seen", batch.measured["changes"]),
                "estimate": _estimate_from_sample(
                    Graph(sample.df.filter("present"), sample.rows), cutoff
                ),
            }
        )


def _estimate_from_sample(sample: Graph, cutoff: int) -> float:
    """Estimate a graph's triangle count from the sample of all its edges with priority below ``cutoff``."""
    return count_sample_triangles(sample) * (PRIORITY_RANGE / cutoff) ** 3
