"""Exact incremental jobs on an insert-only graph, reading ``batch_id, src, dst`` rows.

The jobs store every distinct edge in an append-only table. Each batch writes only its new edges and adds only the
triangles that contain them. The data shuffled to find those triangles is proportional to the batch size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tricorne.operators.edges import canonical_edges
from tricorne.operators.graph import Graph
from tricorne.operators.neighbors import (
    count_new_triangles,
    new_triangles,
    new_vertex_triangles,
)
from tricorne.operators.triangles import sort_corners
from tricorne.plans.materialize import materialize
from tricorne.streaming.job import Batch, FeedJob
from tricorne.streaming.state import JobState, Table

EDGES = Table("u BIGINT, v BIGINT", buckets=("u", "v"))


def append_new_edges(
    state: JobState, edges: DataFrame, edge_count: int, by: Sequence[str] = ()
) -> tuple[Graph, Graph]:
    """Append unseen edges to the ``edges`` table; return the previous graph and a graph of the new edges."""
    old = Graph(state.read("edges"), state.size("edges"), by)
    added = state.add("edges", state.unseen("edges", edges, edge_count))
    return old, Graph(added.df, added.rows, by)


class DistinctEdges(FeedJob):
    """Deduplicates undirected edges into the ``edges`` output, keeping the first ``batch_id`` and ``arrival_no``."""

    tables = {
        "edges": Table(
            "u BIGINT, v BIGINT, batch_id BIGINT, arrival_no BIGINT", buckets=("u", "v")
        )
    }

    def edges(self) -> DataFrame:
        return self.state.read_published("edges")

    def _apply(self, batch: Batch) -> None:
        batch_edges = canonical_edges(
            batch.rows, batch_id=f"{batch.batch_id}L", arrival_no="min(arrival_no)"
        )
        self.state.publish(
            "edges",
            self.state.add(
                "edges", self.state.unseen("edges", batch_edges, batch.size)
            ).df,
        )


class ExactTriangles(FeedJob):
    """Reports new and cumulative edge and triangle counts after every batch."""

    tables = {"edges": EDGES}
    report_schema = "batch_id BIGINT, new_edges BIGINT, edges_seen BIGINT, new_triangles BIGINT, triangles BIGINT"

    def _apply(self, batch: Batch) -> None:
        old, new = append_new_edges(self.state, canonical_edges(batch.rows), batch.size)
        new_triangle_count = count_new_triangles(
            old, new, self.state.counters.get("triangles", 0)
        )
        self.state.write_report(
            {
                "batch_id": batch.batch_id,
                "new_edges": self._count_in_batch("edges", new.size),
                "edges_seen": old.size + new.size,
                "new_triangles": self._count_in_batch("triangles", new_triangle_count),
                "triangles": self._count("triangles", new_triangle_count),
            }
        )


class ClosedTriangles(FeedJob):
    """Emits each triangle once to the ``triangles`` output, with its closing edge's arrival and opposite ``apex``."""

    tables = {
        "edges": Table("u BIGINT, v BIGINT, arrival BIGINT", buckets=("u", "v")),
        "triangles": Table(
            "a BIGINT, b BIGINT, c BIGINT, batch_id BIGINT, arrival_no BIGINT, apex BIGINT"
        ),
    }

    def triangles(self) -> DataFrame:
        return self.state.read_published("triangles")

    def _apply(self, batch: Batch) -> None:
        old, new = append_new_edges(
            self.state,
            canonical_edges(batch.rows, arrival="min(arrival_no)"),
            batch.size,
        )
        # Only a new edge can close a triangle, so replace old arrivals with a constant, which is cheap to shuffle.
        old = Graph(old.pairs.withColumn("arrival", expr("0L")), old.size)
        ab, ac, bc = (
            f"if({edge}_is_new, {edge}_arrival, NULL)" for edge in ("ab", "ac", "bc")
        )
        last_arrival = f"greatest({ab}, {ac}, {bc})"
        events = sort_corners(
            new_triangles(old, new, "arrival"),
            f"{batch.batch_id}L AS batch_id",
            f"{last_arrival} AS arrival_no",
            f"CASE {last_arrival} WHEN {ab} THEN c WHEN {ac} THEN b ELSE a END AS apex",
        )
        self.state.publish("triangles", events)


class LocalTriangles(FeedJob):
    """Tracks each vertex's triangle count, the first and last batch that increased it, and the latest increase."""

    tables = {
        "edges": EDGES,
        "counts": Table(
            "vertex BIGINT, triangles BIGINT, first_batch BIGINT, last_batch BIGINT, last_gain BIGINT",
            key=("vertex",),
        ),
    }

    def counts(self) -> DataFrame:
        return self.state.read("counts")

    def _apply(self, batch: Batch) -> None:
        old, new = append_new_edges(self.state, canonical_edges(batch.rows), batch.size)
        deltas = materialize(
            new_vertex_triangles(old, new).withColumnRenamed("triangles", "gain")
        )
        upserts = self.state.match("counts", deltas.df, deltas.rows).selectExpr(
            "vertex",
            "coalesce(triangles, 0) + gain AS triangles",
            f"coalesce(first_batch, {batch.batch_id}L) AS first_batch",
            f"{batch.batch_id}L AS last_batch",
            f"if(last_batch = {batch.batch_id}L, last_gain, 0) + gain AS last_gain",
        )
        self.state.add("counts", upserts)
