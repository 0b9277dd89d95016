"""Edge tables maintained incrementally from a stream. Each batch writes only the rows it inserts or updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tricorne.operators.changes import filter_invalid_changes, get_latest_changes
from tricorne.operators.edges import canonical_edges
from tricorne.operators.graph import Graph
from tricorne.operators.neighbors import new_triangles
from tricorne.operators.triangles import count_triangles
from tricorne.plans.concurrency import run_concurrently
from tricorne.plans.joins import with_shuffle_join_hint, prefilter_by_keys
from tricorne.plans.materialize import Stored, materialize
from tricorne.streaming.job import Batch, FeedJob
from tricorne.streaming.state import Table


class EdgeStore(FeedJob):
    """Upserts ``batch_id, src, dst, created_at`` rows into a table with one row per undirected edge."""

    tables = {
        "edges": Table(
            "u BIGINT, v BIGINT, first_batch BIGINT, last_batch BIGINT, copies BIGINT, first_created_at TIMESTAMP_NTZ",
            key=("u", "v"),
        )
    }

    def edges(self) -> DataFrame:
        return self.state.read("edges")

    def _apply(self, batch: Batch) -> None:
        batch_edges = canonical_edges(
            batch.rows, new_copies="count(*)", earliest="min(created_at)"
        )
        merged = self.state.match("edges", batch_edges, batch.size).selectExpr(
            "u",
            "v",
            f"coalesce(first_batch, {batch.batch_id}L) AS first_batch",
            f"{batch.batch_id}L AS last_batch",
            "coalesce(copies, 0) + new_copies AS copies",
            "least(first_created_at, earliest) AS first_created_at",
        )
        self.state.add("edges", merged)


class ChangingGraph(FeedJob):
    """Applies ``batch_id, change_no, op, src, dst`` changes to a stored graph, keeping the highest ``change_no`` per edge.

    A deleted edge is kept as a tombstone so that an older, late-arriving insert cannot restore it. Invalid changes are
    written to the ``quarantine`` output.
    """

    tables = {
        "pairs": Table(
            "u BIGINT, v BIGINT, last_change_no BIGINT, present BOOLEAN", key=("u", "v")
        ),
        "quarantine": Table(
            "change_no BIGINT, op STRING, src BIGINT, dst BIGINT, reason STRING"
        ),
    }

    def load(self, rows: DataFrame) -> None:
        """Load the initial graph from raw ``src, dst`` rows. No-op when the job resumes from existing state."""
        if self.state.is_new:
            with self.state.transaction(batch_id=None):
                self._load(canonical_edges(rows))

    def edges(self) -> DataFrame:
        """Return ``u, v, last_change_no`` for current edges. ``last_change_no`` is null if an edge never changed."""
        return self.state.read("pairs").filter("present").drop("present")

    def quarantine(self) -> DataFrame:
        return self.state.read_published("quarantine")

    def _load(self, edges: DataFrame) -> Stored:
        return self.state.add(
            "pairs",
            edges.selectExpr(
                "u", "v", "bigint(NULL) AS last_change_no", "true AS present"
            ),
        )

    def _apply(self, batch: Batch) -> None:
        invalid_changes = filter_invalid_changes(
            batch.rows.select("change_no", "op", "src", "dst")
        )
        run_concurrently(
            self.spark,
            lambda: self._merge(batch),
            lambda: self.state.publish("quarantine", invalid_changes),
        )

    def _merge(self, batch: Batch) -> Stored:
        """Upsert edges with a newer change in the batch. ``flip`` is 1 if the edge is added, -1 if removed, else 0."""
        latest_changes = get_latest_changes(batch.rows).toDF(
            "u", "v", "change_no", "adds"
        )
        upserts = (
            self.state.match("pairs", latest_changes, batch.size)
            .filter("last_change_no IS NULL OR change_no > last_change_no")
            .selectExpr(
                "u",
                "v",
                "change_no AS last_change_no",
                "adds AS present",
                "int(adds) - int(present <=> true) AS flip",
            )
        )
        return self.state.add("pairs", upserts, growth="coalesce(sum(flip), 0)")


class DynamicTriangles(ChangingGraph):
    """A ``ChangingGraph`` that reports edge and triangle counts, and triangles gained and lost, after every batch.

    Only triangles containing an added or removed edge are searched. ``flips`` stores those edges for the latest batch.
    """

    tables = {**ChangingGraph.tables, "flips": Table("u BIGINT, v BIGINT, flip INT")}
    report_schema = (
        "batch_id BIGINT, edges BIGINT, triangles BIGINT, gained BIGINT, lost BIGINT"
    )

    def _load(self, edges: DataFrame) -> Stored:
        stored = super()._load(edges)
        self._count("edges", stored.rows)
        self._count(
            "triangles",
            count_triangles(Graph(stored.df, stored.rows)).first().triangles,
        )
        return stored

    def _merge(self, batch: Batch) -> Stored:
        upserts = super()._merge(batch)
        self._report(batch, upserts)
        return upserts

    def _report(self, batch: Batch, upserts: Stored) -> None:
        deltas = upserts.df.select("u", "v", "flip")
        if batch.continues:
            combined_deltas = deltas.unionByName(self.state.read("flips"))
            deltas = combined_deltas.groupBy("u", "v").agg(
                expr("int(sum(flip)) AS flip")
            )
        changed_edges = self.state.replace("flips", deltas.filter("flip <> 0"))
        endpoints = changed_edges.df.selectExpr("explode(array(u, v)) AS vertex")
        candidate_edges = self.state.newest(
            "pairs",
            prefilter_by_keys(
                self.state.versions("pairs"),
                endpoints,
                2 * changed_edges.rows,
                ["u"],
                ["v"],
            ),
        )
        unchanged_df = candidate_edges.filter("present").join(
            with_shuffle_join_hint(changed_edges.df, changed_edges.rows),
            ["u", "v"],
            "left_anti",
        )
        unchanged_edges = materialize(unchanged_df.selectExpr("u", "v", "0 AS flip"))
        flip_columns = "ab_flip, ac_flip, bc_flip"
        gained, lost = (
            new_triangles(
                Graph(unchanged_edges.df, unchanged_edges.rows),
                Graph(changed_edges.df, changed_edges.rows),
                "flip",
            )
            .selectExpr(
                f"count_if(least({flip_columns}) >= 0)",
                f"count_if(greatest({flip_columns}) <= 0)",
            )
            .first()
        )
        counters = self.state.counters
        triangles_before = counters["batch"].setdefault(
            "triangles_before", counters.get("triangles", 0)
        )
        counters["triangles"] = triangles_before + gained - lost
        self.state.write_report(
            {
                "batch_id": batch.batch_id,
                "edges": self._count("edges", upserts.metrics["growth"]),
                "triangles": counters["triangles"],
                "gained": gained,
                "lost": lost,
            }
        )
