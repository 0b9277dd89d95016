"""Sketches that summarize an edge stream using small, fixed-size state."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tricorne.operators.edges import HAS_BOTH_ENDPOINTS, drop_null_endpoints
from tricorne.plans.ordering import top_n_with_rank
from tricorne.streaming.job import Batch, FeedJob
from tricorne.streaming.state import Table

# 2^14 registers give a HyperLogLog sketch a standard error below 1%.
_HLL_SKETCH_SQL = "hll_sketch_agg({}, 14) FILTER (WHERE {})"


class GraphSizeEstimate(FeedJob):
    """Reports the cumulative row count and approximate distinct vertex and edge counts after every batch.

    The state is two HyperLogLog sketches of about 8 KB, which are committed along with the counters.
    """

    measures = {
        "complete_rows": f"count_if({HAS_BOTH_ENDPOINTS})",
        "vertices": f"hll_union({_HLL_SKETCH_SQL.format('src', HAS_BOTH_ENDPOINTS)}, {_HLL_SKETCH_SQL.format('dst', HAS_BOTH_ENDPOINTS)})",
        "edges": _HLL_SKETCH_SQL.format(
            "xxhash64(least(src, dst), greatest(src, dst))", "src <> dst"
        ),
    }
    report_schema = "batch_id BIGINT, rows_seen BIGINT, vertices BIGINT, edges BIGINT"

    def _apply(self, batch: Batch) -> None:
        rows_seen = self._count("rows_seen", batch.measured["complete_rows"])
        estimates = {
            name: self._merge_sketch(name, batch.measured[name])
            for name in ("vertices", "edges")
        }
        self.state.write_report(
            {"batch_id": batch.batch_id, "rows_seen": rows_seen, **estimates}
        )

    def _merge_sketch(self, name: str, sketch: bytes) -> int:
        """Merge a batch's sketch into the stored sketch and return the updated cardinality estimate."""
        self.state.counters[name], estimate = self.spark.sql(
            "SELECT hex(merged), hll_sketch_estimate(merged) FROM VALUES hll_union(unhex(:old), unhex(:new)) t(merged)",
            {"old": self.state.counters.get(name, sketch.hex()), "new": sketch.hex()},
        ).first()
        return estimate


class HeavyHitterVertices(FeedJob):
    """Finds vertices that account for more than ``share`` of all edge endpoints, using at most ``8 / share`` counters.

    Each batch decrements all counts in proportion to its size, so a simple filter prunes infrequent vertices (lossy
    counting; Manku and Motwani, VLDB 2002). If too many remain, a second decrement frees counters (Agarwal et al., PODS
    2012). The cumulative decrement stays below ``share / 4`` of the total endpoint count.
    """

    tables = {"counters": Table("vertex BIGINT, mentions BIGINT")}
    measures = {"mentions": f"2 * count_if({HAS_BOTH_ENDPOINTS})"}

    def __init__(self, spark: SparkSession, folder: str, share: float = 0.001):
        if not 0 < share < 1:
            raise ValueError(f"share must lie between 0 and 1, got {share}")
        super().__init__(spark, folder, share=share)
        self.share = share

    def heavy_vertices(self) -> DataFrame:
        """Return ``vertex, mentions, total_mentions`` for every vertex that may exceed the ``share`` threshold."""
        total_mentions, max_error = (
            self.state.counters.get(name, 0) for name in ("mentions", "shortfall")
        )
        candidates = self.state.read("counters").filter(
            col("mentions") + max_error >= total_mentions * self.share
        )
        return candidates.selectExpr(
            "vertex",
            f"mentions + {max_error}L AS mentions",
            f"{total_mentions}L AS total_mentions",
        )

    def _apply(self, batch: Batch) -> None:
        max_counters = math.ceil(8 / self.share)
        total_mentions = self._count("mentions", batch.measured["mentions"])
        decrement = (
            total_mentions // max_counters
            - (total_mentions - batch.measured["mentions"]) // max_counters
        )
        frequent_vertices = (
            drop_null_endpoints(batch.rows)
            .selectExpr("explode(array(src, dst)) AS vertex", "1L AS mentions")
            .unionByName(self.state.read("counters"))
            .groupBy("vertex")
            .agg(expr(f"sum(mentions) - {decrement} AS total"))
            .filter("total > 0")
        )
        summary = (
            top_n_with_rank(frequent_vertices, [desc("total"), "vertex"], max_counters)
            .selectExpr(
                "*", f"max(if(place = {max_counters}, total, 0)) OVER () AS second_toll"
            )
            .selectExpr("vertex", "total - second_toll AS mentions", "second_toll")
        )
        stored = self.state.replace(
            "counters", summary, second_toll="coalesce(max(second_toll), 0)"
        )
        self._count("shortfall", decrement + stored.metrics["second_toll"])
