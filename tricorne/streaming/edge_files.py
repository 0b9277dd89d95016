"""Running triangle count estimate over a stream of edge-list files, using bounded state."""

import logging
import math
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, shiftright
from pyspark.sql.streaming import StreamingQuery

from tricorne.functions.draws import DEFAULT_SEED, PRIORITY_RANGE, priority
from tricorne.functions.estimator import DEFAULT_CAPACITY, validate_capacity
from tricorne.functions.text import MALFORMED_STATUSES
from tricorne.operators.edges import HAS_BOTH_ENDPOINTS
from tricorne.operators.graph import Graph
from tricorne.operators.listing.colors import count_sample_triangles
from tricorne.plans.concurrency import run_concurrently
from tricorne.plans.materialize import Stored
from tricorne.plans.selection import lowest
from tricorne.sources.edge_list import classify_lines
from tricorne.sources.numbering import number_lines
from tricorne.streaming.job import Batch, StreamJob
from tricorne.streaming.reports import (
    ESTIMATE_REPORT_SCHEMA,
    build_estimate_row,
    log_event_time,
)
from tricorne.streaming.state import Table

POLICIES = ("phased", "uniform")

_SAMPLE_COLUMNS = ("row_no", "src", "dst")
_SAMPLE_ROWS_PER_TASK = 100_000

log = logging.getLogger(__name__)


class EdgeFileEstimate(StreamJob):
    """Samples up to ``capacity`` edge lines from ``sources.edge_list.stream_lines`` and reports an estimate per batch.

    Edges are not deduplicated, which keeps the state bounded but lets duplicates inflate the estimate;
    ``operators.accuracy.duplicate_bias`` measures that bias. Malformed lines are written to the ``malformed`` output.
    A batch without edge lines gets no batch number and no report row.

    ``policy`` controls sampling once the reservoir is full:

    - ``phased``: the batch that overflows the reservoir fills it with its first lines. In later batches, each line is
      admitted with probability capacity / lines seen, and the same number of older lines is evicted at random.
    - ``uniform``: every line seen so far is equally likely to be sampled, regardless of how the files were batched.
    """

    tables = {
        "sample": Table("row_no BIGINT, src BIGINT, dst BIGINT"),
        "malformed": Table("file_path STRING, line_text STRING, status STRING"),
    }
    report_schema = ESTIMATE_REPORT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        capacity: int = DEFAULT_CAPACITY,
        seed: int = DEFAULT_SEED,
        policy: Literal["phased", "uniform"] = "phased",
    ):
        if policy not in POLICIES:
            raise ValueError(f"policy must be one of {POLICIES}, got {policy!r}")
        super().__init__(
            spark,
            folder,
            capacity=validate_capacity(capacity),
            seed=seed,
            policy=policy,
        )
        self.capacity = capacity
        self.seed = seed
        self.policy = policy

    def start(
        self, stream: DataFrame, interval_seconds: float | None = None
    ) -> StreamingQuery:
        return super().start(
            stream.select("line_text", "file_path", "block_start"), interval_seconds
        )

    def sample(self) -> DataFrame:
        """Return the current sample as ``row_no, src, dst``, where ``row_no`` increases in stream order."""
        return self.state.read("sample")

    def malformed(self) -> DataFrame:
        """Return the quarantined malformed lines as ``file_path, line_text, status``."""
        return self.state.read_published("malformed")

    def _apply(self, batch: Batch) -> None:
        started_at = log_event_time("batch started")
        malformed_expr = f"if(status IN {MALFORMED_STATUSES}, struct(file_path, line_text, status), NULL) AS malformed"
        parsed = classify_lines(batch.rows).selectExpr(
            "file_path", "block_start", "src", "dst", malformed_expr
        )
        observation = Observation()
        edges_seen = self.state.counters.get("edges_seen", 0)
        parsed = parsed.observe(observation, expr("count(src, dst) AS edges"))
        if self.policy == "phased" and edges_seen >= self.capacity:
            # The admission probability only decreases, so prefilter on the previous batch's threshold before writing.
            parsed = parsed.withColumn(
                "draw", priority(self.seed, monotonically_increasing_id() + edges_seen)
            )
            parsed = parsed.filter(
                f"malformed IS NOT NULL OR draw < {PRIORITY_RANGE * self.capacity // edges_seen}"
            )
        lines = number_lines(
            parsed, where=HAS_BOTH_ENDPOINTS, malformed="count(malformed)"
        )
        edges = observation.get["edges"]
        run_concurrently(
            self.spark,
            lambda: self._estimate(lines, edges, started_at),
            lambda: self._set_aside(lines),
        )

    def _set_aside(self, lines: Stored) -> None:
        if lines.metrics["malformed"]:
            self.state.publish(
                "malformed",
                lines.df.filter("malformed IS NOT NULL").select("malformed.*"),
            )

    def _estimate(self, lines: Stored, batch_edges: int, started_at: str) -> None:
        if not batch_edges:
            log.info("batch had no edges")
            return
        edges_seen = self._count("edges_seen", batch_edges)
        first_row_no = edges_seen - batch_edges
        rows = lines.df.filter(HAS_BOTH_ENDPOINTS).selectExpr(
            f"position + {first_row_no} AS row_no", "*"
        )

        needs_eviction = edges_seen > self.capacity and (
            self.policy == "uniform" or first_row_no >= self.capacity
        )
        if needs_eviction:
            sample = rows_to_write = self._resample(rows, first_row_no, edges_seen)
        else:
            rows_to_write = rows.filter(f"row_no < {self.capacity}").select(
                *_SAMPLE_COLUMNS
            )
            sample = self.sample().unionByName(rows_to_write)

        def write_sample() -> tuple[int, str]:
            write = self.state.replace if needs_eviction else self.state.add
            stored = write(
                "sample", rows_to_write, admitted=f"count_if(row_no >= {first_row_no})"
            )
            return stored.metrics["admitted"], log_event_time("batch sampled")

        def count_triangles() -> int:
            return count_sample_triangles(
                Graph.view(sample, size=min(edges_seen, self.capacity))
            )

        # Sampling is deterministic (hashes of stored rows), so the count sees the same sample as the concurrent write.
        triangles, (admitted, sampled_at) = run_concurrently(
            self.spark, count_triangles, write_sample
        )
        row = build_estimate_row(
            self._number_batch(),
            batch_edges,
            edges_seen,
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

    def _resample(
        self, rows: DataFrame, first_row_no: int, edges_seen: int
    ) -> DataFrame:
        """Return the updated sample for a batch whose numbered rows can be admitted only by evicting others."""
        if self.policy == "uniform":
            row_priority = priority(self.seed, "row_no")
        else:
            rows = rows.filter(f"draw < {PRIORITY_RANGE * self.capacity // edges_seen}")
            # Admitted rows rank ahead of all older rows, whose eviction order is set by a fresh random priority.
            priority_offset = expr(
                f"if(row_no >= {first_row_no}, 0, {PRIORITY_RANGE // 2})"
            )
            row_priority = priority_offset + shiftright(
                priority(self.seed, lit(edges_seen), "row_no"), 1
            )
        candidates = self.sample().unionByName(rows.select(*_SAMPLE_COLUMNS))
        sample = lowest(
            candidates.withColumn("priority", row_priority), self.capacity, ["row_no"]
        )
        # Each union adds partitions, so coalesce to stop the number of small files from growing with every batch.
        return sample.drop("priority").coalesce(
            math.ceil(self.capacity / _SAMPLE_ROWS_PER_TASK)
        )
