"""Per-interval monitoring of a stream's input directory. These jobs read ``sources.edge_list.stream_lines``.

A file's event time is its ``landed_at``. A file that arrives after a later interval has started is assigned to that
later interval. Empty files produce no rows, so they are not counted.
"""

import logging
import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tricorne.functions.times import interval_number
from tricorne.operators.edges import canonical_edges
from tricorne.operators.neighbors import count_new_triangles
from tricorne.sources.edge_list import classify_lines
from tricorne.streaming.exact import EDGES, append_new_edges
from tricorne.streaming.job import (
    DEFAULT_INTERVAL_SECONDS,
    DEFAULT_WINDOW_SECONDS,
    Batch,
    FeedJob,
)
from tricorne.streaming.reports import log_event_time

log = logging.getLogger(__name__)


class _IntervalJob(FeedJob):
    """A job that batches rows by ``landed_at`` into fixed intervals aligned to the Unix epoch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: int = DEFAULT_INTERVAL_SECONDS,
        **settings: int,
    ):
        if seconds < 1:
            raise ValueError(f"an interval needs at least one second, got {seconds}")
        super().__init__(spark, folder, seconds=seconds, **settings)
        self.seconds = seconds
        self._started_at = ""

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self._on_micro_batch(rows, batch_id)

    def _on_micro_batch(self, rows: DataFrame, epoch_id: int) -> None:
        self._started_at = log_event_time("interval started")
        interval = interval_number(col("landed_at"), self.seconds)
        super()._on_micro_batch(
            classify_lines(rows).withColumn("batch_id", interval), epoch_id
        )

    def _start_of(self, interval: int) -> str:
        return (
            datetime(1970, 1, 1) + timedelta(seconds=interval * self.seconds)
        ).isoformat()

    def _intervals_missed(self, batch: Batch) -> int:
        """Return the number of idle intervals (those with no lines) immediately before this one."""
        previous = self.state.counters.get("interval_no", batch.batch_id)
        self.state.counters["interval_no"] = batch.batch_id
        return self._count_in_batch("missed", max(batch.batch_id - previous - 1, 0))


class BatchLog(_IntervalJob):
    """Reports one row for each interval that received ``file_name, landed_at, line_text`` rows.

    ``batch_no`` numbers the intervals that have edge lines and is null for the others. ``idle_before`` is the number of
    intervals with no lines since the previous row.
    """

    measures = {
        "file_count": "count(DISTINCT file_name)",
        "edge_rows": "count(src, dst)",
    }
    report_schema = (
        "interval_start TIMESTAMP_NTZ, file_count BIGINT, line_count BIGINT, edge_rows BIGINT, batch_no BIGINT, "
        "idle_before BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP"
    )

    def _apply(self, batch: Batch) -> None:
        edge_rows = self._count_in_batch("edge_rows", batch.measured["edge_rows"])
        started_at = self.state.counters["batch"].setdefault(
            "started_at", self._started_at
        )
        self.state.write_report(
            {
                "interval_start": self._start_of(batch.batch_id),
                "file_count": self._count_in_batch(
                    "files", batch.measured["file_count"]
                ),
                "line_count": self._count_in_batch("lines", batch.size),
                "edge_rows": edge_rows,
                "batch_no": self._number_batch() if edge_rows else None,
                "idle_before": self._intervals_missed(batch),
                "started_at": started_at,
                "finished_at": max(started_at, log_event_time("interval finished")),
            }
        )


class Timeline(_IntervalJob):
    """Reports each interval with files as ``active``, or ``empty`` if it has no edge lines, and each gap as ``idle``.

    ``window_edges`` and ``window_triangles`` are running totals for the interval's tumbling window. A window's edges
    are cleared from the state when the next window starts. While the query runs, the row for the current gap is
    extended after each idle interval, and its end is finalized when the next file arrives.
    """

    tables = {"edges": EDGES}
    measures = {
        "file_count": "count(DISTINCT file_path)",
        "edge_rows": "count(src, dst)",
    }
    report_schema = (
        "period_start TIMESTAMP_NTZ, period_end TIMESTAMP_NTZ, status STRING, file_count BIGINT, edge_rows BIGINT, "
        "window_edges BIGINT, window_triangles BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: int = DEFAULT_INTERVAL_SECONDS,
        window_seconds: int = DEFAULT_WINDOW_SECONDS,
    ):
        super().__init__(spark, folder, seconds, window_seconds=window_seconds)
        if window_seconds < seconds or window_seconds % seconds:
            raise ValueError(
                f"a window must be a whole number of intervals, got {window_seconds} and {seconds}"
            )
        self._intervals_per_window = window_seconds // seconds

    def _apply(self, batch: Batch) -> None:
        counters = self.state.counters
        interval = batch.batch_id
        if (idle_intervals := self._intervals_missed(batch)) and not batch.continues:
            self._report(interval - idle_intervals, interval, "idle")
        if counters.get("window_no") != (
            window_no := interval // self._intervals_per_window
        ):
            counters.update(window_no=window_no, triangles=0)
            self.state.clear("edges")
        if batch.measured["edge_rows"]:
            old, new = append_new_edges(
                self.state, canonical_edges(batch.rows), batch.measured["edge_rows"]
            )
            counters["triangles"] += count_new_triangles(
                old, new, counters["triangles"]
            )
        edge_rows = self._count_in_batch("edge_rows", batch.measured["edge_rows"])
        self._report(
            interval,
            interval + 1,
            "active" if edge_rows else "empty",
            file_count=self._count_in_batch("files", batch.measured["file_count"]),
            edge_rows=edge_rows,
            window_edges=self.state.size("edges"),
            window_triangles=counters["triangles"],
        )

    def _on_idle(self) -> None:
        last_interval = self.state.batch_id
        current_interval = int(time.time() // self.seconds)
        if last_interval is None:
            super()._on_idle()
        elif current_interval > last_interval + 1:
            with self.state.transaction(last_interval):
                self._report(last_interval + 1, current_interval, "idle")

    def _report(self, start: int, end: int, status: str, **counts: int) -> None:
        period = {
            "period_start": self._start_of(start),
            "period_end": self._start_of(end),
            "status": status,
        }
        row = period | {"file_count": 0, "edge_rows": 0} | counts
        log.info("%s", " ".join(f"{name}={value}" for name, value in row.items()))
        self.state.write_report(row, key=start)
