"""Base classes for streaming jobs, handling query startup and exactly-once batch processing."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from threading import Lock, Thread
from time import sleep, time
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tricorne.functions.columns import aliased_exprs
from tricorne.sources.tables import empty_table
from tricorne.streaming.state import JobState, Table

DEFAULT_INTERVAL_SECONDS = 4
DEFAULT_WINDOW_SECONDS = 16

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """The input rows for one processing step, and the values of a ``FeedJob``'s ``measures`` over those rows.

    ``continues`` is true if an earlier step already processed rows of the same batch.
    """

    batch_id: int
    rows: DataFrame
    measured: dict[str, Any]
    continues: bool

    @property
    def size(self) -> int:
        return self.measured["size"]


class StreamJob(ABC):
    """A job that stores its state, outputs and checkpoint in one directory, and resumes from any state found there.

    Each micro-batch is one batch. Subclasses declare their ``tables`` and ``report_schema`` and implement ``_apply``.
    """

    tables: ClassVar[dict[str, Table]] = {}
    report_schema: ClassVar[str] = "batch_id BIGINT"

    def __init__(self, spark: SparkSession, folder: str, **settings: Any):
        self.spark, self.folder = spark, folder
        self.state = JobState(
            spark, folder, self.tables, {"job": type(self).__name__, **settings}
        )
        self._at_work = Lock()

    def start(
        self, stream: DataFrame, interval_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the streaming query, triggering every ``interval_seconds`` until it is stopped.

        Without an interval, the query processes all available input and stops. Idle intervals are logged as they occur.
        """
        empty_df = empty_table(self.spark, stream.schema.toNullable().toDDL())

        def process_micro_batch(rows: DataFrame, epoch_id: int) -> None:
            # foreachBatch passes rows from a cloned session, which would recompile all code and start new workers.
            # The union with an empty DataFrame rebinds them to the job's own session.
            with self._at_work:
                self._on_micro_batch(empty_df.unionByName(rows), epoch_id)

        writer = stream.writeStream.foreachBatch(process_micro_batch).option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        if interval_seconds is None:
            return writer.trigger(availableNow=True).start()
        query = writer.trigger(processingTime=f"{interval_seconds} seconds").start()
        if interval_seconds:
            Thread(
                target=self._watch_for_idleness,
                args=(query, interval_seconds),
                daemon=True,
            ).start()
        return query

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one batch without a streaming query. Ids must increase; already committed batches are skipped."""
        self._apply_once(batch_id, batch_id, rows, {})

    @property
    def position(self) -> list[int]:
        """The ``[epoch_id, batch_id]`` of the last applied step, or an empty list if there is none."""
        return self.state.counters.get("position", [])

    def report(self) -> DataFrame:
        """Return the report rows written so far."""
        return self.state.read_report(self.report_schema)

    @abstractmethod
    def _apply(self, batch: Batch) -> None:
        """Update ``self.state`` with a batch. All changes are then committed in one transaction."""

    def _on_micro_batch(self, rows: DataFrame, epoch_id: int) -> None:
        self.process(rows, epoch_id)

    def _on_idle(self) -> None:
        log.info("no new input")

    def _watch_for_idleness(self, query: StreamingQuery, seconds: float) -> None:
        """Poll the query status for idle intervals, since Spark calls ``foreachBatch`` only when there is input."""
        last_position = None
        while query.isActive:
            with self._at_work:
                status = query.status
                if (
                    self.position == last_position
                    and status["message"].startswith("Waiting")
                    and not status["isDataAvailable"]
                ):
                    self._on_idle()
                last_position = self.position
            # Triggers fire at multiples of the interval, so poll halfway between them.
            sleep(seconds - (time() + seconds / 2) % seconds)

    def _apply_once(
        self, epoch_id: int, batch_id: int, rows: DataFrame, metrics: dict[str, Any]
    ) -> None:
        """Apply one batch's rows from a micro-batch, unless this ``(epoch_id, batch_id)`` is already committed."""
        if [epoch_id, batch_id] <= self.position:
            log.info("batch %d was applied before and is skipped", batch_id)
            self.state.flush_report()
            return
        latest_id = self.state.batch_id
        continues = latest_id is not None and batch_id <= latest_id
        if continues and batch_id < latest_id:
            log.warning(
                "rows of batch %d came after batch %d began, and count towards that one",
                batch_id,
                latest_id,
            )
        batch = Batch(latest_id if continues else batch_id, rows, metrics, continues)
        with self.state.transaction(batch.batch_id):
            self.state.counters["position"] = [epoch_id, batch_id]
            if not continues:
                self.state.counters["batch"] = {}
            self._apply(batch)

    def _count_in_batch(self, name: str, amount: int) -> int:
        """Increment a counter that resets with each batch, and return its new value."""
        totals = self.state.counters["batch"]
        totals[name] = totals.get(name, 0) + amount
        return totals[name]

    def _number_batch(self) -> int:
        """Return this batch's zero-based sequence number, counting only batches that call this method."""
        is_first_call = self._count_in_batch("numbered", 1) == 1
        return self._count("batches", int(is_first_call)) - 1

    def _count(self, name: str, amount: float) -> Any:
        """Increment a cumulative counter and return its new value."""
        self.state.counters[name] = self.state.counters.get(name, 0) + amount
        return self.state.counters[name]


class FeedJob(StreamJob):
    """A job whose input rows have their own ``batch_id`` column, so that results do not depend on trigger timing.

    A micro-batch may contain several batches, which are applied in ascending order. A batch may also span several
    micro-batches, each of which updates its report row. Late rows are never dropped: a row that arrives after a later
    batch has started is assigned to that later batch. On a stream without the column, such as
    ``sources.edge_list.stream_edges``, each micro-batch is one batch.

    ``measures`` are SQL aggregates to compute for every batch. They are evaluated in the pass that finds the batch ids.
    """

    measures: ClassVar[dict[str, str]] = {}

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self._apply_once(
            batch_id, batch_id, rows, rows.agg(*self._aggregates()).first().asDict()
        )

    def _on_micro_batch(self, rows: DataFrame, epoch_id: int) -> None:
        if "batch_id" not in rows.columns:
            self.process(rows, epoch_id)
            return
        batch_metrics = sorted(
            rows.groupBy("batch_id").agg(*self._aggregates()).collect()
        )
        for metrics in batch_metrics:
            batch_rows = (
                rows
                if len(batch_metrics) == 1
                else rows.filter(col("batch_id") == metrics.batch_id)
            )
            self._apply_once(epoch_id, metrics.batch_id, batch_rows, metrics.asDict())

    def _aggregates(self) -> list[Column]:
        return aliased_exprs(size="count(*)", **self.measures)
