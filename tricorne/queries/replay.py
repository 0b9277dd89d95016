"""Replay a stored feed through a streaming job, one micro-batch at a time, for backfills and comparisons."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, concat_ws, lit, md5, replace

from tricorne.functions.text import sanitize_line
from tricorne.functions.times import epoch_micros
from tricorne.plans.materialize import scratch_path
from tricorne.sources.edge_list import stream_lines
from tricorne.sources.filesystem import Folder
from tricorne.sources.tables import compact_writer
from tricorne.streaming.job import StreamJob

# A directory listing already in progress can miss newly landed files, so the stream is polled more than once.
_MAX_POLLS = 5


class Replay:
    """Stages a table as one directory per delivery (the files of one micro-batch) and replays it as a file stream.

    A delivery can contain any number of files, so the file source's per-trigger limits cannot delimit it. Instead,
    each is moved to the landing directory with a single rename once the job has processed the previous one.
    """

    def __init__(self, folder: Folder, stream: DataFrame):
        self._folder = folder
        self.stream = stream
        partitions = (name.partition("=") for name in folder.names("staged"))
        self.deliveries = sorted(
            int(value) for key, _, value in partitions if key == "delivery"
        )

    @classmethod
    def of_rows(cls, rows: DataFrame, delivery: Column | str = "batch_id") -> Self:
        """Replay typed rows as Parquet files, partitioned by ``delivery``, which must be a non-null integer."""
        folder = _create_replay_folder(rows)
        staged_df = rows.withColumn(
            "delivery", col(delivery) if isinstance(delivery, str) else delivery
        )
        compact_writer(staged_df).partitionBy("delivery").save(folder.child("staged"))
        reader = rows.sparkSession.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        return cls(folder, reader.parquet(folder.child("landed")))

    @classmethod
    def of_lines(cls, lines_df: DataFrame, delivery: Column, order_by: str) -> Self:
        """Replay ``line_text`` as text files, with file names and lines sorted by ``order_by`` within each delivery."""
        folder = _create_replay_folder(lines_df)
        sort_cols = ["delivery", order_by]
        keyed_df = lines_df.select(delivery.alias("delivery"), order_by, "line_text")
        sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        text_df = sorted_df.select(
            "delivery", sanitize_line(col("line_text")).alias("value")
        )
        text_df.write.partitionBy("delivery").text(folder.child("staged"))
        return cls(folder, stream_lines(lines_df.sparkSession, folder.child("landed")))

    @classmethod
    def of_files(cls, lines_df: DataFrame, delivery: Column, order_by: str) -> Self:
        """Replay ``line_text`` as one file per ``file_name`` and ``landed_at``.

        Each file's modification time is set to ``landed_at``, which must not be before 1970.
        """
        folder = _create_replay_folder(lines_df)
        landed_at_ms = call_function("div", epoch_micros(col("landed_at")), lit(1000))
        file_key = concat_ws(
            "_", landed_at_ms, md5(concat_ws(" ", "landed_at", "file_name"))
        )
        text = sanitize_line(replace("line_text", lit("\r"), lit(" ")))
        keyed_df = lines_df.select(
            delivery.alias("delivery"),
            file_key.alias("file"),
            order_by,
            text.alias("value"),
        )
        sorted_df = (
            keyed_df.repartition("file")
            .sortWithinPartitions("delivery", "file", order_by)
            .drop(order_by)
        )
        sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(
            "delivery", "file"
        ).text(folder.child("staged"))
        replay = cls(
            folder, stream_lines(lines_df.sparkSession, folder.child("landed"))
        )
        for staged_dir in (
            f"staged/delivery={delivery_id}" for delivery_id in replay.deliveries
        ):
            for file_dir in folder.names(staged_dir):
                (part_file,) = folder.names(f"{staged_dir}/{file_dir}")
                folder.set_modified(
                    f"{staged_dir}/{file_dir}/{part_file}",
                    int(file_dir.removeprefix("file=").partition("_")[0]),
                )
        return replay

    def feed(self, job: StreamJob, deliveries: Sequence[int] | None = None) -> None:
        """Start the job, process the given deliveries (all by default) as one micro-batch each, then stop it."""
        query = job.start(self.stream, interval_seconds=0)
        try:
            query.processAllAvailable()
            for delivery in self.deliveries if deliveries is None else deliveries:
                previous_position = job.position
                self._folder.rename(
                    f"staged/delivery={delivery}", f"landed/delivery_{delivery}"
                )
                for _ in range(_MAX_POLLS):
                    query.processAllAvailable()
                    if job.position != previous_position:
                        break
                else:
                    raise RuntimeError(
                        f"the stream saw no files for delivery {delivery}"
                    )
            query.processAllAvailable()
        finally:
            query.stop()


def _create_replay_folder(rows: DataFrame) -> Folder:
    folder = Folder(rows.sparkSession, scratch_path(rows.sparkSession, "replay"))
    folder.create("landed")
    return folder
