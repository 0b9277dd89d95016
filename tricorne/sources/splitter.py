"""Split a large text file into numbered files in a stream's input directory.

The lines are shuffled once into runs (groups of consecutive files), and each task writes and commits the files of
one run.
"""

import json
import math
import sys
import time
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from tricorne.plans.materialize import frees_scratch, materialize
from tricorne.plans.ordering import with_position
from tricorne.sources.edge_list import read_numbered_lines
from tricorne.sources.filesystem import Folder
from tricorne.sources.task_files import publishing

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_LINES_PER_FILE = 40_000
FILE_PREFIX = "file_"

# Records how many files previous splits may have written. Spark's readers skip names that start with an underscore.
_MANIFEST_FILE = "_split.json"
_FILE_STATS_SCHEMA = "file_name STRING, line_count BIGINT, first_line_no BIGINT, last_line_no BIGINT, byte_count BIGINT"

Batches = Iterable[pa.RecordBatch]


@frees_scratch
def split_file(
    spark: SparkSession,
    path: str,
    output: str,
    lines_per_file: int = DEFAULT_LINES_PER_FILE,
) -> DataFrame:
    """Split a text file like ``split_lines``, numbering its lines from 1."""
    lines = read_numbered_lines(spark, path)
    file_count, lines_per_run = _plan_runs(lines, lines_per_file)
    run_id = expr(f"int((line_no - 1) div {lines_per_run})")
    return _write_runs(lines, run_id, lines_per_run, output, lines_per_file, file_count)


@frees_scratch
def split_lines(
    lines: DataFrame, output: str, lines_per_file: int = DEFAULT_LINES_PER_FILE
) -> DataFrame:
    """Write ``line_no, line_text`` rows unchanged to ``file_0``, ``file_1``, etc., ordered by their unique ``line_no``.

    Returns ``file_name, line_count, first_line_no, last_line_no, byte_count``. Null text is written as an empty line.
    Each file is renamed into place only once it is complete. A rerun overwrites previous output and truncates any
    surplus files, so concatenating the files always gives the latest input. Other files in the directory are untouched.
    """
    file_count, lines_per_run = _plan_runs(lines, lines_per_file)
    first_lines = with_position(lines.select("line_no"), ["line_no"]).filter(
        f"position % {lines_per_run} = 0"
    )
    run_starts = np.sort([row.line_no for row in first_lines.collect()])[1:]

    @arrow_udf("INT")
    def get_run_id(line_numbers: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(run_starts, line_numbers.to_numpy(), "right"), pa.int32()
        )

    return _write_runs(
        lines, get_run_id("line_no"), lines_per_run, output, lines_per_file, file_count
    )


def _plan_runs(lines: DataFrame, lines_per_file: int) -> tuple[int, int]:
    """Return the file count and the lines per run, sized so that there is at most one run per shuffle partition."""
    if lines_per_file < 1:
        raise ValueError(f"a file needs at least one line, got {lines_per_file}")
    file_count = math.ceil(lines.count() / lines_per_file)
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return file_count, lines_per_file * max(1, math.ceil(file_count / num_partitions))


def _write_runs(
    lines: DataFrame,
    run_id: Column,
    lines_per_run: int,
    output: str,
    lines_per_file: int,
    file_count: int,
) -> DataFrame:
    spark = lines.sparkSession
    folder = Folder(lines.sparkSession, output)
    previous_count = (
        json.loads(folder.read_text(_MANIFEST_FILE))["files"]
        if folder.exists(_MANIFEST_FILE)
        else 0
    )
    folder.write_text(
        _MANIFEST_FILE, json.dumps({"files": max(previous_count, file_count)})
    )
    if previous_count > file_count:
        truncate_files = partial(_write_empty_files, folder=folder.uri)
        spark.range(file_count, previous_count).mapInArrow(
            truncate_files, "id BIGINT"
        ).count()

    files_per_run = lines_per_run // lines_per_file
    # The file stream source reads files in modification time order, so the times increase with the file number.
    first_millis = int(time.time() * 1000) - file_count
    write_partition = partial(
        _write_run,
        folder=folder.uri,
        size=lines_per_file,
        files_per_run=files_per_run,
        first_millis=first_millis,
    )
    return materialize(
        lines.select(
            run_id.alias("run"),
            "line_no",
            expr("binary(concat(coalesce(line_text, ''), '\\n')) AS line"),
        )
        .repartitionById(max(1, math.ceil(file_count / files_per_run)), "run")
        .sortWithinPartitions("line_no")
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    ).df


def _write_run(
    batches: Batches, folder: str, size: int, files_per_run: int, first_millis: int
) -> Batches:
    for file_no, chunks in groupby(
        _split_at_file_boundaries(batches, size, files_per_run),
        key=lambda chunk: chunk[0],
    ):
        name = f"{FILE_PREFIX}{file_no}"
        line_count = 0
        line_numbers = []
        with publishing(folder, name, first_millis + file_no) as file:
            for _, lines in chunks:
                file.write(
                    pc.binary_join(
                        pa.ListArray.from_arrays([0, len(lines)], lines["line"]), b""
                    )[0].as_buffer()
                )
                line_count += len(lines)
                line_numbers += [lines["line_no"][index].as_py() for index in (0, -1)]
            stats = [name, line_count, line_numbers[0], line_numbers[-1], file.tell()]
        yield pa.record_batch(
            [[stat] for stat in stats],
            [field.split()[0] for field in _FILE_STATS_SCHEMA.split(",")],
        )


def _split_at_file_boundaries(
    batches: Batches, size: int, files_per_run: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slice the sorted lines of one run at file boundaries and yield ``(file number, chunk)`` pairs."""
    offset = 0
    for batch in batches:
        for start, stop in pairwise(
            [0, *range(size - offset % size, len(batch), size), len(batch)]
        ):
            yield batch["run"][0].as_py() * files_per_run + (
                offset + start
            ) // size, batch[start:stop]
        offset += len(batch)


def _write_empty_files(numbers: Batches, folder: str) -> Batches:
    for batch in numbers:
        for file_no in batch["id"].to_pylist():
            with publishing(folder, f"{FILE_PREFIX}{file_no}"):
                pass
        yield batch
