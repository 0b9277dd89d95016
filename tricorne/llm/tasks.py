"""Shared helpers for passing text and models to Python workers with bounded memory usage."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

from tricorne.sources.filesystem import Folder

# A kernel's peak memory usage is about 20 times its input size.
SLICE_BYTES = 5 << 20

Value = TypeVar("Value")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


class PerWorker(Generic[Value]):
    """A model that each Python worker builds once from broadcast arguments and caches across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Value], *args: Any):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(partial(factory, *args))}
        )

    def get(self) -> Value:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]


def to_valid_text(column: str | Column) -> Column:
    """Cast a column to a string that any kernel accepts: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def slice_batches(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Split Arrow batches into slices of at most ``SLICE_BYTES``, in order. An oversized row gets its own slice."""
    for batch in batches:
        yield from _bisect_batch(batch)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def _bisect_batch(rows: Rows) -> list[Rows]:
    if len(rows) > 1 and rows.nbytes > SLICE_BYTES:
        return _bisect_batch(rows[: len(rows) // 2]) + _bisect_batch(
            rows[len(rows) // 2 :]
        )
    return [rows] if len(rows) else []


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str | DataType
) -> Callable[[Column], Column]:
    """Wrap a kernel in an Arrow UDF that splits its input with ``slice_batches``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, slice_batches(batches))

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. A non-empty folder is rejected, since stale files could be mistaken for new output."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty; use a new folder")
    folder.create()
    return folder
