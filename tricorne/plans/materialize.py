"""Truncate lineage by writing Parquet tables to the cluster's shared checkpoint directory.

A materialized table survives executor loss, gives the planner accurate size statistics, and provides its row count
without an extra job. The joins in ``plans.joins`` check that count before broadcasting.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, wraps
from pathlib import Path
from typing import Any, ParamSpec

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession

from tricorne.functions.columns import aliased_exprs
from tricorne.sources.filesystem import Folder
from tricorne.sources.tables import parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arguments = ParamSpec("Arguments")


@dataclass(frozen=True)
class Stored:
    """A table written to storage, with its row count and any other metrics observed during the write."""

    df: DataFrame
    rows: int
    metrics: dict[str, Any]
    folder: Folder
    name: str

    def release(self) -> None:
        """Delete the files of a scratch table that is no longer needed. Idempotent."""
        if self.folder.owns(self.name):
            self.folder.remove(self.name)


_scratch_scope: ContextVar[list[Stored] | None] = ContextVar(
    "scratch_scope", default=None
)


def store(
    df: DataFrame, folder: Folder, name: str, mode: str = "error", **metrics: str
) -> Stored:
    """Write a table to Parquet and read it back. ``metrics`` are SQL aggregates to evaluate during the write."""
    return store_with(
        lambda observed_df, path: parquet_writer(observed_df).save(path, mode=mode),
        df,
        folder,
        name,
        **metrics,
    )


def store_with(
    write_fn: Callable[[DataFrame, str], None],
    df: DataFrame,
    folder: Folder,
    name: str,
    **metrics: str,
) -> Stored:
    """Like ``store``, but write the Parquet files with a custom ``write_fn(df, path)``."""
    observation = Observation()
    write_fn(
        df.observe(observation, *aliased_exprs(row_count="count(*)", **metrics)),
        folder.child(name),
    )
    observed = observation.get
    row_count = observed.pop("row_count")
    return Stored(
        df.sparkSession.read.schema(df.schema).parquet(folder.child(name)),
        row_count,
        observed,
        folder,
        name,
    )


def materialize(df: DataFrame, **metrics: str) -> Stored:
    """Write a table to the application's scratch directory and read it back. See ``store``."""
    scratch = _get_scratch_folder(df.sparkSession)
    return _register_in_scope(store(df, scratch, scratch.reserve("table"), **metrics))


def materialize_with(
    write_fn: Callable[[DataFrame, str], None], df: DataFrame, **metrics: str
) -> Stored:
    """Like ``materialize``, but write the Parquet files with a custom ``write_fn(df, path)``."""
    scratch = _get_scratch_folder(df.sparkSession)
    return _register_in_scope(
        store_with(write_fn, df, scratch, scratch.reserve("table"), **metrics)
    )


def _register_in_scope(table: Stored) -> Stored:
    if (scope := _scratch_scope.get()) is not None:
        scope.append(table)
    return table


@contextmanager
def scratch_scope() -> Iterator[list[Stored]]:
    """Release the tables materialized in the block on exit, so that long-running jobs do not accumulate them."""
    tables: list[Stored] = []
    token = _scratch_scope.set(tables)
    try:
        yield tables
    finally:
        _scratch_scope.reset(token)
        for table in tables:
            table.release()


def frees_scratch(
    function: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to release the tables it materializes on return, except those that its result reads."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope() as tables:
            result = function(*args, **kwargs)
            input_names = (
                {path.split("/")[-2] for path in result.inputFiles()}
                if tables
                else set()
            )
            retained_tables = [table for table in tables if table.name in input_names]
            tables[:] = [table for table in tables if table.name not in input_names]
        if (outer_scope := _scratch_scope.get()) is not None:
            outer_scope.extend(retained_tables)
        return result

    return wrapper


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, unless the session already sets that option.

    Shuffle files are not needed once the output table is written, but would otherwise remain until garbage collection.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new path in the application's scratch directory, which exists until the application ends."""
    scratch = _get_scratch_folder(spark)
    return scratch.child(scratch.reserve(prefix))


def _get_scratch_folder(spark: SparkSession) -> Folder:
    return _create_scratch_folder(spark.sparkContext, _get_shared_folder_uri(spark))


def _get_shared_folder_uri(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _create_scratch_folder(context: SparkContext, shared_folder: str) -> Folder:
    spark = SparkSession.active()
    parent = Folder(spark, shared_folder)
    return Folder(
        spark,
        parent.child(parent.create_temporary(f"tricorne-{context.applicationId}")),
    )
