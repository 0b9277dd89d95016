"""Pipelines of vectorised steps separated by shuffles, for narrow rows that are expensive to shuffle individually."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tricorne.functions.parcels import PARCEL_SCHEMA, run_leg
from tricorne.plans.joins import task_count, max_rows_per_task

# Number of rows, stored as arrays, that fit in a task's memory budget for one regular row.
_DENSITY = 2


def max_chunk_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a step should hold in memory at once."""
    return _DENSITY * max_rows_per_task(spark)


def pipeline_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for each task's share of ``rows`` rows to fit in memory."""
    return task_count(spark, rows, rows / _DENSITY)


def run_array_pipeline(
    rows: DataFrame, tasks: int, schema: str, *steps: Callable, read_twice: bool = False
) -> DataFrame:
    """Run null-free rows through a sequence of generators that process arrays; see ``functions.parcels``.

    The first step receives the input in chunks, and the last yields rows matching ``schema``. Every step but the last
    yields rows with a partition key, and equal keys go to the same one of the next step's ``tasks``. There, the first
    output of each upstream task is read before any later output.

    With ``read_twice``, each task first receives all input of the corresponding task in the previous step. Those
    batches are re-read from the existing shuffle output, which avoids shuffling them again.
    """
    shuffled_df = None
    for step_no, step in enumerate(steps, 1):
        chunk_size = max_chunk_rows(rows.sparkSession) if step_no == 1 else None
        step_fn = partial(run_leg, step=step, chunk_rows=chunk_size, tasks=tasks)
        if step_no == len(steps):
            rows = rows.mapInArrow(
                partial(step_fn, schema=arrow_schema(schema)), schema
            )
        else:
            batches_df = rows.mapInArrow(partial(step_fn, schema=None), PARCEL_SCHEMA)
            shuffled_df = _deliver(
                batches_df, tasks, shuffled_df if read_twice else None
            )
            rows = shuffled_df.sortWithinPartitions("turn")
    return rows


def _deliver(
    batches_df: DataFrame, tasks: int, previous_df: DataFrame | None
) -> DataFrame:
    """Shuffle batches to their target tasks, joining in any ``previous_df`` batches on one placeholder row per task."""
    if previous_df is None:
        # Spark infers this filter for the join's input. Matching it, and the columns, lets both readers reuse one shuffle.
        return batches_df.where("task IS NOT NULL").repartitionById(tasks, "task")
    placeholders_df = batches_df.sparkSession.range(
        0, tasks, numPartitions=1
    ).selectExpr("int(id) AS task")
    partitioned_df = batches_df.unionByName(
        placeholders_df, allowMissingColumns=True
    ).repartitionById(tasks, "task")
    build_side_df = previous_df.toDF("held_by", "held_turn", "held").hint(
        "shuffle_hash"
    )
    return (
        partitioned_df.join(
            build_side_df, expr("task = held_by AND parcel IS NULL"), "left"
        )
        .selectExpr(
            "task",
            "coalesce(turn, held_turn - 2) AS turn",
            "coalesce(parcel, held) AS parcel",
        )
        .where("parcel IS NOT NULL")
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
