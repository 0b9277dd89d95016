"""Consecutive row numbering that avoids shuffling a whole table, or one large group, to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tricorne.functions.columns import aliased_exprs
from tricorne.plans.joins import with_join_hint, refine_row_bound
from tricorne.plans.materialize import materialize


def with_position(
    rows: DataFrame, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a zero-based row number in the given order that restarts for each ``within`` group.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding partitions.
    Tied rows share a partition, so ``order_by`` should end in a tiebreaker. The ``within`` columns must be non-null.
    """
    sort_cols = [*within, *order_by]
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Range boundaries come from a random sample, so materialize the numbering before two branches read it.
    numbered = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        ),
        ranges="coalesce(max(_range), 0) + 1",
    )
    join_keys = [*within, "_range"]
    # This window has one row per range partition, regardless of the input size.
    cumulative_size = F.sum("size").over(Window.partitionBy(*within).orderBy("_range"))
    offsets_df, max_offset_rows = refine_row_bound(
        numbered.df.groupBy(*join_keys)
        .agg(*aliased_exprs(size="count(*)", next_row="max(_row) + 1"))
        .select(*join_keys, (cumulative_size - col("next_row")).alias("_shift")),
        numbered.rows if within else numbered.metrics["ranges"],
    )
    joined_df = numbered.df.join(with_join_hint(offsets_df, max_offset_rows), join_keys)
    return joined_df.selectExpr(*rows.columns, "_row + _shift AS position")


def top_n_with_rank(
    rows: DataFrame, order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows in the given order, with their one-based rank as the first column, ``place``."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return rows.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")
