"""Exact bottom-k selection on a uniformly distributed ``priority`` column, for any k.

``orderBy(...).limit(k)`` shuffles k rows from every partition to one task. Instead, a histogram locates the bin with
the k-th lowest priority, lower bins are selected by a filter, and only that boundary bin is ranked. Bins are
logarithmic, so the boundary bin holds about 0.5% of k rows regardless of input size, and there are under 8,000 bins.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from tricorne.functions.draws import PRIORITY_RANGE
from tricorne.plans.joins import lookup_join
from tricorne.plans.materialize import materialize

BIN_SQL = "int(log2(priority + 1) * 128)"

# Up to this k, Spark applies a rank filter on the map side, so a plain window is safe for groups of any size.
_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# Oversampling margin for preselection, in standard deviations, and the growth factor for a retry with too few rows.
_SHORTLIST_MARGIN, _SHORTLIST_GROWTH = 8, 4


class PriorityHistogram:
    """A histogram of a table's ``priority`` column, computed in one pass."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._bins = sorted(rows.groupBy(expr(BIN_SQL)).count().collect())
        self._totals = list(accumulate(size for _, size in self._bins))

    @property
    def total(self) -> int:
        return self._totals[-1] if self._totals else 0

    def lowest(self, k: int, tiebreakers: Sequence[str]) -> DataFrame:
        """Return the ``k`` rows with the lowest ``priority``, or all rows if there are fewer."""
        if k >= self.total:
            return self._rows
        boundary_bin, rank_in_bin = self._locate(k)
        boundary_df = (
            self._rows.filter(f"{BIN_SQL} = {boundary_bin}")
            .orderBy("priority", *tiebreakers)
            .limit(rank_in_bin)
        )
        return self._rows.filter(f"{BIN_SQL} < {boundary_bin}").unionByName(boundary_df)

    def cutoffs(self, sample_sizes: Sequence[int]) -> list[int | None]:
        """Return the lowest excluded priority for each sample size, or None where the sample includes every row."""
        locations = {k: self._locate(k + 1) for k in sample_sizes if k < self.total}
        if not locations:
            return [None] * len(sample_sizes)
        cutoffs_df = (
            self._rows.selectExpr("priority", f"{BIN_SQL} AS bin")
            .filter(col("bin").isin([bin_id for bin_id, _ in locations.values()]))
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY bin ORDER BY priority) AS place"
            )
            .filter(
                " OR ".join(
                    f"(bin = {bin_id} AND place = {rank})"
                    for bin_id, rank in locations.values()
                )
            )
        )
        priority_by_location = {
            (row.bin, row.place): row.priority for row in cutoffs_df.collect()
        }
        return [
            priority_by_location[locations[k]] if k in locations else None
            for k in sample_sizes
        ]

    def _locate(self, rank: int) -> tuple[int, int]:
        """Return the bin containing a one-based rank, and the rank within that bin."""
        index = bisect_left(self._totals, rank)
        bin_id, size = self._bins[index]
        return bin_id, rank - (self._totals[index] - size)


def lowest(rows: DataFrame, k: int, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the ``k`` rows with the lowest ``priority``. Shorthand for ``PriorityHistogram.lowest``."""
    return PriorityHistogram(rows).lowest(k, tiebreakers)


def preselect_lowest(
    rows: DataFrame, k: int, by: Sequence[str], groups: int, group_size: int
) -> DataFrame:
    """Materialize a small superset of the bottom ``k`` rows per group, given ``groups`` groups of ``group_size`` rows.

    The group size predicts the cutoff, so one filtered scan is normally enough. If any group has too few candidates,
    the scan is retried with a higher cutoff, so the result always contains the bottom ``k`` rows of every group.
    """
    target_size = k + _SHORTLIST_MARGIN * (math.isqrt(k) + _SHORTLIST_MARGIN)
    while target_size < group_size:
        candidates = materialize(
            rows.filter(col("priority") < PRIORITY_RANGE * target_size // group_size)
        )
        if (
            candidates.df.groupBy(*by).count().filter(col("count") >= k).count()
            == groups
        ):
            return candidates.df
        candidates.release()
        target_size *= _SHORTLIST_GROWTH
    return materialize(rows).df


def lowest_per_group(
    rows: DataFrame, k: int, tiebreakers: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the ``k`` rows with the lowest ``priority`` in each group. The ``by`` columns must be non-null."""
    rank = row_number().over(Window.partitionBy(*by).orderBy("priority", *tiebreakers))
    if k <= int(rows.sparkSession.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        return rows.withColumn("_rank", rank).filter(f"_rank <= {k}").drop("_rank")
    binned_df = rows.selectExpr("*", f"{BIN_SQL} AS _bin")
    preceding_count = F.sum("count").over(
        Window.partitionBy(*by).orderBy("_bin")
    ) - col("count")
    boundaries = materialize(
        binned_df.groupBy(*by, "_bin")
        .count()
        .withColumn("room", k - preceding_count)
        .groupBy(*by)
        .agg(
            expr("max(_bin) FILTER (WHERE room > 0) AS _last_bin"),
            expr("min(room) FILTER (WHERE room > 0) AS _room"),
            expr("sum(count) AS count"),
        )
    )
    joined_df = lookup_join(
        binned_df,
        boundaries.df.drop("count"),
        by,
        table_size=boundaries.rows,
        key_counts=boundaries.df,
    )
    ranked_df = (
        joined_df.filter("_bin = _last_bin")
        .withColumn("_rank", rank)
        .filter("_rank <= _room")
    )
    return (
        joined_df.filter("_bin < _last_bin")
        .select(*rows.columns)
        .unionByName(ranked_df.select(*rows.columns))
    )
