"""Deterministic edge sampling: fixed-size (reservoir) and fixed-probability (Bernoulli).

A fixed-size sample keeps the rows with the lowest hashed priority (bottom-k sampling; Cohen and Kaplan, PODC 2007). It
has the same distribution as a classic reservoir sample, but is independent of row order and batching, so samples can be
updated and merged with a union.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tricorne.functions.draws import (
    DEFAULT_SEED,
    bernoulli_trial,
    portable_priority,
    priority,
)
from tricorne.functions.estimator import validate_capacity
from tricorne.operators.batching import batch_totals
from tricorne.plans.joins import lookup_join
from tricorne.plans.materialize import materialize
from tricorne.plans.selection import PriorityHistogram, lowest, lowest_per_group
from tricorne.sources.filesystem import Folder


@dataclass(frozen=True)
class Reservoir:
    """A uniform sample of ``min(seen, capacity)`` of the rows seen so far, which must be unique on ``identity``."""

    rows: DataFrame
    seen: int
    capacity: int
    seed: int = DEFAULT_SEED
    identity: Sequence[str] = ("u", "v")

    @classmethod
    def draw(
        cls,
        rows: DataFrame,
        capacity: int,
        seed: int = DEFAULT_SEED,
        identity: Sequence[str] = ("u", "v"),
    ) -> Self:
        """Sample a DataFrame, adding a ``priority`` column to the sampled ``rows``.

        If the input is grouped by ``identity``, only the first pass aggregates all of it; later passes filter first.
        """
        validate_capacity(capacity)
        histogram = PriorityHistogram(
            rows.withColumn("priority", priority(seed, *identity))
        )
        return cls(
            histogram.lowest(capacity, identity),
            histogram.total,
            capacity,
            seed,
            identity,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a reservoir written by ``save``."""
        folder = Folder(spark, path)
        return cls(
            spark.read.parquet(folder.child("rows")),
            **json.loads(folder.read_text("reservoir.json")),
        )

    @property
    def size(self) -> int:
        return min(self.seen, self.capacity)

    def add(self, rows: DataFrame, count: int) -> Self:
        """Return the sample updated with ``count`` new rows, none of which may have been seen before."""
        candidates = self.rows.unionByName(
            rows.withColumn("priority", priority(self.seed, *self.identity))
        )
        seen = self.seen + count
        sampled = (
            candidates
            if seen <= self.capacity
            else lowest(candidates, self.capacity, self.identity)
        )
        return replace(self, rows=sampled, seen=seen)

    def shrink(self, capacity: int) -> Self:
        """Return the sample reduced to a smaller capacity by evicting rows uniformly at random."""
        if validate_capacity(capacity) > self.capacity:
            raise ValueError(
                f"a sample of capacity {self.capacity} cannot grow to {capacity}"
            )
        return replace(
            self, rows=lowest(self.rows, capacity, self.identity), capacity=capacity
        )

    def save(self, path: str) -> None:
        """Write the sample to a new folder, along with the metadata needed for a later ``add``."""
        folder = Folder(self.rows.sparkSession, path)
        self.rows.write.parquet(folder.child("rows"))
        metadata = {
            "seen": self.seen,
            "capacity": self.capacity,
            "seed": self.seed,
            "identity": list(self.identity),
        }
        folder.write_text("reservoir.json", json.dumps(metadata))


def compare_samples(before: Reservoir, after: Reservoir) -> DataFrame:
    """Return the key of every row in either sample, with its ``outcome``: ``kept``, ``evicted`` or ``admitted``."""
    join_keys = list(before.identity)
    old = before.rows.selectExpr(*join_keys, "true AS was_in")
    new = after.rows.selectExpr(*join_keys, "true AS is_in")
    outcome_expr = "CASE WHEN was_in AND is_in THEN 'kept' WHEN was_in THEN 'evicted' ELSE 'admitted' END"
    return old.join(new, join_keys, "full").selectExpr(
        *join_keys, f"{outcome_expr} AS outcome"
    )


def coordinated_sample(
    edges: DataFrame, capacity: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``u, v, priority`` for a sample of distinct edges that any engine with MD5 can reproduce exactly."""
    prioritized = materialize(
        edges.select("u", "v", portable_priority(seed, "u", "v").alias("priority"))
    )
    return lowest(prioritized.df, validate_capacity(capacity), ["u", "v"])


def write_batch_samples(
    rows: DataFrame, path: str, capacity: int, row_id: str, seed: int = DEFAULT_SEED
) -> None:
    """Sample each ``batch_id`` independently, and write the samples and per-batch row counts to a new folder."""
    prioritized = rows.withColumn("priority", priority(seed, row_id))
    lowest_per_group(
        prioritized, validate_capacity(capacity), [row_id], by=["batch_id"]
    ).write.parquet(f"{path}/samples")
    counts = rows.groupBy("batch_id").agg(expr("count(*) AS row_count"))
    counts.withColumns({"capacity": lit(capacity), "seed": lit(seed)}).write.parquet(
        f"{path}/counts"
    )


def merge_batch_samples(
    spark: SparkSession, path: str, capacity: int, row_id: str
) -> Reservoir:
    """Merge the output of ``write_batch_samples`` into one uniform sample, without rereading the source data.

    The globally lowest priorities are also among the lowest in their own batches, so large batches are represented
    proportionally without weighting. This holds only if no batch was truncated below the merged capacity, which is
    validated against the stored counts.
    """
    seen, seed, undersized_count = (
        spark.read.parquet(f"{path}/counts")
        .selectExpr(
            "coalesce(sum(row_count), 0)",
            "max(seed)",
            f"count_if(capacity < least(row_count, {capacity}))",
        )
        .first()
    )
    if undersized_count:
        raise ValueError(
            f"{undersized_count} batch samples are too small to be merged into {capacity} rows"
        )
    merged = lowest(
        spark.read.parquet(f"{path}/samples"), validate_capacity(capacity), [row_id]
    )
    return Reservoir(
        merged, seen, capacity, DEFAULT_SEED if seed is None else seed, [row_id]
    )


def bernoulli_sample(
    rows: DataFrame,
    probability: float | Column,
    identity: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep each row independently with the given probability."""
    return rows.filter(bernoulli_trial(probability, seed, *identity))


def admitted_rows(
    rows: DataFrame, capacity: int, row_id: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each row with probability capacity / cumulative row count through its batch, added as column ``chance``."""
    totals = materialize(batch_totals(rows))
    probabilities = totals.df.selectExpr(
        "batch_id", f"least(1D, {validate_capacity(capacity)} / edges_seen) AS chance"
    )
    batch_sizes = totals.df.selectExpr("batch_id", "batch_edges AS count")
    with_probability = lookup_join(
        rows,
        probabilities,
        ["batch_id"],
        table_size=totals.rows,
        key_counts=batch_sizes,
    )
    return bernoulli_sample(with_probability, col("chance"), [row_id], seed).select(
        *rows.columns, "chance"
    )


def get_rejected_rows(
    rows: DataFrame, admitted: DataFrame, on: Sequence[str] = ("batch_id", "src", "dst")
) -> DataFrame:
    """Anti-join ``rows`` with ``admitted`` on the ``on`` columns. Duplicate rows are all returned or all dropped."""
    admitted_keys = materialize(admitted.select(*on).distinct())
    return lookup_join(
        rows, admitted_keys.df, on, "left_anti", table_size=admitted_keys.rows
    ).select(*rows.columns)
