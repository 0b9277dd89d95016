"""Formulas for the fixed-memory triangle count estimator (De Stefani et al., KDD 2016).

A uniform sample of ``M`` out of ``t`` edges contains a given triangle with probability
``choose(M, 3) / choose(t, 3)``. The inverse of that probability is the scale factor ``xi``, and ``xi`` times the
sample's triangle count is an unbiased estimate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, when

DEFAULT_CAPACITY = 400_000
MIN_CAPACITY = 3


def validate_capacity(capacity: int) -> int:
    """Return the capacity, or raise if a sample of that size cannot hold a triangle."""
    if capacity < MIN_CAPACITY:
        raise ValueError(f"capacity must be at least {MIN_CAPACITY}, got {capacity}")
    return capacity


def default_capacity_for(row_count: int) -> int:
    """Return the default capacity for a feed: a quarter of its rows, up to ``DEFAULT_CAPACITY``."""
    return max(MIN_CAPACITY, min(DEFAULT_CAPACITY, row_count // 4))


def scale_factor(edges_seen: Column, capacity: int | Column) -> Column:
    """Return ``xi``, at least 1. Uses doubles because the products overflow 64 bits beyond two million edges."""
    return greatest(
        lit(1.0),
        _count_ordered_triples(edges_seen) / _count_ordered_triples(lit(capacity)),
    )


def phase(batch_edges: Column, edges_seen: Column, capacity: int) -> Column:
    """Return the reservoir phase: ``fill`` while all edges fit, ``top_up`` for the overflowing batch, then ``replace``."""
    return (
        when(edges_seen <= capacity, "fill")
        .when(edges_seen - batch_edges >= capacity, "replace")
        .otherwise("top_up")
    )


def round_half_up(value: Column) -> Column:
    """Round to the nearest bigint, returning null on overflow."""
    return F.round(value).try_cast("bigint")


def _count_ordered_triples(count: Column) -> Column:
    n = count.cast("double")
    return n * (n - 1) * (n - 2)
