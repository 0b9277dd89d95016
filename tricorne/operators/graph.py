"""The graph representation shared by the graph operators."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tricorne.operators.edges import (
    drop_null_endpoints,
    symmetrize,
    undirected_pairs,
    with_ordered_endpoints,
)
from tricorne.plans.joins import fits_broadcast, lookup_join
from tricorne.plans.materialize import Stored, materialize


class Graph:
    """A simple undirected graph, or a collection of independent graphs keyed by the non-null columns ``by``.

    ``pairs`` has one row per ``(*by, u, v)`` with ``u <= v``; any other columns are edge attributes. A pair with
    ``u = v`` represents a vertex, not an edge. ``size`` is an upper bound on the row count, used to choose join
    strategies. ``pair_rows`` is a cheaper form of ``pairs`` that may contain duplicates, for callers that allow them.
    """

    def __init__(
        self,
        pairs: DataFrame,
        size: int,
        by: Sequence[str] = (),
        pair_rows: DataFrame | None = None,
    ):
        self.spark = pairs.sparkSession
        self.pairs = pairs
        self.size = size
        self.by = list(by)
        self.pair_rows = pairs if pair_rows is None else pair_rows

    @classmethod
    def from_rows(
        cls, rows: DataFrame, by: Sequence[str] = (), **attributes: str
    ) -> Self:
        """Build and materialize a graph from raw ``src, dst`` rows. ``attributes`` are SQL aggregates per edge."""
        return cls.from_pairs(undirected_pairs(rows, by, **attributes), by)

    @classmethod
    def from_pairs(cls, pairs: DataFrame, by: Sequence[str] = ()) -> Self:
        """Build and materialize a graph from pairs that are already deduplicated and have ``u <= v``."""
        materialized = materialize(pairs)
        return cls(materialized.df, materialized.rows, by)

    @classmethod
    def view(
        cls,
        rows: DataFrame,
        by: Sequence[str] = (),
        size: int | None = None,
        **attributes: str,
    ) -> Self:
        """Like ``from_rows`` but not materialized, which is faster for a single search of cheap-to-read input."""
        pair_rows = (
            None if attributes else with_ordered_endpoints(drop_null_endpoints(rows))
        )
        size = rows.count() if size is None else size
        return cls(undirected_pairs(rows, by, size, **attributes), size, by, pair_rows)

    @cached_property
    def edges(self) -> DataFrame:
        return self.pairs.filter("u < v")

    @cached_property
    def edge_rows(self) -> DataFrame:
        return self.pair_rows.filter("u < v")

    @cached_property
    def degrees(self) -> Stored:
        """The result of ``count_degrees``, materialized on first access."""
        return materialize(self.count_degrees())

    def count_degrees(self) -> DataFrame:
        """Return ``*by, vertex, degree`` for every vertex. A vertex with only a self-loop has degree 0."""
        endpoints = self.pairs.selectExpr(
            *self.by, "explode(array(u, v)) AS vertex", "u < v AS is_edge"
        )
        return endpoints.groupBy(*self.by, "vertex").agg(
            expr("count_if(is_edge) AS degree")
        )

    def arcs(self, *attributes: str) -> DataFrame:
        """Return every edge in both directions as ``*by, *attributes, vertex, neighbor``."""
        return symmetrize(self.edges, *self.by, *attributes, ends=("u", "v"))

    def attach(
        self,
        rows: DataFrame,
        vertex_col: str,
        table: DataFrame,
        table_size: int,
        how: str = "inner",
    ) -> DataFrame:
        """Join a table keyed by ``vertex`` to ``rows`` on ``vertex_col``, assuming key frequencies follow degrees."""
        join_keys = [*self.by, vertex_col]
        table = table.withColumnRenamed("vertex", vertex_col)
        if fits_broadcast(table, table_size):
            return rows.join(broadcast(table), join_keys, how)
        key_counts = self.degrees.df.selectExpr(
            *self.by, f"vertex AS {vertex_col}", "degree AS count"
        )
        return lookup_join(rows, table, join_keys, how, key_counts=key_counts)

    def with_degrees(self, rows: DataFrame, *vertex_cols: str) -> DataFrame:
        """Add ``<column>_degree`` for each of ``vertex_cols``, which must contain vertices of the graph."""
        for vertex_col in vertex_cols:
            degrees = self.degrees.df.withColumnRenamed(
                "degree", f"{vertex_col}_degree"
            )
            rows = self.attach(rows, vertex_col, degrees, self.degrees.rows)
        return rows
