"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Each vector is encoded as a binary code. A search retrieves all vectors whose code is within a Hamming radius of the
query's code and reranks them by exact cosine similarity. Vectors are sharded by id, so duplicates do not cause skew.
Each task indexes one shard and probes it with one block of queries; only its top k results per query are shuffled.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tricorne.llm.kernels.hamming import MultiIndex, learn_projection
from tricorne.llm.kernels.ragged import to_list_array
from tricorne.llm.model_files import load_model, save_model
from tricorne.llm.tasks import sliced_udf
from tricorne.plans.materialize import Stored, frees_scratch, materialize

_NEIGHBORS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "hamming": pa.int64(),
    }
)


@dataclass(frozen=True)
class HammingIndex:
    """An index of ``id, vector, code`` rows, where a code is the sign bits of ``(unit vector - center) @ projection``.

    ``recall`` is the fraction of true nearest neighbours within ``radius``, as measured when the index was built.
    """

    entries: Stored
    center: np.ndarray
    projection: np.ndarray
    radius: int
    recall: float
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        bits: int = 128,
        k: int = 5,
        recall: float = 0.98,
        sample_rows: int = 4096,
        trial_queries: int = 200,
        shard_rows: int = 8192,
        seed: int = 0,
    ) -> Self:
        """Index all valid rows, learning the projection from a hash-based sample of at most ``sample_rows`` rows.

        The radius is the smallest that reaches the target ``recall`` on the ``k`` true nearest neighbours of
        ``trial_queries`` sampled queries, computed by brute force over all rows. Denser data gives a smaller radius.

        A row is dropped if its id is null, or if its vector is null, empty, all zeros, has a null or non-finite
        component, or differs from the most common dimension. Duplicate ids are resolved by keeping the minimum vector.
        """
        if bits < 64 or bits % 64:
            raise ValueError(f"codes are made of whole 64-bit words, got {bits} bits")
        valid_vectors = materialize(_select_valid_vectors(vectors, vec_id, vector))
        length_counts = valid_vectors.df.groupBy(
            F.size("vector").alias("length")
        ).count()
        dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        rows = valid_vectors.df.filter(F.size("vector") == dimensions)

        sample = _normalize_vectors(
            _to_matrix(
                _sample_by_hash(rows, count, sample_rows, seed).toArrow()["vector"],
                dimensions,
            )
        )
        center = sample.sum(axis=0) / max(len(sample), 1)
        projection = learn_projection(sample - center, bits, seed)
        entries = materialize(_with_binary_codes(rows, center, projection))
        valid_vectors.release()

        exhaustive_index = cls(entries, center, projection, bits, 1.0, shard_rows)
        sampled_queries = _sample_by_hash(entries.df, count, trial_queries, seed + 1)
        ground_truth = exhaustive_index._probe(
            sampled_queries, trial_queries, k, bits, skip_own_id=True
        )
        distances = np.sort(
            ground_truth.select("hamming").toArrow()["hamming"].to_numpy()
        )
        if not distances.size:
            return exhaustive_index
        radius = int(distances[max(math.ceil(recall * len(distances)) - 1, 0)])
        return replace(
            exhaustive_index, radius=radius, recall=float(np.mean(distances <= radius))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``. The entries are read in place, not copied."""
        parameters, entries = load_model(spark, path, cls)
        return cls(
            entries,
            np.array(parameters.pop("center")),
            np.array(parameters.pop("projection")),
            **parameters,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the index to a new folder. Unsaved entries last only for the lifetime of the Spark application."""
        parameters = {
            "center": self.center.tolist(),
            "projection": self.projection.tolist(),
            "radius": self.radius,
            "recall": self.recall,
            "shard_rows": self.shard_rows,
        }
        save_model(spark, path, type(self), parameters, self.entries)

    @frees_scratch
    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        query_id: str = "vec_id",
        vector: str = "embedding",
        radius: int | None = None,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within the radius as ``query_id, rank, vec_id, score, hamming``.

        ``score`` is the double-precision cosine similarity of the original vectors, with ties broken by the smaller id.
        A query with fewer than ``k`` results is retried with twice the radius until it has ``k`` or has scanned every
        row. Queries are validated like indexed rows, and invalid ones return no results. With ``skip_own_id``, the
        entry with the same id as the query is excluded.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        valid_queries = _select_valid_vectors(queries, query_id, vector).filter(
            F.size("vector") == len(self.center)
        )
        pending = materialize(
            _with_binary_codes(valid_queries, self.center, self.projection)
        )
        radius = self.radius if radius is None else radius
        bits = self.projection.shape[1]
        results = None
        while results is None or pending.rows:
            neighbors = materialize(
                self._probe(pending.df, pending.rows, k, radius, skip_own_id)
            ).df
            if radius >= bits:
                return neighbors if results is None else results.unionByName(neighbors)
            completed_ids = neighbors.filter(col("rank") == k).select("query_id")
            neighbors = neighbors.join(completed_ids, "query_id", "left_semi")
            results = neighbors if results is None else results.unionByName(neighbors)
            pending = materialize(
                pending.df.join(completed_ids.toDF("id"), "id", "left_anti")
            )
            radius = 2 * radius + 1
        return results

    def _probe(
        self,
        queries: DataFrame,
        query_count: int,
        k: int,
        radius: int,
        skip_own_id: bool,
    ) -> DataFrame:
        def probe_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _probe_shard(block, shard, k, radius, skip_own_id)

        num_shards, num_blocks = (
            max(1, math.ceil(rows / self.shard_rows))
            for rows in (self.entries.rows, query_count)
        )
        num_partitions = min(
            4 * num_shards * num_blocks,
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

        def group_by_shard_and_block(
            rows: DataFrame, shard_expr: str, block_expr: str
        ) -> GroupedData:
            keyed_df = rows.selectExpr(
                "id",
                "vector",
                "code",
                f"{shard_expr} AS shard",
                f"{block_expr} AS block",
            )
            return keyed_df.repartition(num_partitions, "shard", "block").groupBy(
                "shard", "block"
            )

        query_groups = group_by_shard_and_block(
            queries,
            f"explode(sequence(0L, {num_shards - 1}))",
            f"pmod(xxhash64(id), {num_blocks})",
        )
        entry_groups = group_by_shard_and_block(
            self.entries.df,
            f"pmod(xxhash64(id), {num_shards})",
            f"explode(sequence(0L, {num_blocks - 1}))",
        )
        candidates = query_groups.cogroup(entry_groups).applyInArrow(
            probe_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE, hamming BIGINT"
        )
        rank = (
            row_number()
            .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
            .alias("rank")
        )
        return candidates.select("query_id", rank, "vec_id", "score", "hamming").filter(
            col("rank") <= k
        )


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = rows.select(
        col(id_col).cast("bigint").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so this is finite only if all components are.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = col("id").isNotNull() & (
        F.size(array_compact("vector")) == F.size("vector")
    )
    return (
        typed_df.filter(has_no_nulls & (max_abs > 0) & (max_abs < math.inf))
        .groupBy("id")
        .agg(expr("min(vector) vector"))
    )


def _sample_by_hash(rows: DataFrame, row_count: int, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hash. A pre-filter limits the sort to about twice that many rows."""
    hash_fraction = pmod(xxhash64("id", lit(seed)), lit(2**53)) / 2**53
    return (
        rows.filter(hash_fraction * row_count < 2 * size + 50)
        .orderBy(hash_fraction, "id")
        .limit(size)
    )


def _with_binary_codes(
    rows: DataFrame, center: np.ndarray, projection: np.ndarray
) -> DataFrame:
    def binary_code(vectors: pa.Array) -> pa.Array:
        signs = (
            _normalize_vectors(_to_matrix(vectors, len(center))) - center
        ) @ projection > 0
        words = np.packbits(signs, axis=1).view(np.int64)
        return to_list_array(words.ravel(), np.arange(len(words) + 1) * words.shape[1])

    return rows.withColumn(
        "code", sliced_udf(binary_code, "ARRAY<BIGINT>")(col("vector"))
    )


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), width or len(lists[0]))


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two, and return the scaled vectors and their norms.

    Scaling preserves cosine similarity and avoids overflow and underflow when squaring.
    """
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors, norms = _rescale_vectors(vectors)
    return vectors / norms[:, None]


def _probe_shard(
    queries: pa.Table, shard: pa.Table, k: int, radius: int, skip_own_id: bool
) -> pa.Table:
    if not len(queries) or not len(shard):
        return _NEIGHBORS_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    codes = _to_matrix(shard["code"]).view(np.uint64)
    index, (vectors, norms) = MultiIndex(codes), _rescale_vectors(
        _to_matrix(shard["vector"])
    )
    query_ids = queries["id"].to_numpy()
    query_codes = _to_matrix(queries["code"]).view(np.uint64)
    query_rows = zip(
        query_ids,
        query_codes,
        index.buckets(query_codes),
        *_rescale_vectors(_to_matrix(queries["vector"])),
        strict=True,
    )
    results = []
    for query_id, code, buckets, vector, norm in query_rows:
        candidates = index.within(code, buckets, radius)
        candidates = (
            candidates[ids[candidates] != query_id] if skip_own_id else candidates
        )
        # Unlike a matrix product, this gives identical vectors exactly the same score regardless of row position.
        scores = (vectors[candidates] * vector).sum(axis=1) / (norms[candidates] * norm)
        top_k_with_ties = np.flatnonzero(
            scores >= np.sort(scores)[-k:].min(initial=math.inf)
        )
        top_k = top_k_with_ties[np.argsort(-scores[top_k_with_ties], kind="stable")[:k]]
        distances = np.bitwise_count(codes[candidates[top_k]] ^ code).sum(
            axis=1, dtype=np.int64
        )
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
                distances,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=_NEIGHBORS_SCHEMA,
    )
