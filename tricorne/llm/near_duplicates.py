"""Near-duplicate clustering with Order MinHash, verified by banded alignment.

Texts that share a sketch form a bucket. Any two near-duplicates in a bucket end up in the same group and every edge is
verified, without materializing all pairs in the bucket:

1. Exact duplicates are merged first, so each distinct text is one *node*.
2. Buckets are split into blocks of bounded size. Within a block, small bitmaps prune most pairs and rank the rest.
   Each node is aligned with its top two candidates, which connects nearly all of a near-duplicate cluster.
3. Buckets that still contain several groups are searched again, across blocks and with more candidates per node each
   round, until no cross-group pair is left unchecked. A bucket's largest group is not compared with itself.

Only the last step can be superlinear in the corpus size, because it compares the texts outside a bucket's largest
group with the whole bucket. When there are many such texts, for example because they only share a long passage, their
k-mers are counted first, and texts that share too few with all other groups combined are pruned from the bucket. The
remaining work is split into tasks of bounded size.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    dense_rank,
    expr,
    monotonically_increasing_id,
    sha2,
    substring,
    to_json,
    unhex,
)

from tricorne.functions.columns import aliased_exprs
from tricorne.llm.kernels.order_sketch import OrderMinHash, label_occurrences
from tricorne.llm.kernels.ragged import to_list_array, sizes_to_offsets, concat_ranges
from tricorne.llm.tasks import slice_batches, to_valid_text, unique_column_name
from tricorne.operators.components import component_labels
from tricorne.plans.joins import (
    with_join_hint,
    with_size_bound,
    lookup_join,
    prefilter_by_keys,
)
from tricorne.plans.materialize import (
    Stored,
    frees_scratch,
    materialize,
    shuffle_cleanup,
)

DEFAULT_METHOD = OrderMinHash()
DEFAULT_BLOCK_NODES = 512

_DIGEST_BYTES = 16
# Candidates per node in the first round, and the multiplier applied in each later round.
_FIRST_QUOTA, _QUOTA_GROWTH = 2, 32
# Replicating a text's bitmap to this many blocks shuffles about as many bytes as counting its k-mers.
_CROWD_BLOCKS = 32
_IS_STRAY = "group <> key"

RecordBatches = Iterable[pa.RecordBatch]


@frees_scratch
def group_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = DEFAULT_METHOD,
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, class_id, is_duplicate`` for every row.

    A cluster is a connected component of near-duplicate pairs, as defined by ``method``. Its ``class_id`` is its
    smallest id, and rows with any other id are marked as duplicates. Texts are compared in full. Null, empty and blank
    texts are duplicates of each other. Ids do not affect clustering: repeated input rows produce repeated output rows,
    and ``class_id`` is null only if all ids in the cluster are null. ``block_nodes`` bounds the work per task.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), to_valid_text(text).alias("text"))
    nodes, clusters_df = _cluster_documents(rows, method, block_nodes)
    digests_df = rows.select("doc_id", _content_digest(F.col("text"), "digest"))
    lookup_df = clusters_df.select("digest", "class_id")
    clustered_df = lookup_join(
        digests_df, lookup_df, ["digest"], table_size=nodes.rows, key_counts=nodes.df
    )
    return clustered_df.selectExpr(
        "doc_id", "class_id", "NOT doc_id <=> class_id AS is_duplicate"
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = DEFAULT_METHOD,
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Deduplicate to exactly one row per ``group_near_duplicates`` cluster, preserving all columns.

    The row with the smallest id is kept. Ties are broken by text hash, then arbitrarily.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), to_valid_text(text).alias("text"))
    _, clusters_df = _cluster_documents(rows, method, block_nodes)
    join_key = unique_column_name(docs, "row_key")
    canonical_keys_df = clusters_df.filter("is_first").select(
        _row_key(F.col("first_id"), F.col("digest"), join_key)
    )
    keyed_df = docs.select(
        "*",
        _row_key(
            F.col(doc_id), _content_digest(to_valid_text(text), "digest"), join_key
        ),
    )
    return (
        keyed_df.dropDuplicates([join_key])
        .join(canonical_keys_df.hint("merge"), join_key)
        .drop(join_key)
    )


def _content_digest(content: Column, name: str) -> Column:
    return with_size_bound(
        substring(unhex(sha2(content, 256)), 1, _DIGEST_BYTES), name, _DIGEST_BYTES
    )


def _row_key(doc_id: Column, digest: Column, name: str) -> Column:
    """Build a join key from id and text digest. The text alone would be skewed, and the id alone can be null."""
    return _content_digest(concat(digest, to_json(array(doc_id)).cast("binary")), name)


def _cluster_documents(
    rows: DataFrame, method: OrderMinHash, block_nodes: int
) -> tuple[Stored, DataFrame]:
    """Return the node table and each node's cluster assignment as ``digest, first_id, class_id, is_first``.

    ``is_first`` marks the canonical node of each cluster.
    """
    with shuffle_cleanup(rows.sparkSession):
        nodes = _store_nodes(rows, method)
        groups = _link_near_duplicates(
            _store_bucket_members(nodes, block_nodes), rows, method, block_nodes
        )
        grouped_df = _with_group(nodes.df.select("node", "digest", "first_id"), groups)
        canonical_expr = "min(struct(first_id IS NULL, first_id, digest))"
        canonical_nodes = materialize(
            grouped_df.groupBy("group").agg(
                *aliased_exprs(class_id=f"{canonical_expr}.first_id", count="count(*)"),
                with_size_bound(
                    expr(f"{canonical_expr}.digest"), "first_digest", _DIGEST_BYTES
                ),
            )
        )
    clusters_df = lookup_join(
        grouped_df,
        canonical_nodes.df,
        ["group"],
        table_size=canonical_nodes.rows,
        key_counts=canonical_nodes.df,
    )
    return nodes, clusters_df.selectExpr(
        "digest", "first_id", "class_id", "digest = first_digest AS is_first"
    )


def _store_nodes(rows: DataFrame, method: OrderMinHash) -> Stored:
    """Materialize ``node, digest, first_id, count, size, bitmap, keys`` for each distinct text."""
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, digest BINARY, size BIGINT, bitmap BINARY, keys ARRAY<BIGINT>"
    profiles_df = rows.select("*", _content_digest(F.col("text"), "digest")).mapInArrow(
        partial(_compute_profiles, method=method), schema
    )
    distinct_df = profiles_df.groupBy(
        with_size_bound(F.col("digest"), "digest", _DIGEST_BYTES)
    ).agg(
        *aliased_exprs(
            first_id="min(doc_id)",
            count="count(*)",
            size="first(size)",
            bitmap="first(bitmap)",
            keys="first(keys)",
        )
    )
    return materialize(distinct_df.withColumn("node", monotonically_increasing_id()))


def _store_bucket_members(nodes: Stored, block_nodes: int) -> Stored:
    """Materialize ``node, row_key, size, bitmap, buckets`` for the nodes that share a bucket with another node.

    Small buckets with identical members are deduplicated.
    """
    entries = nodes.df.selectExpr("node", "explode(keys) AS key")
    buckets = materialize(
        entries.groupBy("key")
        .agg(
            *aliased_exprs(
                count="count(*)", least="min(node)", content="bit_xor(xxhash64(node))"
            )
        )
        .filter("count > 1")
        .groupBy(
            "count", "least", "content", expr(f"if(count > {block_nodes}, key, 0)")
        )
        .agg(expr("min(key) AS key"))
        .select("key", "count")
    )
    prefiltered_df = prefilter_by_keys(entries, buckets.df.select("key"), buckets.rows)
    return materialize(
        lookup_join(
            prefiltered_df,
            buckets.df,
            ["key"],
            table_size=buckets.rows,
            key_counts=buckets.df,
        )
        .groupBy("node")
        .agg(expr("collect_list(struct(key, count)) AS buckets"))
        .join(nodes.df, "node")
        .select(
            "node",
            _row_key(F.col("first_id"), F.col("digest"), "row_key"),
            "size",
            "bitmap",
            "buckets",
        ),
        largest_bucket="coalesce(max(array_max(buckets.count)), 0)",
    )


def _link_near_duplicates(
    members: Stored, rows: DataFrame, method: OrderMinHash, block_nodes: int
) -> Stored:
    """Return ``node, group`` for the nodes that have a near-duplicate, where ``group`` is the connected component."""
    texts = _store_member_texts(rows, members)
    max_candidates = _FIRST_QUOTA
    candidates = _store_candidate_pairs(
        _build_initial_tiles(members, block_nodes), None, method, max_candidates
    )
    verified = _verify(candidates, texts, method)
    checked_pairs_df = candidates.df
    edges_df = verified.df
    edge_count = verified.rows
    groups = materialize(component_labels(edges_df, edge_count))

    entries = members.df.selectExpr("node", "inline(buckets)").selectExpr(
        "*", f"count > {block_nodes} AS is_split"
    )
    has_split_buckets = members.metrics["largest_bucket"] > block_nodes
    while candidates.metrics["unfinished"] or has_split_buckets:
        unresolved = _store_unresolved_buckets(entries, groups, candidates)
        if not unresolved.rows:
            break
        sizes = _store_bucket_sizes(unresolved, block_nodes)
        if sizes.metrics["crowded"]:
            unresolved = _thin_out_crowds(unresolved, sizes, texts, method)
            sizes = _store_bucket_sizes(unresolved, block_nodes)
        entries = unresolved.df.selectExpr("key", "node", "false AS is_split")
        has_split_buckets = False
        max_candidates *= _QUOTA_GROWTH
        candidates = _store_candidate_pairs(
            _build_all_tiles(unresolved, sizes, members),
            checked_pairs_df,
            method,
            max_candidates,
        )
        checked_pairs_df = checked_pairs_df.unionByName(candidates.df)
        if candidates.rows and (verified := _verify(candidates, texts, method)).rows:
            edges_df = edges_df.unionByName(verified.df)
            edge_count = edge_count + verified.rows
            groups = materialize(component_labels(edges_df, edge_count))
    return groups


def _store_member_texts(rows: DataFrame, members: Stored) -> DataFrame:
    """Materialize ``node, text`` for each bucket member."""
    keyed_df = rows.select(
        "text",
        _row_key(F.col("doc_id"), _content_digest(F.col("text"), "digest"), "row_key"),
    )
    prefiltered_df = prefilter_by_keys(
        keyed_df, members.df.select("row_key"), members.rows
    ).dropDuplicates(["row_key"])
    return materialize(
        prefiltered_df.join(members.df.hint("merge"), "row_key").select("node", "text")
    ).df


def _with_group(rows: DataFrame, groups: Stored) -> DataFrame:
    """Add the ``group`` of each ``node``. A node with no edges forms a singleton group."""
    joined_df = rows.join(
        with_join_hint(groups.df.toDF("node", "group"), groups.rows), "node", "left"
    )
    return joined_df.withColumn("group", coalesce("group", "node"))


def _build_initial_tiles(members: Stored, block_nodes: int) -> DataFrame:
    """Hash each bucket's members into blocks. Every member is a query node and searches only its own block."""
    block_expr = f"pmod(xxhash64(node, key), ceil(count / {block_nodes}))"
    entries = members.df.selectExpr(
        "node",
        "node AS group",
        "size",
        "bitmap",
        "true AS is_asking",
        "inline(buckets)",
    )
    return entries.selectExpr(
        "*", f"{block_expr} AS block", f"{block_expr} AS other_block"
    )


def _store_unresolved_buckets(
    entries: DataFrame, groups: Stored, proposals: Stored
) -> Stored:
    """Materialize ``key, node, group`` for the multi-group buckets that may have unchecked cross-group pairs.

    A cluster occupies one bucket per sketch, so buckets with the same largest group are merged and keyed by that group.
    """
    grouped_df = _with_group(entries.select("key", "node", "is_split"), groups)
    unfinished_df = proposals.df.filter("v IS NULL").selectExpr(
        "u AS node", "true AS is_unfinished"
    )
    buckets = materialize(
        grouped_df.join(
            with_join_hint(unfinished_df, proposals.metrics["unfinished"]),
            "node",
            "left",
        )
        .groupBy("key", "group")
        .agg(
            *aliased_exprs(
                nodes="count(*)", is_open="bool_or(is_unfinished OR is_split)"
            )
        )
        .groupBy("key")
        .agg(
            *aliased_exprs(
                count="sum(nodes)",
                is_open="bool_or(is_open) AND count(*) > 1",
                largest="max_by(group, nodes)",
            )
        )
        .filter("is_open")
    )
    unresolved_df = lookup_join(
        grouped_df, buckets.df, ["key"], table_size=buckets.rows, key_counts=buckets.df
    )
    return materialize(
        unresolved_df.selectExpr("largest AS key", "node", "group").distinct()
    )


def _store_bucket_sizes(entries: Stored, block_nodes: int) -> Stored:
    """Materialize ``key, count, main_blocks, stray_blocks, is_crowded`` for each unresolved bucket.

    Buckets with no nodes outside their largest group are omitted.
    """
    sizes_df = entries.df.groupBy("key").agg(
        *aliased_exprs(
            count="count(*)",
            main_blocks=f"ceil(count_if(NOT {_IS_STRAY}) / {block_nodes})",
            stray_blocks=f"ceil(count_if({_IS_STRAY}) / {block_nodes})",
        )
    )
    filtered_sizes_df = sizes_df.filter("stray_blocks > 0").selectExpr(
        "*", f"stray_blocks > {_CROWD_BLOCKS} AS is_crowded"
    )
    return materialize(filtered_sizes_df, crowded="count_if(is_crowded)")


def _thin_out_crowds(
    entries: Stored, sizes: Stored, texts: DataFrame, method: OrderMinHash
) -> Stored:
    """Prune nodes from oversized (``is_crowded``) buckets if they cannot have a near-duplicate in another group there.

    A text shares all of its k-mers with a near-duplicate, except for at most its edit budget. If it shares fewer than
    that with all other groups combined, it cannot match any one of them, so no edge is lost. The cost is linear in the
    amount of text in the oversized buckets.
    """
    sized_entries_df = lookup_join(
        entries.df, sizes.df, ["key"], table_size=sizes.rows, key_counts=sizes.df
    )
    oversized_df = (
        sized_entries_df.filter("is_crowded")
        .select("node", "group")
        .distinct()
        .join(texts.hint("merge"), "node")
    )
    schema = "node BIGINT, group BIGINT, needed BIGINT, kmer BIGINT"
    kmers = materialize(
        oversized_df.mapInArrow(partial(_explode_kmers, method=method), schema)
    )
    kmer_counts_df = kmers.df.groupBy("kmer").agg(
        *aliased_exprs(count="count(*)", is_shared="min(group) < max(group)")
    )
    shared_kmers = materialize(kmer_counts_df.filter("is_shared").drop("is_shared"))
    eligible_nodes_df = (
        lookup_join(
            kmers.df,
            shared_kmers.df.select("kmer"),
            ["kmer"],
            "left_semi",
            table_size=shared_kmers.rows,
            key_counts=shared_kmers.df,
        )
        .groupBy("node", "needed")
        .count()
        .filter("count >= needed")
    )
    retained_df = sized_entries_df.filter("is_crowded").join(
        eligible_nodes_df.hint("merge"), "node", "left_semi"
    )
    pruned_entries = materialize(
        retained_df.unionByName(sized_entries_df.filter("NOT is_crowded")).select(
            *entries.df.columns
        )
    )
    kmers.release()
    shared_kmers.release()
    return pruned_entries


def _build_all_tiles(entries: Stored, sizes: Stored, members: Stored) -> DataFrame:
    """Replicate each member of an unresolved bucket once for every block it must be compared with.

    Nodes outside the bucket's largest group are hashed into the first ``stray_blocks`` blocks, and the largest group
    into the rest. Each of those first blocks is paired with itself and every later block, and only their nodes are
    query nodes.
    """
    hash_expr = "xxhash64(node, key)"
    sized_entries_df = lookup_join(
        entries.df, sizes.df, ["key"], table_size=sizes.rows, key_counts=sizes.df
    )
    return sized_entries_df.join(
        members.df.select("node", "size", "bitmap"), "node"
    ).selectExpr(
        "*",
        f"if({_IS_STRAY}, pmod({hash_expr}, stray_blocks), stray_blocks + pmod({hash_expr}, main_blocks)) AS block",
        f"explode(sequence(0L, stray_blocks + if({_IS_STRAY}, main_blocks, 0) - 1)) AS other_block",
        f"{_IS_STRAY} AS is_asking",
    )


def _store_candidate_pairs(
    tiles_df: DataFrame,
    checked_pairs_df: DataFrame | None,
    method: OrderMinHash,
    max_candidates: int,
) -> Stored:
    """Materialize ``u, v`` for the top ``max_candidates`` candidates v of each query node u, skipping checked pairs.

    A node with candidates beyond the limit is *unfinished* and gets an extra marker row with a null ``v``.
    """
    rank = dense_rank().over(Window.partitionBy("u").orderBy("distance", "v"))
    # Cap each tile below the overall limit, so that a node's candidates connect different blocks.
    generate_pairs = partial(
        _generate_candidate_pairs, method=method, most=max(1, max_candidates // 2)
    )
    candidates_expr = f"CASE WHEN place > {max_candidates} THEN array(NULL) WHEN has_more THEN array(v, NULL) ELSE array(v) END"
    candidates_df = (
        tiles_df.groupBy(
            "key",
            *aliased_exprs(
                low="least(block, other_block)", high="greatest(block, other_block)"
            ),
        )
        .agg(
            expr(
                "sort_array(collect_list(struct(size, node, group, block, is_asking, bitmap))) AS nodes"
            )
        )
        .selectExpr("low = high AS is_single_block", "nodes")
        .mapInArrow(
            generate_pairs, "u BIGINT, v BIGINT, distance FLOAT, has_more BOOLEAN"
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= max_candidates + 1)
        .selectExpr("u", f"explode({candidates_expr}) AS v")
        .selectExpr("*", "least(u, v) AS low", "greatest(u, v) AS high")
        .dropDuplicates(["low", "high"])
    )
    if checked_pairs_df is not None:
        candidates_df = candidates_df.join(
            checked_pairs_df.filter("v IS NOT NULL"), ["low", "high"], "left_anti"
        )
    return materialize(candidates_df, unfinished="count_if(v IS NULL)")


def _verify(proposals: Stored, texts: DataFrame, method: OrderMinHash) -> Stored:
    """Return the ``u, v`` pairs that are near-duplicates.

    Any number of nodes can share the same candidate, so the join on ``v`` may be skewed.
    """
    pairs_df = proposals.df.filter("v IS NOT NULL").select("u", "v")

    def get_texts(node_col: str) -> DataFrame:
        return prefilter_by_keys(
            texts.toDF(node_col, f"{node_col}_text"),
            pairs_df.select(node_col),
            proposals.rows,
        )

    with_u_text_df = pairs_df.join(get_texts("u").hint("merge"), "u")
    with_texts_df = lookup_join(
        with_u_text_df, get_texts("v"), ["v"], key_counts=pairs_df.groupBy("v").count()
    )
    return materialize(
        with_texts_df.mapInArrow(
            partial(_verify_candidate_pairs, method=method), "u BIGINT, v BIGINT"
        )
    )


def _compute_profiles(
    batches: RecordBatches, method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sizes, bitmaps, keys = method.profiles(batch["text"])
        key_lists = to_list_array(
            keys.ravel(), np.arange(len(batch) + 1) * method.sketches
        )
        columns = [batch["doc_id"], batch["digest"], sizes, bitmaps, key_lists]
        yield pa.record_batch(columns, ["doc_id", "digest", "size", "bitmap", "keys"])


def _explode_kmers(
    batches: RecordBatches, method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    """Emit one row per occurrence-labelled k-mer of each node, with the overlap ``needed`` for a near-duplicate."""
    for batch in slice_batches(batches):
        labelled_kmers = [
            label_occurrences(kmers) for kmers in method.kmers(batch["text"])
        ]
        sizes = np.array([len(kmers) for kmers in labelled_kmers])
        node_columns = {
            "node": batch["node"],
            "group": batch["group"],
            "needed": sizes - method.budget(sizes),
        }
        columns = {
            name: np.repeat(np.asarray(values), sizes)
            for name, values in node_columns.items()
        }
        yield pa.record_batch(
            columns | {"kmer": np.concatenate(labelled_kmers).view(np.int64)}
        )


def _verify_candidate_pairs(
    batches: RecordBatches, method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for pairs in slice_batches(batches):
        is_near_duplicate = map(
            method.are_near,
            method.kmers(pairs["u_text"]),
            method.kmers(pairs["v_text"]),
        )
        yield pairs.select(["u", "v"]).filter(list(is_near_duplicate))


def _generate_candidate_pairs(
    batches: RecordBatches, method: OrderMinHash, most: int
) -> Iterator[pa.RecordBatch]:
    """For each query node in a tile, emit up to ``most`` nearest nodes of other groups that pass the bitmap filter."""
    for tiles in slice_batches(batches):
        *node_columns, bitmaps = tiles["nodes"].flatten().flatten()
        node_columns, bitmaps, tile_results = (
            [values.to_numpy(zero_copy_only=False) for values in node_columns],
            bitmaps.to_pylist(),
            [],
        )
        tile_ranges = pairwise(
            sizes_to_offsets(tiles["nodes"].value_lengths().to_numpy())
        )
        for (start, stop), is_single_block in zip(
            tile_ranges, tiles["is_single_block"].to_pylist(), strict=True
        ):
            size, node, group, block, is_query = (
                values[start:stop] for values in node_columns
            )
            query_indices = np.flatnonzero(is_query)
            distances = method.least_distances(size, bitmaps[start:stop], query_indices)
            is_eligible = (group[query_indices, None] != group) & (
                (block[query_indices, None] != block) | is_single_block
            )
            row, col = np.nonzero(np.isfinite(distances) & is_eligible)
            counts = np.bincount(row)
            nearest = np.lexsort((distances[row, col], row))[
                concat_ranges(sizes_to_offsets(counts)[:-1], np.minimum(counts, most))
            ]
            row, col = row[nearest], col[nearest]
            tile_results.append(
                (
                    node[query_indices[row]],
                    node[col],
                    distances[row, col],
                    counts[row] > most,
                )
            )
        columns = [np.concatenate(column) for column in zip(*tile_results, strict=True)]
        yield pa.record_batch(columns, ["u", "v", "distance", "has_more"])
