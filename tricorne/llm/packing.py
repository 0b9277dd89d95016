"""Bin-pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Pieces are distributed across partitions of bounded size, and each partition is packed with best-fit decreasing. A
partition whose sequence count reaches its lower bound is certified optimal and is final. The other partitions keep
their full sequences, then reshuffle and repack the remaining pieces for as long as that reduces the sequence count.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from tricorne.functions.columns import aliased_exprs
from tricorne.llm.kernels.bins import best_fit, lower_bound
from tricorne.llm.kernels.encoder import TokenEncoder
from tricorne.llm.kernels.ragged import to_binary_array, sizes_to_offsets, concat_ranges
from tricorne.llm.tasks import (
    PerWorker,
    slice_batches,
    to_valid_text,
    unique_column_name,
)
from tricorne.llm.vocabularies import (
    BYTE_LEVEL_TOKENIZER,
    END_OF_DOCUMENT_ID,
    broadcast_encoder,
)
from tricorne.plans.joins import with_join_hint
from tricorne.plans.materialize import Stored, materialize

DEFAULT_CAPACITY = 1024

_PACKING_COLUMNS = (
    "row",
    "length",
    "sequence_id",
    "offset",
    "load",
    "partition",
    "sequences",
    "lower_bound",
)


@dataclass(frozen=True)
class PackingResult:
    """The output of ``pack_pieces``. ``placements`` holds the pieces with their ``sequence_id`` and ``offset``.

    ``certificates`` has ``exchange, partition, pieces, sequences, lower_bound, certified`` for every packed partition.
    Exchange 0 is the initial packing round. Pieces that fill a whole sequence are not assigned to a partition.
    """

    placements: DataFrame
    certificates: DataFrame


def split_into_pieces(
    docs: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str = BYTE_LEVEL_TOKENIZER,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit integers. Only
    documents longer than ``capacity`` are split; the first piece holds the remainder and all others are full. Every
    row is treated as a document, even if its id is null or duplicated. A null or empty text yields only ``end_id``.
    """
    if capacity < 1:
        raise ValueError(
            f"a sequence needs room for at least one token, got {capacity}"
        )
    text_df = docs.select(
        col(doc_id).alias("doc_id"), to_valid_text(text).alias("text")
    )
    split_fn = partial(
        _tokenize_and_split,
        encoder=broadcast_encoder(docs.sparkSession, tokenizer),
        capacity=capacity,
        end_id=end_id,
    )
    id_type = dict(text_df.dtypes)["doc_id"]
    return text_df.mapInArrow(
        split_fn,
        f"doc_id {id_type}, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    partition_pieces: int = 50_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``. Other columns are preserved.

    Offsets within a sequence are contiguous from 0. Packing uses only row ids and lengths, about ``partition_pieces``
    rows per task. ``max_exchanges`` caps the number of repacking rounds: every row is placed regardless of its value,
    and a round never increases the sequence count. Pieces of equal length are packed in row order, and duplicate rows
    are placed separately. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        short=f"count_if(length < {capacity})",
        fitting=f"count_if(length BETWEEN 1 AND {capacity})",
    )
    if invalid_count := indexed_pieces.rows - indexed_pieces.metrics["fitting"]:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    # A sequence's id is the row id of its first piece, and each piece starts in its own sequence. Round-robin by length
    # gives every partition the same length distribution, so none gets long pieces without short ones to fill the gaps.
    short_pieces = indexed_pieces.df.filter(f"length < {capacity}").selectExpr(
        f"{row_id_col} AS row", "bigint(length) AS length"
    )
    round_robin_key = (
        "monotonically_increasing_id() + hash(spark_partition_id()) AS draw"
    )
    pending_df = short_pieces.sortWithinPartitions("length", "row").selectExpr(
        "*", "row AS sequence_id", round_robin_key
    )
    piece_count = sequence_count = indexed_pieces.metrics["short"]
    needs_repack = f"sequences > lower_bound AND load < {capacity}"
    rounds: list[DataFrame] = []
    for exchange in range(max_exchanges + 1):
        num_partitions = max(1, math.ceil(piece_count / partition_pieces))
        packed = _run_packing_round(pending_df, num_partitions, capacity, needs_repack)
        rounds.append(packed.df.withColumn("exchange", lit(exchange)))
        sequences_saved = sequence_count - packed.metrics["sequence_count"]
        piece_count = packed.metrics["loose_pieces"]
        sequence_count = packed.metrics["loose_sequences"]
        if num_partitions == 1 or not sequences_saved or not piece_count:
            break
        sequence_hash_key = f"xxhash64(sequence_id, {exchange}) AS draw"
        pending_df = packed.df.filter(needs_repack).selectExpr(
            "row", "length", "sequence_id", sequence_hash_key
        )

    final_df = reduce(
        DataFrame.unionByName,
        [round_df.filter(f"NOT ({needs_repack})") for round_df in rounds[:-1]],
        rounds[-1],
    )
    assignments = with_join_hint(
        final_df.selectExpr(f"row AS {row_id_col}", "sequence_id", "offset"),
        indexed_pieces.metrics["short"],
    )
    defaults = {
        "sequence_id": coalesce("sequence_id", row_id_col),
        "offset": coalesce("offset", lit(0)),
    }
    certificates = (
        reduce(DataFrame.unionByName, rounds)
        .groupBy("exchange", "partition")
        .agg(
            *aliased_exprs(
                pieces="count(*)",
                sequences="max(sequences)",
                lower_bound="max(lower_bound)",
            )
        )
        .withColumn("certified", expr("sequences = lower_bound"))
    )
    return PackingResult(
        indexed_pieces.df.join(assignments, row_id_col, "left")
        .withColumns(defaults)
        .drop(row_id_col),
        certificates,
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Concatenate the pieces of each sequence in offset order.

    Returns ``sequence_id, ids, doc_ids, lengths``. The last two give the document boundaries for an attention mask.
    """
    sorted_parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    ids_expr = (
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids"
    )
    grouped = placements.groupBy("sequence_id").agg(sorted_parts)
    return grouped.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    encoder: PerWorker[TokenEncoder],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ids, doc_offsets = encoder.get().encode(batch["text"], end_id)
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(batch)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.where(
            piece_index == 0, (doc_lengths[doc_index] - 1) % capacity + 1, capacity
        )
        piece_offsets = sizes_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_index],
                "length": lengths,
                "ids": to_binary_array(ids, piece_offsets),
            }
        )


def _run_packing_round(
    pending_df: DataFrame, num_partitions: int, capacity: int, needs_repack: str
) -> Stored:
    """Partition the pieces by the ``draw`` key, which is constant within a sequence, and repack each partition."""

    def repack(pieces: pa.Table) -> pa.Table:
        return _repack_partition(pieces, capacity)

    partitioned_df = pending_df.selectExpr(
        "row", "length", "sequence_id", f"pmod(draw, {num_partitions}) AS partition"
    )
    return materialize(
        partitioned_df.groupBy("partition").applyInArrow(
            repack, ", ".join(f"{name} BIGINT" for name in _PACKING_COLUMNS)
        ),
        sequence_count="count_if(offset = 0)",
        loose_pieces=f"count_if({needs_repack})",
        loose_sequences=f"count_if({needs_repack} AND offset = 0)",
    )


def _repack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack a partition with best-fit decreasing, keeping the existing assignment if it uses fewer sequences."""
    pieces = pieces.sort_by([("length", "descending"), ("row", "ascending")])
    row_ids, lengths, previous_sequence_ids = (
        pieces[name].to_numpy() for name in ("row", "length", "sequence_id")
    )
    sequence_ids = min(
        row_ids[best_fit(lengths.tolist(), capacity)],
        previous_sequence_ids,
        key=lambda ids: len(np.unique(ids)),
    )

    order = np.argsort(sequence_ids, kind="stable")
    row_ids, lengths, sequence_ids = row_ids[order], lengths[order], sequence_ids[order]
    _, first_indices, counts = np.unique(
        sequence_ids, return_index=True, return_counts=True
    )
    prefix_sums = sizes_to_offsets(lengths)
    offsets = prefix_sums[:-1] - np.repeat(prefix_sums[first_indices], counts)
    loads = np.repeat(
        prefix_sums[first_indices + counts] - prefix_sums[first_indices], counts
    )
    partition_stats = (
        pieces["partition"][0].as_py(),
        len(first_indices),
        lower_bound(lengths, capacity),
    )
    return pa.table(
        [
            row_ids,
            lengths,
            sequence_ids,
            offsets,
            loads,
            *(np.full(len(row_ids), x) for x in partition_stats),
        ],
        _PACKING_COLUMNS,
    )
