"""Store a corpus as a single stream of token ids in compressed binary shards, with random access to any document.

The output folder contains the shards, named in stream order, and a Parquet index ``documents`` with the location of
each document. See ``kernels.planes`` for the shard format.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tricorne.llm.kernels.encoder import TokenEncoder
from tricorne.llm.kernels.planes import PLANE_BITS, ShardReader, ShardWriter
from tricorne.llm.kernels.ragged import to_binary_array, sizes_to_offsets
from tricorne.llm.tasks import (
    PerWorker,
    slice_batches,
    create_output_folder,
    to_valid_text,
)
from tricorne.llm.vocabularies import (
    BYTE_LEVEL_TOKENIZER,
    END_OF_DOCUMENT_ID,
    broadcast_encoder,
)
from tricorne.plans.joins import with_join_hint
from tricorne.plans.materialize import (
    frees_scratch,
    materialize,
    shuffle_cleanup,
    store,
)
from tricorne.sources.filesystem import Folder
from tricorne.sources.task_files import open_for_reading, publishing

DOCUMENT_INDEX = "documents"

# Approximate number of token ids per read split ("stretch"), the unit of task assignment and output batching.
_STRETCH_IDS = 1 << 21

Batches = Iterable[pa.RecordBatch]


@frees_scratch
def write_token_files(
    docs: DataFrame,
    folder: str,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str = BYTE_LEVEL_TOKENIZER,
    end_id: int = END_OF_DOCUMENT_ID,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder in ascending document id order.

    Returns the document index: ``doc_id, start, n_tokens, shard, offset``. ``start`` is a document's token offset in
    the whole stream, and ``offset`` is relative to its shard. ``plane_bits`` is 8 for byte planes or 1 for bit planes.

    The texts are range-partitioned by document id in a single shuffle, and each partition becomes a shard. Every row
    is one document, regardless of length. A null or empty text yields only ``end_id``. Null ids sort first, and rows
    with duplicate ids are ordered by the hash of their text. Empty input produces an empty index and no shards.
    """
    if plane_bits not in PLANE_BITS or chunk_ids < 1:
        raise ValueError(
            f"planes have 1 or 8 bits and chunks at least one id, got {plane_bits} and {chunk_ids}"
        )
    spark = docs.sparkSession
    output_folder = create_output_folder(spark, folder)
    text_df = docs.select(
        col(doc_id).alias("doc_id"), to_valid_text(text).alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    write_fn = partial(
        _write_shard,
        folder=output_folder.uri,
        encoder=broadcast_encoder(spark, tokenizer),
        end_id=end_id,
        chunk_ids=chunk_ids,
        plane_bits=plane_bits,
    )
    schema = f"doc_id {dict(text_df.dtypes)['doc_id']}, n_tokens BIGINT, shard BIGINT, offset BIGINT"
    with shuffle_cleanup(spark):
        sorted_df = text_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        doc_locations = materialize(
            sorted_df.mapInArrow(write_fn, schema), shards="coalesce(max(shard), 0) + 1"
        )

    # This unpartitioned window is safe: it has one row per shard, regardless of the number of documents.
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_offsets = (
        doc_locations.df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .select("shard", shard_start.alias("before"))
    )
    joined_df = doc_locations.df.join(
        with_join_hint(shard_offsets, doc_locations.metrics["shards"]), "shard"
    )
    index = joined_df.selectExpr(
        "doc_id", "before + offset AS start", "n_tokens", "shard", "offset"
    )
    return store(index, output_folder, DOCUMENT_INDEX).df


def read_token_files(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read documents as ``doc_id, start, n_tokens, ids``, where ``ids`` holds little-endian unsigned 32-bit integers.

    ``where`` filters the document index, and only the chunks containing matching documents are read. A truncated shard
    or a checksum mismatch fails the job.
    """
    input_folder = Folder(spark, folder)
    index = spark.read.parquet(input_folder.child(DOCUMENT_INDEX)).filter(where)
    return (
        index.withColumn("stretch", expr(f"offset div {_STRETCH_IDS}"))
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "stretch"
        )
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            partial(_read_documents, folder=input_folder.uri),
            f"doc_id {dict(index.dtypes)['doc_id']}, start BIGINT, n_tokens BIGINT, ids BINARY",
        )
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.planes"


def _write_shard(
    batches: Batches,
    folder: str,
    encoder: PerWorker[TokenEncoder],
    end_id: int,
    chunk_ids: int,
    plane_bits: int,
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    with publishing(folder, _shard_name(shard)) as file:
        writer = ShardWriter(file, chunk_ids, plane_bits)
        for batch in chain([first_slice], slices):
            ids, doc_offsets = encoder.get().encode(batch["text"], end_id)
            columns = [
                batch["doc_id"],
                np.diff(doc_offsets),
                np.full(len(batch), shard),
                writer.size + doc_offsets[:-1],
            ]
            writer.append(ids)
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "shard", "offset"])
        writer.finish()


def _read_documents(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in groupby(
        _split_by_stretch(batches), key=lambda batch: batch["shard"][0].as_py()
    ):
        with open_for_reading(f"{folder}/{_shard_name(shard)}") as file:
            reader = ShardReader(file)
            for batch in shard_batches:
                sizes = batch["n_tokens"].to_pylist()
                spans = zip(batch["offset"].to_pylist(), sizes, strict=True)
                ids = np.concatenate(
                    [reader.read(offset, offset + size) for offset, size in spans]
                )
                metadata = batch.select(["doc_id", "start", "n_tokens"])
                yield metadata.append_column(
                    "ids", to_binary_array(ids, sizes_to_offsets(sizes))
                )


def _split_by_stretch(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_changes = np.diff(batch["shard"].to_numpy(), prepend=-1) | np.diff(
            batch["stretch"].to_numpy(), prepend=-1
        )
        for start, stop in pairwise([*np.flatnonzero(key_changes), len(batch)]):
            yield batch[start:stop]
