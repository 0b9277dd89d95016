"""Write WARC files and read them in parallel, regardless of the size of any single file.

A task that starts in the middle of an archive cannot distinguish a record from a payload that merely looks like one,
such as a nested archive. However, each record gives the offset of the next, so the real records are those on the chain
from the start of the file. Tasks first emit every candidate record with its successor, pointer jumping finds the
reachable part of each chain, and a second pass reads only those records.
"""

import base64
import hashlib
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha1,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tricorne.functions.columns import aliased_exprs
from tricorne.llm.kernels.warc_records import WarcArchive, WarcRecord, format_record
from tricorne.llm.tasks import slice_batches, create_output_folder, to_valid_text
from tricorne.plans.joins import with_size_bound, lookup_join
from tricorne.plans.materialize import frees_scratch, materialize, shuffle_cleanup
from tricorne.sources.task_files import open_for_reading, publishing

DAMAGED = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_TASK = 128 << 20
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
# Output columns that map directly to a WARC header field.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "page-id",
}
_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "payload": pa.binary(),
    }
)

Batches = Iterable[pa.RecordBatch]


@frees_scratch
def write_warc(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    revisit_bytes: int = 1000,
    compress: bool = True,
    content_type: str = "text/html; charset=utf-8",
) -> DataFrame:
    """Write one WARC record per row to a new folder, and return ``file_name, records`` for each archive.

    Payloads of at least ``revisit_bytes`` are deduplicated: the row with the largest id is written as a ``response``,
    and the others as ``revisit`` records that refer to it and have no payload. Smaller payloads are always responses.

    The payload may be text or binary, of any length; null is treated as empty. A null or empty URL is written as
    ``about:invalid``, and spaces and control characters in a URL are percent-encoded. A null id sorts before all
    others and cannot be referenced. Duplicate rows produce duplicate records. Empty input produces no files.
    """
    spark = pages.sparkSession
    output_folder = create_output_folder(spark, folder)
    content = coalesce(col(payload).cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col(page_id).cast("bigint").alias("page_id"),
        to_valid_text(url).alias("url"),
        content.alias("payload"),
        # Files with colliding SHA-1 digests do circulate on the web, so deduplicate on a stronger hash.
        with_size_bound(unhex(sha2(content, 256)), "identity", 32),
    )
    duplicates = materialize(
        hashed_pages.where(octet_length("payload") >= revisit_bytes)
        .groupBy("identity")
        .agg(*aliased_exprs(original_id="max(page_id)", count="count(*)"))
        .where("count > 1")
    )
    joined = lookup_join(
        hashed_pages,
        duplicates.df,
        ["identity"],
        "left",
        table_size=duplicates.rows,
        key_counts=duplicates.df,
    )
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_archive,
        folder=output_folder.uri,
        captured_at=now,
        content_type=content_type,
        compress=compress,
    )
    with shuffle_cleanup(spark):
        return materialize(
            joined.mapInArrow(write_partition, "file_name STRING, records BIGINT")
        ).df


@frees_scratch
def read_warc(spark: SparkSession, path: str, split_bytes: int = 4 << 20) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files from a folder, glob or single path, producing one row per record.

    Returns ``path, offset, record_type, record_id, refers_to_record, url, captured_at, page_id, payload``. Missing
    fields are null. If a file's record chain breaks, one row of type ``damaged`` reports the offset. The rest of that
    file is skipped, since its records cannot be distinguished from payload data. An empty file has no records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    files = files.selectExpr("_metadata.file_path AS path", "length AS size").where(
        "size > 0"
    )
    splits = materialize(
        files.selectExpr(
            "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start"
        ),
        largest="coalesce(max(size), 1)",
    )
    target_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        splits.rows * split_bytes // _BYTES_PER_TASK,
    )
    num_partitions = max(1, min(splits.rows, target_partitions))

    entries = splits.df.where("start = 0").withColumnRenamed("start", "offset")
    if (splits_per_file := math.ceil(splits.metrics["largest"] / split_bytes)) > 1:
        scan_partition = partial(_find_candidates, split_bytes=split_bytes)
        schema = (
            "path STRING, size BIGINT, offset BIGINT, successor BIGINT, exit BIGINT"
        )
        candidates = materialize(
            splits.df.repartition(num_partitions).mapInArrow(scan_partition, schema)
        )
        entries = _resolve_split_entries(entries, candidates.df, splits_per_file)

    read_partition = partial(_read_records, split_bytes=split_bytes)
    records = entries.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS)
    )
    column_types = {"captured_at": "timestamp", "page_id": "bigint"}
    return records.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


@frees_scratch
def describe_payloads(records: DataFrame) -> DataFrame:
    """Replace the payload in ``read_warc`` output with ``payload_bytes`` and the hex SHA-1 ``payload_digest``.

    A revisit takes both values from the response it refers to, along with that response's page id as ``refers_to``.
    All three are null if the response is not in ``records``.
    """
    metadata_cols = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    metadata_df = materialize(records.withColumns(metadata_cols).drop("payload")).df
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        metadata_df.where(~is_revisit)
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.max(struct(*metadata_cols, col("page_id").alias("refers_to"))).alias(
                "original"
            )
        )
        .select("refers_to_record", "original.*")
    )
    revisits = lookup_join(
        metadata_df.where(is_revisit).drop(*metadata_cols),
        originals,
        ["refers_to_record"],
        "left",
    )
    return metadata_df.where(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )


def _resolve_split_entries(
    file_starts: DataFrame, candidates: DataFrame, splits_per_file: int
) -> DataFrame:
    """Return ``path, size, offset`` for the first real record of each split, using pointer jumping.

    After round k, ``reachable`` holds the first ``2**k`` entries of each chain and every jump spans ``2**k`` entries.
    """
    join_keys = ["path", "size", "offset"]
    split_exits = candidates.where("exit < size").select(*join_keys, "exit")
    entries = (
        split_exits.selectExpr("path", "size", "exit AS offset")
        .unionByName(file_starts)
        .distinct()
    )
    reachable = file_starts
    jumps = split_exits.join(entries, join_keys, "left_semi")
    for _ in range(math.ceil(math.log2(splits_per_file))):
        jumps = materialize(jumps).df
        next_entries = jumps.join(reachable, join_keys, "left_semi").selectExpr(
            "path", "size", "exit AS offset"
        )
        reachable = materialize(reachable.unionByName(next_entries)).df
        first_jump = jumps.withColumnRenamed("exit", "stop")
        second_jump = jumps.withColumnRenamed("offset", "stop")
        jumps = first_jump.join(second_jump, ["path", "size", "stop"]).drop("stop")
    return reachable


def _find_candidates(splits: Batches, split_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record with its ``successor`` and the ``exit`` where its chain leaves the split, if any."""
    for split in chain.from_iterable(batch.to_pylist() for batch in splits):
        path = split["path"]
        size = split["size"]
        split_end = split["start"] + split_bytes
        with open_for_reading(path) as file:
            candidates = list(
                WarcArchive(file, size, path.endswith(".gz")).candidates(
                    split["start"], split_end
                )
            )
        if not candidates:
            continue
        offsets, successors = np.array(candidates).T
        next_idx = np.searchsorted(offsets[:-1], successors)
        tail_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            tail_idx = tail_idx[tail_idx]
        exits = pa.array(successors[tail_idx], mask=successors[tail_idx] < split_end)
        columns = [
            pa.repeat(path, len(candidates)),
            pa.repeat(size, len(candidates)),
            offsets,
            successors,
            exits,
        ]
        yield pa.record_batch(columns, ["path", "size", "offset", "successor", "exit"])


def _read_records(entries: Batches, split_bytes: int) -> Iterator[pa.RecordBatch]:
    """Read records sequentially from each verified entry offset to the end of its split."""
    for entry in chain.from_iterable(batch.to_pylist() for batch in entries):
        path = entry["path"]
        offset = entry["offset"]
        rows = []
        split_end = min(entry["size"], (offset // split_bytes + 1) * split_bytes)
        with open_for_reading(path) as file:
            archive, buffered_bytes = (
                WarcArchive(file, entry["size"], path.endswith(".gz")),
                0,
            )
            while offset < split_end:
                record = archive.record_at(offset)
                rows.append({"path": path, "offset": offset, **_record_to_row(record)})
                offset, buffered_bytes = (
                    (record.successor, buffered_bytes + len(record.block))
                    if record
                    else (split_end, buffered_bytes)
                )
                if buffered_bytes >= split_bytes or offset >= split_end:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, buffered_bytes = [], 0


def _record_to_row(record: WarcRecord | None) -> dict[str, object]:
    if record is None:
        return {"record_type": DAMAGED}
    return {
        name: record.fields.get(field) for name, field in _HEADER_COLUMNS.items()
    } | {"payload": record.payload()}


def _write_archive(
    batches: Batches, folder: str, captured_at: str, content_type: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in slice_batches(batches))
    if (first_page := next(pages, None)) is None:
        return
    file_name = (
        f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
    )
    record_count = 0
    with publishing(folder, file_name) as file:
        for page in chain([first_page], pages):
            file.write(
                format_record(
                    *_build_page_record(page, captured_at, content_type), compress
                )
            )
            record_count += 1
    yield pa.record_batch({"file_name": [file_name], "records": [record_count]})


def _build_page_record(
    page: dict, captured_at: str, content_type: str
) -> tuple[dict[str, object], bytes]:
    """Return the header fields and content block of a page's WARC record."""

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['identity'].hex() + str(page_id)).urn}>"

    payload = page["payload"]
    is_revisit = page["original_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), page["url"]
        )
        or "about:invalid",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return fields, http_headers.encode() + (b"" if is_revisit else payload)
