"""Helpers for columnar arrays within a task, and their serialization into compressed *parcels* for shuffling.

Spark needs 12 bytes or more to shuffle a pair of IDs. A parcel, which is sorted and columnar, needs four or five.
"""

import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from tricorne.functions.edge_arrays import RecordBatches, chunk_batches, run_start_mask

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task reads its parcels in ascending order of ``turn``.
PARCEL_SCHEMA = "task INT, turn INT, parcel BINARY"
# Shorter arrays are not worth encoding.
_MIN_ENCODE_LENGTH = 32

Arrays = dict[str, np.ndarray]
# A (partition keys, rows) pair. Each row's key determines the task it is sent to.
RoutedRows = tuple[np.ndarray, Arrays]


def run_leg(
    batches: RecordBatches,
    step: Callable,
    chunk_rows: int | None,
    tasks: int,
    schema: pa.Schema | None,
) -> Iterator[pa.RecordBatch]:
    """Run a step on chunks of rows if ``chunk_rows`` is set, otherwise on deserialized parcels.

    The step yields rows matching ``schema`` if one is given, otherwise ``RoutedRows``, which are packed into parcels.
    """
    if chunk_rows:
        inputs = map(as_arrays, chunk_batches(batches, chunk_rows))
    else:
        inputs = (unpack(parcel) for batch in batches for parcel in batch["parcel"])
    for i, output in enumerate(step(inputs)):
        yield from (
            to_arrow_table(output, schema)
            if schema
            else _pack_by_task(*output, tasks, i > 0)
        ).to_batches(10_000)


def as_arrays(chunk: list[pa.RecordBatch]) -> Arrays:
    """Convert a chunk to NumPy columns, clearing it so the rows are not held in memory twice."""
    table = pa.Table.from_batches(chunk)
    chunk.clear()
    return {name: table[name].to_numpy() for name in table.column_names}


def to_arrow_table(rows: Arrays, schema: pa.Schema) -> pa.Table:
    return pa.table(
        {field.name: pa.array(rows[field.name]).cast(field.type) for field in schema}
    )


def concat_arrays(parts: Iterable[Arrays]) -> Arrays:
    """Concatenate arrays by column name."""
    columns = defaultdict(list)
    for part in parts:
        for name, values in part.items():
            columns[name].append(values)
    return {name: np.concatenate(columns.pop(name)) for name in list(columns)}


def concat_in_chunks(
    parcels: Iterable[Arrays], rows: float = math.inf
) -> Iterator[Arrays]:
    """Concatenate parcels into chunks of roughly ``rows`` rows, or into a single chunk by default."""
    remaining = iter(parcels)

    def next_chunk() -> Iterator[Arrays]:
        size = 0
        while size < rows and (parcel := next(remaining, None)):
            size += len(next(iter(parcel.values())))
            yield parcel

    return iter(lambda: concat_arrays(next_chunk()) or None, None)


def take(rows: Arrays, indexer: np.ndarray | slice) -> Arrays:
    return {name: values[indexer] for name, values in rows.items()}


def sort_arrays_by(rows: Arrays, *sort_cols: str) -> Arrays:
    return take(
        rows,
        (
            np.lexsort([rows[name] for name in sort_cols[::-1]])
            if sort_cols[1:]
            else np.argsort(rows[sort_cols[0]])
        ),
    )


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Return a 62-bit hash of each ID that is stable across processes."""
    return (pd.util.hash_array(ids) >> np.uint64(2)).view(np.int64)


def factorize_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the columns of the sorted distinct rows, and each input row's index into them."""
    uniques, codes = np.unique(columns[-1], return_inverse=True)
    if len(columns) == 1:
        return [uniques], codes
    prefix_uniques, prefix_codes = factorize_rows(*columns[:-1])
    keys, codes = np.unique(prefix_codes << 32 | codes, return_inverse=True)
    return [
        *(column[keys >> 32] for column in prefix_uniques),
        uniques[keys.astype(np.int32)],
    ], codes


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the values for each index in ``range(size)``."""
    sums = np.zeros(size, np.result_type(values, np.int64))
    np.add.at(sums, indices, values.astype(sums.dtype, copy=False))
    return sums


def any_value_by_index(
    indices: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Pick an arbitrary one of the values for each index in ``range(size)``."""
    result = np.zeros(size, values.dtype)
    result[indices] = values
    return result


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def pairs_within_runs(
    keys: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``i < j`` with equal keys, roughly ``chunk_size`` at a time. The keys must be sorted."""
    indices = np.arange(len(keys))
    pair_counts = np.searchsorted(keys, keys, "right") - indices - 1
    for chunk in np.split(
        indices,
        np.searchsorted(
            np.cumsum(pair_counts), np.arange(chunk_size, pair_counts.sum(), chunk_size)
        ),
    ):
        left = np.repeat(chunk, pair_counts[chunk])
        yield left, left + 1 + concat_aranges(pair_counts[chunk])


def serialize_arrays(arrays: Arrays) -> bytes:
    pickled = pickle.dumps(
        {name: _encode_array(values) for name, values in arrays.items()}, protocol=4
    )
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def unpack(packed: pa.BinaryScalar) -> Arrays:
    data = packed.as_buffer()
    encoded = pickle.loads(
        pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes()), "zstd")
    )
    return {
        name: _decode_array(*encoded_array) for name, encoded_array in encoded.items()
    }


def _pack_by_task(
    partition_keys: np.ndarray, rows: Arrays, tasks: int, is_later_chunk: bool
) -> pa.Table:
    task_ids = (partition_keys % tasks).astype(np.min_scalar_type(tasks))
    sizes = np.bincount(task_ids)
    sorted_rows = take(rows, np.argsort(task_ids, kind="stable"))
    ends = np.cumsum(sizes)
    nonempty_tasks = np.flatnonzero(sizes).astype(np.int32)
    parcels = pa.array(
        [
            serialize_arrays(take(sorted_rows, slice(ends[x] - sizes[x], ends[x])))
            for x in nonempty_tasks
        ],
        pa.binary(),
    )
    return pa.table(
        {
            "task": nonempty_tasks,
            "turn": np.full(len(nonempty_tasks), is_later_chunk, np.int32),
            "parcel": parcels,
        }
    )


def _encode_array(values: np.ndarray) -> tuple:
    """Losslessly encode an array to compress well: run-length or delta encoding where it helps, then byte-plane splitting."""
    if values.dtype.kind not in "biuf" or values.size < _MIN_ENCODE_LENGTH:
        return "plain", values
    if values.ndim > 1:
        return "rows", *map(_encode_array, values)
    values = np.ascontiguousarray(values)
    is_start = run_start_mask(values.view(f"u{values.itemsize}"))
    if 2 * np.count_nonzero(is_start) < len(values):
        starts = np.flatnonzero(is_start)
        return (
            "runs",
            _encode_array(values[starts]),
            _encode_array(np.diff(starts, append=len(values))),
        )
    if values.dtype.kind == "i" and (values[1:] >= values[:-1]).all():
        return "steps", _split_byte_planes(np.append(values[:1], np.diff(values)))
    return _split_byte_planes(values)


def _split_byte_planes(values: np.ndarray) -> tuple:
    width = values.itemsize
    raw_bytes = values.view(np.uint8)
    used_bits = np.bitwise_or.reduce(values.view(f"u{width}")).tobytes()
    planes = {
        offset: raw_bytes[offset::width].copy().tobytes()
        for offset in range(width)
        if used_bits[offset]
    }
    return "bytes", values.dtype.str, len(values), planes


def _decode_array(encoding: str, *parts) -> np.ndarray:
    if encoding == "plain":
        return parts[0]
    if encoding == "bytes":
        dtype, size, planes = parts
        values = np.zeros(size, dtype)
        for offset, plane in planes.items():
            values.view(np.uint8)[offset :: values.itemsize] = np.frombuffer(
                plane, np.uint8
            )
        return values
    decoded = [_decode_array(*part) for part in parts]
    if encoding == "steps":
        return np.cumsum(decoded[0], dtype=decoded[0].dtype)
    return np.repeat(*decoded) if encoding == "runs" else np.stack(decoded)
