"""Executor-side file I/O, for formats and file names that Spark's built-in writers cannot produce."""

import os
import sys
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute URI to an Arrow file system and a path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}:{rest}")


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def publishing(
    folder_uri: str, name: str, modified_millis: int | None = None
) -> Iterator[pa.NativeFile]:
    """Yield a temporary output file and rename it to ``name`` on success. A retried task overwrites the file.

    ``modified_millis`` sets the modification time, but only on locally mounted file systems.
    """
    fs, folder = resolve_uri(folder_uri)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        if modified_millis is not None and isinstance(fs, LocalFileSystem):
            os.utime(temp_path, ns=(modified_millis * 1_000_000,) * 2)
        fs.move(temp_path, f"{folder}/{name}")
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
