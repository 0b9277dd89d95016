"""Read and write individual WARC (ISO 28500) records, either uncompressed or as one gzip member per record."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):[ \t]*(.*)\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_HTTP_HEADERS_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class WarcRecord(NamedTuple):
    """A parsed record: header ``fields`` keyed by lowercase name, content ``block``, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    def payload(self) -> bytes:
        """Return the content block without any HTTP headers. Transfer and content encodings are not decoded."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        match = _HTTP_HEADERS_END_PATTERN.search(self.block)
        return self.block[match.end() :] if match else b""


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize one record, omitting header fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = header + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


class WarcArchive:
    """Random-access reader for the records of an open WARC file."""

    def __init__(self, file: BinaryIO, size: int, is_compressed: bool):
        self._file = io.BufferedReader(file, 1 << 20)
        self._size = size
        self._is_compressed = is_compressed

    def candidates(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each complete record that starts in a byte range.

        May include false positives: data inside a payload that also parses as a record.
        """
        magic = _GZIP_MAGIC if self._is_compressed else _PLAIN_MAGIC
        self._file.seek(start)
        for match in re.finditer(
            re.escape(magic), self._file.read(stop - start + len(magic) - 1)
        ):
            if record := self.record_at(start + match.start(), with_block=False):
                yield start + match.start(), record.successor

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Parse the record at ``offset``, or return ``None`` if no complete record starts there."""
        self._file.seek(offset)
        gzip_reader = _GzipMemberReader(self._file) if self._is_compressed else None
        stream = io.BufferedReader(gzip_reader, 1 << 16) if gzip_reader else self._file
        try:
            fields = _read_header_fields(stream)
            if not _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
                return None
            remaining, chunks = int(fields["content-length"]), []
            if not gzip_reader and stream.tell() + remaining > self._size:
                return None
            if gzip_reader or with_block:
                while remaining and (chunk := stream.read(min(remaining, 1 << 20))):
                    remaining -= len(chunk)
                    chunks += [chunk] if with_block else []
            else:
                stream.seek(remaining, io.SEEK_CUR)
            if (
                stream.read(len(_BLANK_LINE)) != _BLANK_LINE
                or gzip_reader
                and stream.read(1)
            ):
                return None
        except (zlib.error, EOFError):
            return None
        return WarcRecord(
            fields,
            b"".join(chunks),
            gzip_reader.end() if gzip_reader else stream.tell(),
        )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse a record's header fields. Return an empty dict if the header is malformed."""
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return {}
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].decode(errors="replace").rstrip(" \t")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".lstrip(" ")
            )
        else:
            return {}
    return fields


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses the single gzip member starting at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4096)
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise EOFError
        return 0

    def end(self) -> int:
        return self._file.tell() - len(self._inflater.unused_data)
