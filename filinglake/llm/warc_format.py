"""Encode WARC 1.1 records (ISO 28500), one per gzip member, and read them from any offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
STORED_BLOCK_BYTES = 65_535

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid gzip member containing complete WARC records."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its gzip member offset, header fields (lowercase names) and content block."""

    offset: int
    fields: dict[str, str]
    block: bytes

    def head_and_payload(self) -> tuple[str | None, bytes]:
        """Return the HTTP status line and headers (None for non-HTTP blocks) and the payload."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, self.block
        head, _, payload = self.block.partition(_BLANK_LINE)
        return head.decode("latin-1"), payload


def encode_gzip_member(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode one record as a gzip member. Field values must not contain line breaks."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header + block + _BLANK_LINE, level, _GZIP)


class ArchiveReader:
    """A buffered reader for an open WARC archive of `size` bytes."""

    def __init__(self, file: pa.NativeFile, size: int) -> None:
        self._file, self._size = file, size
        self._buffer, self._buffered_from = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records whose gzip member starts in `[start, stop)`, even if it ends later.

        Ranges that partition the file yield each record exactly once. A range that reads a member
        also checks that the next range will accept the following one, so corruption is never
        silently skipped.
        """
        offset = self._first_member(start, stop) if start else 0
        if offset is None:
            return
        while offset < stop:
            records, offset = self._member(offset)
            yield from records
        self._check_chain(offset)

    def _first_member(self, start: int, stop: int) -> int | None:
        while start < stop:
            window = self._read(start, _INFLATE_BYTES + len(GZIP_MAGIC) - 1)
            if (magic_index := window.find(GZIP_MAGIC)) < 0:
                start += _INFLATE_BYTES
            elif (start := start + magic_index) < stop:
                try:
                    self._check_chain(start)
                    return start
                except CorruptArchiveError:
                    start += 1
        return None

    def _check_chain(self, offset: int) -> None:
        """Validate consecutive members until EOF or until they span more than a stored block.

        The magic bytes can occur by chance, and a payload may be a nested archive whose members are
        stored verbatim. A chain of nested members cannot extend past the end of its stored block.
        """
        check_until = min(offset + STORED_BLOCK_BYTES + 1, self._size)
        while offset < check_until:
            _, offset = self._member(offset)

    def _member(self, offset: int) -> tuple[list[Record], int]:
        """Decode the gzip member at `offset` and return its records and end offset."""
        decompressor = zlib.decompressobj(_GZIP)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            if not (chunk := self._read(position, _INFLATE_BYTES)):
                raise CorruptArchiveError(f"the member at byte {offset} is cut off")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no valid gzip member at byte {offset}"
                ) from error
            if not b"WARC/".startswith(content[:5]):
                raise CorruptArchiveError(f"no WARC record at byte {offset}")
            position += len(chunk) - len(decompressor.unused_data)
        return list(_parse_records(bytes(content), offset)), position

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self._size - offset)
        if not 0 <= offset - self._buffered_from <= len(self._buffer) - count:
            self._buffer, self._buffered_from = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        start = offset - self._buffered_from
        return self._buffer[start : start + count]


def _parse_records(content: bytes, offset: int) -> Iterator[Record]:
    position = 0
    while position < len(content):
        version = _VERSION.match(content, position)
        header_end = content.find(_BLANK_LINE, position)
        if not version or header_end < 0:
            raise CorruptArchiveError(f"no WARC header in the member at byte {offset}")
        header = content[version.end() : header_end].decode(errors="replace")
        unfolded = header.replace("\r\n ", " ").replace("\r\n\t", " ")
        pairs = (line.partition(":") for line in unfolded.split("\r\n"))
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        length = fields.get("content-length", "")
        block_start = header_end + len(_BLANK_LINE)
        if "warc-type" not in fields or not length.isdecimal():
            raise CorruptArchiveError(
                f"the record at byte {offset} lacks its type or length"
            )
        block_end = block_start + int(length)
        if not content.startswith(_BLANK_LINE, block_end):
            raise CorruptArchiveError(
                f"the record at byte {offset} does not have its stated length"
            )
        yield Record(offset, fields, content[block_start:block_end])
        position = block_end + len(_BLANK_LINE)
