"""List files and read their exact bytes on executors, from any filesystem that PyArrow supports.

Spark's text reader is unsuitable for file validation: it skips empty files, strips the
byte-order mark, and does not report how the last line was terminated.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Lines are emitted in chunks of approximately this size.
PART_BYTES = 1 << 20


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    uri_match = re.fullmatch(r"([\w+.-]+):(?://([^/]*))?(.*)", location, re.DOTALL)
    scheme, authority, path = uri_match.groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )


def expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, levels: int | None
) -> Iterator[pa.RecordBatch]:
    """Replace each folder with its contents down to depth `levels`, or with all its files if None.

    Each entry has a `path` relative to `root` and a `file_size`, which is null for folders. As in
    Spark, hidden entries and in-progress copies are skipped.
    """
    store, base_path = resolve(root)

    def list_entries(folder: str, depth: int) -> Iterator[dict]:
        for file_info in store.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            if re.search(r"^\.|^_[^=]*$|\._COPYING_$", file_info.base_name):
                continue
            if file_info.is_file or depth == levels:
                yield {
                    "path": file_info.path[len(base_path) + 1 :],
                    "file_size": file_info.size,
                }
            else:
                yield from list_entries(file_info.path, depth + 1)

    for batch in batches:
        yield batch.filter(batch["file_size"].is_valid())
        for folder in batch["path"].filter(batch["file_size"].is_null()).to_pylist():
            entries = list(list_entries(f"{base_path}/{folder}".rstrip("/"), 1))
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def read_splits(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Read each split (`path`, `by_line`, `split_start`, `split_end`) into one row per text chunk.

    `part_start` is the chunk's offset in the decompressed file. If `by_line` is false, the whole
    file is one chunk. `text` is null if the gzip data is corrupt.
    """
    store, base_path = resolve(root)

    def build_batch(splits: pa.RecordBatch, chunks: list[tuple]) -> pa.RecordBatch:
        row_indices, offsets, texts = zip(*chunks)
        batch = splits.take(list(row_indices)).append_column(
            "part_start", pa.array(offsets, pa.int64())
        )
        return batch.append_column("text", pa.array(texts, pa.binary()))

    for splits in batches:
        chunks, buffered_bytes = [], 0
        split_specs = splits.select(
            ["path", "by_line", "split_start", "split_end"]
        ).to_pylist()
        for row_index, split in enumerate(split_specs):
            with _open_decompressed(
                store, f"{base_path}/{split.pop('path')}"
            ) as stream:
                for offset, text in _read_parts(stream, **split):
                    chunks.append((row_index, offset, text))
                    if (
                        buffered_bytes := buffered_bytes + len(text or b"")
                    ) >= PART_BYTES:
                        yield build_batch(splits, chunks)
                        chunks, buffered_bytes = [], 0
        if chunks:
            yield build_batch(splits, chunks)


@contextmanager
def _open_decompressed(store: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    with io.BufferedReader(store.open_input_file(path), 1 << 16) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb") if path.endswith(".gz") else stream
        )


def _read_parts(
    stream: BinaryIO, by_line: bool, split_start: int, split_end: int
) -> Iterator[tuple[int, bytes | None]]:
    """Yield the lines that start within the split, with line endings, in at least one chunk."""
    offset = 0
    try:
        if not by_line:
            yield offset, stream.read()
            return
        if split_start:
            offset = stream.seek(split_start - 1) + len(stream.readline())
        while True:
            text = stream.read(min(PART_BYTES, max(split_end - offset, 0)))
            if text and not text.endswith(b"\n"):
                text += stream.readline()
            yield offset, text
            if (offset := offset + len(text)) >= split_end or not stream.peek(1):
                return
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None
