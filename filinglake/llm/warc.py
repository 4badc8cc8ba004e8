"""Write WARC archives with payload deduplication, and read them in parallel input splits.

Gzip is usually not splittable, but a WARC file is a series of small gzip members. Each task scans a
byte range for the gzip magic bytes, validates candidates by decoding them, and reads the records
that start inside the range. One huge archive is therefore read with the same parallelism as a
thousand small ones.
"""

import base64
import datetime
import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filinglake.llm.files import create_output_dir, list_files, new_file, open_file
from filinglake.llm.skew import with_group_aggregates
from filinglake.llm.tasks import SLICE_BYTES, bounded_slices, map_batches
from filinglake.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    Record,
    encode_gzip_member,
)
from filinglake.workspace import materialize, release

RECORD_SCHEMA = """path string, offset long, record_type string, fields map<string, string>,
    http_head string, payload binary"""
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
# Splits default to SPLIT_BYTES and shrink, down to MIN_SPLIT_BYTES, to avoid leaving cores idle.
SPLIT_BYTES = 64 << 20
MIN_SPLIT_BYTES = 256 << 10

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URL_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime.datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to an empty or new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is
    written as a response, and the others as revisits that refer to it. Null IDs sort lowest, and
    rows that tie for the largest ID are all responses. A null `html` is written as empty, a null
    `url` becomes `about:blank`, and whitespace in URLs is percent-encoded. Other columns are
    ignored. `level` is the gzip compression level.

    Returns `file`, `n_records` and `n_bytes` for each archive. Empty input produces no archives.
    """
    folder = create_output_dir(pages.sparkSession, folder)
    hashed_pages = pages.selectExpr(
        "BIGINT(page_id) AS page_id",
        f"coalesce(url, '{PLACEHOLDER_URL}') AS url",
        "BINARY(coalesce(html, '')) AS payload",
    ).selectExpr(
        "struct(page_id, unhex(sha1(payload)) AS digest) AS page", "url", "payload"
    )
    candidates = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page.*", "url"
        )
    )
    aggs = {"copies": "count(*)", "kept": "max(struct(page_id, url))"}
    duplicates = with_group_aggregates(
        candidates, "digest", "page_id", having="copies > 1", **aggs
    )
    revisits = duplicates.where("NOT page_id <=> kept.page_id").selectExpr(
        "struct(page_id, digest) AS page",
        "kept.page_id AS original_id",
        "kept.url AS original_url",
    )
    revisits = materialize(revisits.distinct())
    records = hashed_pages.join(revisits, "page", "left").selectExpr(
        "page.*", "* EXCEPT (page)"
    )
    timestamp = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    write = partial(
        _write_archive,
        folder=folder,
        date=f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        level=level,
    )
    files = materialize(
        map_batches(records, write, "file string, n_records long, n_bytes long")
    )
    release(candidates, revisits)
    return files


def read_records(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the `.warc.gz` files under `folder`, using RECORD_SCHEMA.

    `offset` is the byte offset of the record's gzip member, and `fields` holds its headers with
    lowercase names. For HTTP messages, `payload` is the raw body. Empty files yield no records, and
    a corrupt file raises an error with its path and the offset.
    """
    files = (
        list_files(spark, folder, "*.warc.gz")
        .select("path", "length")
        .where("length > 0")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 1
    cores = spark.sparkContext.defaultParallelism
    split_bytes = split_bytes or min(
        max(total_bytes // (4 * cores), MIN_SPLIT_BYTES), SPLIT_BYTES
    )
    num_tasks = min(
        math.ceil(total_bytes / split_bytes),
        max(math.ceil(total_bytes / SPLIT_BYTES), cores),
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    splits = splits.selectExpr("*", f"least(start + {split_bytes}, length) AS stop")
    read = partial(
        _read_splits, schema=to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    )
    return map_batches(
        splits.repartitionByRange(num_tasks, "path", "start"), read, RECORD_SCHEMA
    )


def read_pages(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the pages written by `write_pages`.

    Columns are `page_id`, `payload_bytes`, `payload_digest` (SHA-1 in hex), `record_type`,
    `refers_to`, `url` and `html`. A revisit has a null `html`; its size and digest are those of the
    page identified by `refers_to`.
    """
    is_response = "record_type = 'response'"
    return read_records(spark, folder, split_bytes).selectExpr(
        "BIGINT(fields['x-page-id']) AS page_id",
        f"IF({is_response}, length(payload), BIGINT(fields['x-payload-length'])) AS payload_bytes",
        f"IF({is_response}, sha1(payload), fields['x-payload-sha1']) AS payload_digest",
        "record_type",
        "BIGINT(fields['x-refers-to-page-id']) AS refers_to",
        "fields['warc-target-uri'] AS url",
        f"IF({is_response}, STRING(payload), NULL) AS html",
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition to its own archive file. A task retry overwrites the same file."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["payload"])
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    with new_file(folder, file_name) as stream:
        for count, page in enumerate(chain([first_page], pages), 1):
            stream.write(encode_gzip_member(*_build_record(date, **page), level))
        size = stream.tell()
    yield pa.record_batch(
        {"file": [file_name], "n_records": [count], "n_bytes": [size]}
    )


def _build_record(
    date: str,
    page_id: int | None,
    digest: bytes,
    url: str,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> tuple[dict[str, str], bytes]:
    """Build a page's WARC header fields and content block. `X-` fields are extensions."""
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["X-Page-ID"] = str(page_id)
    http_head = _HTTP_HEAD % len(payload)
    if original_id is None:
        return fields, http_head + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, original_url, digest),
        "WARC-Refers-To-Target-URI": _escape_url(original_url),
        "WARC-Refers-To-Date": date,
        "X-Refers-To-Page-ID": str(original_id),
        "X-Payload-Length": str(len(payload)),
        "X-Payload-SHA1": digest.hex(),
    }
    return fields | revisit_fields, http_head


def _record_id(page_id: int | None, url: str, digest: bytes) -> str:
    """Derive a deterministic ID so that a revisit can reference a record from another task."""
    page_hash = hashlib.sha1(f"{page_id} {url} ".encode() + digest).digest()
    return f"<{uuid.UUID(bytes=page_hash[:16], version=5).urn}>"


def _escape_url(url: str) -> str:
    return _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url)


def _read_splits(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for record in _read_split_records(**split):
            metadata = split["path"], record.offset, record.fields["warc-type"]
            rows.append((*metadata, record.fields, *record.head_and_payload()))
            if (
                size := size + len(record.block) + 100 * len(record.fields)
            ) >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema)
                rows, size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)


def _read_split_records(
    path: str, length: int, start: int, stop: int
) -> Iterator[Record]:
    with open_file(path) as file:
        try:
            yield from ArchiveReader(file, length).records(start, stop)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error
