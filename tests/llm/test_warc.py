import gzip
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from filinglake.llm.warc import PLACEHOLDER_URL, read_pages, read_records, write_pages
from filinglake.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    encode_gzip_member,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def make_resource_record(block, level=6):
    return encode_gzip_member({"WARC-Type": "resource"}, block, level)


def read_in_splits(content, split_bytes):
    return [
        record.block
        for start in range(0, len(content), split_bytes)
        for record in ArchiveReader(pa.BufferReader(content), len(content)).records(
            start, min(start + split_bytes, len(content))
        )
    ]


def test_reads_each_record_once_for_any_split_size():
    blocks = [
        b"",
        b"one\r\n\r\nWARC/1.1\r\n",
        GZIP_MAGIC * 9,
        gzip.compress(b"WARC/1.1\r\n"),
    ]
    blocks += [make_resource_record(b"inner") * 3, b"last"]
    content = b"".join(make_resource_record(block, level=0) for block in blocks)
    for split_bytes in [*range(1, 40), len(content)]:
        assert read_in_splits(content, split_bytes) == blocks


def test_nested_archive_members_are_not_read_as_records():
    rng = random.Random(0)
    nested_archive = b"".join(
        make_resource_record(rng.randbytes(2_000)) for _ in range(100)
    )
    blocks = [b"before", nested_archive, rng.randbytes(1_500_000), b"after"]
    content = b"".join(make_resource_record(block, level=0) for block in blocks)
    assert read_in_splits(content, 30_011) == blocks


@pytest.mark.parametrize("split_bytes", [50, 97, 10_000])
def test_corrupt_member_always_raises(split_bytes):
    members = [make_resource_record(b"record %d" % index) for index in range(8)]
    for index, member in enumerate(members):
        # Deliberately corrupted: missing magic byte, truncated member, invalid checksum.
        for corrupted in (member[1:], member[:-9], member[:-8] + bytes(8)):
            with pytest.raises(CorruptArchiveError):
                read_in_splits(
                    b"".join([*members[:index], corrupted, *members[index + 1 :]]),
                    split_bytes,
                )


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    output_dir = tmp_path / "100% odd"
    rows = [
        (n, f"http://a.example/{n}", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 400_000)])
    ]
    rows += [(n, "http://b.example/", large_html) for n in (20, 20, 22, 22, None)]
    rows += [
        (30, None, small_html),
        (31, "http://c.example/a b\r\nWARC-Type: forged", small_html),
    ]
    files = write_pages(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)), str(output_dir)
    ).collect()
    assert sum(file.n_records for file in files) == len(rows)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1")
        for path in output_dir.iterdir()
    )

    pages = (
        read_pages(spark, str(output_dir), split_bytes=100_000)
        .orderBy("page_id")
        .collect()
    )
    revisits = [page for page in pages if page.record_type == "revisit"]
    assert [
        (page.page_id, page.refers_to, page.payload_bytes) for page in revisits
    ] == [(page_id, 22, 1_000) for page_id in (None, 20, 20)]
    assert [(page.page_id, page.html) for page in pages if page not in revisits] == [
        (page_id, html or "") for page_id, _, html in rows if page_id not in (None, 20)
    ]
    assert [page.url for page in pages[-2:]] == [
        PLACEHOLDER_URL,
        "http://c.example/a%20b%0D%0AWARC-Type:%20forged",
    ]

    headers = [row.fields for row in read_records(spark, str(output_dir)).collect()]
    digests = {
        fields["warc-record-id"]: fields["warc-payload-digest"] for fields in headers
    }
    for fields in headers:
        if fields["warc-type"] == "revisit":
            assert digests[fields["warc-refers-to"]] == fields["warc-payload-digest"]


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: two\r\n lines\r\n"
    record += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "one-member.warc.gz").write_bytes(gzip.compress(2 * record))
    (tmp_path / "empty.warc.gz").touch()
    rows = read_records(spark, str(tmp_path), split_bytes=16).collect()
    assert [(row.record_type, row.fields["note"], row.payload) for row in rows] == 2 * [
        ("warcinfo", "two lines", b"hi")
    ]
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-3])
    with pytest.raises(
        PythonException, match="cut.warc.gz: the member at byte 0 is cut off"
    ):
        read_records(spark, str(tmp_path)).collect()
