"""Binary token files for training, with ids ranked by frequency and encoded in one to four bytes.

Each id is stored as its frequency rank in the corpus, so the 256 most frequent ids take one byte.
Byte lengths are stored separately from the data, two bits each (Stream VByte; Lemire et al., 2018),
so a reader can locate every data byte with a table lookup on the control bytes.

Files are little-endian and self-contained. The layout is: a header (HEADER_DTYPE), a four-byte id
for each rank, one entry per document (ENTRY_DTYPE), the control bytes, and the data bytes. Each
document is padded to a multiple of four ranks, so it starts on a control byte boundary. Reading the
files in name order yields the corpus in ascending `doc_id` order.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm import arrays
from filinglake.llm.files import create_output_dir, list_files, new_file
from filinglake.llm.ordering import range_prefix_sums, with_id_range
from filinglake.llm.tasks import (
    bounded_slices,
    apply_arrow_udf,
    map_batches,
    apply_arrow_iter_udf,
)
from filinglake.llm.tokenizing import library_encoder, broadcast_tokenizer
from filinglake.workspace import materialize, release

FILE_MAGIC = b"RANKVB01"
HEADER_DTYPE = np.dtype(
    [("magic", "S8"), ("start", "<i8"), ("documents", "<i8"), ("ranks", "<i8")]
)
ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
TOKENS_PER_FILE = 1 << 24
# Bytes of text tokenized at once. Large slices are faster, having relatively fewer distinct words.
SLICE_BYTES = 6 << 20

# For each control byte, which of the 16 bytes of its four values are stored.
_LENGTHS_BY_CONTROL_BYTE = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_MASKS_BY_CONTROL_BYTE = (np.arange(4) < _LENGTHS_BY_CONTROL_BYTE[:, :, None]).reshape(
    256, 16
)
_DECODE_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id`, and write the ids to a new or empty folder.

    Returns `file`, `start`, `n_documents`, `n_tokens` and `n_bytes` for each file. Files roll over
    at a document boundary on reaching `file_tokens`. Null or empty text is encoded as just `end_id`.
    Rows with duplicate ids are all written, ordered deterministically by content, and null ids sort
    last. Empty input produces no files. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = create_output_dir(spark, folder)
    tokenize = partial(
        _encode_texts, shared=broadcast_tokenizer(tokenizer_file), end_id=end_id
    )
    tokens = apply_arrow_iter_udf(
        tokenize, "n_tokens long, ids binary", F.col("text"), SLICE_BYTES
    )
    tiebreaker = (F.pmod(F.hash("text"), 2**20) / 2**20).alias("tie")
    tokenized_df = docs.select(
        F.col("doc_id").cast("long"), tiebreaker, tokens.alias("tokens")
    )
    tokenized_df = materialize(
        tokenized_df.select("doc_id", "tie", "tokens.*"), compression="zstd"
    )

    # The collected counts have at most one row per vocabulary id.
    id_counts = map_batches(
        tokenized_df.select("n_tokens", "ids"), _count_ids, "id long, uses long"
    )
    id_counts = id_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    by_rank = id_counts.sort_by([("uses", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()

    total_tokens = int(id_counts["uses"].to_numpy().sum())
    num_ranges = max(
        math.ceil(2 * total_tokens / file_tokens), spark.sparkContext.defaultParallelism
    )
    bucketed_df = with_id_range(tokenized_df, "doc_id", num_ranges, "tie")
    encoded_schema = f"{bucketed_df.drop('ids').schema.toDDL()}, coded binary"
    encoded_df = map_batches(
        bucketed_df, partial(_encode_ranks, by_rank=by_rank), encoded_schema
    )
    offset_in_range_sql = """coalesce(sum(n_tokens) OVER (
        PARTITION BY id_range ORDER BY doc_id NULLS LAST, tie, n_tokens, coded
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"""
    docs_with_offsets = encoded_df.repartitionById(
        num_ranges + 2, "id_range"
    ).selectExpr("*", f"{offset_in_range_sql} AS before")
    docs_with_offsets = docs_with_offsets.join(
        range_prefix_sums(bucketed_df, "n_tokens"), "id_range"
    ).selectExpr(
        *encoded_df.columns,
        "before_range + before AS start",
        f"before DIV {file_tokens} AS part",
    )

    def write_group(documents: pa.Table) -> pa.Table:
        return _write_file(documents, folder, by_rank)

    manifest_schema = (
        "file string, start long, n_documents long, n_tokens long, n_bytes long"
    )
    manifest_df = materialize(
        docs_with_offsets.groupBy("id_range", "part").applyInArrow(
            write_group, manifest_schema
        )
    )
    release(tokenized_df)
    return manifest_df


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for each document in a folder of token files.

    `start` is the document's token offset in the corpus. `ids` holds little-endian unsigned 32-bit
    integers, ready for `numpy.frombuffer`. Use `as_id_array` to convert it to a Spark array.
    """
    files_df = list_files(spark, folder, "*.tokens").select("path", "content")
    return map_batches(
        files_df, _read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def as_id_array(ids: Column) -> Column:
    """Convert the binary `ids` column from `read_token_files` to an array of longs."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = arrays.from_binary_array(packed)
        return arrays.to_list_array(data.view("<u4").astype(np.int64), offsets // 4)

    return apply_arrow_udf(unpack, "array<long>", ids)


def pack_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes. `len(values)` must be a multiple of four."""
    length_codes = (
        (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, values.view(np.uint8).compress(
        _MASKS_BY_CONTROL_BYTE.take(control, axis=0).ravel()
    )


def unpack_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes from `pack_values` into uint32 values."""
    values = np.zeros(16 * len(control), np.uint8)
    values[np.flatnonzero(_MASKS_BY_CONTROL_BYTE.take(control, axis=0))] = data
    return values.view("<u4")


def _encode_texts(texts: pa.Array, shared: Broadcast[str], end_id: int) -> pa.Array:
    """Tokenize each text and append `end_id`, packing ids as uint16 if all fit, else as uint32."""
    ids, offsets = arrays.from_list_array(library_encoder(shared.value)(texts))
    fits_uint16 = max(ids.max(initial=0), end_id) <= 0xFFFF
    ids = np.insert(ids.astype("<u2" if fits_uint16 else "<u4"), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    packed = arrays.to_binary_array(ids, offsets).cast(pa.binary())
    return arrays.to_struct_array(n_tokens=np.diff(offsets), ids=packed)


def _iter_token_id_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of the rows produced by `_encode_texts`, each with its token ids."""
    for batch in batches:
        for rows in (batch[chunk] for chunk in bounded_slices(batch["ids"])):
            data, offsets = arrays.from_binary_array(rows["ids"])
            bytes_per_id = np.diff(offsets) // rows["n_tokens"].to_numpy()
            run_bounds = arrays.run_offsets(bytes_per_id)
            for start, stop in zip(run_bounds, run_bounds[1:]):
                ids = data[offsets[start] : offsets[stop]].view(
                    f"<u{bytes_per_id[start]}"
                )
                yield rows[start:stop], ids


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for _, ids in _iter_token_id_slices(batches):
        previous_counts = counts
        counts = np.bincount(ids, minlength=len(counts))
        counts[: len(previous_counts)] += previous_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _encode_ranks(
    batches: Iterator[pa.RecordBatch], by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace each document's `ids` with `coded`: the control bytes, then data bytes, of its ranks."""
    id_to_rank = np.zeros(by_rank.max(initial=0) + 1, "<u4")
    id_to_rank[by_rank] = np.arange(len(by_rank))
    for rows, ids in _iter_token_id_slices(batches):
        lengths = rows["n_tokens"].to_numpy()
        padding_idx = np.repeat(np.cumsum(lengths), -lengths % 4)
        control, data = pack_values(np.insert(id_to_rank.take(ids), padding_idx, 0))
        control_offsets = arrays.lengths_to_offsets((lengths + 3) // 4)
        data_offsets = arrays.lengths_to_offsets(
            _LENGTHS_BY_CONTROL_BYTE.sum(axis=1).take(control)
        )[control_offsets]
        sections = arrays.to_binary_array(
            control, control_offsets
        ), arrays.to_binary_array(data, data_offsets)
        encoded = pc.binary_join_element_wise(
            *sections, pa.scalar(b"", pa.large_binary())
        )
        yield rows.drop_columns("ids").append_column("coded", encoded.cast(pa.binary()))


def _write_file(documents: pa.Table, folder: str, by_rank: np.ndarray) -> pa.Table:
    documents = documents.sort_by("start")
    start = documents["start"][0].as_py()
    lengths = documents["n_tokens"].to_numpy()
    encoded = documents["coded"].to_pylist()
    control_sizes = (lengths + 3) // 4
    entries = np.zeros(len(documents), ENTRY_DTYPE)
    entries["doc_id"] = documents["doc_id"].fill_null(0).to_numpy()
    entries["has_id"] = documents["doc_id"].is_valid().to_numpy()
    entries["n_tokens"], entries["n_bytes"] = (
        lengths,
        np.fromiter(map(len, encoded), int) - control_sizes,
    )
    file_name = f"{start:020d}.tokens"
    with new_file(folder, file_name) as stream:
        stream.write(
            np.array(
                (FILE_MAGIC, start, len(documents), len(by_rank)), HEADER_DTYPE
            ).tobytes()
        )
        stream.write(by_rank.astype("<u4").tobytes())
        stream.write(entries.tobytes())
        stream.write(
            b"".join(document[:size] for document, size in zip(encoded, control_sizes))
        )
        stream.write(
            b"".join(document[size:] for document, size in zip(encoded, control_sizes))
        )
        file_size = stream.tell()
    totals = {
        "n_documents": len(documents),
        "n_tokens": int(lengths.sum()),
        "n_bytes": file_size,
    }
    return pa.Table.from_pylist([{"file": file_name, "start": start} | totals])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                yield from _read_file(pa.BufferReader(content.as_buffer()))
            except ValueError as error:
                raise ValueError(
                    f"{path} is not a whole token file: {error}"
                ) from error


def _read_file(stream: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    def read_section(dtype: np.dtype | str, count: int) -> np.ndarray:
        return np.frombuffer(
            stream.read_buffer(count * np.dtype(dtype).itemsize), dtype, count
        )

    (header,) = read_section(HEADER_DTYPE, 1)
    if header["magic"] != FILE_MAGIC:
        raise ValueError("unknown format")
    by_rank = read_section("<u4", header["ranks"])
    entries = read_section(ENTRY_DTYPE, header["documents"])
    lengths = entries["n_tokens"].astype(np.int64)
    control_offsets = arrays.lengths_to_offsets((lengths + 3) // 4)
    data_offsets = arrays.lengths_to_offsets(entries["n_bytes"])
    control = read_section("u1", control_offsets[-1])
    data = read_section("u1", data_offsets[-1])
    token_offsets = header["start"] + arrays.lengths_to_offsets(lengths)
    for chunk in arrays.batch_slices(lengths, _DECODE_BATCH_TOKENS):
        chunk_lengths = lengths[chunk]
        start = chunk.start
        stop = chunk.stop
        encoded = (
            control[control_offsets[start] : control_offsets[stop]],
            data[data_offsets[start] : data_offsets[stop]],
        )
        padding_idx = arrays.concat_ranges(
            4 * (control_offsets[chunk] - control_offsets[start]) + chunk_lengths,
            -chunk_lengths % 4,
        )
        ranks = np.delete(unpack_values(*encoded), padding_idx)
        ids = arrays.to_binary_array(
            by_rank.take(ranks), arrays.lengths_to_offsets(chunk_lengths)
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"][chunk].copy(), mask=~entries["has_id"][chunk]
                ),
                "start": token_offsets[chunk],
                "n_tokens": lengths[chunk],
                "ids": ids.cast(pa.binary()),
            }
        )
