from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filinglake.llm import token_files
from filinglake.llm.token_files import as_id_array, read_token_files, write_token_files
from filinglake.llm.tokenizing import WORD_BPE_FILE, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)


def test_pack_values_uses_minimum_bytes_and_round_trips():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1], "<u4")
    control, data = token_files.pack_values(values)
    assert control.tolist() == [0b01_01_00_00, 0b11_11_10_10]
    assert len(data) == 20
    assert (token_files.unpack_values(control, data) == values).all()


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_BPE_FILE, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_token_files_round_trip_all_rows_in_order(spark, tmp_path, name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    output_dir = tmp_path / "with space"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(80)),
    ]
    rows = [(-(2**62), "first"), *enumerate(texts), (500, "twice"), (500, "twice")]
    rows += [(2**62, "huge"), (2**62 + 1, "id"), (None, "last")]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string")
    )
    files_df = write_token_files(
        docs_df, str(output_dir), tokenizer_path(name), end_id, file_tokens=8_000
    )

    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    stored_df = read_token_files(spark, str(output_dir)).withColumn(
        "ids", as_id_array(F.col("ids"))
    )
    assert list(map(tuple, stored_df.orderBy("start").collect())) == [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert {row.file: row.n_bytes for row in files_df.collect()} == {
        path.name: path.stat().st_size for path in output_dir.iterdir()
    }
    token_counts = Counter(token_id for ids in ids_per_doc for token_id in ids)
    ids_by_rank = np.fromfile(
        max(output_dir.iterdir()),
        "<u4",
        len(token_counts),
        offset=token_files.HEADER_DTYPE.itemsize,
    )
    assert ids_by_rank.tolist() == sorted(
        token_counts, key=lambda token_id: (-token_counts[token_id], token_id)
    )


def test_rejects_non_empty_output_dir_and_truncated_files(spark, tmp_path):
    docs_df = create_texts_df(spark, ["some words"])
    write_token_files(docs_df, str(tmp_path), tokenizer_path(), 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_path(), 2)
    (path,) = tmp_path.iterdir()
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="not a whole token file"):
        read_token_files(spark, str(tmp_path)).collect()
