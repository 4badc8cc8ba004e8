"""Synthetic test documents and reference implementations of logic shared by several operators."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLES = ["documents", "embeddings", "pages", "conversations"]
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc variant node root whole copy original spans cut found row block lot n_tokens ids
    start place digest vector page payload _salt count bucket weight""".split()

# Synthetic texts covering unusual whitespace, scripts, combining marks and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  Leading and trailing  \n",
    "no break em　wide\x85next\x1cfile",
    "ΟΔΟΣ İstanbul STRAßE ǅ é ́a ﬁ Ⅻ ½ ²",
    "日本語のテキスト 한국어 👩‍👩‍👧 \U0001f600",
    "it's they'RE 'S ''s don't 12345 3.14 a_b-c",
    "nul\x00byte ﻿mark �",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|><|endoftext|> <|startof",
    "a" * 3001 + " " + "!" * 700 + " " + "ab" * 500,
]


def create_df(spark, rows, schema, num_partitions=3):
    """Create a DataFrame from tuples and repartition it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def create_texts_df(spark, texts):
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def generate_text(seed, num_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def find_connected_components(num_nodes, edges):
    """For each node in `range(num_nodes)`, return the smallest node ID in its component."""
    roots, changed = list(range(num_nodes)), True
    while changed:
        changed = False
        for src, dst in edges:
            if roots[src] != roots[dst]:
                roots[src] = roots[dst] = min(roots[src], roots[dst])
                changed = True
    return roots


def assert_matches_corpus_sql(actual_df, folder, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert Counter(map(tuple, actual_df.collect())) == Counter(expected.fetchall())
