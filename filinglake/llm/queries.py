"""Queries that run each operator on its full table in a data directory, with production settings.

For operators that produce texts or files, the query returns digests of the output so that two runs
can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm import bpe, language_id, warc
from filinglake.llm.chat import format_conversations
from filinglake.llm.embedding_dedup import find_near_duplicate_vectors
from filinglake.llm.mixing import mix_sources
from filinglake.llm.simhash import find_near_duplicate_groups
from filinglake.llm.substring_dedup import remove_duplicate_spans
from filinglake.llm.tables import read_corpus_table, read_documents
from filinglake.llm.token_files import read_token_files, write_token_files
from filinglake.llm.tokenizing import tokenizer_path
from filinglake.llm.words import WHITE_SPACE
from filinglake.workspace import create_scratch_folder

END_OF_DOCUMENT = 2
# Selects the third of the documents that is held out from language model training.
HOLDOUT_CONDITION = "crc32(STRING(doc_id)) % 3 <=> 1"


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant spans, skipping prefixes of other ones."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its group, and whether it is kept."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = bpe.round_trip(F.col("text"), tokenizer_path()).alias("tokens")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", tokens)
        .selectExpr(
            "doc_id",
            "BIGINT(size(tokens.ids)) AS n_tokens",
            "sha2(concat_ws(' ', CAST(tokens.ids AS ARRAY<STRING>)), 256) AS ids_sha256",
            "sha2(tokens.decoded, 256) AS decoded_sha256",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, radius=4
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix in which no source dominates or is excessively upsampled."""
    sampled = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), carry=["doc_id", "source"]
    )
    return sampled.select("original.*", *sampled.columns[1:])


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, size and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), folder, tokenizer_path(), END_OF_DOCUMENT
    )
    stored = read_token_files(spark, folder)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def train_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    return language_id.train(docs.where(f"NOT ({HOLDOUT_CONDITION})"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score, spans and holdout flag."""
    docs = read_documents(spark, data_dir)
    prediction = language_id.identify_language(
        F.col("text"), train_language_model(docs)
    )
    return docs.select("doc_id", prediction.alias("found")).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.spans",
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows; return each document's word counts and retained-text digest."""
    deduplicated = remove_duplicate_spans(read_documents(spark, data_dir), min_words=20)
    irregular_whitespace = rf"\x20[{WHITE_SPACE}]+|[\x09-\x0D][{WHITE_SPACE}]*"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), irregular_whitespace, " ")
    )
    return deduplicated.select(
        "original.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, and read back each record's type, size and digest."""
    folder = create_scratch_folder(spark, "archives")
    warc.write_pages(
        read_corpus_table(spark, data_dir, "pages"), folder, min_revisit_bytes=1_000
    )
    return warc.read_pages(spark, folder).drop("url", "html")
