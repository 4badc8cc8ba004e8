"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage consumes the previous stage's output. All but the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm import bpe
from filinglake.llm.language_id import filter_by_language_score
from filinglake.llm.mixing import mix_sources
from filinglake.llm.queries import train_language_model
from filinglake.llm.simhash import drop_near_duplicates
from filinglake.llm.substring_dedup import remove_duplicate_spans
from filinglake.llm.tables import read_documents
from filinglake.llm.tasks import shuffles_released
from filinglake.llm.tokenizing import tokenizer_path
from filinglake.workspace import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no dominant language known to the model."""
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of 20 or more words, dropping any documents this empties."""
    deduped = remove_duplicate_spans(docs, min_words=20).where(
        "n_removed < n_words OR n_removed = 0"
    )
    updated_doc = F.col("original").withField("text", F.col("kept_text"))
    updated_doc = updated_doc.withField("n_chars", F.length("kept_text").cast("long"))
    row = F.when(F.col("n_removed") > 0, updated_doc).otherwise(F.col("original"))
    return deduped.select(row.alias("row")).select("row.*")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return mix_sources(docs).select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each sampled document's token IDs and the SHA-256 digest of the decoded text."""
    tokens = bpe.round_trip(F.col("text"), tokenizer_path()).alias("tokens")
    return docs.select("doc_id", "lang", "source", tokens).selectExpr(
        "doc_id",
        "lang",
        "source",
        "BIGINT(size(tokens.ids)) AS n_tokens",
        "tokens.ids AS ids",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each in the shared directory."""
    docs = read_documents(spark, sf_dir)
    materialized = []
    for _, stage in STAGES:
        with shuffles_released(spark):
            docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs
