"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.sources.tables import table_path
from filinglake.workspace import hadoop_path

# Below this many bytes per core, a table may have too few input partitions to use every core.
REPARTITION_THRESHOLD_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `embeddings`, `pages` or `conversations` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is a single small file."""
    docs = read_corpus_table(spark, data_dir, "documents")
    file_system, path = hadoop_path(spark, table_path(data_dir, "documents"))
    status = file_system.getFileStatus(path)
    num_cores = spark.sparkContext.defaultParallelism
    is_single_small_file = (
        status.isFile() and status.getLen() < num_cores * REPARTITION_THRESHOLD_BYTES
    )
    return docs.repartition(num_cores) if is_single_small_file else docs
