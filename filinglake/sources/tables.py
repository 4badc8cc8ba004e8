"""Readers for raw Parquet tables in a data directory and for catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.datasets import RAW_TABLE_SCHEMAS
from filinglake.functions.expressions import quoted
from filinglake.workspace import hadoop_path

# Schema of Spark's `binaryFile` source. Files are only listed unless `content` is selected.
FILE_STATUS_COLUMNS = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def refresh_and_read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a catalog table, so writes from streams or other sessions are visible."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before parsing.

    JSON compresses so well that even one small file can be expensive to parse. A scan with enough
    splits for at least half of the cores, as any large scan has, is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if _has_few_splits(df, num_cores) else df


def repartitioned_relation(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a SQL FROM item for a view that parses a raw table. Files are listed on every read.

    A single-file table is repartitioned as in `repartition_for_parsing`. A directory is never
    repartitioned, because it may grow after the view is created.
    """
    file_system, path = hadoop_path(spark, table_path(data_dir, name))
    relation = f"parquet.{quoted(path.toString())}"
    num_cores = spark.sparkContext.defaultParallelism
    if file_system.isFile(path) and _has_few_splits(
        read_table(spark, data_dir, name), num_cores
    ):
        return f"(SELECT /*+ REPARTITION({num_cores}) */ * FROM {relation})"
    return relation


def _has_few_splits(df: DataFrame, num_cores: int) -> bool:
    return df.rdd.getNumPartitions() < num_cores / 2
