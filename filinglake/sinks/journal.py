"""Write-ahead journal that stages merged rows before they overwrite a table's partitions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filinglake.workspace import hadoop_path, path_exists


class Journal:
    """A Parquet staging folder next to the table, committed once Spark writes `_SUCCESS`."""

    def __init__(self, spark: SparkSession, table_location: str):
        self.spark = spark
        self.folder = f"{table_location.rstrip('/')}.pending"

    def is_pending(self) -> bool:
        """Return whether a committed journal exists that may not be fully applied to the table."""
        return path_exists(self.spark, f"{self.folder}/_SUCCESS")

    def read(self, schema: StructType) -> DataFrame:
        """Read the staged rows with the given schema."""
        return self.spark.read.schema(schema).parquet(self.folder)

    @contextmanager
    def holding(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage `df` and yield the copy. It is deleted on success and stays pending on failure."""
        self._write(df, mark=True)
        yield self.read(df.schema)
        file_system, journal_path = hadoop_path(self.spark, self.folder)
        file_system.delete(journal_path, True)

    def void(self) -> None:
        """Discard any pending rows."""
        if self.is_pending():
            self._write(self.spark.range(0), mark=False)

    def _write(self, df: DataFrame, mark: bool) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark
        )
        writer.parquet(self.folder, mode="overwrite")
