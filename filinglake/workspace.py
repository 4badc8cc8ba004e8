"""Working storage in the cluster's shared folder, `spark.checkpoint.dir`.

Intermediate results are written there rather than kept on executors, so losing an executor
costs a task retry and nothing else.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from filinglake.functions.expressions import aliased_columns
from filinglake.session import is_local

# Maps each DataFrame returned by `materialize` to its backing directory.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the shared directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="filinglake-"))
    return context.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a directory, database or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{shared_root(spark)}/filinglake/{unique_name(prefix)}"


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and qualified Path for `path` on any storage Spark can access."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(jvm_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, qualified_path = hadoop_path(spark, path)
    return file_system.exists(qualified_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, folder = hadoop_path(spark, path)
    file_system.mkdirs(folder)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory under the shared root that is deleted when the application exits."""
    file_system, folder = hadoop_path(spark, unique_folder_path(spark, prefix))
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return folder.toString()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and return a DataFrame over the files, which are kept until it is
    released or the application exits.

    Besides truncating lineage, this gives Spark accurate size statistics: joins broadcast the
    result if it is under the broadcast threshold and shuffle it otherwise.
    """
    spark = rows.sparkSession
    path = unique_folder_path(spark, "step")
    rows.write.parquet(path, compression=compression)
    file_system, folder = hadoop_path(spark, path)
    file_system.deleteOnExit(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_FOLDERS[materialized_df] = path
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results. Call only once nothing depends on them."""
    for df in materialized_dfs:
        file_system, folder = hadoop_path(
            df.sparkSession, _MATERIALIZED_FOLDERS.pop(df)
        )
        file_system.delete(folder, True)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the given SQL aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *aliased_columns(**aggregates))
    )
    return materialized_df, observation.get


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of `rows` in the `spark` session, and delete it on exit."""
    path = unique_folder_path(spark, "step")
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        file_system, folder = hadoop_path(spark, path)
        file_system.delete(folder, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
