"""Shared helpers for streaming jobs: file sources, checkpointing and state store settings."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from filinglake.datasets import RAW_TABLE_SCHEMAS
from filinglake.sinks.tables import database_folder
from filinglake.sources.tables import FILE_STATUS_COLUMNS
from filinglake.workspace import ensure_folder, hadoop_path

# A backlog is processed in batches of roughly this size, each committed separately.
BYTES_PER_BATCH = 256 * 2**30

STREAM_SETTINGS = {
    # State never expires here, so it is kept on disk rather than on the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Documents are read back whole, so variant shredding would only add overhead.
    "spark.sql.variant.writeShredding.enabled": "false",
    # Every batch re-lists its tables' report date partitions, which are too few to justify a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# Settings for streams that read only file names and sizes and never open the files.
LISTING_SETTINGS = {
    # The default would launch one task per 32 files, each of which reports back to the driver.
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.ignoreDataLocality": "true",
}

# After listing a batch's files, Spark looks each one up again, by default in a job that returns
# every status to the driver. That only helps where lookups are slow, and on these they are fast.
FAST_LISTING_SCHEMES = ("file", "hdfs", "viewfs")
DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
}


def create_file_stream_reader(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> DataStreamReader:
    """Create a stream reader with no effective file age limit. Spark's default is one week."""
    reader = _create_stream_session(spark, defaults or {}).readStream
    return reader.options(maxFileAge="365000d", maxBytesPerTrigger=BYTES_PER_BATCH)


def read_file_stream(spark: SparkSession, root: str, subpath: str = "") -> DataFrame:
    """Stream the `path` (relative to `root`) and `file_size` of new files under `root/subpath`.

    A zero-byte file triggers a batch but produces no row.
    """
    _, root_path = hadoop_path(spark, root)
    depth = root_path.depth()
    has_fast_listing = root_path.toUri().getScheme() in FAST_LISTING_SCHEMES
    settings = LISTING_SETTINGS | (DRIVER_LISTING_SETTINGS if has_fast_listing else {})
    reader = (
        create_file_stream_reader(spark, settings)
        .format("binaryFile")
        .schema(FILE_STATUS_COLUMNS)
    )
    return reader.load(f"{root}/{subpath}", recursiveFileLookup=True).selectExpr(
        f"regexp_replace(path, '^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/', '') AS path",
        "length AS file_size",
    )


def read_filing_stream(
    spark: SparkSession, inbox: str, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream bronze filings from Parquet files that arrive anywhere under `inbox`.

    `defaults` are settings for this stream, applied unless they are already set on `spark`.
    """
    ensure_folder(spark, inbox)
    reader = create_file_stream_reader(spark, defaults).schema(
        RAW_TABLE_SCHEMAS["financials"]
    )
    return reader.parquet(inbox, recursiveFileLookup=True)


def run_stream(
    stream: DataFrame,
    database: str,
    checkpoint_name: str,
    every: str | None,
    on_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that calls `on_batch` with each batch's new or updated rows and its batch ID.

    Without `every`, block until all available data is processed; otherwise return immediately.
    The checkpoint is stored in the database directory, so it has the same lifetime as the tables.
    """
    spark = stream.sparkSession
    checkpoint_path = (
        f"{database_folder(spark, database)}/_checkpoints/{checkpoint_name}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(on_batch)
    )
    query = writer.start(checkpointLocation=checkpoint_path)
    if not every:
        query.awaitTermination()
    return query


def _create_stream_session(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a session for one stream, with the caller's settings overriding the defaults.

    The caller's session is never modified, so streams can be started from multiple threads.
    """
    parallelism = str(max(spark.sparkContext.defaultParallelism, 8))
    # By default, Spark would look up a batch's files with one task per file.
    base_settings = STREAM_SETTINGS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        # Every batch commits every state partition, so more than one per core only adds overhead.
        base_settings["spark.sql.shuffle.partitions"] = parallelism
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in (base_settings | dict(defaults) | spark.conf.getAll).items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session
