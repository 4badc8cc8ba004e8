"""Helpers for running vectorized Python in Spark tasks with bounded batch sizes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm.arrays import run_offsets, batch_slices
from filinglake.workspace import hadoop_path, create_scratch_folder

# Target bytes of text per slice. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, so that slices of very short texts stay bounded too.
ROW_BYTES = 256

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship this package to the executors.

    Unless the session sets its own limit, Arrow batches are capped at a few slices. Each batch is
    copied several times, off-heap and in Python, and Spark's default allows 64 MiB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = (
            f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-tasks.zip"
        )
        file_system, path = hadoop_path(spark, zip_path)
        stream = file_system.create(path)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(path.toUri().toString())
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files when each job ends instead of on garbage collection.

    Use this for steps that materialize their output, so only one step's shuffle files are on disk.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def bounded_slices(*columns: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `budget` text bytes or list elements. Rows are never split."""
    row_sizes = ROW_BYTES
    for column in columns:
        length_func = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        row_sizes = (
            row_sizes + length_func(column).cast(pa.int64()).fill_null(0).to_numpy()
        )
    # Balance slice sizes to avoid a small final slice dominated by fixed overhead.
    target_size = row_sizes.sum() / max(round(row_sizes.sum() / budget), 1)
    return batch_slices(
        row_sizes, target_size + min(row_sizes.max(initial=0), budget // 4)
    )


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    budget: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to bounded slices of text or list columns.

    Other columns never leave the JVM. The UDF is marked nondeterministic only to prevent Spark
    from evaluating it a second time for a filter on its result.
    """

    def evaluate(*arrays: pa.Array) -> pa.Array:
        chunks = bounded_slices(*arrays, budget=budget)
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    prepare_session(SparkSession.active())
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(*columns)


def apply_arrow_iter_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column, budget: int
) -> Column:
    """Like `apply_arrow_udf`, but stream each slice's result. Use for output as large as the input."""

    def evaluate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk in bounded_slices(array, budget=budget):
                yield func(array[chunk])
                pa.default_memory_pool().release_unused()

    prepare_session(SparkSession.active())
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` after preparing the session for this package's functions."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Group rows by integer keys and apply `transform` to batches of complete groups.

    Batching amortizes the per-call overhead, which would dominate when most groups have two or
    three rows. Callers must ensure that group sizes are bounded.
    """

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, keys):
            yield from transform(batch)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *then_by)
    return map_batches(sorted_df, transform_partition, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group is split across batches."""
    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            last_group_start = run_offsets(*(pending[key].to_numpy() for key in keys))[
                -2
            ]
            if last_group_start:
                yield pending[:last_group_start]
            batch = pa.concat_batches([pending[last_group_start:], batch])
        pending = batch
    if pending is not None:
        yield pending
