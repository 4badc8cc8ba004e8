"""Read and write whole files from Spark tasks, on any file system that PyArrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from filinglake.sources.files import resolve
from filinglake.workspace import hadoop_path


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create an output directory and return its full path. Raise if it is not empty."""
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if file_system.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    return path.toString()


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List matching files recursively, with `path`, `length` and `content` (read only if used)."""
    reader = spark.read.format("binaryFile")
    return reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve(location)
    return file_system.open_input_file(path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, and rename the file to `name` on success.

    A failed task leaves at most a hidden temporary file, which readers skip, and its retry commits
    to the same final name.
    """
    file_system, path = resolve(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
