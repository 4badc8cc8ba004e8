"""Read folders of uncompressed or gzipped JSON files.

A file in the `ndjson` layout has one object per line, and one in the `array` layout is a single
array. A file with any malformed content yields no rows, so a truncated upload is never partially
loaded. All readers and audits validate the raw text with the same rule, `file_elements`.

Files in a landing folder are stored under `<dataset>/<layout>/`, or under the Hive-style
`dataset=<dataset>/layout=<layout>/` that the landing sinks write.

Rows include the lineage columns `file_id`, `source_file`, `dataset` and `loaded_at`. By default
these are derived from the file path and the current time. If the sender provides a manifest
(`listing`, with a relative `path`, `file_id`, `file_name`, `dataset` and `landed_at`), they are
taken from it instead.

Lineage and validation results are resolved in a table with one row per file, which then drives
the reads. Lines are never joined back to their file, so a large file cannot cause join skew.
"""

import datetime
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.dates import to_utc_ntz
from filinglake.functions.documents import (
    allow_duplicate_keys,
    is_blank,
    object_array_or_null,
    parse_strict_json,
    parse_strict_json_array,
)
from filinglake.functions.expressions import (
    aliased_exprs,
    pushdown_barrier,
    literal,
    aliased_columns,
)
from filinglake.operators.records import (
    infer_fields,
    record_shape,
    records_to_table,
    unwrap_records,
)
from filinglake.reporting import warn_rows
from filinglake.sources import files
from filinglake.workspace import (
    hadoop_path,
    materialize,
    materialize_with_metrics,
    release,
)

# Pickle the readers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(files)

LINEAGE_COLUMNS = ("file_id", "source_file", "dataset", "loaded_at")
FILE_COLUMNS = ("path", "file_size", "layout", *LINEAGE_COLUMNS)

# Target input size per task. Uncompressed NDJSON files are also split at this size.
SPLIT_BYTES = 64 << 20
# Opening a file costs about as much as reading this many bytes.
OPEN_BYTES = 64 << 10


class MalformedFileError(ValueError):
    """Raised when a strict load encounters a malformed file."""


@dataclass(frozen=True)
class ScanResult:
    """The rows from a folder's valid files, and the lineage of its malformed files."""

    rows: DataFrame
    malformed_files: DataFrame


def ndjson_folder_glob(dataset: str | None = None) -> str:
    """Return a glob, relative to a landing folder, for the NDJSON folders of one or all datasets."""
    dataset_glob = f"{{{dataset},dataset={dataset}}}" if dataset else "*"
    return dataset_glob + "/{ndjson,layout=ndjson}"


def folder_name(level: int, partition_column: str) -> str:
    """Return SQL for the folder at 1-based `level` of `path`, without `<partition_column>=`."""
    return f"substring_index(split_part(path, '/', {level}), '{partition_column}=', -1)"


def file_elements(layout: str, content: str, name: str) -> str:
    """Return SQL that parses a file's text into an array of variants, or null if it is malformed.

    NDJSON can also be passed in chunks of whole lines. The file is malformed if any chunk is.
    """
    lines = rf"filter(split({content}, r'\r?\n'), line -> NOT {is_blank('line')})"
    objects = object_array_or_null(
        f"transform({lines}, line -> {parse_strict_json('line', name=name)})"
    )
    return (
        f"CASE {layout} WHEN 'array' THEN {parse_strict_json_array(content, name)}"
        f" WHEN 'ndjson' THEN {objects} END"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative `path` and `file_size` of every file under `folder`, including empty ones.

    A single task lists down to the per-landing folders, which are then listed in parallel.
    """
    expand = partial(
        files.expand_folders, root=hadoop_path(spark, folder)[1].toString()
    )
    schema = "path string, file_size bigint"
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "BIGINT(NULL) AS file_size"
    )
    landings_df = root_df.mapInArrow(partial(expand, levels=3), schema)
    partitioned_df = landings_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return partitioned_df.mapInArrow(partial(expand, levels=None), schema)


@dataclass(frozen=True)
class Delivery:
    """A materialized index (FILE_COLUMNS) of files under `root`, and the number of read tasks."""

    root: str
    files: DataFrame
    tasks: int

    @classmethod
    def of(
        cls,
        root: str,
        files_df: DataFrame,
        listing: DataFrame | None,
        layout: str | None = None,
    ) -> "Delivery":
        """Build a delivery from `files_df`, adding lineage. `layout` defaults to the folder's."""
        spark = files_df.sparkSession
        allow_duplicate_keys(spark)
        layout_expr = literal(layout) if layout else folder_name(2, "layout")
        lineage_df = _with_lineage(
            files_df.selectExpr("*", f"{layout_expr} AS layout"), listing
        )
        materialized_df, metrics = materialize_with_metrics(
            lineage_df, work=f"coalesce(sum(file_size + {OPEN_BYTES}), 0)"
        )
        min_tasks = min(
            metrics["work"] // OPEN_BYTES, spark.sparkContext.defaultParallelism
        )
        num_tasks = max(math.ceil(metrics["work"] / SPLIT_BYTES), min_tasks, 1)
        return cls(hadoop_path(spark, root)[1].toString(), materialized_df, num_tasks)

    def parts(self, files_df: DataFrame) -> DataFrame:
        """Read the given files into one row per `text` chunk, with its offset in `part_start`."""
        by_line = "layout = 'ndjson'"
        split_size = (
            f"IF({by_line} AND NOT endswith(path, '.gz'), {SPLIT_BYTES}L, {2**62}L)"
        )
        splits_df = files_df.selectExpr(
            *FILE_COLUMNS,
            f"explode(sequence(0L, greatest(file_size - 1, 0L), {split_size})) AS split_start",
        ).selectExpr(
            "*",
            *aliased_exprs(by_line=by_line, split_end=f"split_start + {split_size}"),
        )
        chunks_df = splits_df.repartition(self.tasks).mapInArrow(
            partial(files.read_splits, root=self.root),
            f"{splits_df.schema.toDDL()}, part_start bigint, text binary",
        )
        return chunks_df.selectExpr(*FILE_COLUMNS, "part_start", "STRING(text) AS text")

    def parsed(self, files_df: DataFrame) -> DataFrame:
        """Parse each chunk from `parts` into an `elements` array, or null if it is malformed."""
        elements_expr = pushdown_barrier(file_elements("layout", "text", "source_file"))
        return self.parts(files_df).selectExpr(
            *FILE_COLUMNS, "part_start", f"{elements_expr} AS elements"
        )

    def records(self, files_df: DataFrame) -> DataFrame:
        """Return one row per `element` in the given files, with its unwrapped `record`."""
        elements_df = self.parsed(files_df).selectExpr(
            *FILE_COLUMNS, "explode(elements) AS element"
        )
        return unwrap_records(elements_df)

    def verdicts(self) -> DataFrame:
        """Return each file with its count of `elements`, which is null if the file is malformed."""
        sizes_df = self.parsed(self.files).selectExpr(
            *FILE_COLUMNS, "array_size(elements) AS size"
        )
        total_expr = "IF(count(size) = count(*), sum(size), NULL)"
        return sizes_df.groupBy(*FILE_COLUMNS).agg(
            *aliased_columns(elements=total_expr)
        )

    def census(self, shape: str) -> "Census":
        """Validate the files and count their records by the `shape` expression in a single pass."""
        elements_df = self.parsed(self.files).selectExpr(
            *FILE_COLUMNS,
            "elements IS NULL AS malformed",
            "explode_outer(elements) AS element",
        )
        grouped = unwrap_records(elements_df).groupBy(
            *FILE_COLUMNS, "malformed", *aliased_columns(shape=shape)
        )
        return Census(
            materialize(grouped.agg(*aliased_columns(records="count(*)"))), self.files
        )


@dataclass(frozen=True)
class Census:
    """A profile of `files`. `tally` holds the materialized `records` count per file and `shape`."""

    tally: DataFrame
    files: DataFrame

    @property
    def malformed_files(self) -> DataFrame:
        """The files that failed validation."""
        return self.tally.where("malformed").selectExpr(*FILE_COLUMNS)

    @property
    def sound_files(self) -> DataFrame:
        """The files that passed validation."""
        return self.files.join(self.malformed_files, "path", "left_anti")

    @property
    def sound_shapes(self) -> DataFrame:
        """The record counts per shape for the valid files."""
        return self.tally.join(self.malformed_files, "path", "left_anti")


def scan_ndjson(
    spark: SparkSession,
    folder: str,
    declared: Mapping[str, str] | None = None,
    listing: DataFrame | None = None,
) -> ScanResult:
    """Read a folder of NDJSON files into one table with a column for every field in any file.

    The `declared` fields come first, with their declared types. Other field types are inferred.
    Malformed files are skipped and logged as a warning.
    """
    declared = dict(declared or {})
    delivery = Delivery.of(folder, list_files(spark, folder), listing, "ndjson")
    profile = delivery.census(record_shape(declared))
    fields = declared | infer_fields(profile.sound_shapes, "shape", declared)
    rows = records_to_table(
        delivery.records(profile.sound_files), fields, keep=["source_file"]
    )
    return _log_malformed_and_build_scan(rows, profile.malformed_files)


def scan_arrays(
    spark: SparkSession,
    folder: str,
    strict: bool = False,
    listing: DataFrame | None = None,
) -> ScanResult:
    """Read a folder of JSON array files into one row per unflattened `element`, with `element_no`.

    Malformed files are skipped and logged as a warning. With `strict`, they fail the read instead.
    """
    delivery = Delivery.of(folder, list_files(spark, folder), listing, "array")
    on_malformed = (
        "raise_error(concat('malformed file: ', source_file))" if strict else "true"
    )
    # Materialize so that the report and the rows do not each parse every file. Rebalancing spreads
    # the elements of large files across partitions and coalesces those of small files.
    elements_df = materialize(
        delivery.parsed(delivery.files)
        .selectExpr("*", f"IF(elements IS NULL, {on_malformed}, false) AS malformed")
        .selectExpr(
            *LINEAGE_COLUMNS,
            "malformed",
            "posexplode_outer(elements) AS (element_no, element)",
        )
        .hint("rebalance")
    )
    release(delivery.files)
    rows = elements_df.where("element_no IS NOT NULL").drop("malformed")
    return _log_malformed_and_build_scan(rows, elements_df.where("malformed"))


def _with_lineage(files_df: DataFrame, listing: DataFrame | None) -> DataFrame:
    defaults = {
        "file_id": "BIGINT(NULL)",
        "source_file": "path",
        "dataset": folder_name(1, "dataset"),
        "loaded_at": to_utc_ntz(literal(datetime.datetime.now(datetime.UTC))),
    }
    if listing is None:
        return files_df.selectExpr("*", *aliased_exprs(**defaults))
    manifest_df = listing.selectExpr(
        "path",
        "file_id",
        "dataset",
        *aliased_exprs(source_file="file_name", loaded_at=to_utc_ntz("landed_at")),
    )
    lineage = {
        name: f"coalesce({name}, {default})" for name, default in defaults.items()
    }
    return files_df.join(manifest_df, "path", "left").selectExpr(
        *files_df.columns, *aliased_exprs(**lineage)
    )


def _log_malformed_and_build_scan(
    rows: DataFrame, malformed_df: DataFrame
) -> ScanResult:
    result = ScanResult(rows, malformed_df.selectExpr("file_id", "source_file"))
    warn_rows("Malformed files that were left out", result.malformed_files)
    return result
