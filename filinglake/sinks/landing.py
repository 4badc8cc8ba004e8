"""Write elements to the landing zone as JSON files.

All datasets are written in one pass, each to a new `landing=<name>_<UTC time>` partition under
`<root>/dataset=<name>/layout=<layout>/`. Landed files are immutable.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from filinglake.functions.expressions import aliased_exprs, literal, aliased_columns

ARRAY_BYTES = 16 * 2**20


def land_ndjson(
    elements_df: DataFrame, root: str, landed_at: datetime.datetime | None = None
) -> None:
    """Write each `element` as one NDJSON line, partitioned by `dataset`.

    The files are uncompressed so that they remain splittable.
    """
    _build_writer(
        elements_df.selectExpr("dataset", "to_json(element) AS value"),
        "ndjson",
        landed_at,
    ).text(root)


def land_arrays(
    elements_df: DataFrame,
    root: str,
    landed_at: datetime.datetime | None = None,
    array_bytes: int = ARRAY_BYTES,
    order_by: Sequence[str] = (),
) -> None:
    """Write the `element`s of each `dataset` as gzip files containing one JSON array each.

    The files are not splittable, so uncompressed size is capped at `array_bytes` plus one element.
    Elements are hashed into one bucket per core by the first `order_by` column, or else by their
    JSON text. Each bucket is sorted and split when its cumulative size passes a multiple of
    `array_bytes`.
    """
    num_buckets = elements_df.sparkSession.sparkContext.defaultParallelism
    sort_columns = [*order_by, "text"]
    bucketed_df = elements_df.selectExpr(
        "dataset", *order_by, "to_json(element) AS text"
    ).selectExpr(
        "*",
        f"pmod(xxhash64({sort_columns[0]}), {num_buckets}) AS lane",
        "octet_length(text) + 1 AS size",
    )
    bucket_window = f"PARTITION BY dataset, lane ORDER BY {', '.join(sort_columns)} ROWS UNBOUNDED PRECEDING"
    chunked_df = bucketed_df.selectExpr(
        "*", f"(sum(size) OVER ({bucket_window}) - size) DIV {array_bytes} AS file_no"
    )
    items_expr = f"sort_array(collect_list(struct({', '.join(sort_columns)}))).text"
    arrays_df = chunked_df.groupBy("dataset", "lane", "file_no").agg(
        *aliased_columns(value=f"concat('[', array_join({items_expr}, ','), ']')")
    )
    writer = _build_writer(arrays_df.select("dataset", "value"), "array", landed_at)
    writer.option("maxRecordsPerFile", 1).text(root, compression="gzip")


def _build_writer(
    df: DataFrame, layout: str, landed_at: datetime.datetime | None
) -> DataFrameWriter:
    landed_at_utc = (landed_at or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    partition_exprs = aliased_exprs(
        layout=literal(layout),
        landing=f"concat(dataset, '_{landed_at_utc:%Y%m%dT%H%M%S.%f}Z')",
    )
    # The partitions are new, so nothing is overwritten. Dynamic overwrite moves each one into
    # place when it is complete and allows concurrent writers under the same root.
    return (
        df.selectExpr("*", *partition_exprs)
        .write.partitionBy("dataset", "layout", "landing")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
