"""Load each NDJSON file exactly once into its dataset's table, with one column per field.

Tables are append-only, so a column's type never changes. The type of an undeclared field is
inferred from the first batch with values for it: number or boolean if more than half of the values
have that type, and string otherwise. A later value that cannot be cast to the column's type is
stored as null, and its text is preserved in the row's `_misfits` map.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filinglake.datasets import DATASET_FIELDS, FIELD_TYPES
from filinglake.functions.documents import (
    field_value,
    json_type,
    record_to_map,
    uppercase_field_names,
)
from filinglake.functions.expressions import (
    aliased_exprs,
    pushdown_barrier,
    literal,
    aliased_columns,
    sanitize_identifier,
    quoted,
    stack_expr,
)
from filinglake.operators.records import column_name, cast_failures, records_to_table
from filinglake.operators.unions import union_with_labels
from filinglake.reporting import warn_rows
from filinglake.sinks.tables import (
    add_missing_columns,
    ensure_table,
    overwrite_partitions,
    set_properties,
    table_names,
    table_property,
)
from filinglake.sources.landing import (
    Delivery,
    MalformedFileError,
    Census,
    ndjson_folder_glob,
)
from filinglake.sources.tables import refresh_and_read_table
from filinglake.streaming.runner import read_file_stream, run_stream
from filinglake.workspace import ensure_folder, release, run_concurrently

# Optional field that a producer can add to a line to identify the run that fetched it.
RUN_ID_COLUMN = "_run_id"

METADATA_COLUMNS = {
    RUN_ID_COLUMN: "bigint",
    "_source_file": "string",
    "_loaded_at": "timestamp_ltz",
    "_misfits": "map<string, string>",
    "_load_no": "bigint",
}

KIND_BY_SQL_TYPE = {"double": "number", "boolean": "boolean", "string": "text"}

_DATASET_PROPERTY = "filinglake.dataset"


def load_ndjson_columns(
    spark: SparkSession,
    root: str,
    database: str,
    dataset: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a dataset's new files under the landing directory `root` to the table named after it.

    The table starts with the dataset's declared fields. Any other field is added as soon as it
    appears, using the type another dataset declares for it, if any, or else the inferred type
    (string if all values are null). A malformed file fails the load before anything is written.
    """
    table = _ensure_dataset_table(
        spark, database, dataset, DATASET_FIELDS.get(dataset, {})
    )
    ensure_folder(spark, f"{root}/dataset={dataset}/layout=ndjson")

    def load_batch(new_files: DataFrame, load_no: int) -> None:
        delivery = Delivery.of(root, new_files, listing=None)
        profile = delivery.census(_json_types("record"))
        if malformed_file := profile.malformed_files.first():
            raise MalformedFileError(
                f"malformed files, such as {malformed_file.source_file}"
            )
        inferred_types = _infer_majority_types(profile).get(dataset, {})
        inferred_types.pop(RUN_ID_COLUMN, None)
        field_types = {
            field: FIELD_TYPES.get(field, dtype or "string")
            for field, dtype in inferred_types.items()
        }
        _write_load_partition(
            delivery.records(delivery.files), table, field_types, load_no
        )
        release(delivery.files, profile.tally)

    file_stream = read_file_stream(spark, root, ndjson_folder_glob(dataset))
    return run_stream(file_stream, database, dataset, every, load_batch)


def load_inferred_columns(
    spark: SparkSession,
    root: str,
    database: str,
    listing: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the new NDJSON files of all datasets to their tables, using only inferred schemas.

    Field names are case-insensitive, and a column is added once its field has a non-null value.
    Malformed files are skipped with a warning.
    """
    ensure_folder(spark, root)

    def load_batch(new_files: DataFrame, load_no: int) -> None:
        delivery = Delivery.of(root, new_files, listing)
        profile = delivery.census(_json_types(uppercase_field_names("record")))
        warn_rows(
            "Malformed files that were left out",
            profile.malformed_files.select("source_file"),
        )

        def append_dataset(
            dataset: str, inferred_types: Mapping[str, str | None]
        ) -> None:
            table = _ensure_dataset_table(new_files.sparkSession, database, dataset, {})
            records = delivery.records(
                profile.sound_files.where(f"dataset = {literal(dataset)}")
            )
            records = records.selectExpr(
                "* EXCEPT (record)",
                f"{pushdown_barrier(uppercase_field_names('record'))} AS record",
            )
            _write_load_partition(
                records,
                table,
                {name: dtype for name, dtype in inferred_types.items() if dtype},
                load_no,
            )

        dataset_types = _infer_majority_types(profile).items()
        run_concurrently(
            new_files.sparkSession,
            *(partial(append_dataset, *entry) for entry in dataset_types),
        )
        release(delivery.files, profile.tally)

    file_stream = read_file_stream(spark, root, ndjson_folder_glob())
    return run_stream(file_stream, database, "inferred_columns", every, load_batch)


def summarize_inferred_fields(spark: SparkSession, database: str) -> DataFrame:
    """Return the type, value counts, cast failures and sum of each `load_inferred_columns` field."""
    columns = (
        "field",
        "kind",
        "row_count",
        "filled_count",
        "misfit_count",
        "number_total",
    )
    empty_summary = spark.range(0).selectExpr(
        stack_expr({"": ["''", "0L", "0L", "0L", "0D"]}, columns)
    )
    summaries = {"": empty_summary}
    for table in (f"{database}.{name}" for name in table_names(spark, database)):
        dataset = table_property(spark, table, _DATASET_PROPERTY)
        df = refresh_and_read_table(spark, table)
        if dataset is None or not (field_types := _stored_field_types(df)):
            continue
        aggregates = {
            field: [
                literal(KIND_BY_SQL_TYPE.get(sql_type, "number")),
                "count(*)",
                f"count({quoted(column_name(field))})",
                f"count(_misfits[{literal(field)}])",
                (
                    f"sum({quoted(column_name(field))})"
                    if sql_type == "double"
                    else "DOUBLE(NULL)"
                ),
            ]
            for field, sql_type in field_types.items()
        }
        summaries[dataset] = df.selectExpr(stack_expr(aggregates, columns))
    return union_with_labels(summaries, "dataset")


def _json_types(record_expr: str) -> str:
    entry_expr = f"struct(field.key AS name, {json_type('field.value')} AS json_type)"
    return (
        f"transform(map_entries({record_to_map(record_expr)}), field -> {entry_expr})"
    )


def _infer_majority_types(profile: Census) -> dict[str, dict[str, str | None]]:
    """Infer each field's SQL type per dataset by majority vote, or None if all values are null."""
    non_null_count = "sum(IF(json_type = 'null', 0, records))"
    sql_type_expr = f"""CASE
        WHEN 2 * sum(IF(json_type = 'number', records, 0)) > {non_null_count} THEN 'double'
        WHEN 2 * sum(IF(json_type = 'boolean', records, 0)) > {non_null_count} THEN 'boolean'
        WHEN {non_null_count} > 0 THEN 'string' END"""
    fields = profile.sound_shapes.selectExpr(
        "dataset", "records", "inline_outer(shape)"
    )
    typed_fields = fields.groupBy("dataset", "name").agg(
        *aliased_columns(sql_type=sql_type_expr)
    )
    types_by_dataset: dict[str, dict[str, str | None]] = {}
    for dataset, name, dtype in typed_fields.collect():
        types_by_dataset.setdefault(dataset, {}).update(
            {} if name is None else {name: dtype}
        )
    return types_by_dataset


def _ensure_dataset_table(
    spark: SparkSession, database: str, dataset: str, declared_types: Mapping[str, str]
) -> str:
    table = f"{database}.{sanitize_identifier(dataset)}"
    ensure_table(spark, table, METADATA_COLUMNS, ["_load_no"])
    set_properties(spark, table, {_DATASET_PROPERTY: dataset})
    _add_fields(spark, table, declared_types)
    return table


def _add_fields(
    spark: SparkSession, table: str, field_types: Mapping[str, str]
) -> None:
    """Add a column for each missing field, with the original field name as the column comment."""
    columns = {column_name(field): sql_type for field, sql_type in field_types.items()}
    add_missing_columns(spark, table, columns, comments=dict(zip(columns, field_types)))


def _stored_field_types(df: DataFrame) -> dict[str, str]:
    return {
        column.metadata.get(
            "comment", column.name.upper()
        ): column.dataType.simpleString()
        for column in df.schema
        if column.name not in METADATA_COLUMNS
    }


def _write_load_partition(
    records: DataFrame, table: str, field_types: Mapping[str, str], load_no: int
) -> None:
    """Add any new fields in `field_types` to the table schema, then write the load's partition."""
    spark = records.sparkSession
    _add_fields(spark, table, dict(sorted(field_types.items())))
    stored_types = _stored_field_types(refresh_and_read_table(spark, table))
    target_types = {
        field: sql_type
        for field, sql_type in stored_types.items()
        if field in field_types
    }
    metadata_exprs = aliased_exprs(
        **{RUN_ID_COLUMN: field_value("element", RUN_ID_COLUMN, "bigint")},
        _source_file="source_file",
        _loaded_at="current_timestamp()",
        _load_no=f"{load_no}L",
    )
    df = records_to_table(
        records, target_types, keep=[*metadata_exprs, "record AS _record"]
    )
    df = df.selectExpr(
        "*", f"{cast_failures('_record', target_types)} AS _misfits"
    ).drop("_record")
    overwrite_partitions(df, table)
