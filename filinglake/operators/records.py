"""Parse JSON elements into typed table columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from filinglake.functions.dates import format_batch_id
from filinglake.functions.documents import (
    field_value,
    field_values,
    record_to_map,
    unwrap_record,
)
from filinglake.functions.expressions import (
    aliased_exprs,
    let_expr,
    pushdown_barrier,
    is_in,
    literal,
    aliased_columns,
    sanitize_identifier,
    quoted,
)

# Candidate types for schema inference, narrowest first, with the condition under which a `value`
# of variant type `kind` casts to each without loss. Anything else falls back to string.
_LOSSLESS_CAST_CONDITIONS = {
    "bigint": "kind = 'BIGINT'",
    "double": f"""CASE left(kind, 3)
        WHEN 'BIG' THEN BIGINT(value) BETWEEN {-(2**53)} AND {2**53}
        WHEN 'DEC' THEN kind RLIKE r'\\((1[0-5]|[0-9]),'
        WHEN 'DOU' THEN abs(DOUBLE(value)) < DOUBLE('inf')
        ELSE false END""",
}


def unwrap_records(elements: DataFrame, element_col: str = "element") -> DataFrame:
    """Add a `record` variant column containing each element with any envelope removed."""
    return elements.selectExpr(
        "*", f"{pushdown_barrier(unwrap_record(element_col))} AS record"
    )


def column_name(field: str) -> str:
    """Return the lowercase column name for a JSON field.

    Column names are case-insensitive but field names are not, so any name outside the API's
    uppercase convention gets a checksum. This prevents `cert` from colliding with `CERT`.
    """
    return sanitize_identifier(field, usual="[A-Z][A-Z0-9_]{0,99}")


def records_to_table(
    records: DataFrame,
    fields: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the `keep` expressions, followed by a typed column for each of `fields` in `record`.

    If `fields` is omitted, the schema is inferred in an extra pass over the records.
    """
    if fields is None:
        fields = infer_fields(records, record_shape())
    shared_exprs, field_exprs = field_values("record", fields)
    column_exprs = {column_name(field): expr for field, expr in field_exprs.items()}
    return records.selectExpr("*", *shared_exprs).selectExpr(
        *keep, *aliased_exprs(**column_exprs)
    )


def record_shape(known_fields: Iterable[str] = ()) -> str:
    """Return SQL listing the `name` and compatible types (`fits`) of each field in `record`.

    The result is null for a non-object. `fits` is null for JSON nulls and for `known_fields`,
    whose values are not inspected.
    """
    type_checks = (
        "struct("
        + ", ".join(
            f"{condition} AS {name}"
            for name, condition in _LOSSLESS_CAST_CONDITIONS.items()
        )
        + ")"
    )
    type_checks = let_expr(
        "kind", "schema_of_variant(value)", f"IF(kind = 'VOID', NULL, {type_checks})"
    )
    check_lambda = (
        f"(name, value) -> IF({is_in('name', known_fields)}, NULL, {type_checks})"
    )
    return f"map_entries(transform_values({record_to_map('record')}, {check_lambda}))"


def infer_fields(
    df: DataFrame, shape_expr: str, declared_types: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Infer a mapping of field names to types from a `record_shape` expression, sorted by name.

    `declared_types` take precedence; other fields get a type that can hold all of their values.
    Every field becomes a column, so all field names are collected to the driver without a limit.
    """
    type_cases = " ".join(
        f"WHEN bool_and(fits.{name}) THEN '{name}'"
        for name in _LOSSLESS_CAST_CONDITIONS
    )
    grouped_fields = df.selectExpr(f"inline({shape_expr}) AS (name, fits)").groupBy(
        "name"
    )
    inferred_types = grouped_fields.agg(
        *aliased_columns(sql_type=f"CASE {type_cases} ELSE 'string' END")
    ).collect()
    return {
        name: (declared_types or {}).get(name, sql_type)
        for name, sql_type in sorted(inferred_types)
    }


def cast_failures(record: str, fields: Mapping[str, str]) -> str:
    """Return SQL mapping each field that failed to cast to its raw text, or null if none did."""
    map_entries = [
        f"{literal(name)}, IF({quoted(column_name(name))} IS NULL,"
        f" {field_value(record, name, 'string')}, NULL)"
        for name, sql_type in fields.items()
        if sql_type != "string"
    ]
    raw_values = f"CAST(map({', '.join(map_entries)}) AS MAP<STRING, STRING>)"
    failures = f"map_filter({raw_values}, (name, text) -> text IS NOT NULL)"
    return let_expr("found", failures, "IF(size(found) > 0, found, NULL)")


def add_batch_metadata(
    df: DataFrame,
    source: str | None = None,
    at: str = "current_timestamp()",
    prefix: str = "",
) -> DataFrame:
    """Add the ingestion timestamp `at`, plus the source tag and batch ID if `source` is given."""
    metadata = {"ingested_at": at}
    if source is not None:
        metadata |= {"source": literal(source), "batch_id": format_batch_id(at)}
    return df.selectExpr(
        "*", *aliased_exprs(**{prefix + name: expr for name, expr in metadata.items()})
    )
