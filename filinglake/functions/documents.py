"""Schemaless parsing of JSON documents into variants, tolerant of malformed input.

An *element* is an item of a page or array file, an NDJSON line or a stored document. The API
wraps most elements in an envelope: an element's *record* is its `data` member if that is an
object, and the element itself otherwise.
"""

import uuid
from collections.abc import Mapping
from itertools import batched

from pyspark.sql import SparkSession

from filinglake.functions.expressions import aliased_exprs, let_expr, literal, quoted
from filinglake.functions.numbers import finite_or_null

# Spark's parsers stop after the first value and ignore trailing content. To validate the entire
# input, parse it as `[text, [marker]]` and check that the marker is the second element.
_END_MARKER = uuid.uuid4().hex
_STRICT_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}')"""

# Variants are limited to 128 MiB. Input below this size cannot exceed that limit once parsed.
_SAFE_BYTES = 16 * 2**20

# A number with more than 308 digits would overflow a double to infinity.
_PLAIN_NUMBER = r"r'\A-?[0-9]{1,308}(\.[0-9]+)?\z'"
_INTEGER_PART = r"r'\A-?[0-9]+(?=(\.[0-9]+)?\z)'"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value. Called by every JSON reader.

    Duplicate keys are valid JSON, but Spark's parsers only accept them with this session setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _with_end_marker(text: str) -> str:
    return f"""concat('[', {text}, ',["{_END_MARKER}"]]')"""


def _raise_if_oversized(text: str, name: str | None) -> str:
    """Raise an error identifying unparsed text that is valid but oversized; null if malformed."""
    shallow_parsed = (
        f"from_json({_with_end_marker(text)}, 'array<string>', {_STRICT_OPTIONS})"
    )
    has_end_marker = f"contains(get({shallow_parsed}, 1), '{_END_MARKER}')"
    message = f"concat('JSON value over the limit of 128 MiB in ', {name or f'left({text}, 200)'})"
    return f"IF(octet_length({text}) > {_SAFE_BYTES} AND {has_end_marker}, raise_error({message}), NULL)"


def parse_strict_json(
    text: str, sql_type: str = "variant", name: str | None = None
) -> str:
    """Parse `text`, returning null unless it is exactly one JSON value.

    Parts that do not match `sql_type` become null. The fast parser limits string and number
    lengths, so rejected input is retried without those limits. A value too large for a variant is
    never treated as malformed: it fails the job with the `name` expression in the error message.
    """
    marked_text = _with_end_marker(text)
    fallback = f"get(from_json('[' || {marked_text} || ']', 'array<variant>', {_STRICT_OPTIONS}), 0)"
    size_check = _raise_if_oversized(text, name)
    parsed = f"coalesce(try_parse_json({marked_text}), {fallback}, {size_check})"
    has_end_marker = f"try_variant_get(parsed, '$[1][0]', 'string') = '{_END_MARKER}'"
    validated = f"get(filter(array({parsed}), parsed -> {has_end_marker}), 0)"
    return f"try_variant_get({validated}, '$[0]', '{sql_type}')"


def parse_strict_json_array(text: str, name: str | None = None) -> str:
    """Parse `text` into an array of variants; null unless it is exactly one JSON array.

    Each element is a separate variant, so the array as a whole may exceed the variant size limit.
    """
    parsed = f"from_json({_with_end_marker(text)}, 'array<array<variant>>', {_STRICT_OPTIONS})"
    has_end_marker = (
        f"try_variant_get(get(get(parsed, 1), 0), '$', 'string') = '{_END_MARKER}'"
    )
    size_check = (
        rf"IF({text} RLIKE r'\A\s*\[', {_raise_if_oversized(text, name)}, NULL)"
    )
    return f"coalesce(get(get(filter(array({parsed}), parsed -> {has_end_marker}), 0), 0), {size_check})"


def is_blank(line: str) -> str:
    """Check whether an NDJSON line is empty or contains only spaces and tabs."""
    return rf"{line} RLIKE r'\A[ \t]*\z'"


def is_object(value: str, path: str = "$") -> str:
    """Check whether the variant has a JSON object at `path`. Never returns null."""
    return f"(try_variant_get({value}, '{path}', 'struct<>') IS NOT NULL)"


def object_array_or_null(values: str) -> str:
    """Return the variant array if every element is an object, otherwise null."""
    return f"get(filter(array({values}), items -> forall(items, item -> {is_object('item')})), 0)"


def is_wrapped(element: str) -> str:
    """Check whether the element wraps its record in a `data` envelope."""
    return is_object(element, "$.data")


def unwrap_record(element: str) -> str:
    """Extract the record from its envelope, or return the element itself if it has none."""
    return f"IF({is_wrapped(element)}, try_variant_get({element}, '$.data'), {element})"


def record_to_map(record: str, value_type: str = "variant") -> str:
    """Convert a record to a map of its fields; null for non-objects."""
    return f"try_variant_get({record}, '$', 'map<string, {value_type}>')"


def field_names(record: str) -> str:
    """Return a record's field names without decoding the values; null for non-objects."""
    return f"map_keys({record_to_map(record, 'struct<>')})"


def uppercase_field_names(record: str) -> str:
    """Uppercase a record's field names. On a collision, keep the field whose name sorts first."""
    first_match = "get(names, array_position(uppers, upper(name)) - 1)"
    normalized = f"""to_variant_object(transform_keys(
        map_filter({record_to_map(record)}, (name, value) -> name = {first_match}),
        (name, value) -> upper(name)))"""
    upper_names = "transform(names, name -> upper(name))"
    body = let_expr(
        "uppers", upper_names, f"IF(names <=> uppers, {record}, {normalized})"
    )
    return let_expr("names", field_names(record), body)


def field_count(record: str) -> str:
    """Count a record's fields, including JSON nulls; 0 for non-objects."""
    return f"coalesce(array_size({field_names(record)}), 0)"


def json_type(value: str) -> str:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    types_by_prefix = "map('VOI', 'null', 'BOO', 'boolean', 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"
    return f"coalesce({types_by_prefix}[left(schema_of_variant({value}), 3)], 'number')"


def _get_field(record: str, field: str, sql_type: str) -> str:
    if field.isascii() and field.isidentifier():
        return f"try_variant_get({record}, '$.{field}', '{sql_type}')"
    return (
        f"try_variant_get({record_to_map(record)}[{literal(field)}], '$', '{sql_type}')"
    )


def has_field(record: str, field: str) -> str:
    """Check whether the field exists (case-sensitive) and is not JSON null."""
    return f"({_get_field(record, field, 'string')} IS NOT NULL)"


def _parse_plain_number(text: str, sql_type: str) -> str:
    """Parse a plain decimal string, truncating for integer types; null if invalid."""
    if sql_type not in ("double", "bigint", "int"):
        raise ValueError(f"fields cannot be read as {sql_type}")
    pattern = _PLAIN_NUMBER if sql_type == "double" else _INTEGER_PART
    return f"try_cast(regexp_substr({text}, {pattern}) AS {sql_type})"


def field_value(record: str, field: str, sql_type: str) -> str:
    """Read a field as `string`, `boolean`, `double`, `bigint` or `int`; null if missing or invalid.

    Numeric types accept numbers and plain decimal strings, and integer types truncate fractions.
    Other values that Spark's casts would accept (`true`, `"1e3"`, `" 7"`, `"NaN"`) are invalid,
    as are numbers that overflow the type.
    """
    text = _get_field(record, field, "string")
    variant_type = f"schema_of_variant({_get_field(record, field, 'variant')})"
    if sql_type == "string":
        # A variant renders 20231231.0 without its fraction, which would then parse as a date.
        lost_fraction = f"{variant_type} LIKE 'DECIMAL(%,0)' AND length({text}) < 19"
        return f"concat({text}, IF({lost_fraction}, '.0', ''))"
    cast_value = _get_field(record, field, sql_type)
    if sql_type == "boolean":
        return f"IF({variant_type} = 'BOOLEAN', {cast_value}, NULL)"
    cast_value = finite_or_null(cast_value) if sql_type == "double" else cast_value
    # Numbers in scientific notation are the only valid values that are not plain decimals.
    return f"coalesce({_parse_plain_number(text, sql_type)}, IF({variant_type} = 'DOUBLE', {cast_value}, NULL))"


def field_values(
    record: str, fields: Mapping[str, str]
) -> tuple[list[str], dict[str, str]]:
    """Read multiple fields like `field_value`, avoiding a separate record lookup for each.

    Returns select expressions that extract the cast values and the JSON strings into separate
    structs, plus an expression per field over those structs. Only strings get format validation.
    """
    struct_exprs, field_exprs = {}, {}
    # Batch the fields because Spark's planning time is quadratic in struct width.
    for batch_index, batch in enumerate(map(dict, batched(fields.items(), 32))):
        values_col = f"_values_{batch_index}"
        strings_col = f"_strings_{batch_index}"
        struct_exprs[values_col] = _to_positional_struct(record, batch)
        # Only JSON strings can be cast to binary.
        struct_exprs[strings_col] = _to_positional_struct(
            record, dict.fromkeys(batch, "binary")
        )
        for index, (field, sql_type) in enumerate(batch.items()):
            field_refs = f"{values_col}.f{index}", f"STRING({strings_col}.f{index})"
            field_exprs[field] = _validate_field_value(
                record, field, sql_type, *field_refs
            )
    return aliased_exprs(**struct_exprs), field_exprs


def _to_positional_struct(record: str, fields: Mapping[str, str]) -> str:
    """Extract fields as a struct of f0, f1, ... to avoid case-insensitive name collisions."""
    named_schema = ", ".join(
        f"{quoted(field)} {sql_type}" for field, sql_type in fields.items()
    )
    positional_schema = ", ".join(
        f"f{index} {sql_type}" for index, sql_type in enumerate(fields.values())
    )
    named_struct = (
        f"try_variant_get({record}, '$', {literal(f'struct<{named_schema}>')})"
    )
    return f"CAST({named_struct} AS STRUCT<{positional_schema}>)"


def _validate_field_value(
    record: str, field: str, sql_type: str, cast_value: str, string_value: str
) -> str:
    """Apply the `field_value` rules to `cast_value`. `string_value` is null for non-strings."""
    if sql_type in ("string", "boolean"):
        fallback = (
            f"IF({cast_value} IS NULL, NULL, {field_value(record, field, sql_type)})"
        )
        return (
            f"coalesce({string_value}, {fallback})"
            if sql_type == "string"
            else fallback
        )
    # Spark casts booleans to 0 and 1, so only those values need the extra boolean check.
    return f"""CASE
        WHEN {string_value} IS NOT NULL THEN {_parse_plain_number(string_value, sql_type)}
        WHEN {cast_value} IN (0, 1) AND {_get_field(record, field, "string")} IN ('true', 'false') THEN NULL
        ELSE {finite_or_null(cast_value) if sql_type == "double" else cast_value} END"""
