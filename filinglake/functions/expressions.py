"""Helpers for composing SQL expressions."""

import datetime
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based row index within a task: the lower 33 bits of monotonically_increasing_id().
ROW_IN_TASK = f"(monotonically_increasing_id() & {2**33 - 1})"

_SAFE_IDENTIFIER_PATTERN = "[a-z][a-z0-9_]{0,99}"


def quoted(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_identifier(text: str, usual: str = _SAFE_IDENTIFIER_PATTERN) -> str:
    """Convert a data value to a safe, lowercase table or column name.

    Text matching the `usual` pattern is only lowercased. Other text is sanitized and given a
    checksum suffix to avoid name collisions.
    """
    if re.fullmatch(usual, text):
        return text.lower()
    return f"{re.sub('[^A-Za-z0-9]', '_', text).lower()[:64]}_{zlib.crc32(text.encode()):08x}"


def sanitize_identifier_expr(text: str) -> str:
    """Build the SQL equivalent of `sanitize_identifier`."""
    sanitized = f"left(lower(regexp_replace({text}, '[^A-Za-z0-9]', '_')), 64)"
    with_checksum = f"format_string('%s_%08x', {sanitized}, crc32({text}))"
    return (
        rf"IF({text} RLIKE r'\A{_SAFE_IDENTIFIER_PATTERN}\z', {text}, {with_checksum})"
    )


def quote_columns(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quoted, names))


def literal(value: str | float | datetime.date | None) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark applies variable substitution to ${name}, even inside string literals.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_LTZ'{value.astimezone(datetime.UTC).isoformat()}'"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"DOUBLE('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def is_in(value: str, options: Iterable[str | float | datetime.date]) -> str:
    """Build an IN predicate for `value`, or `false` if `options` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def is_in_null_safe(
    value: str, options: set[str | float | datetime.date | None]
) -> str:
    """Build an `is_in` predicate where None in `options` matches null."""
    non_null_match = is_in(value, sorted(options - {None}))
    return (
        f"({value} IS NULL OR {non_null_match})" if None in options else non_null_match
    )


def aliased_exprs(**expressions: str) -> list[str]:
    """Return `expression AS name` for each keyword argument, for use in `selectExpr`."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def aliased_columns(**expressions: str) -> list[Column]:
    """Return `aliased_exprs` as Columns, for use in `agg`, `groupBy` and `observe`."""
    return [F.expr(expression) for expression in aliased_exprs(**expressions)]


def stack_expr(rows: Mapping[str, Sequence[str]], columns: Sequence[str]) -> str:
    """Build a `stack` generator that emits one row per entry: its label, then its expressions."""
    stack_args = ", ".join(
        ", ".join([literal(label), *values]) for label, values in rows.items()
    )
    return f"stack({len(rows)}, {stack_args}) AS ({quote_columns(columns)})"


def pushdown_barrier(expression: str) -> str:
    """Wrap a select expression so that predicate pushdown cannot inline it into later filters.

    Spark pushes a filter below a projection by copying the projected expression into it, which
    would parse a document once per reference. It does not do that across a generator.
    """
    return f"explode(array({expression}))"


def let_expr(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Join the names of the true conditions with commas, in order; empty if none is true."""
    names = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {names})"


def label_or_unknown(text: str) -> str:
    """Trim and uppercase free text for use as a grouping label; UNKNOWN if null or blank."""
    return f"coalesce(nullif(upper(trim({text})), ''), 'UNKNOWN')"
