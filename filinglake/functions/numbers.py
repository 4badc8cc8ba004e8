"""Arithmetic expressions that return null instead of failing or propagating NaN."""

from filinglake.functions.expressions import literal


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with null. Spark would otherwise sort NaN above every number."""
    return f"IF(abs({value}) < DOUBLE('Infinity'), {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles; null if the denominator is zero or either operand is null."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def percent_change(value: str, previous: str) -> str:
    """Return the percent change from `previous` to `value`; null unless `previous` is positive."""
    return f"IF({previous} > 0, (CAST({value} AS DOUBLE) - ({previous})) / ({previous}) * 100, NULL)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    lower_bound = literal(float(low))
    upper_bound = literal(float(high))
    return f"IF(({value}) IS NULL, NULL, least(greatest({value}, {lower_bound}), {upper_bound}))"
