"""Period-over-period changes and window expressions for per-entity time series.

The input must have one row per entity and date. Window partition size is therefore bounded by
the number of dates, regardless of how many raw rows an entity had before deduplication.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from filinglake.functions.dates import quarter_number
from filinglake.functions.expressions import aliased_exprs
from filinglake.functions.numbers import percent_change


def period_change(
    df: DataFrame,
    entity: str,
    period: str,
    percent: Mapping[str, str] | None = None,
    absolute: Mapping[str, str] | None = None,
    consecutive_only: bool = False,
) -> DataFrame:
    """Add percent and absolute changes from each entity's previous row.

    `percent` and `absolute` map output columns to source columns. Null dates sort first. The
    previous row is used regardless of gaps, unless `consecutive_only` restricts it to the
    immediately preceding calendar quarter.
    """
    window = f"(PARTITION BY {entity} ORDER BY {period} NULLS FIRST)"
    quarter = quarter_number(period)

    def lag_expr(column: str) -> str:
        value = f"lag({column}) OVER {window}"
        if consecutive_only:
            return f"IF(lag({quarter}) OVER {window} = {quarter} - 1, {value}, NULL)"
        return value

    changes = {
        name: percent_change(col, lag_expr(col))
        for name, col in (percent or {}).items()
    }
    changes |= {
        name: f"{col} - {lag_expr(col)}" for name, col in (absolute or {}).items()
    }
    return df.selectExpr("*", *aliased_exprs(**changes))


@dataclass(frozen=True)
class QuarterlySeries:
    """Window expressions with offsets in calendar quarters, so missing quarters remain gaps.

    `quarter` is a column of quarter numbers, unique within an entity. All expressions from
    the same series share a single shuffle and sort.
    """

    entity: str
    quarter: str

    def over(self, function: str, frame: str = "") -> str:
        """Apply a window function partitioned by entity and ordered by quarter."""
        return f"{function} OVER (PARTITION BY {self.entity} ORDER BY {self.quarter} {frame})"

    def earlier(self, value: str, quarters: int = 1) -> str:
        """Return `value` lagged by exactly `quarters`, or null if that quarter is missing."""
        if quarters == 1:
            return self._neighbour("lag", value, -1)
        frame = f"RANGE BETWEEN {quarters} PRECEDING AND {quarters} PRECEDING"
        return self.over(f"max({value})", frame)

    def following(self, value: str) -> str:
        """Return `value` for the next quarter, or null if that quarter is missing."""
        return self._neighbour("lead", value, 1)

    def trailing(self, aggregate: str, quarters: int) -> str:
        """Return a rolling aggregate over `quarters` quarters, including the current one."""
        return self.over(
            aggregate, f"RANGE BETWEEN {quarters - 1} PRECEDING AND CURRENT ROW"
        )

    def trailing_median(self, value: str) -> str:
        """Return the median of non-null values over the current and previous three quarters.

        With at most four values, it can be derived from count, sum, min and max without sorting.
        """
        count, total, low, high = (
            self.trailing(f"{function}({value})", 4)
            for function in ("count", "sum", "min", "max")
        )
        return f"IF({count} > 2, ({total} - {low} - {high}) / ({count} - 2), ({low} + {high}) / 2)"

    def _neighbour(self, function: str, value: str, offset: int) -> str:
        is_adjacent = (
            f"{self.over(f'{function}({self.quarter})')} - {self.quarter} = {offset}"
        )
        return f"IF({is_adjacent}, {self.over(f'{function}({value})')}, NULL)"
