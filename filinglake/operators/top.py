"""Select the top N rows of a table or of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.expressions import quote_columns, literal, aliased_columns
from filinglake.workspace import materialize_with_metrics

_BLOCK_BITS = 16


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `n` rows per group by the SQL ordering `order_by`, with a 1-based `rank`.

    For n below `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so even a very large group shuffles only n rows per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {quote_columns(group_cols)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_expr} AS {rank}").where(f"{rank} <= {n}")


def latest_periods(summary: DataFrame, period_col: str, n: int = 5) -> DataFrame:
    """Return the latest `n` rows of a table with one row per period, in descending order."""
    return summary.orderBy(F.desc(period_col)).limit(n)


def newest_records(
    df: DataFrame, period_col: str, sequence_col: str, n: int
) -> DataFrame:
    """Return the top `n` rows by `period_col` (nulls last), then `sequence_col`, both descending.

    Adds a 0-based `row_no`. `sequence_col` must contain unique integers.

    A plain sort and limit would send n rows from every scan task to a single final task. Instead,
    rows are counted in blocks of consecutive sequence numbers, and only blocks that overlap the
    top n are rescanned. The block list is materialized so that Spark broadcasts it only if it is
    small, and each block is numbered independently. The sequence range is pushed down to the scan.
    """
    block_expr = f"struct({period_col} AS period, shiftright({sequence_col}, {_BLOCK_BITS}) AS number)"
    with_block_df = df.selectExpr("*", f"{block_expr} AS _block")
    top_blocks, bounds = materialize_with_metrics(
        with_block_df.groupBy("_block")
        .agg(*aliased_columns(_rows="count(*)"))
        .orderBy(F.desc("_block"))
        .limit(n)
        .selectExpr(
            "_block", "sum(_rows) OVER (ORDER BY _block DESC) - _rows AS _before"
        )
        .where(f"_before < {n}"),
        low=f"shiftleft(BIGINT(min(_block.number)), {_BLOCK_BITS})",
        high=f"shiftleft(BIGINT(max(_block.number)), {_BLOCK_BITS}) + {2**_BLOCK_BITS - 1}",
    )
    row_no = f"_before + row_number() OVER (PARTITION BY _before ORDER BY {sequence_col} DESC) - 1"
    in_range = (
        f"{sequence_col} BETWEEN {literal(bounds['low'])} AND {literal(bounds['high'])}"
    )
    candidates = with_block_df.where(in_range).join(top_blocks, "_block")
    return candidates.selectExpr(*df.columns, f"{row_no} AS row_no").where(
        f"row_no < {n}"
    )
