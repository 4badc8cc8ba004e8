"""Build the bank-by-quarter panel used by analyses directly from the bronze filings.

Callers specify the columns they need, from bronze or `DERIVED_COLUMNS`. Unused columns are
pruned, and derived columns are computed before the shuffle so their inputs need not be shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filinglake.datasets import MEASURES
from filinglake.functions import banking
from filinglake.functions.dates import (
    parse_compact_date,
    is_quarter_end_text,
    quarter_number,
    parse_quarter_end,
)
from filinglake.functions.expressions import aliased_exprs, pushdown_barrier
from filinglake.operators.changes import QuarterlySeries
from filinglake.operators.latest import keep_latest
from filinglake.plans.silver import ARRIVAL_ORDER, FILING_KEY, clean_measure

DERIVED_COLUMNS = {
    "nim": banking.net_interest_margin("intinc", "eintexp", "asset", "report_date"),
    "asset_yield": banking.annualize(
        "IF(asset > 0, intinc / asset * 100, NULL)", "report_date"
    ),
    "funding_cost": banking.funding_cost("eintexp", "dep", "report_date"),
    "equity_share": banking.equity_to_assets("roa", "roe"),
    "loan_share": "IF(asset > 0, lnlsnet / asset, NULL)",
    "deposit_share": "IF(asset > 0, dep / asset, NULL)",
    "peer_group_sort": banking.peer_group_sort("asset"),
    "quarter_no": quarter_number("report_date"),
}

# Window expressions over each bank's current filings. They require the `quarter_no` column.
BANK_SERIES = QuarterlySeries(entity="cert", quarter="quarter_no")

# Keys of a quarter's asset-size peer groups. Four-digit years allow at most 40,000 quarter ends, so
# a table with one row per report date or peer group is always small enough to broadcast.
PEER_GROUP_KEYS = ("report_date", "peer_group_sort")


def ytd_to_quarterly(ytd_expr: str) -> str:
    """Return SQL that converts a year-to-date amount to a quarterly one; null after a gap."""
    prior_ytd = f"IF(quarter(report_date) = 1, 0, {BANK_SERIES.earlier(ytd_expr)})"
    return f"({ytd_expr} - {prior_ytd})"


def get_deliveries(bronze: DataFrame, *columns: str) -> DataFrame:
    """Select each bronze row's key, arrival order and `columns`, nulling non-finite measures."""
    return _project(bronze, parse_compact_date("repdte"), columns)


def get_dated_deliveries(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the `get_deliveries` rows with a non-null `cert` and a valid report date."""
    report_date_expr = pushdown_barrier(parse_compact_date("repdte"))
    deliveries_df = _project(
        bronze.where("cert IS NOT NULL"), report_date_expr, columns
    )
    return deliveries_df.where("report_date IS NOT NULL")


def get_quarterly_deliveries(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the `get_deliveries` rows with a non-null `cert` and a quarter-end report date."""
    valid_df = bronze.where(f"cert IS NOT NULL AND {is_quarter_end_text('repdte')}")
    return _project(valid_df, parse_quarter_end("repdte"), columns)


def get_latest_filings(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of each filing's latest delivery, including null keys."""
    return _keep_latest_per_filing(get_deliveries(bronze, *columns), columns)


def get_current_filings(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the latest quarter-end filing per bank and quarter, excluding null keys."""
    return _keep_latest_per_filing(get_quarterly_deliveries(bronze, *columns), columns)


def _project(
    bronze: DataFrame, report_date_expr: str, columns: Sequence[str]
) -> DataFrame:
    cleaned_df = bronze.selectExpr(
        *(name for name in bronze.columns if name not in MEASURES),
        *aliased_exprs(
            report_date=report_date_expr,
            **{name: clean_measure(name) for name in MEASURES},
        ),
    )
    output_columns = [*FILING_KEY, *ARRIVAL_ORDER, *columns]
    return cleaned_df.selectExpr(
        *aliased_exprs(
            **{name: DERIVED_COLUMNS.get(name, name) for name in output_columns}
        )
    )


def _keep_latest_per_filing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return keep_latest(df, FILING_KEY, ARRIVAL_ORDER).selectExpr(*FILING_KEY, *columns)
