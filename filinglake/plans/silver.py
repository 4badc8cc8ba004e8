"""Silver layer: typed filings with readable column names, deduplicated to the latest delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filinglake.datasets import MEASURES
from filinglake.functions.dates import parse_compact_date
from filinglake.functions.expressions import aliased_exprs
from filinglake.functions.numbers import finite_or_null
from filinglake.operators.latest import keep_latest
from filinglake.operators.quality import flag_rows

FILING_KEY = ("cert", "report_date")

# The filing key in grouping order. Rows for one date share load metadata, so keeping them adjacent
# improves shuffle compression and produces the order that a date-partitioned write needs.
DATE_FIRST_FILING_KEY = ("report_date", "cert")

# Deliveries of one filing often share a load time, so the sequence number breaks ties.
ARRIVAL_ORDER = ("ingested_at", "record_seq")

# Maps each silver measure to its bronze source column.
SILVER_MEASURES = {
    "total_assets": "asset",
    "total_deposits": "dep",
    "net_loans": "lnlsnet",
    "interest_income": "intinc",
    "interest_expense": "eintexp",
    "net_income": "netinc",
    "nonperforming_assets": "nperfv",
    "tier1_capital_ratio": "rbc1rwaj",
    "roa": "roa",
    "roe": "roe",
}
LOAD_COLUMNS = ("ingested_at", "source", "batch_id")
SILVER_COLUMNS = ("report_date", "cert", *SILVER_MEASURES, *LOAD_COLUMNS)

# Data quality flags and expectations for silver rows. A row with zero assets is not flagged, but
# it does fail the `positive_assets` expectation.
SILVER_FLAGS = {
    "missing_assets": "total_assets IS NULL",
    "negative_assets": "total_assets < 0",
    "missing_capital_ratio": "tier1_capital_ratio IS NULL",
    "missing_report_date": "report_date IS NULL",
}
SILVER_EXPECTATIONS = {
    "non_null_assets": "total_assets IS NOT NULL",
    "positive_assets": "total_assets > 0",
    "non_null_report_date": "report_date IS NOT NULL",
    "non_null_capital_ratio": "tier1_capital_ratio IS NOT NULL",
}


def clean_measure(name: str) -> str:
    """Return SQL that casts a bronze measure to its declared type; null if invalid or not finite."""
    cast_expr = f"try_cast({name} AS {MEASURES[name]})"
    return finite_or_null(cast_expr) if MEASURES[name] == "double" else cast_expr


def cast_filings(
    bronze: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    strict_dates: bool = False,
) -> DataFrame:
    """Cast every bronze row to the silver schema and append any remaining `order_by` columns.

    Bronze column names are case-insensitive. An invalid report date becomes null, or fails the
    job if `strict_dates` is set.
    """
    if any(name != name.lower() for name in bronze.columns):
        bronze = bronze.toDF(*(name.lower() for name in bronze.columns))
    return bronze.selectExpr(
        *aliased_exprs(
            report_date=parse_compact_date("CAST(repdte AS STRING)", strict_dates),
            cert="try_cast(cert AS BIGINT)",
            **{
                name: clean_measure(bronze_name)
                for name, bronze_name in SILVER_MEASURES.items()
            },
        ),
        *dict.fromkeys([*LOAD_COLUMNS, *order_by]),
    )


def build_mergeable_filings(
    bronze: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER, keep: Sequence[str] = ()
) -> DataFrame:
    """Build deduplicated silver filings, retaining the `order_by` and `keep` columns for merges."""
    return keep_latest(
        cast_filings(bronze, [*order_by, *keep]), DATE_FIRST_FILING_KEY, order_by
    )


def build_silver_filings(
    bronze: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    columns: Sequence[str] = SILVER_COLUMNS,
) -> DataFrame:
    """Return the latest delivery per bank and report date, including null keys.

    Only `columns`, the filing key and the `order_by` columns are read and shuffled.
    """
    required_columns = dict.fromkeys([*FILING_KEY, *order_by, *columns])
    deliveries_df = cast_filings(bronze, order_by).selectExpr(*required_columns)
    return keep_latest(deliveries_df, DATE_FIRST_FILING_KEY, order_by).selectExpr(
        *columns
    )


def build_flagged_filings(
    bronze: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Build silver filings with data quality flags. Flagged rows are not dropped."""
    return flag_rows(build_silver_filings(bronze, order_by), SILVER_FLAGS)
