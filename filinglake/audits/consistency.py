"""Cross-table reconciliation and consistency checks on each bank's quarterly filings."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.datasets import MEASURES
from filinglake.functions.banking import annualize
from filinglake.functions.dates import (
    parse_compact_date,
    is_quarter_end_text,
    quarter_end,
)
from filinglake.functions.expressions import (
    aliased_exprs,
    quote_columns,
    aliased_columns,
    stack_expr,
)
from filinglake.functions.numbers import finite_or_null, safe_divide
from filinglake.operators.latest import keep_earliest
from filinglake.operators.unions import union_with_labels
from filinglake.plans.banks import get_failure_dates, get_mergers
from filinglake.plans.panel import (
    BANK_SERIES,
    get_current_filings,
    get_quarterly_deliveries,
)
from filinglake.plans.silver import FILING_KEY, SILVER_MEASURES, build_silver_filings
from filinglake.plans.staging import build_staged_filings
from filinglake.sources.tables import read_table, repartition_for_parsing

RELATIVE_TOLERANCE = 1e-9
PUBLISHED_MEASURES = ("asset", "dep", "lnlsnet", "intinc", "netinc")

# Tolerance in percentage points. Reported ROA is based on average assets, so it can differ from
# ROA computed on period-end assets.
MAX_RETURN_GAP = 0.5


def variant_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver built from the wide table with silver built from documents, by report date.

    Both are ingested independently from the same source, so a mismatch means that one missed a
    delivery. Only measures are compared. Rows with a null `cert` or `report_date` are excluded.
    """

    def select_measures(silver_df: DataFrame, alias: str) -> DataFrame:
        keyed_df = silver_df.where("cert IS NOT NULL AND report_date IS NOT NULL")
        return keyed_df.selectExpr(
            *FILING_KEY, f"struct({quote_columns(SILVER_MEASURES)}) AS {alias}"
        )

    def build_match_condition(measure: str) -> str:
        a, b = f"wide.{measure}", f"documents.{measure}"
        if MEASURES[SILVER_MEASURES[measure]] != "double":
            return f"{a} <=> {b}"
        within_tolerance = (
            f"abs({a} - {b}) <= {RELATIVE_TOLERANCE} * greatest(abs({a}), abs({b}))"
        )
        return f"coalesce({within_tolerance}, {a} <=> {b})"

    bronze_df = read_table(spark, data_dir, "financials")
    wide_df = build_silver_filings(bronze_df, columns=[*FILING_KEY, *SILVER_MEASURES])
    staged_df = build_staged_filings(
        repartition_for_parsing(read_table(spark, data_dir, "financial_documents"))
    )
    status_expr = f"""CASE
        WHEN documents IS NULL THEN 'only_wide'
        WHEN wide IS NULL THEN 'only_documents'
        WHEN {" AND ".join(map(build_match_condition, SILVER_MEASURES))} THEN 'matching'
        ELSE 'differing'
    END"""
    statuses = ("matching", "differing", "only_wide", "only_documents")
    return (
        select_measures(wide_df, "wide")
        .join(select_measures(staged_df, "documents"), list(FILING_KEY), "full")
        .selectExpr("report_date", f"{status_expr} AS verdict")
        .groupBy("report_date")
        .agg(
            *aliased_columns(
                **{name: f"count_if(verdict = '{name}')" for name in statuses}
            )
        )
    )


def orphan_certs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find certs referenced by filings, history or failures but missing from the master data.

    Orphaned rows are dropped by any report that joins the master data. A cert counts as present
    if it appears in any snapshot.
    """
    child_tables = ("financials", "bank_history", "bank_failures")
    certs_by_table = {
        name: read_table(spark, data_dir, name)
        .where("cert IS NOT NULL")
        .selectExpr("cert")
        for name in (*child_tables, "institutions")
    }
    count_exprs = {name: f"count_if(table_name = '{name}')" for name in certs_by_table}
    return (
        union_with_labels(certs_by_table, "table_name")
        .groupBy("cert")
        .agg(*aliased_columns(**count_exprs))
        .where("institutions = 0")
        .selectExpr(
            "cert",
            stack_expr(
                {name: [name] for name in child_tables}, ("table_name", "row_count")
            ),
        )
        .where("row_count > 0")
        .selectExpr("table_name", "cert", "row_count")
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quarterly filing totals with the published industry totals.

    A `coverage` well below 1 indicates missing filings. The published rows have no key, so they
    are deduplicated on all columns.
    """
    filed_df = get_current_filings(
        read_table(spark, data_dir, "financials"), *PUBLISHED_MEASURES
    )
    published_df = (
        read_table(spark, data_dir, "industry_summary")
        .where(is_quarter_end_text("repdte"))
        .distinct()
        .selectExpr("*", f"{parse_compact_date('repdte')} AS report_date")
    )
    amount_exprs = aliased_exprs(
        **{name: finite_or_null(f"DOUBLE({name})") for name in PUBLISHED_MEASURES}
    )
    sides = {"filed": filed_df, "published": published_df}
    combined_df = union_with_labels(
        {
            side: df.selectExpr("report_date", *amount_exprs)
            for side, df in sides.items()
        },
        "side",
    )
    total_exprs = {
        f"{side}_{name}": f"sum(IF(side = '{side}', {name}, NULL))"
        for side in sides
        for name in PUBLISHED_MEASURES
    }
    unpivot_expr = stack_expr(
        {name: [f"{side}_{name}" for side in sides] for name in PUBLISHED_MEASURES},
        ("measure", "filed_total", "published_total"),
    )
    return (
        combined_df.groupBy("report_date")
        .agg(*aliased_columns(**total_exprs))
        .selectExpr("report_date", unpivot_expr)
        .selectExpr("*", f"{safe_divide('filed_total', 'published_total')} AS coverage")
    )


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing quarters in each bank's filings.

    Period-over-period changes silently span these gaps. Quarters before a bank's first filing or
    after its last are not counted as gaps.
    """
    return (
        _read_filing_keys(spark, data_dir)
        .selectExpr("*", f"{BANK_SERIES.over('lag(quarter_no)')} AS previous")
        .where("quarter_no - previous > 1")
        .selectExpr(
            "cert",
            *aliased_exprs(
                first_missing=quarter_end("previous + 1"),
                last_missing=quarter_end("quarter_no - 1"),
                quarters_missing="quarter_no - previous - 1",
            ),
        )
    )


def filing_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings that violate consistency rules, with one row per filing and `contradiction`."""
    measures = ("asset", "dep", "lnlsnet", "intinc", "eintexp", "netinc", "roa")
    implied_roa = annualize("netinc / asset * 100", "report_date")
    violation_conditions = {
        "deposits_exceed_assets": "asset > 0 AND dep > asset",
        "loans_exceed_assets": "asset > 0 AND lnlsnet > asset",
        "interest_income_fell_within_year": _ytd_decreased("intinc"),
        "interest_expense_fell_within_year": _ytd_decreased("eintexp"),
        "return_does_not_match_income": (
            f"IF(asset > 0, abs(roa - {implied_roa}) > {MAX_RETURN_GAP}, false)"
        ),
    }
    unpivot_expr = stack_expr(
        {name: [name] for name in violation_conditions}, ("contradiction", "found")
    )
    return (
        get_current_filings(
            read_table(spark, data_dir, "financials"), "quarter_no", *measures
        )
        .selectExpr(*FILING_KEY, *aliased_exprs(**violation_conditions))
        .selectExpr(*FILING_KEY, unpivot_expr)
        .where("found")
        .drop("found")
    )


def filings_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find banks that filed for quarters after their failure or merger, which inflates totals."""
    failures_df = get_failure_dates(read_table(spark, data_dir, "bank_failures"))
    mergers_df = get_mergers(read_table(spark, data_dir, "bank_history"))
    closures_by_type = {
        "failure": failures_df.selectExpr("cert", "fail_date AS closed_on"),
        "merger": mergers_df.selectExpr("cert", "merged_on AS closed_on"),
    }
    closures_df = union_with_labels(closures_by_type, "closed_by").where(
        "closed_on IS NOT NULL"
    )
    return (
        _read_filing_keys(spark, data_dir)
        .join(keep_earliest(closures_df, ["cert"], ["closed_on"]), "cert")
        .where("report_date > closed_on")
        .groupBy("cert", "closed_by", "closed_on")
        .agg(
            *aliased_columns(
                later_filings="count(*)", last_report_date="max(report_date)"
            )
        )
    )


def _ytd_decreased(ytd_column: str) -> str:
    """Build a SQL condition that is true when a year-to-date amount decreased.

    The baseline is the bank's previous non-null value in the same year, or zero if there is none.
    """
    dated_amount = (
        f"IF({ytd_column} IS NULL, NULL, struct(report_date, {ytd_column} AS amount))"
    )
    previous = f"({BANK_SERIES.over(f'max({dated_amount})', 'RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING')})"
    return f"{ytd_column} < IF(year({previous}.report_date) = year(report_date), {previous}.amount, 0)"


def _read_filing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct bank and quarter keys of filings, regardless of their measure values."""
    deliveries_df = get_quarterly_deliveries(
        read_table(spark, data_dir, "financials"), "quarter_no"
    )
    return deliveries_df.selectExpr(*FILING_KEY, "quarter_no").distinct()
