"""Impute the capital ratio for filings that do not report one."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.expressions import aliased_exprs, literal
from filinglake.functions.numbers import clamp
from filinglake.models.linear import fit_linear_regression
from filinglake.plans.panel import get_current_filings
from filinglake.plans.silver import FILING_KEY
from filinglake.reporting import log, log_rows
from filinglake.sources.tables import read_table
from filinglake.workspace import materialize_with_metrics

# Shares outside these ranges come from rounding or data entry errors and are treated as missing.
_VALID_EQUITY_SHARE = "IF(equity_share BETWEEN 0 AND 50, equity_share, NULL)"
_VALID_LOAN_SHARE = "IF(loan_share BETWEEN 0.1 AND 1.05, loan_share, NULL)"

# The ratio is roughly equity over risk-weighted assets, and loans carry most of the risk weight.
# The last features are fallbacks for when the equity share or loan share is missing.
CAPITAL_FEATURES = {
    "equity": _VALID_EQUITY_SHARE,
    "loans": _VALID_LOAN_SHARE,
    "equity_by_loans": f"{_VALID_EQUITY_SHARE} * {_VALID_LOAN_SHARE}",
    "equity_by_loans_squared": f"{_VALID_EQUITY_SHARE} * pow({_VALID_LOAN_SHARE}, 2)",
    "no_equity": f"{_VALID_EQUITY_SHARE} IS NULL",
    "no_loans": f"{_VALID_LOAN_SHARE} IS NULL",
    "equity_alone": f"IF({_VALID_LOAN_SHARE} IS NULL, {_VALID_EQUITY_SHARE}, 0)",
    "loans_alone": f"IF({_VALID_EQUITY_SHARE} IS NULL, {_VALID_LOAN_SHARE}, 0)",
    "deposits_alone": f"IF({_VALID_EQUITY_SHARE} IS NULL, {clamp('deposit_share', 0, 1)}, 0)",
}


def capital_ratio_imputation(
    spark: SparkSession, data_dir: str, trained_through: int = 2022
) -> DataFrame:
    """Estimate every filing's capital ratio from its other metrics, and impute the missing ones.

    Logs the mean absolute error of the model and of a training-mean baseline on the holdout years.
    """
    share_cols = ("equity_share", "loan_share", "deposit_share")
    train_filter = f"rbc1rwaj IS NOT NULL AND year(report_date) <= {trained_through}"
    filings, train_stats = materialize_with_metrics(
        get_current_filings(
            read_table(spark, data_dir, "financials"), "rbc1rwaj", *share_cols
        ),
        mean=f"avg(IF({train_filter}, rbc1rwaj, NULL))",
    )
    if train_stats["mean"] is None:
        log.warning(
            "No capital ratios through %d to learn from: estimates are 0",
            trained_through,
        )
        estimate_expr = "0D"
    else:
        estimate_expr = fit_linear_regression(
            filings.where(train_filter), CAPITAL_FEATURES, clamp("rbc1rwaj", -20, 100)
        )
    estimates = filings.selectExpr(
        "*", f"{estimate_expr} AS estimated_ratio"
    ).selectExpr(
        *FILING_KEY,
        "rbc1rwaj AS reported_ratio",
        "rbc1rwaj IS NULL AS imputed",
        "estimated_ratio",
        "coalesce(rbc1rwaj, estimated_ratio) AS capital_ratio",
    )
    mae_exprs = aliased_exprs(
        estimate="avg(abs(estimated_ratio - reported_ratio))",
        training_mean=f"avg(abs({literal(train_stats['mean'])} - reported_ratio))",
    )
    holdout = estimates.where(f"year(report_date) > {trained_through}")
    log_rows(
        "Mean absolute errors for the capital ratio", holdout.selectExpr(*mae_exprs)
    )
    return estimates
