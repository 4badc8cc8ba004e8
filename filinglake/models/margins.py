"""Net interest margin (NIM) and funding cost models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.banking import net_interest_income
from filinglake.functions.expressions import aliased_exprs, aliased_columns
from filinglake.functions.numbers import clamp
from filinglake.models.linear import fit_linear_regression
from filinglake.plans.panel import BANK_SERIES, get_current_filings, ytd_to_quarterly
from filinglake.plans.silver import FILING_KEY
from filinglake.reporting import log_rows
from filinglake.sources.tables import read_table
from filinglake.workspace import materialize_with_metrics

# Weight of the next quarter in its own year-to-date NIM: 1 after Q4, 1/2 after Q1, and so on.
_NEXT_QUARTER_WEIGHT = "(1 / (quarter(report_date) % 4 + 1))"

# Assume the next quarter earns the mean of the bank's latest and trailing median run rates.
_BASELINE_FORECAST = (
    f"(nim + {_NEXT_QUARTER_WEIGHT} * ((last_pace + usual_pace) / 2 - nim))"
)

# Features for predicting the baseline's residual. The seasonal terms scale with NIM.
CORRECTION_FEATURES = {
    "usual_gap": f"{_NEXT_QUARTER_WEIGHT} * {clamp('usual_pace - nim', -1, 1)}",
    "last_gap": f"{_NEXT_QUARTER_WEIGHT} * {clamp('last_pace - nim', -1, 1)}",
    **{
        f"after_q{n}": f"IF(quarter(report_date) = {n}, {clamp('nim', -10, 10)}, 0)"
        for n in (1, 2, 3, 4)
    },
}

# Mergers and data entry errors can move NIM by whole percentage points. Clip training residuals
# to this many points so that the fit reflects a typical bank.
MAX_TRAINING_RESIDUAL = 0.3


def margin_forecast(
    spark: SparkSession, data_dir: str, trained_through: int = 2022
) -> DataFrame:
    """Forecast next quarter's NIM for each filing after the year `trained_through`.

    NIM is reported year to date, so most of the next value is already earned. The baseline projects
    the rest from the bank's run rate (`pace`, its annualized single-quarter NIM), and a linear model
    predicts the residual. Logs the mean absolute errors of this and a naive last-value forecast.
    """
    filings = get_current_filings(
        read_table(spark, data_dir, "financials"),
        "quarter_no",
        "nim",
        "asset",
        "intinc",
        "eintexp",
    )
    quarterly_income = ytd_to_quarterly(net_interest_income("intinc", "eintexp"))
    run_rate_df = filings.selectExpr(
        "*", f"IF(asset > 0, {quarterly_income} / asset * 400, NULL) AS pace"
    )
    # Exclude the final Q4 filing to avoid leakage: its label falls in the following year.
    train_filter = (
        f"next_nim IS NOT NULL AND report_date < make_date({trained_through}, 12, 31)"
    )
    history, metrics = materialize_with_metrics(
        run_rate_df.selectExpr(
            *FILING_KEY,
            "nim",
            *aliased_exprs(
                next_nim=BANK_SERIES.following("nim"),
                last_pace="coalesce(pace, nim)",
                usual_pace=f"coalesce({BANK_SERIES.trailing_median('pace')}, nim)",
            ),
        ).where("nim IS NOT NULL"),
        examples=f"count_if({train_filter})",
    )
    forecast_expr = _BASELINE_FORECAST
    if metrics["examples"]:
        residual = clamp(
            f"next_nim - {_BASELINE_FORECAST}",
            -MAX_TRAINING_RESIDUAL,
            MAX_TRAINING_RESIDUAL,
        )
        forecast_expr += f" + {fit_linear_regression(history.where(train_filter), CORRECTION_FEATURES, residual)}"
    forecasts = history.where(f"year(report_date) > {trained_through}").selectExpr(
        *FILING_KEY, "nim", "next_nim", f"{forecast_expr} AS forecast_nim"
    )
    mae_exprs = aliased_exprs(
        forecast="avg(abs(forecast_nim - next_nim))",
        repeating="avg(abs(nim - next_nim))",
    )
    log_rows(
        "Mean absolute errors for next quarter's margin",
        forecasts.selectExpr(*mae_exprs),
    )
    return forecasts


def funding_cost_sensitivity(
    spark: SparkSession, data_dir: str, min_quarters: int = 8
) -> DataFrame:
    """Regress each bank's funding cost on the industry mean using least squares.

    A slope above 1 means the bank's funding reprices faster than the industry's. Banks with fewer
    than `min_quarters` filings are excluded. Statistics left undefined by zero variance are null.
    """
    costs = (
        get_current_filings(
            read_table(spark, data_dir, "financials"), "dep", "funding_cost"
        )
        .where("dep > 0 AND funding_cost IS NOT NULL")
        .withColumnRenamed("funding_cost", "cost")
    )
    industry_means = costs.groupBy("report_date").agg(
        *aliased_columns(industry="avg(cost)")
    )
    industry_varies = "min(industry) < max(industry)"
    # The industry means have one row per quarter end, so they are small enough to broadcast.
    return (
        costs.join(F.broadcast(industry_means), "report_date")
        .groupBy("cert")
        .agg(
            *aliased_columns(
                quarters="count(*)",
                slope=f"IF({industry_varies}, regr_slope(cost, industry), NULL)",
                intercept=f"IF({industry_varies}, regr_intercept(cost, industry), NULL)",
                r_squared=f"IF({industry_varies} AND min(cost) < max(cost), regr_r2(cost, industry), NULL)",
            )
        )
        .where(f"quarters >= {min_quarters}")
    )
