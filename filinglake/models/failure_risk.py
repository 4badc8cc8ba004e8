"""Model the risk that a bank fails within a year of a filing."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.expressions import aliased_exprs
from filinglake.functions.numbers import clamp, percent_change
from filinglake.models.linear import linear_predictor_sql, with_features
from filinglake.plans.banks import get_failure_dates
from filinglake.plans.panel import BANK_SERIES, get_current_filings
from filinglake.plans.silver import FILING_KEY
from filinglake.reporting import log
from filinglake.sources.tables import read_table
from filinglake.workspace import materialize_with_metrics, unique_folder_path

HORIZON_DAYS = 365

# Level features are centered on a typical bank and trend features are relative to the bank's own
# last two years, so imputing a missing value as zero is neutral.
RISK_FEATURES = {
    "bad_loans": f"log({clamp('nperfv', 0, 50)} + 0.4D)",
    "return": f"{clamp('roa', -5, 5)} - 1",
    "bad_loans_trend": clamp("log(nperfv + 0.1D) - log(usual_nperfv + 0.1D)", -2, 2),
    "return_trend": clamp("roa - usual_roa", -3, 3),
    "capital_trend": clamp(percent_change("rbc1rwaj", "peak_rbc1rwaj"), -60, 0),
}


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    trained_through: int = 2020,
    model_path: str | None = None,
) -> DataFrame:
    """Train on historical failures, then save and reload the model and score later filings.

    Labels for the last training year are only known a year later, so scoring starts in
    `trained_through + 2`. Logs the ROC AUC for the first two scored years. The model is saved to
    `model_path`, which must not already exist, or to the shared folder by default.
    """
    train_filter = f"year(report_date) <= {trained_through}"
    filings, metrics = materialize_with_metrics(
        _labelled_filings(spark, data_dir), examples=f"count_if({train_filter})"
    )
    if metrics["examples"]:
        path = model_path or unique_folder_path(spark, "failure_risk_model")
        train_df = filings.where(train_filter).selectExpr("*", "DOUBLE(fails) AS label")
        estimator = LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
        )
        estimator.fit(with_features(train_df, RISK_FEATURES)).save(path)
        log.info("The failure risk model is saved in %s", path)
        risk_expr = f"1 / (1 + exp(-{linear_predictor_sql(LogisticRegressionModel.load(path), RISK_FEATURES)}))"
    else:
        log.warning(
            "No filings through %d to learn from: every risk is 0", trained_through
        )
        risk_expr = "0D"
    scored_df = filings.where(f"year(report_date) >= {trained_through + 2}").selectExpr(
        *FILING_KEY, "fails", f"{risk_expr} AS risk"
    )
    holdout_df = scored_df.where(f"year(report_date) <= {trained_through + 3}")
    auc = BinaryClassificationEvaluator().evaluate(
        holdout_df.selectExpr("risk AS rawPrediction", "DOUBLE(fails) AS label")
    )
    log.info("Area under the ROC curve of failure risk on held-out years: %.4f", auc)
    return scored_df


def _labelled_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings of banks that had not yet failed, with trailing statistics and a label."""
    ratio_cols = ("nperfv", "roa", "rbc1rwaj")
    return (
        get_current_filings(
            read_table(spark, data_dir, "financials"), "quarter_no", *ratio_cols
        )
        .join(
            get_failure_dates(read_table(spark, data_dir, "bank_failures")),
            "cert",
            "left",
        )
        .where("fail_date IS NULL OR report_date < fail_date")
        .selectExpr(
            *FILING_KEY,
            *ratio_cols,
            *aliased_exprs(
                usual_nperfv=BANK_SERIES.trailing("avg(nperfv)", 8),
                usual_roa=BANK_SERIES.trailing("avg(roa)", 8),
                peak_rbc1rwaj=BANK_SERIES.trailing("max(rbc1rwaj)", 8),
                fails=f"(datediff(fail_date, report_date) <= {HORIZON_DAYS}) IS TRUE",
            ),
        )
    )
