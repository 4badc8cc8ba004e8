"""Tests for models using brute-force references, held-out years and insufficient training data."""

import logging
import math

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from filinglake.models import duckdb_sql
from filinglake.models.anomalies import filing_anomaly_scores
from filinglake.models.business_models import CLUSTER_FEATURES, business_model_clusters
from filinglake.models.capital import capital_ratio_imputation
from filinglake.models.effects import margin_bank_quarter_effects
from filinglake.models.failure_risk import failure_risk_model
from filinglake.models.margins import margin_forecast
from tests.building import make_data_dir, day, quarter_ends, collect_sorted_tuples
from tests.comparing import assert_matches_sql, assert_tables_equal, run_sql

KEY_COLUMNS = ["cert", "report_date"]


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def data_without_the_future(data, tmp_path_factory):
    """Copy the input tables, excluding filings after mid-2023 and failures after 2021."""
    output_dir = tmp_path_factory.mktemp("past")
    for name, cutoff_filter in {
        "financials": pc.field("repdte") <= "20230630",
        "bank_failures": pc.field("faildate") <= "20211231",
    }.items():
        table = pq.read_table(f"{data}/{name}.parquet", filters=cutoff_filter)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_unchanged(full_pdf, historical_pdf, column):
    joined_pdf = historical_pdf.merge(full_pdf, on=KEY_COLUMNS)
    assert len(joined_pdf) == len(historical_pdf) > 100
    np.testing.assert_allclose(
        joined_pdf[f"{column}_x"], joined_pdf[f"{column}_y"], atol=1e-6
    )


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_failure_risk_ranks_held_out_failures_without_leakage(
    spark, data, data_without_the_future, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "filinglake")
    scored_df = failure_risk_model(spark, data, model_path=str(tmp_path / "model"))
    outcomes = run_sql(data, duckdb_sql.FAILURE_OUTCOMES_SQL)
    assert_tables_equal(
        scored_df.drop("risk").toArrow(), outcomes.drop_columns("nperfv")
    )
    scored_pdf = to_pandas(scored_df)
    held_out_pdf = scored_pdf[scored_pdf.report_date < day("2024-01-01")].merge(
        outcomes.to_pandas()
    )
    auc = compute_roc_auc(held_out_pdf.risk, held_out_pdf.fails)
    assert scored_pdf.risk.between(0, 1).all()
    assert auc >= compute_roc_auc(held_out_pdf.nperfv.fillna(0), held_out_pdf.fails)
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(auc, abs=2e-3)
    assert (tmp_path / "model" / "metadata").exists()
    assert_unchanged(
        scored_pdf,
        to_pandas(failure_risk_model(spark, data_without_the_future)),
        "risk",
    )


def test_margin_forecast_beats_naive_baseline_without_leakage(
    spark, data, data_without_the_future
):
    forecast_df = margin_forecast(spark, data)
    assert_matches_sql(
        forecast_df.drop("forecast_nim"), data, duckdb_sql.NEXT_MARGINS_SQL
    )
    forecast_pdf = to_pandas(forecast_df)
    assert np.isfinite(forecast_pdf.forecast_nim).all()
    mae = (
        forecast_pdf[["forecast_nim", "nim"]]
        .sub(forecast_pdf.next_nim, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_nim < 0.9 * mae.nim
    historical_pdf = to_pandas(margin_forecast(spark, data_without_the_future))
    assert_unchanged(forecast_pdf, historical_pdf, "forecast_nim")


def test_capital_imputation_beats_mean_baseline_and_fills_only_missing_values(
    spark, data
):
    imputed_df = capital_ratio_imputation(spark, data)
    reported_df = imputed_df.drop("estimated_ratio", "capital_ratio")
    assert_matches_sql(reported_df, data, duckdb_sql.REPORTED_RATIOS_SQL)
    imputed_pdf = to_pandas(
        imputed_df.selectExpr("*", "year(report_date) > 2022 AS later")
    )
    assert np.isfinite(imputed_pdf.estimated_ratio).all()
    assert imputed_pdf.capital_ratio.equals(
        imputed_pdf.reported_ratio.fillna(imputed_pdf.estimated_ratio)
    )
    held_out_pdf = imputed_pdf[imputed_pdf.later]
    train_mean = imputed_pdf.reported_ratio[~imputed_pdf.later].mean()
    mae = (held_out_pdf.estimated_ratio - held_out_pdf.reported_ratio).abs().mean()
    assert mae < 0.2 * (train_mean - held_out_pdf.reported_ratio).abs().mean()


def make_filing_with_nim(cert, repdte, nim, **overrides):
    """Build a filing with the given net interest margin at the default assets of 10,000."""
    interest_income = nim * 100 * int(repdte[4:6]) / 12
    defaults = {"asset": 10_000, "intinc": interest_income, "eintexp": 0.0}
    return {"cert": cert, "repdte": repdte, **defaults, **overrides}


def test_bank_and_quarter_effects_match_least_squares_fit(spark, tmp_path):
    rng = np.random.default_rng(5)
    dates = quarter_ends(2000, 2019)
    # Cover banks chained by one-quarter overlaps, a disconnected component and single-filing banks.
    panel = [(bank, bank + step) for bank in range(60) for step in (0, 1)]
    panel += [
        (bank, q)
        for bank in range(100, 130)
        for q in range(70, 78)
        if rng.random() < 0.6
    ]
    panel += [(200, 79), (201, 3), (202, 10), (202, 40)]
    rows = [
        make_filing_with_nim(bank, dates[q], rng.normal(3 + q / 10))
        for bank, q in panel
    ]
    rows += [
        make_filing_with_nim(300, "00010331", 2.0),
        make_filing_with_nim(1, dates[9], 9.0, asset=0),
    ]
    fit_pdf = to_pandas(
        margin_bank_quarter_effects(spark, make_data_dir(tmp_path, financials=rows))
    )
    assert len(fit_pdf) == len(panel) + 1
    design_matrix = (
        np.hstack(
            [
                fit_pdf[name].to_numpy()[:, None] == fit_pdf[name].unique()
                for name in KEY_COLUMNS
            ]
        )
        * 1.0
    )
    expected = design_matrix @ np.linalg.lstsq(design_matrix, fit_pdf.nim)[0]
    np.testing.assert_allclose(fit_pdf.expected_nim, expected, atol=1e-7)


def test_effects_over_thousands_of_quarters(spark, tmp_path):
    dates = quarter_ends(1500, 2001)
    rows = [
        make_filing_with_nim(bank, date, bank + q % 7)
        for bank in (1, 2)
        for q, date in enumerate(dates)
    ]
    rows[0] = make_filing_with_nim(1, dates[0], 3.0)
    fit_pdf = to_pandas(
        margin_bank_quarter_effects(spark, make_data_dir(tmp_path, financials=rows))
    )
    bank_means, quarter_means = (
        fit_pdf.groupby(name).nim.transform("mean") for name in KEY_COLUMNS
    )
    assert len(fit_pdf) == 2 * 2_008
    np.testing.assert_allclose(
        fit_pdf.expected_nim, bank_means + quarter_means - fit_pdf.nim.mean(), atol=1e-7
    )


def test_evenly_spaced_banks_form_equal_size_clusters(spark, tmp_path):
    rows = [
        make_filing_with_nim(n, "20231231", 1 + n / 100, dep=5, lnlsnet=5)
        for n in range(500)
    ]
    clusters_df = business_model_clusters(
        spark, make_data_dir(tmp_path, financials=rows)
    )
    assert (
        collect_sorted_tuples(clusters_df.groupBy("cluster").count(), "count")
        == [(100,)] * 5
    )


def test_clusters_converge_and_beat_single_feature_quintiles(spark, data, database):
    clusters_df = business_model_clusters(spark, data, database)
    assert_matches_sql(clusters_df.drop("cluster"), data, duckdb_sql.BANK_FEATURES_SQL)
    banks_pdf = to_pandas(clusters_df)
    features = banks_pdf[list(CLUSTER_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    centroids = scaled_features.groupby(banks_pdf.cluster).mean()
    nearest = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (nearest + 1 == banks_pdf.cluster).mean() >= 0.99
    for feature in CLUSTER_FEATURES:
        quintiles = (banks_pdf[feature].rank(method="first") - 1) * 5 // len(banks_pdf)
        assert compute_inertia(banks_pdf.cluster) <= compute_inertia(quintiles)
    stored_pdf = to_pandas(
        spark.table(f"{database}.business_models").orderBy("cluster")
    )
    scaled_margins = (
        stored_pdf.margin - stored_pdf.margin_center
    ) / stored_pdf.margin_scale
    np.testing.assert_allclose(scaled_margins, centroids.margin)


def test_five_bank_profiles_form_five_clusters_despite_imbalance(spark, tmp_path):
    margins = [3.0] * 400 + [3.001] * 200 + [3.1, 4.0, 90.0]
    rows = [
        make_filing_with_nim(n, "20231231", nim, dep=5, lnlsnet=5)
        for n, nim in enumerate(margins)
    ]
    clusters_df = business_model_clusters(
        spark, make_data_dir(tmp_path, financials=rows)
    )
    cluster_margins = collect_sorted_tuples(
        clusters_df.select("cluster", "margin").distinct()
    )
    assert [cluster for cluster, _ in cluster_margins] == [1, 2, 3, 4, 5]


def test_injected_errors_get_highest_anomaly_scores(spark, tmp_path):
    rng = np.random.default_rng(6)

    def add_noise(value):
        return value * rng.normal(1, 0.01)

    rows = {
        (cert, date): make_filing_with_nim(
            cert,
            date,
            add_noise(2 + cert / 10),
            asset=int(add_noise(10_000)),
            dep=int(add_noise(8_000)),
            lnlsnet=int(add_noise(3_000 + 100 * cert)),
            rbc1rwaj=add_noise(8 + cert / 3),
            roa=None if cert % 2 else add_noise(1),
            nperfv=0.0,
        )
        for cert in range(40)
        for date in quarter_ends(2021, 2023)
    }
    # Inject a ratio normal only for other banks, a dropped digit and a new bank unlike its peers.
    rows[1, "20220630"]["rbc1rwaj"] = 18.0
    rows[2, "20231231"]["dep"] = 800
    rows[99, "20210331"] = rows[3, "20210331"] | {"cert": 99, "lnlsnet": 90_000}
    rows[4, "20220630"]["asset"] = -1
    rows[5, "20220630"]["rbc1rwaj"] = math.nan
    scores_df = filing_anomaly_scores(
        spark, make_data_dir(tmp_path, financials=rows.values())
    )
    assert scores_df.count() == len(rows) - 2
    top_anomalies_df = scores_df.orderBy(scores_df.anomaly_score.desc()).limit(3)
    assert collect_sorted_tuples(
        top_anomalies_df, "cert", "main_signal", "anomaly_rank"
    ) == [
        (1, "capital_ratio", 1),
        (2, "deposit_share", 1),
        (99, "loan_share", 1),
    ]


@pytest.mark.parametrize("dates", [["20240331"], ["20190331", "20190630", "20240331"]])
@pytest.mark.parametrize(
    "model", [failure_risk_model, margin_forecast, capital_ratio_imputation]
)
def test_estimates_are_finite_with_little_or_no_training_data(
    spark, tmp_path, model, dates
):
    rows = [
        make_filing_with_nim(1, date, 3.0, rbc1rwaj=None if "2024" in date else 9.0)
        for date in dates
    ]
    estimates = [
        row[-1]
        for row in model(spark, make_data_dir(tmp_path, financials=rows)).collect()
    ]
    assert estimates and all(map(math.isfinite, estimates))
