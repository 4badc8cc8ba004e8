"""Tests for analytics and audits on small synthetic datasets with hand-calculated results."""

import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from filinglake.analytics.failures import failure_run_up
from filinglake.analytics.industry import (
    latest_quarter_summary,
    margin_change_attribution,
    summary_as_known_at,
)
from filinglake.analytics.structure import merger_adjusted_growth
from filinglake.audits.consistency import filing_contradictions, filings_after_closure
from filinglake.audits.filings import restatement_impact
from filinglake.audits.tables import raw_table_inventory
from tests.building import parse_utc, make_data_dir, day, collect_sorted_tuples


def make_filing(cert, repdte, loaded="2025-01-01", **financials):
    return {
        "cert": cert,
        "repdte": repdte,
        "ingested_at": parse_utc(loaded),
        **financials,
    }


def make_merger(cert, acquirer_cert, procdate):
    return {"cert": cert, "acq_cert": acquirer_cert, "procdate": procdate}


def test_inventory_reports_actual_schema_and_drift_from_declared_schema(
    spark, tmp_path
):
    data_dir = make_data_dir(tmp_path)
    data = {
        "repdte": ["x", None],
        "ASSET": [1, 2],
        "dep": ["7", "8"],
        "area": [1.5, None],
    }
    pq.write_table(pa.table(data), tmp_path / "industry_summary.parquet")
    inventory_df = raw_table_inventory(spark, data_dir).where(
        "table_name = 'industry_summary'"
    )
    selected_cols = (
        "column_no",
        "column_name",
        "data_type",
        "filled_count",
        "difference",
    )
    assert collect_sorted_tuples(inventory_df, *selected_cols) == [
        *(
            (None, name, None, 0, "missing")
            for name in ("intinc", "lnlsnet", "netinc", "nonii")
        ),
        (1, "repdte", "string", 1, None),
        (2, "ASSET", "bigint", 2, None),
        (3, "dep", "string", 2, "retyped"),
        (4, "area", "double", 1, "undeclared"),
    ]


def test_summary_skips_dates_with_all_margins_restated_to_null(spark, tmp_path):
    margin_inputs = {"intinc": 2.0, "eintexp": 1.0, "asset": 100}
    rows = [
        # A margin cannot be annualized without a valid report date.
        make_filing(1, "N/A", **margin_inputs),
        make_filing(1, "20241231", **margin_inputs),
        make_filing(1, "20241231", loaded="2025-02-01"),
        make_filing(1, "20240930", **margin_inputs),
        make_filing(2, "20240930", loaded="2025-02-01"),
        *(make_filing(cert, "20240630", **margin_inputs) for cert in (1, 2)),
        make_filing(1, "20240331", **margin_inputs),
        make_filing(1, "20231231", **margin_inputs),
    ]
    data_dir = make_data_dir(tmp_path, financials=rows)
    dates = map(day, ["2024-09-30", "2024-06-30", "2024-03-31", "2023-12-31"])
    expected = list(zip(dates, [1, 2, 1, 1]))
    for periods in (2, 5):
        summary = latest_quarter_summary(spark, data_dir, periods).collect()
        assert [(row.report_date, row.bank_count) for row in summary] == expected[
            :periods
        ]


def test_ytd_interest_decrease_is_flagged_across_gaps_but_not_across_years(
    spark, tmp_path
):
    rows = [
        make_filing(1, "20230331", intinc=100.0),
        make_filing(1, "20230930", intinc=50.0),
        make_filing(1, "20240630", intinc=10.0),
        make_filing(2, "20230331", eintexp=9.0),
        make_filing(2, "20230630"),
        make_filing(2, "20231231", eintexp=8.0),
        # Quarterly net income of 1 on assets of 100 is an annualized ROA of 4%.
        make_filing(
            3, "20230331", asset=100, dep=101, lnlsnet=100, netinc=1.0, roa=4.4
        ),
        make_filing(
            4, "20230331", asset=100, dep=100, lnlsnet=101, netinc=1.0, roa=1.0
        ),
    ]
    assert collect_sorted_tuples(
        filing_contradictions(spark, make_data_dir(tmp_path, financials=rows))
    ) == [
        (1, day("2023-09-30"), "interest_income_fell_within_year"),
        (2, day("2023-12-31"), "interest_expense_fell_within_year"),
        (3, day("2023-03-31"), "deposits_exceed_assets"),
        (4, day("2023-03-31"), "loans_exceed_assets"),
        (4, day("2023-03-31"), "return_does_not_match_income"),
    ]


def test_filings_after_closure_uses_earlier_of_failure_and_merger_dates(
    spark, tmp_path
):
    dates = ("20230331", "20230630", "20230930", "20230930")
    data_dir = make_data_dir(
        tmp_path,
        financials=[make_filing(cert, date) for cert in (1, 2, 3, 4) for date in dates],
        bank_failures=[{"cert": cert, "faildate": "20230630"} for cert in (1, 2)],
        bank_history=[make_merger(2, 4, "20230401"), make_merger(3, 4, "20230930")],
    )
    assert collect_sorted_tuples(filings_after_closure(spark, data_dir)) == [
        (1, "failure", day("2023-06-30"), 1, day("2023-09-30")),
        (2, "merger", day("2023-04-01"), 2, day("2023-09-30")),
    ]


def test_margin_change_is_attributed_to_yield_cost_mix_and_turnover(spark, tmp_path):
    # (yield, cost) changes from (4, 2) to (5, 2) for bank 1 and from (8, 4) to (8, 2) for bank 2,
    # whose assets also triple. Bank 3 is a new entrant with a margin of 1.5.
    rows = [
        make_filing(1, "20231231", asset=100, intinc=4.0, eintexp=2.0),
        make_filing(2, "20231231", asset=100, intinc=8.0, eintexp=4.0),
        make_filing(1, "20240331", asset=100, intinc=1.25, eintexp=0.5),
        make_filing(2, "20240331", asset=300, intinc=6.0, eintexp=1.5),
        make_filing(3, "20240331", asset=200, intinc=1.0, eintexp=0.25),
    ]
    ((report_date, *metrics),) = collect_sorted_tuples(
        margin_change_attribution(spark, make_data_dir(tmp_path, financials=rows))
    )
    assert report_date == day("2024-03-31")
    assert metrics == approx([4.0, 1.0, 0.5, 1.0, 0.75, -1.25])


def test_point_in_time_summary_uses_only_filings_ingested_before_year_start(
    spark, tmp_path
):
    rows = [
        make_filing(
            1,
            "20230930",
            "2023-12-31T23:59:59",
            asset=100,
            roa=1.0,
            intinc=6.0,
            eintexp=3.0,
        ),
        make_filing(
            1, "20230930", "2024-01-01", asset=200, roa=2.0, intinc=6.0, eintexp=3.0
        ),
        make_filing(2, "20230930", "2025-06-01", asset=50, roa=4.0),
    ]
    quarter_end = day("2023-09-30")
    assert collect_sorted_tuples(
        summary_as_known_at(spark, make_data_dir(tmp_path, financials=rows))
    ) == [
        (day("2024-01-01"), quarter_end, 1, 100, approx(4), 1),
        (day("2025-01-01"), quarter_end, 1, 200, approx(2), 2),
        (day("2026-01-01"), quarter_end, 2, 250, approx(2), 3),
    ]


def test_failed_banks_are_benchmarked_against_industry_in_same_quarters(
    spark, tmp_path
):
    roa_by_filing = {(1, "20221231"): -4.0, (3, "20221231"): 2.0, (2, "20230331"): -1.0}
    roa_by_filing |= {
        (3, "20230331"): 1.0,
        (1, "20230331"): -9.0,
        (1, "20210331"): 7.0,
        (1, "20201231"): 5.0,
    }
    failures = [(1, "20230115"), (1, "20240101"), (2, "20230630")]
    data_dir = make_data_dir(
        tmp_path,
        financials=[make_filing(*key, roa=roa) for key, roa in roa_by_filing.items()],
        bank_failures=[{"cert": cert, "faildate": date} for cert, date in failures],
    )
    assert collect_sorted_tuples(failure_run_up(spark, data_dir)) == [
        (1, "roa", 2, -2.5, -2.0),
        (8, "roa", 1, 7.0, 7.0),
    ]


def test_merger_adjusted_growth_base_includes_all_acquired_banks(spark, tmp_path):
    prior_year_assets = {1: 10, 2: 30, 3: 60, 4: 5, 5: 5, 6: 40}
    rows = [
        make_filing(cert, "20221231", asset=assets)
        for cert, assets in prior_year_assets.items()
    ]
    rows += [
        make_filing(cert, "20231231", asset=assets)
        for cert, assets in {3: 110, 4: 9, 6: 30}.items()
    ]
    merger_chain = [make_merger(1, 2, "20231101"), make_merger(2, 3, "20230201")]
    merger_cycle = [make_merger(4, 5, "20230101"), make_merger(5, 4, "20230102")]
    events = [*merger_chain, *merger_cycle, make_merger(6, 3, "20240101")]
    growth_df = merger_adjusted_growth(
        spark, make_data_dir(tmp_path, financials=rows, bank_history=events)
    )
    assert collect_sorted_tuples(
        growth_df, "cert", "banks_combined", "base_assets", "adjusted_growth"
    ) == [
        (3, 3, 100, approx(10)),
        (6, 1, 40, -25),
    ]


def test_restatement_impact_compares_first_and_latest_versions(spark, tmp_path):
    versions = [(1, "04-10", 99_000), (1, "05-01", 5), (1, "06-01", 100_000)]
    versions += [
        (2, "04-20", 7),
        (2, "05-01", 8),
        (2, "06-01", 7),
        (3, "04-30", 1),
        (3, "04-30", None),
    ]
    rows = [
        make_filing(cert, "20230331", f"2023-{month_day}", asset=assets)
        for cert, month_day, assets in versions
    ]
    impact_df = restatement_impact(spark, make_data_dir(tmp_path, financials=rows))
    assert collect_sorted_tuples(impact_df) == [
        (day("2023-03-31"), 3, 2, 2, 1_000, 20.0)
    ]
