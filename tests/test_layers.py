"""Tests for silver and gold transformations against hand-calculated results for 12 filings."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from filinglake.operators.quality import evaluate_expectations, flag_summary
from filinglake.plans.gold import bank_metrics, summarize_latest_periods
from filinglake.plans.silver import (
    SILVER_EXPECTATIONS,
    build_flagged_filings,
    build_silver_filings,
    cast_filings,
)
from filinglake.plans.staging import build_staged_filings
from tests.building import parse_utc, day, make_raw_df, collect_sorted_tuples
from tests.comparing import assert_same_rows

COLUMNS = ("cert", "repdte", "asset", "intinc", "eintexp", "nperfv", "rbc1rwaj", "roa")
FILINGS = [
    (1, "20230331", 100_000, 1000, 250, 0.5, 12, 1.0),
    (1, "20230331", 80_000, 1000, 200, 0.5, 12, 1.0),
    (1, "20230630", 125_000, 2500, 500, 0.75, 12, 1.25),
    (1, "20231231", 50_000, 2500, 500, 0.25, 12, 1.0),
    (2, "20230331", 0, 10, 5, 0.0, None, 0.0),
    (2, "20230630", 1_000_000, 20_000, 5000, 1.0, 10, 0.5),
    (2, "20230930", None, 30_000, 7500, 1.5, 10, 0.75),
    (3, "20230331", -5, 10, 5, 2.0, 9, -0.5),
    (3, "20230930", 10_000_000, 300_000, 75_000, 1.0, 9, 0.5),
    (4, "20231301", 100_000_000, 4_000_000, 1_000_000, 0.5, 14, 1.0),
    (4, "20231231", 200_000_000, 9_000_000, 3_000_000, 0.75, 14, 1.5),
    (None, "20231231", 99_999, 100, 100, 0.5, 11, 0.5),
]

METRICS = (
    "nim",
    "peer_group_sort",
    "assets_qoq_chg",
    "nim_qoq_chg",
    "npl_ratio_qoq_chg",
)
EXPECTED_GOLD_ROWS = [
    (None, 12, 0.0, 1, None, None, None),
    (1, 3, 3.0, 2, None, None, None),
    (1, 6, 3.2, 2, 25.0, 0.2, 0.25),
    (1, 12, 4.0, 1, -60.0, 0.8, -0.5),
    (2, 3, None, 1, None, None, None),
    (2, 6, 3.0, 3, None, None, 1.0),
    (2, 9, None, 5, None, None, 0.5),
    (3, 3, None, 1, None, None, None),
    (3, 9, 3.0, 4, None, None, -1.0),
    (4, None, None, 5, None, None, None),
    (4, 12, 3.0, 5, 100.0, None, 0.25),
]


@pytest.fixture(scope="module")
def bronze(spark):
    rows = [dict(zip(COLUMNS, filing)) for filing in FILINGS]
    # The restatement has the lower sequence number, so deduplication must pick it by ingestion time.
    rows[0]["ingested_at"] = parse_utc("2025-02-01")
    return make_raw_df(spark, "financials", rows)


def test_gold_metrics(bronze):
    actual = collect_sorted_tuples(
        bank_metrics(build_flagged_filings(bronze)),
        "cert",
        "month(report_date)",
        *METRICS,
    )
    assert actual == [pytest.approx(row) for row in EXPECTED_GOLD_ROWS]


def test_gold_supports_consecutive_only_and_unknown_size_group(bronze):
    gold_df = bank_metrics(
        build_silver_filings(bronze), consecutive_only=True, unknown_size_group=True
    )
    qoq_df = gold_df.where("roa_qoq_chg IS NOT NULL")
    assert collect_sorted_tuples(
        qoq_df, "cert", "month(report_date)", "peer_group", "peer_group_sort"
    ) == [
        (1, 6, "Mid-Size ($100M-$1B)", 2),
        (2, 6, "Regional ($1B-$10B)", 3),
        (2, 9, "Unknown", 0),
    ]


def test_flags_and_expectations_count_violations_without_dropping_rows(bronze):
    assert collect_sorted_tuples(flag_summary(build_flagged_filings(bronze))) == [
        (11, 1, 1, 1, 1)
    ]
    assert collect_sorted_tuples(
        evaluate_expectations(build_silver_filings(bronze), SILVER_EXPECTATIONS)
    ) == [
        ("non_null_assets", 10, 1),
        ("non_null_capital_ratio", 10, 1),
        ("non_null_report_date", 10, 1),
        ("positive_assets", 8, 3),
    ]


def test_null_cert_row_is_included_in_averages_but_not_bank_count(bronze):
    assert summarize_latest_periods(
        bank_metrics(build_silver_filings(bronze)), 3
    ).collect() == [
        (day("2023-12-31"), 2, 2.3333, 0.5, 1.0),
        (day("2023-09-30"), 1, 3.0, 1.0, 0.5),
        (day("2023-06-30"), 2, 3.1, 0.875, 0.875),
    ]


def test_bronze_column_names_are_case_insensitive(bronze):
    uppercase_df = bronze.toDF(*(name.upper() for name in bronze.columns))
    assert_same_rows(build_silver_filings(uppercase_df), build_silver_filings(bronze))


def test_strict_cast_reports_invalid_date(bronze):
    with pytest.raises(SparkRuntimeException, match="20231301"):
        cast_filings(bronze, strict_dates=True).collect()


def test_gold_from_documents_matches_gold_from_silver_except_null_certs(spark, bronze):
    records = [
        dict(zip(map(str.upper, COLUMNS), filing)) for filing in reversed(FILINGS)
    ]
    elements = [
        {"data": record} if n % 2 else record for n, record in enumerate(records)
    ]
    documents_df = make_raw_df(
        spark, "financial_documents", [{"raw_data": json.dumps(e)} for e in elements]
    )
    lineage_columns = ("ingested_at", "source", "batch_id")
    assert_same_rows(
        bank_metrics(build_staged_filings(documents_df)).drop(*lineage_columns),
        bank_metrics(build_silver_filings(bronze))
        .where("cert IS NOT NULL")
        .drop(*lineage_columns),
    )
