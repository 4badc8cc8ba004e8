"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from filinglake.analytics import industry, peers, structure, trends
from filinglake.audits import consistency, filings
from filinglake.jobs.warehouse import staging_financials_view
from filinglake.plans.staging import build_staged_filings
from filinglake.sources.tables import read_table, table_path


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


EXPECTED_SHUFFLE_COUNTS = {
    industry.latest_quarter_summary: 2,
    filings.quality_flag_summary: 2,
    filings.bronze_column_profile: 1,
    filings.restatement_impact: 2,
    consistency.orphan_certs: 1,
    trends.balance_ratios: 1,
    trends.calendar_period_changes: 2,
    trends.quarterly_and_trailing_income: 2,
    trends.credit_deterioration_streaks: 2,
    structure.filings_with_class_as_of: 3,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS, ids=lambda job: job.__name__)
def test_partial_aggregation_runs_in_jvm_before_first_shuffle(spark, odd_data, job):
    plan = get_physical_plan(job(spark, odd_data))
    assert plan.count("Exchange ") == EXPECTED_SHUFFLE_COUNTS[job]
    assert "partial_" in plan.rpartition("Exchange ")[2].splitlines()[1]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scan_prunes_unused_columns(spark, odd_data):
    plan = get_physical_plan(filings.quality_flag_summary(spark, odd_data))
    scanned_cols = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_cols == [
        "record_seq",
        "repdte",
        "cert",
        "asset",
        "rbc1rwaj",
        "ingested_at",
    ]


def test_staging_parses_once_casts_only_selected_fields_and_deduplicates_early(
    spark, odd_data
):
    staged_df = build_staged_filings(read_table(spark, odd_data, "financial_documents"))
    plan = get_physical_plan(staged_df.select("total_assets"))
    assert plan.count("parseJson") == 1
    assert "$.ASSET" in plan and "$.ROA" not in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_staging_view_repartitions_single_file_but_not_directory(
    spark, data_root, tmp_path
):
    single_file_data_dir = str(data_root / "sf0.001")
    documents_df = read_table(spark, single_file_data_dir, "financial_documents")
    documents_df.write.parquet(table_path(str(tmp_path), "financial_documents"))
    file_view_df = staging_financials_view(spark, single_file_data_dir)
    dir_view_df = staging_financials_view(spark, str(tmp_path))
    has_idle_cores = spark.sparkContext.defaultParallelism > 2
    assert (
        "RoundRobinPartitioning" in get_physical_plan(file_view_df)
    ) == has_idle_cores
    assert "RoundRobinPartitioning" not in get_physical_plan(dir_view_df)
    assert sorted(file_view_df.collect(), key=str) == sorted(
        dir_view_df.collect(), key=str
    )


def test_top_banks_applies_window_group_limit_before_shuffle(spark, odd_data):
    plan = get_physical_plan(industry.largest_banks_per_quarter(spark, odd_data))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("job", [peers.peer_group_summary, peers.peer_margin_outliers])
def test_multi_pass_jobs_scan_filings_once(spark, odd_data, job):
    result_df = job(spark, odd_data)
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == 1
