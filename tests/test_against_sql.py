"""Compare every job that can be expressed in SQL against its reference query."""

import pytest

from filinglake.analytics import duckdb_sql as analytics_sql
from filinglake.analytics import failures, industry, peers, structure, trends
from filinglake.audits import consistency, feeds, filings, tables
from filinglake.audits import duckdb_sql as audits_sql
from filinglake.jobs import bronze, declarative, extracts, history, layers, warehouse
from filinglake.jobs import duckdb_sql as jobs_sql
from filinglake.models import duckdb_sql as models_sql
from filinglake.models import margins
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    layers.bronze_financials_ingest: jobs_sql.BRONZE_FINANCIALS_SQL,
    layers.silver_financials_flagged: jobs_sql.FLAGGED_SILVER_SQL,
    layers.gold_bank_metrics: jobs_sql.GOLD_METRICS_SQL,
    layers.medallion_job_run: jobs_sql.GOLD_FROM_FEED_SQL,
    declarative.declarative_layers_refresh: jobs_sql.REFRESH_LOG_SQL,
    bronze.three_dataset_bronze_load: jobs_sql.DATASET_TOTALS_SQL,
    bronze.ndjson_bronze_load: jobs_sql.RUN_TOTALS_SQL,
    warehouse.staging_financials_view: jobs_sql.STAGING_VIEW_SQL,
    warehouse.gold_mart_from_documents: jobs_sql.GOLD_FROM_DOCUMENTS_SQL,
    warehouse.not_null_failing_rows: jobs_sql.FAILING_ROWS_SQL,
    extracts.api_filtered_extract: jobs_sql.ACTIVE_BANKS_SQL,
    extracts.newest_filings_extract: jobs_sql.LATEST_FILINGS_SQL,
    history.filing_versions: jobs_sql.FILING_VERSIONS_SQL,
    history.bank_attribute_intervals: jobs_sql.ATTRIBUTE_INTERVALS_SQL,
    history.institution_snapshot_changes: jobs_sql.SNAPSHOT_CHANGES_SQL,
    history.bank_latest_profile: jobs_sql.BANK_PROFILES_SQL,
    feeds.api_fetch_audit: audits_sql.FETCH_OUTCOMES_SQL,
    feeds.landing_file_validation: audits_sql.FILE_VALIDATION_SQL,
    feeds.landed_schema_drift: audits_sql.SCHEMA_DRIFT_SQL,
    feeds.document_rejects: audits_sql.REJECTED_DOCUMENTS_SQL,
    filings.quality_flag_summary: audits_sql.FLAG_TOTALS_SQL,
    filings.expectation_metrics: audits_sql.EXPECTATION_COUNTS_SQL,
    filings.load_audit_by_batch: audits_sql.BATCH_AUDIT_SQL,
    filings.bronze_column_profile: audits_sql.COLUMN_PROFILE_SQL,
    filings.restatement_impact: audits_sql.RESTATEMENT_IMPACT_SQL,
    consistency.variant_reconciliation: audits_sql.SILVER_RECONCILIATION_SQL,
    consistency.orphan_certs: audits_sql.ORPHAN_CERTS_SQL,
    consistency.summary_reconciliation: audits_sql.PUBLISHED_COVERAGE_SQL,
    consistency.filing_gaps: audits_sql.FILING_GAPS_SQL,
    consistency.filing_contradictions: audits_sql.CONSISTENCY_VIOLATIONS_SQL,
    consistency.filings_after_closure: audits_sql.FILINGS_AFTER_CLOSURE_SQL,
    industry.margin_change_attribution: analytics_sql.MARGIN_ATTRIBUTION_SQL,
    industry.quarter_label_totals: analytics_sql.QUARTER_TOTALS_SQL,
    industry.summary_as_known_at: analytics_sql.POINT_IN_TIME_SUMMARY_SQL,
    industry.largest_banks_per_quarter: analytics_sql.LARGEST_BANKS_SQL,
    industry.state_deposit_concentration: analytics_sql.DEPOSIT_CONCENTRATION_SQL,
    trends.balance_ratios: analytics_sql.BALANCE_RATIOS_SQL,
    trends.quarterly_and_trailing_income: analytics_sql.TRAILING_INCOME_SQL,
    trends.calendar_period_changes: analytics_sql.CALENDAR_CHANGES_SQL,
    trends.credit_deterioration_streaks: analytics_sql.CREDIT_STREAKS_SQL,
    peers.peer_group_summary: analytics_sql.PEER_SUMMARY_SQL,
    peers.peer_percentile_ranks: analytics_sql.PEER_RANKS_SQL,
    peers.peer_group_migration: analytics_sql.PEER_MIGRATION_SQL,
    peers.peer_margin_outliers: analytics_sql.MARGIN_OUTLIERS_SQL,
    failures.failure_cost_by_year: analytics_sql.FAILURE_COST_SQL,
    failures.failure_rate_by_peer_group: analytics_sql.FAILURE_RATES_SQL,
    failures.failure_run_up: analytics_sql.PRE_FAILURE_TRENDS_SQL,
    structure.filings_with_class_as_of: analytics_sql.CLASS_AS_OF_SQL,
    structure.bank_entries_and_exits: analytics_sql.ENTRIES_AND_EXITS_SQL,
    structure.merger_successors: analytics_sql.MERGER_SUCCESSORS_SQL,
    structure.merger_adjusted_growth: analytics_sql.ADJUSTED_GROWTH_SQL,
    margins.funding_cost_sensitivity: models_sql.FUNDING_SENSITIVITY_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, odd_data, job):
    assert_matches_sql(job(spark, odd_data), odd_data, REFERENCE_SQL[job])


def test_latest_quarter_summary_is_sorted_by_date_descending(spark, odd_data):
    summary_df = industry.latest_quarter_summary(spark, odd_data)
    # A mean on a rounding tie may round up or down in the fourth decimal place.
    assert_matches_sql(
        summary_df, odd_data, analytics_sql.LATEST_PERIODS_SQL, tolerance=1.001e-4
    )
    dates = [row.report_date for row in summary_df.collect()]
    assert dates == sorted(dates, reverse=True)


def test_paged_scan_returns_each_record_once(spark, odd_data):
    records_df = extracts.api_paged_scan(spark, odd_data)
    assert_matches_sql(
        records_df, odd_data, jobs_sql.FEED_RECORDS_SQL, json_columns=["record"]
    )


def test_live_api_extract_matches_recorded_responses(spark, odd_data):
    records_df = extracts.live_api_extract(spark, odd_data)
    assert_matches_sql(
        records_df, odd_data, jobs_sql.EXTRACTED_RECORDS_SQL, json_columns=["record"]
    )


def test_document_load_preserves_every_raw_element(spark, odd_data):
    documents_df = bronze.document_bronze_load(spark, odd_data)
    with_lineage_df = documents_df.where(
        "source_file LIKE '%.gz' AND loaded_at IS NOT NULL"
    )
    contents_df = with_lineage_df.drop("source_file", "loaded_at")
    assert_matches_sql(
        contents_df, odd_data, jobs_sql.FEED_DOCUMENTS_SQL, json_columns=["raw_data"]
    )


def test_inventory_counts_non_null_values_per_column(spark, odd_data):
    inventory_df = tables.raw_table_inventory(spark, odd_data).where(
        "difference IS NULL"
    )
    counts_df = inventory_df.select(
        "table_name", "column_name", "row_count", "filled_count"
    )
    assert_matches_sql(counts_df, odd_data, audits_sql.NON_NULL_COUNTS_SQL)


def test_database_inventory_matches_stored_tables(spark, odd_data):
    columns_df = layers.database_inventory(spark, odd_data).where(
        "byte_count > 1000 * file_count"
    )
    assert_matches_sql(
        columns_df.drop("file_count", "byte_count"),
        odd_data,
        jobs_sql.LAYER_COLUMNS_SQL,
    )
