"""What the audits of this package return, in DuckDB's SQL over the raw tables."""

from filinglake.datasets import RAW_TABLE_SCHEMAS
from filinglake.plans.duckdb_sql import (
    BALANCES,
    CHECKED_FILES,
    CURRENT_FILINGS,
    DELIVERIES,
    DOCUMENTS,
    FAIL_DATES,
    IS_QUARTER_END,
    LANDED_RECORDS,
    LATEST_FILINGS,
    MEASURES,
    MERGERS,
    PAGES,
    RECORD,
    STAGED_FILINGS,
    finite_or_null,
    number_field,
    parse_date,
    silver_sql,
    text_field,
)

FETCH_OUTCOMES_SQL = f"""
    SELECT *, CASE WHEN failed_pages > 0 THEN 'failed'
        WHEN records < declared_total THEN 'short' ELSE 'complete' END AS outcome
    FROM (
        SELECT run_id, endpoint, sum(responses)::BIGINT AS responses,
            sum(rate_limited)::BIGINT AS rate_limited, count(*) AS pages,
            count(*) FILTER (response_id IS NULL) AS failed_pages,
            coalesce(sum(json_array_length(page, '$.data')), 0)::BIGINT AS records,
            max(CASE WHEN json_type(page, '$.meta.total') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract(page, '$.meta.total') AS BIGINT) END) AS declared_total
        FROM {PAGES} GROUP BY run_id, endpoint)"""

FILE_VALIDATION_SQL = f"""
    SELECT file_id, dataset, layout, items IS NOT NULL AS valid, strlen(content) AS byte_count,
        len(items) AS record_count,
        nullif(min(file_id) OVER (PARTITION BY dataset, content), file_id) AS copy_of
    FROM {CHECKED_FILES}"""

SCHEMA_DRIFT_SQL = f"""
    SELECT dataset, field,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
        count(*) AS record_count, count(DISTINCT file_id) AS file_count,
        min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM (SELECT *, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
          FROM {LANDED_RECORDS} WHERE json_type(record) = 'OBJECT')
    GROUP BY ALL"""

_INVALID_FIELDS = ", ".join(
    f"""CASE WHEN {text_field(name.upper())} IS NOT NULL
        AND {number_field(name.upper(), "BIGINT" if name in ("cert", *BALANCES) else "DOUBLE")}
        IS NULL THEN '{name.upper()}' END"""
    for name in sorted({"cert", *MEASURES} - {"niexp"})
)

REJECTED_DOCUMENTS_SQL = f"""
    SELECT record_seq, reason, CASE WHEN reason = 'bad_number' THEN unusable END AS bad_fields,
        source_file, raw_data
    FROM (
        SELECT *, concat_ws(',', {_INVALID_FIELDS}) AS unusable, CASE
            WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN {text_field("CERT")} IS NULL OR {text_field("REPDTE")} IS NULL THEN 'missing_key'
            WHEN {parse_date(text_field("REPDTE"))} IS NULL THEN 'bad_date'
            WHEN unusable <> '' THEN 'bad_number' END AS reason
        FROM (SELECT *, {RECORD} AS record FROM {DOCUMENTS}))
    WHERE reason IS NOT NULL"""

FLAG_TOTALS_SQL = f"""
    SELECT count(*) AS total_rows, sum((asset IS NULL)::INT)::BIGINT AS missing_assets,
        sum((asset < 0)::INT)::BIGINT AS negative_assets,
        sum((rbc1rwaj IS NULL)::INT)::BIGINT AS missing_capital_ratio,
        sum((report_date IS NULL)::INT)::BIGINT AS missing_report_date
    FROM {LATEST_FILINGS}"""

EXPECTATION_COUNTS_SQL = f"""
    SELECT report_date, expectation, count(*) FILTER (met) AS passed,
        count(*) FILTER (NOT met) AS failed
    FROM (
        SELECT report_date,
            unnest(['non_null_assets', 'positive_assets', 'non_null_report_date',
                'non_null_capital_ratio']) AS expectation,
            unnest([asset IS NOT NULL, coalesce(asset > 0, false), report_date IS NOT NULL,
                rbc1rwaj IS NOT NULL]) AS met
        FROM {LATEST_FILINGS})
    GROUP BY ALL"""

BATCH_AUDIT_SQL = f"""
    SELECT batch_id, source, count(*) AS row_count, count(DISTINCT cert) AS bank_count,
        count(*) FILTER (n = 1) AS new_rows, count(*) FILTER (n = total) AS surviving_rows,
        min(report_date) AS oldest_date, max(report_date) AS newest_date
    FROM (
        SELECT *, count(*) OVER (PARTITION BY cert, report_date) AS total,
            row_number() OVER (PARTITION BY cert, report_date ORDER BY ingested_at, record_seq) AS n
        FROM {DELIVERIES})
    GROUP BY ALL"""

COLUMN_PROFILE_SQL = f"""
    SELECT report_date, measure, count(*) AS row_count, count(*) - count(x) AS missing_count,
        count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
    FROM (SELECT report_date, unnest({list(MEASURES)}) AS measure,
              unnest([{", ".join(MEASURES)}]) AS x FROM {DELIVERIES})
    GROUP BY ALL"""

RESTATEMENT_IMPACT_SQL = f"""
    WITH numbered AS (
        SELECT *, count(*) OVER (PARTITION BY cert, report_date) AS total,
            row_number() OVER (PARTITION BY cert, report_date ORDER BY ingested_at, record_seq) AS n
        FROM {DELIVERIES})
    SELECT report_date, count(*) AS filings,
        count(*) FILTER ({" OR ".join(f"a.{m} IS DISTINCT FROM z.{m}" for m in MEASURES)})
            AS restated,
        count(*) FILTER (a.peer_group_sort <> z.peer_group_sort) AS regrouped,
        coalesce(sum(abs(z.asset - a.asset)), 0)::BIGINT AS asset_moved,
        avg(a.ingested_utc::DATE - report_date) AS avg_days_to_arrive
    FROM numbered a JOIN numbered z USING (cert, report_date)
    WHERE a.n = 1 AND z.n = z.total GROUP BY report_date"""


def _approx_equal(name: str) -> str:
    return f"""coalesce(abs(w.{name} - d.{name}) <= 1e-9 * greatest(abs(w.{name}), abs(d.{name})),
        w.{name} IS NULL AND d.{name} IS NULL)"""


_MEASURES_MATCH = f"""w.total_assets IS NOT DISTINCT FROM d.total_assets
    AND w.total_deposits IS NOT DISTINCT FROM d.total_deposits
    AND w.net_loans IS NOT DISTINCT FROM d.net_loans
    AND {_approx_equal("interest_income")} AND {_approx_equal("interest_expense")} AND {_approx_equal("net_income")}
    AND {_approx_equal("nonperforming_assets")} AND {_approx_equal("tier1_capital_ratio")}
    AND {_approx_equal("roa")} AND {_approx_equal("roe")}"""

SILVER_RECONCILIATION_SQL = f"""
    SELECT report_date,
        count(*) FILTER (w.cert = d.cert AND {_MEASURES_MATCH}) AS matching,
        count(*) FILTER (w.cert = d.cert AND NOT ({_MEASURES_MATCH})) AS differing,
        count(*) FILTER (d.cert IS NULL) AS only_wide,
        count(*) FILTER (w.cert IS NULL) AS only_documents
    FROM {silver_sql("financials")} w FULL JOIN {STAGED_FILINGS} d USING (cert, report_date)
    WHERE cert IS NOT NULL AND report_date IS NOT NULL GROUP BY report_date"""

ORPHAN_CERTS_SQL = """
    SELECT table_name, cert, count(*) AS row_count
    FROM (SELECT 'financials' AS table_name, cert FROM financials
          UNION ALL SELECT 'bank_history', cert FROM bank_history
          UNION ALL SELECT 'bank_failures', cert FROM bank_failures)
    ANTI JOIN institutions USING (cert)
    WHERE cert IS NOT NULL GROUP BY ALL"""

_TOTALS = f"""
    SELECT report_date, measure, sum({finite_or_null("x")}) AS total
    FROM (SELECT report_date, unnest(['asset', 'dep', 'lnlsnet', 'intinc', 'netinc']) AS measure,
              unnest([asset, dep, lnlsnet, intinc, netinc]) AS x FROM side)
    GROUP BY ALL"""

PUBLISHED_COVERAGE_SQL = f"""
    SELECT report_date, measure, filed.total AS filed_total, published.total AS published_total,
        filed.total / nullif(published.total, 0) AS coverage
    FROM (WITH side AS {CURRENT_FILINGS} {_TOTALS}) filed
    FULL JOIN (
        WITH side AS (SELECT DISTINCT *, {parse_date("repdte")} AS report_date
                      FROM industry_summary WHERE {IS_QUARTER_END})
        {_TOTALS}) published USING (report_date, measure)"""

FILING_GAPS_SQL = f"""
    SELECT cert, last_day(lag(report_date) OVER bank + INTERVAL 3 MONTH) AS first_missing,
        last_day(report_date - INTERVAL 3 MONTH) AS last_missing,
        (quarter_no - lag(quarter_no) OVER bank - 1)::INT AS quarters_missing
    FROM {CURRENT_FILINGS}
    WINDOW bank AS (PARTITION BY cert ORDER BY report_date) QUALIFY quarters_missing > 0"""

# Without the columns' numbers and types, which the two engines spell differently.
NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
            filled_count
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
              ON COLUMNS(*) INTO NAME column_name VALUE filled_count)"""
    for table in RAW_TABLE_SCHEMAS
)

CONSISTENCY_VIOLATIONS_SQL = f"""
    WITH filings AS {CURRENT_FILINGS},
    steps AS (
        SELECT *, coalesce(lag(intinc IGNORE NULLS) OVER bank_year, 0) AS earned_before,
            coalesce(lag(eintexp IGNORE NULLS) OVER bank_year, 0) AS paid_before
        FROM filings
        WINDOW bank_year AS (PARTITION BY cert, year(report_date) ORDER BY report_date))
    SELECT cert, report_date, 'deposits_exceed_assets' AS contradiction
        FROM steps WHERE asset > 0 AND dep > asset
    UNION ALL SELECT cert, report_date, 'loans_exceed_assets'
        FROM steps WHERE asset > 0 AND lnlsnet > asset
    UNION ALL SELECT cert, report_date, 'interest_income_fell_within_year'
        FROM steps WHERE intinc < earned_before
    UNION ALL SELECT cert, report_date, 'interest_expense_fell_within_year'
        FROM steps WHERE eintexp < paid_before
    UNION ALL SELECT cert, report_date, 'return_does_not_match_income' FROM steps
        WHERE asset > 0 AND abs(roa - netinc / asset * 100 * (4 / quarter(report_date))) > 0.5"""

FILINGS_AFTER_CLOSURE_SQL = f"""
    WITH closures AS (
        SELECT cert, least(fail_date, merged_on) AS closed_on,
            CASE WHEN fail_date = closed_on THEN 'failure' ELSE 'merger' END AS closed_by
        FROM {FAIL_DATES} FULL JOIN {MERGERS} USING (cert))
    SELECT cert, closed_by, closed_on, count(*) AS later_filings,
        max(report_date) AS last_report_date
    FROM {CURRENT_FILINGS} JOIN closures USING (cert) WHERE report_date > closed_on GROUP BY ALL"""
