"""DuckDB reference queries over the raw tables for the exactly reproducible model outputs."""

from filinglake.plans.duckdb_sql import CURRENT_FILINGS, FAIL_DATES

FUNDING_SENSITIVITY_SQL = f"""
    SELECT cert, count(*) AS quarters,
        CASE WHEN count(DISTINCT industry) > 1 THEN regr_slope(paid, industry) END AS slope,
        CASE WHEN count(DISTINCT industry) > 1 THEN regr_intercept(paid, industry) END AS intercept,
        CASE WHEN count(DISTINCT industry) > 1 AND count(DISTINCT paid) > 1
            THEN pow(corr(paid, industry), 2) END AS r_squared
    FROM (
        SELECT cert, eintexp / dep * 100 * (4 / quarter(report_date)) AS paid,
            avg(paid) OVER (PARTITION BY report_date) AS industry
        FROM {CURRENT_FILINGS} WHERE dep > 0 AND eintexp IS NOT NULL)
    GROUP BY cert HAVING count(*) >= 8"""

FAILURE_OUTCOMES_SQL = f"""
    SELECT cert, report_date, coalesce(fail_date - report_date <= 365, false) AS fails, nperfv
    FROM {CURRENT_FILINGS} LEFT JOIN {FAIL_DATES} USING (cert)
    WHERE year(report_date) >= 2022 AND coalesce(report_date < fail_date, true)"""

NEXT_MARGINS_SQL = f"""
    WITH filings AS {CURRENT_FILINGS}
    SELECT f.cert, f.report_date, f.nim, n.nim AS next_nim
    FROM filings f LEFT JOIN filings n ON n.cert = f.cert AND n.quarter_no = f.quarter_no + 1
    WHERE year(f.report_date) >= 2023 AND f.nim IS NOT NULL"""

REPORTED_RATIOS_SQL = f"""
    SELECT cert, report_date, rbc1rwaj AS reported_ratio, rbc1rwaj IS NULL AS imputed
    FROM {CURRENT_FILINGS}"""

BANK_FEATURES_SQL = f"""
    SELECT cert, median(lnlsnet / asset) AS loan_share, median(dep / asset) AS deposit_share,
        median(nim) AS margin
    FROM {CURRENT_FILINGS} WHERE nim + lnlsnet + dep IS NOT NULL GROUP BY cert"""
