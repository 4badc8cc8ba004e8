"""DuckDB reference queries over the raw tables for the analytics in this package."""

from filinglake.plans.duckdb_sql import (
    CURRENT_FILINGS,
    DATED_EVENTS,
    DELIVERIES,
    FAIL_DATES,
    IS_QUARTER_END,
    LATEST_FILINGS,
    LATEST_INSTITUTIONS,
    MERGERS,
    finite_or_null,
    parse_date,
)

LATEST_PERIODS_SQL = f"""
    SELECT report_date, count(DISTINCT cert) AS bank_count, round(avg(nim), 4) AS avg_nim,
        round(avg(nperfv), 4) AS avg_npl_ratio, round(avg(roa), 4) AS avg_roa
    FROM {LATEST_FILINGS} WHERE nim IS NOT NULL
    GROUP BY report_date ORDER BY report_date DESC LIMIT 5"""

QUARTER_TOTALS_SQL = f"""
    SELECT year(report_date) || '-Q' || quarter(report_date) AS quarter_label,
        count(*) AS filings, count(DISTINCT cert) AS bank_count, sum(asset)::BIGINT AS asset_total,
        sum(dep)::BIGINT AS deposit_total, sum(lnlsnet)::BIGINT AS loan_total
    FROM {LATEST_FILINGS} GROUP BY ALL"""

POINT_IN_TIME_SUMMARY_SQL = f"""
    SELECT as_of, report_date, count(*) AS bank_count, sum(asset)::BIGINT AS asset_total,
        avg(nim) AS avg_nim, avg(roa) AS avg_roa
    FROM (
        SELECT * FROM {DELIVERIES}
        JOIN (SELECT make_date(y, 1, 1) AS as_of FROM range(2016, 2027) AS years(y))
            ON ingested_utc < as_of
        WHERE cert IS NOT NULL AND {IS_QUARTER_END}
        QUALIFY row_number() OVER (
            PARTITION BY as_of, cert, report_date ORDER BY ingested_at DESC, record_seq DESC) = 1)
    GROUP BY ALL"""

LARGEST_BANKS_SQL = f"""
    SELECT report_date, (row_number() OVER by_size)::INT AS size_rank, cert, asset,
        asset / sum(asset) OVER (PARTITION BY report_date) AS asset_share,
        sum(asset) OVER by_size / sum(asset) OVER (PARTITION BY report_date) AS cumulative_share
    FROM {CURRENT_FILINGS} WHERE asset > 0
    WINDOW by_size AS (PARTITION BY report_date ORDER BY asset DESC, cert)
    QUALIFY size_rank <= 10"""

DEPOSIT_CONCENTRATION_SQL = f"""
    WITH deposits AS (
        SELECT coalesce(nullif(upper(trim(stname, ' ')), ''), 'UNKNOWN') AS state,
            report_date, f.dep
        FROM {CURRENT_FILINGS} f LEFT JOIN {LATEST_INSTITUTIONS} USING (cert) WHERE f.dep > 0),
    shares AS (
        SELECT *, dep / sum(dep) OVER (PARTITION BY state, report_date) * 100 AS share,
            row_number() OVER (PARTITION BY state, report_date ORDER BY dep DESC) AS n
        FROM deposits)
    SELECT state, report_date, count(*) AS bank_count, sum(dep)::BIGINT AS deposit_total,
        sum(share * share) AS hhi, sum(share) FILTER (n <= 3) AS top3_share
    FROM shares GROUP BY ALL"""

BALANCE_RATIOS_SQL = f"""
    SELECT cert, report_date, lnlsnet / nullif(dep, 0) AS loans_to_deposits,
        dep / nullif(asset, 0) AS deposits_to_assets,
        eintexp / nullif(intinc, 0) AS interest_cost_share,
        eintexp / nullif(dep, 0) * 100 * (4 / quarter(report_date)) AS funding_cost
    FROM {LATEST_FILINGS}"""

TRAILING_INCOME_SQL = f"""
    WITH filings AS {CURRENT_FILINGS},
    quarters AS (
        SELECT f.cert, f.report_date, f.quarter_no,
            f.netinc - CASE WHEN quarter(f.report_date) = 1 THEN 0 ELSE p.netinc END AS income,
            (f.intinc - f.eintexp) - CASE WHEN quarter(f.report_date) = 1 THEN 0
                ELSE p.intinc - p.eintexp END AS interest
        FROM filings f LEFT JOIN filings p ON p.cert = f.cert AND p.quarter_no = f.quarter_no - 1)
    SELECT q.cert, q.report_date, q.income AS quarter_net_income,
        q.interest AS quarter_net_interest,
        CASE WHEN count(t.income) = 4 THEN sum(t.income) END AS trailing_net_income,
        CASE WHEN count(t.interest) = 4 THEN sum(t.interest) END AS trailing_net_interest
    FROM quarters q JOIN quarters t
        ON t.cert = q.cert AND t.quarter_no BETWEEN q.quarter_no - 3 AND q.quarter_no
    GROUP BY q.cert, q.report_date, q.income, q.interest"""

CALENDAR_CHANGES_SQL = f"""
    WITH filings AS {CURRENT_FILINGS}
    SELECT f.cert, f.report_date,
        CASE WHEN q.asset > 0 THEN (f.asset - q.asset) / q.asset * 100 END AS assets_qoq_chg,
        CASE WHEN y.asset > 0 THEN (f.asset - y.asset) / y.asset * 100 END AS assets_yoy_chg,
        f.nim - q.nim AS nim_qoq_chg, f.nim - y.nim AS nim_yoy_chg,
        f.roa - q.roa AS roa_qoq_chg, f.roa - y.roa AS roa_yoy_chg
    FROM filings f
    LEFT JOIN filings q ON q.cert = f.cert AND q.quarter_no = f.quarter_no - 1
    LEFT JOIN filings y ON y.cert = f.cert AND y.quarter_no = f.quarter_no - 4"""

CREDIT_STREAKS_SQL = f"""
    WITH filings AS {CURRENT_FILINGS},
    steps AS (
        SELECT f.*, p.nperfv AS previous, coalesce(f.nperfv > p.nperfv, false) AS rose
        FROM filings f LEFT JOIN filings p ON p.cert = f.cert AND p.quarter_no = f.quarter_no - 1),
    runs AS (
        SELECT *, count(*) FILTER (NOT rose) OVER (PARTITION BY cert ORDER BY report_date) AS run
        FROM steps)
    SELECT cert, min(report_date) AS first_rise, max(report_date) AS last_rise,
        count(*)::INT AS rises, arg_min(previous, report_date) AS npl_before,
        arg_max(nperfv, report_date) AS npl_after
    FROM runs WHERE rose GROUP BY cert, run HAVING count(*) >= 3"""

PEER_SUMMARY_SQL = f"""
    SELECT report_date, coalesce(peer_group_sort, 0) AS peer_group_sort, count(*) AS bank_count,
        sum(asset)::BIGINT AS asset_total, avg(nim) AS avg_nim,
        sum(nim * asset) / sum(asset) AS weighted_nim, median(nim) AS median_nim,
        avg(nperfv) AS avg_npl_ratio, avg(roa) AS avg_roa
    FROM {CURRENT_FILINGS} f WHERE nim IS NOT NULL
    GROUP BY report_date, ROLLUP (f.peer_group_sort)"""


def _peer_rank(metric: str) -> str:
    return f"""CASE WHEN {metric} IS NOT NULL THEN percent_rank() OVER (
        PARTITION BY report_date, peer_group_sort, {metric} IS NULL ORDER BY {metric}) END"""


PEER_RANKS_SQL = f"""
    SELECT cert, report_date, peer_group_sort,
        count(*) OVER (PARTITION BY report_date, peer_group_sort) AS peer_count,
        {_peer_rank("nim")} AS nim_rank, {_peer_rank("nperfv")} AS npl_rank,
        {_peer_rank("roa")} AS roa_rank
    FROM {CURRENT_FILINGS}"""

PEER_MIGRATION_SQL = f"""
    WITH filings AS {CURRENT_FILINGS}
    SELECT *, bank_count / sum(bank_count) OVER (PARTITION BY report_date, from_group) AS share
    FROM (
        SELECT f.report_date, p.peer_group_sort AS from_group, f.peer_group_sort AS to_group,
            count(*) AS bank_count
        FROM filings f JOIN filings p ON p.cert = f.cert AND p.quarter_no = f.quarter_no - 1
        GROUP BY ALL)"""

MARGIN_OUTLIERS_SQL = f"""
    SELECT *, CASE WHEN nim < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN nim > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM (
        SELECT cert, report_date, peer_group_sort, nim,
            quantile_cont(nim, 0.25) OVER peers AS q1, quantile_cont(nim, 0.75) OVER peers AS q3
        FROM {CURRENT_FILINGS} WHERE nim IS NOT NULL
        WINDOW peers AS (PARTITION BY report_date, peer_group_sort))
    WHERE side IS NOT NULL"""

FAILURE_COST_SQL = f"""
    SELECT year({parse_date("faildate")})::INT AS fail_year,
        coalesce(nullif(upper(trim(restype, ' ')), ''), 'UNKNOWN') AS resolution,
        count(*) AS failures, sum(qbfdep)::BIGINT AS deposit_total, sum(loss) AS cost_total,
        sum(loss) FILTER (asset > 0) / sum(asset) FILTER (asset > 0 AND loss IS NOT NULL)
            AS loss_rate
    FROM (SELECT *, {finite_or_null("cost")} AS loss FROM bank_failures
          QUALIFY row_number() OVER (
              PARTITION BY cert, name, faildate ORDER BY record_seq DESC) = 1)
    GROUP BY ALL"""

FAILURE_RATES_SQL = f"""
    SELECT report_date, peer_group_sort, count(*) AS bank_count,
        count(*) FILTER (year(fail_date) = year(report_date) + 1) AS failed_count,
        failed_count / bank_count AS failure_rate
    FROM {CURRENT_FILINGS} LEFT JOIN {FAIL_DATES} USING (cert)
    WHERE month(report_date) = 12 AND coalesce(fail_date > report_date, true)
    GROUP BY report_date, peer_group_sort"""

PRE_FAILURE_TRENDS_SQL = f"""
    WITH figures AS (
        SELECT *, avg(x) OVER (PARTITION BY report_date, measure) AS industry
        FROM (SELECT cert, report_date, quarter_no,
                  unnest(['nperfv', 'rbc1rwaj', 'roa']) AS measure,
                  unnest([nperfv, rbc1rwaj, roa]) AS x FROM {CURRENT_FILINGS})
        WHERE x IS NOT NULL)
    SELECT (year(fail_date) * 4 + quarter(fail_date) - quarter_no)::INT AS quarters_before, measure,
        count(*) AS bank_count, avg(x) AS failing_mean, avg(industry) AS industry_mean
    FROM figures JOIN {FAIL_DATES} USING (cert)
    WHERE quarters_before BETWEEN 1 AND 8 GROUP BY ALL"""

CLASS_AS_OF_SQL = f"""
    SELECT f.cert, report_date, asset, event_id, event_date, instname, class, pstalp
    FROM {CURRENT_FILINGS} f LEFT JOIN {DATED_EVENTS} e
        ON e.cert = f.cert AND event_date <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY f.cert, report_date ORDER BY event_date DESC, event_id DESC) = 1"""

ENTRIES_AND_EXITS_SQL = f"""
    SELECT *,
        (sum(net_change) OVER (PARTITION BY pstalp ORDER BY event_year))::BIGINT AS running_net
    FROM (
        SELECT pstalp, year(event_date)::INT AS event_year,
            count(*) FILTER (kind = 'ESTABLISHED') AS established,
            count(*) FILTER (kind = 'MERGED') AS merged,
            count(*) FILTER (kind = 'FAILED') AS failed,
            established - merged - failed AS net_change
        FROM (SELECT *, upper(trim(action, ' ')) AS kind FROM {DATED_EVENTS}
              WHERE kind IN ('ESTABLISHED', 'MERGED', 'FAILED')
              QUALIFY row_number() OVER (PARTITION BY cert, kind ORDER BY event_date, event_id) = 1)
        GROUP BY pstalp, event_year)"""


def _final_successors_sql(group_condition: str) -> str:
    return f"""(
        WITH RECURSIVE links AS {MERGERS},
        walks AS (
            SELECT cert, merged_on, acq_cert AS reached, [cert] AS visited FROM links
            UNION ALL
            SELECT w.cert, w.merged_on, l.acq_cert, list_append(w.visited, w.reached)
            FROM walks w JOIN links l ON l.cert = w.reached AND {group_condition}
            WHERE NOT list_contains(w.visited, w.reached))
        SELECT links.*, reached AS successor_cert, len(visited)::INT AS hops FROM links LEFT JOIN (
            SELECT * FROM walks w ANTI JOIN links l ON l.cert = w.reached AND {group_condition})
        USING (cert))"""


MERGER_SUCCESSORS_SQL = f"SELECT * FROM {_final_successors_sql('true')}"

ADJUSTED_GROWTH_SQL = f"""
    WITH filings AS (
        SELECT cert, report_date, asset, year(report_date) AS y FROM {CURRENT_FILINGS}
        WHERE month(report_date) = 12 AND asset > 0),
    bases AS (
        SELECT CASE WHEN m.cert IS NULL THEN f.cert ELSE successor_cert END AS cert, y + 1 AS y,
            count(*) AS banks_combined, sum(asset)::BIGINT AS base_assets
        FROM filings f LEFT JOIN {_final_successors_sql("year(l.merged_on) = year(w.merged_on)")} m
            ON m.cert = f.cert AND year(merged_on) = y + 1
        GROUP BY 1, 2)
    SELECT cert, report_date, asset, banks_combined, base_assets,
        (asset - base_assets) / base_assets * 100 AS adjusted_growth
    FROM filings JOIN bases USING (cert, y)"""

# Exact reference values for the sketch estimates.
BANK_COUNTS_SQL = f"""
    SELECT period, count(*) AS row_count, count(DISTINCT cert) AS banks
    FROM (
        SELECT cert, unnest([year(report_date) || '-Q' || quarter(report_date),
            year(report_date)::VARCHAR, 'all']) AS period
        FROM {DELIVERIES} WHERE cert IS NOT NULL AND report_date IS NOT NULL)
    GROUP BY period"""

PEER_MARGINS_SQL = f"""
    SELECT report_date, peer_group_sort, nim FROM {CURRENT_FILINGS} WHERE nim IS NOT NULL"""

MARGIN_ATTRIBUTION_SQL = f"""
    WITH filings AS (
        SELECT *, intinc / asset * 400 / quarter(report_date) AS earned,
            eintexp / asset * 400 / quarter(report_date) AS paid
        FROM {CURRENT_FILINGS} WHERE nim IS NOT NULL),
    industry AS (SELECT quarter_no, sum(nim * asset) / sum(asset) AS nim FROM filings GROUP BY ALL),
    stayers AS (
        SELECT f.report_date, f.quarter_no,
            sum(p.asset * (f.earned - p.earned)) / sum(p.asset) AS yield_effect,
            sum(p.asset * (p.paid - f.paid)) / sum(p.asset) AS cost_effect,
            sum(f.asset * f.nim) / sum(f.asset) - sum(p.asset * f.nim) / sum(p.asset) AS mix_effect
        FROM filings f JOIN filings p ON p.cert = f.cert AND p.quarter_no = f.quarter_no - 1
        GROUP BY ALL)
    SELECT report_date, i.nim AS margin, i.nim - p.nim AS margin_change, yield_effect, cost_effect,
        mix_effect, margin_change - yield_effect - cost_effect - mix_effect AS turnover_effect
    FROM stayers s JOIN industry i USING (quarter_no)
    JOIN industry p ON p.quarter_no = s.quarter_no - 1"""
