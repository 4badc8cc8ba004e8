"""DuckDB SQL equivalents of this package's jobs, computed from the raw tables."""

from filinglake.plans.duckdb_sql import (
    CURRENT_FILINGS,
    DATED_EVENTS,
    DELIVERIES,
    FAIL_DATES,
    FEED_RECORDS,
    FIELD_COUNT,
    FILING_FIELDS,
    LATEST_INSTITUTIONS,
    MEASURES,
    STAGED_FILINGS,
    gold_sql,
    number_field,
    silver_sql,
    text_field,
)

BRONZE_FINANCIALS_SQL = f"""
    SELECT response_id, element_no, {FILING_FIELDS}, fetch_ended_at AS ingested_at,
        'fdic_bankfind_api' AS source,
        strftime(make_timestamp(epoch_us(fetch_ended_at)), '%Y%m%d_%H%M%S') AS batch_id
    FROM {FEED_RECORDS} WHERE endpoint = 'financials'"""

_FEED_SILVER = silver_sql(
    f"({BRONZE_FINANCIALS_SQL})", "ingested_at DESC, response_id DESC, element_no DESC"
)

_FLAGS = """total_assets IS NULL AS dq_missing_assets, total_assets < 0 AS dq_negative_assets,
    tier1_capital_ratio IS NULL AS dq_missing_capital_ratio,
    report_date IS NULL AS dq_missing_report_date"""

FLAGGED_SILVER_SQL = f"SELECT *, {_FLAGS} FROM {silver_sql('financials')}"

GOLD_METRICS_SQL = f"SELECT * FROM {gold_sql(silver_sql('financials'))}"

GOLD_FROM_FEED_SQL = f"SELECT * FROM {gold_sql(_FEED_SILVER)}"

REFRESH_LOG_SQL = f"""
    WITH filings AS {_FEED_SILVER}
    SELECT 'bronze_financials' AS table_name, 'rows' AS metric, 'bronze' AS quality,
        count(*) AS row_count FROM ({BRONZE_FINANCIALS_SQL})
    UNION ALL SELECT 'gold_bank_metrics', 'rows', 'gold', count(*) FROM filings
    UNION ALL SELECT 'silver_financials', metric, 'silver', row_count FROM (
        UNPIVOT (
            SELECT count(*) AS "rows",
                count(*) FILTER (total_assets IS NULL) AS non_null_assets,
                count(*) FILTER (coalesce(total_assets, 0) <= 0) AS positive_assets,
                count(*) FILTER (report_date IS NULL) AS non_null_report_date,
                count(*) FILTER (tier1_capital_ratio IS NULL) AS non_null_capital_ratio
            FROM filings)
        ON COLUMNS(*) INTO NAME metric VALUE row_count)"""


def _column_inventory_sql(table: str, query: str, partition_column: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
            column_name = '{partition_column}' AS is_partition,
            (SELECT count(*) FROM ({query})) AS row_count, filled_count
        FROM (DESCRIBE {query})
        JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({query}))
              ON COLUMNS(*) INTO NAME column_name VALUE filled_count) USING (column_name)"""


# Excludes file counts and sizes, which vary between runs.
LAYER_COLUMNS_SQL = " UNION ALL ".join(
    [
        _column_inventory_sql("bronze_financials", BRONZE_FINANCIALS_SQL, "repdte"),
        _column_inventory_sql(
            "silver_financials",
            f"SELECT *, {_FLAGS} FROM {_FEED_SILVER}",
            "report_date",
        ),
        _column_inventory_sql("gold_bank_metrics", GOLD_FROM_FEED_SQL, "report_date"),
    ]
)

_LOAD_TOTALS = f"""count(element_no) AS row_count,
    count(DISTINCT {number_field("CERT", "BIGINT")}) AS bank_count,
    sum({number_field("ASSET", "BIGINT")})::BIGINT AS asset_total"""

DATASET_TOTALS_SQL = f"""
    SELECT table_name, {_LOAD_TOTALS}
    FROM (VALUES ('financials'), ('institutions'), ('failures')) AS loaded(table_name)
    LEFT JOIN {FEED_RECORDS} ON endpoint = table_name
    GROUP BY table_name"""

RUN_TOTALS_SQL = f"""
    SELECT endpoint AS dataset, run_id, {_LOAD_TOTALS} FROM {FEED_RECORDS}
    WHERE endpoint IN ('institutions', 'history', 'summary', 'failures')
    GROUP BY endpoint, run_id"""

# Excludes the staged file and load timestamp, which vary between runs.
FEED_DOCUMENTS_SQL = f"""
    SELECT endpoint AS dataset, {number_field("CERT", "BIGINT")} AS cert,
        {FIELD_COUNT} AS field_count, element::VARCHAR AS raw_data
    FROM {FEED_RECORDS}
    WHERE endpoint IN ('institutions', 'history', 'summary', 'failures', 'financials')"""

STAGING_VIEW_SQL = f"SELECT * FROM {STAGED_FILINGS}"

GOLD_FROM_DOCUMENTS_SQL = (
    f"SELECT cert, * EXCLUDE (cert) FROM {gold_sql(STAGED_FILINGS)}"
)

FAILING_ROWS_SQL = f"""
    SELECT model, column_name, cert, report_date, source FROM {STAGED_FILINGS}
    JOIN (VALUES ('stg_financials', 'cert'), ('stg_financials', 'report_date'),
                 ('stg_financials', 'total_assets'), ('gold_bank_metrics', 'cert'),
                 ('gold_bank_metrics', 'report_date')) AS tests(model, column_name)
    ON CASE column_name WHEN 'cert' THEN cert IS NULL WHEN 'report_date' THEN report_date IS NULL
        ELSE total_assets IS NULL END"""

FEED_RECORDS_SQL = f"""
    SELECT response_id, element_no, run_id, endpoint, page_offset + element_no AS record_offset,
        json_type(element, '$.data') IS NOT DISTINCT FROM 'OBJECT' AS wrapped,
        {FIELD_COUNT} AS field_count, record::VARCHAR AS record
    FROM {FEED_RECORDS}"""

EXTRACTED_RECORDS_SQL = f"""
    SELECT run_id, endpoint, record_offset, field_count, record FROM ({FEED_RECORDS_SQL})"""

ACTIVE_BANKS_SQL = f"""
    SELECT response_id, element_no, {number_field("CERT", "BIGINT")} AS cert,
        {text_field("NAME")} AS name, {text_field("STNAME")} AS stname,
        {number_field("ASSET", "BIGINT")} AS asset
    FROM {FEED_RECORDS}
    WHERE endpoint = 'institutions' AND {number_field("ACTIVE", "INT")} = 1"""

LATEST_FILINGS_SQL = f"""
    SELECT record_seq, row_no, row_no // 1000 * 1000 AS page_offset, report_date, cert, asset, dep
    FROM (SELECT *, row_number() OVER (ORDER BY report_date DESC NULLS LAST, record_seq DESC) - 1
              AS row_no FROM {DELIVERIES})
    WHERE row_no < 50000"""

FILING_VERSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, row_number() OVER filing = 1 OR {
            " OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER filing" for name in MEASURES)
        } AS opens
        FROM {DELIVERIES} WHERE cert IS NOT NULL AND report_date IS NOT NULL
        WINDOW filing AS (PARTITION BY cert, report_date ORDER BY ingested_at, record_seq)),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (
            PARTITION BY cert, report_date ORDER BY ingested_at, record_seq) AS version_no
        FROM marked),
    counted AS (
        SELECT *, count(*) OVER (PARTITION BY cert, report_date, version_no) AS deliveries
        FROM numbered)
    SELECT cert, report_date, version_no, record_seq, asset, netinc, ingested_at AS valid_from,
        lead(ingested_at) OVER (PARTITION BY cert, report_date ORDER BY version_no) AS valid_to,
        deliveries
    FROM counted WHERE opens"""

ATTRIBUTE_INTERVALS_SQL = f"""
    WITH days AS (
        SELECT *, [instname, class, pcity, pstalp] AS state FROM {DATED_EVENTS}
        QUALIFY row_number() OVER (PARTITION BY cert, event_date ORDER BY event_id DESC) = 1),
    openers AS (
        SELECT * FROM days
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cert ORDER BY event_date))
    SELECT cert, event_date AS valid_from,
        lead(event_date) OVER (PARTITION BY cert ORDER BY event_date) AS valid_to,
        instname, class, pcity, pstalp
    FROM openers"""

SNAPSHOT_CHANGES_SQL = """
    WITH snapshots AS (
        SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS n
        FROM institutions GROUP BY loaded_at),
    entries AS (
        SELECT * FROM institutions JOIN snapshots USING (loaded_at) WHERE cert IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY n, cert ORDER BY record_seq DESC) = 1),
    compared AS (
        SELECT coalesce(b.n, a.n + 1) AS n, coalesce(b.cert, a.cert) AS cert,
            CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END
                AS change_type,
            concat_ws(',',
                CASE WHEN a.active IS DISTINCT FROM b.active THEN 'active' END,
                CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
                CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
                CASE WHEN a.stname IS DISTINCT FROM b.stname THEN 'stname' END) AS differing
        FROM entries a FULL JOIN entries b ON a.cert = b.cert AND a.n + 1 = b.n)
    SELECT loaded_at, cert, change_type,
        CASE WHEN change_type = 'changed' THEN differing END AS changed_fields
    FROM compared JOIN snapshots USING (n) WHERE change_type <> 'changed' OR differing <> ''"""

BANK_PROFILES_SQL = f"""
    SELECT cert, name, stname, active, report_date, newest.asset, roa, nim,
        coalesce(quarters, 0) AS quarters_filed, fail_date
    FROM {LATEST_INSTITUTIONS}
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY cert) AS quarters FROM {CURRENT_FILINGS}
        QUALIFY report_date = max(report_date) OVER (PARTITION BY cert)) AS newest USING (cert)
    LEFT JOIN {FAIL_DATES} USING (cert)"""
