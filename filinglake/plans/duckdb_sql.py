"""Reference implementation of the data layers in DuckDB SQL over the raw tables.

Each package has a reference module that the tests compare the Spark jobs against. The queries
share no code with the jobs and favor simplicity over scalability. This module provides the shared
SQL fragments.
"""


def parse_date(expr: str) -> str:
    """Return SQL that parses a strict yyyyMMdd date, yielding null for invalid input."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} NOT LIKE '0000%'
               THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def size_group(assets: str) -> str:
    """Return SQL that assigns an asset-size peer group from 1 to 5."""
    return f"""CASE WHEN {assets} < 100000 THEN 1 WHEN {assets} < 1000000 THEN 2
               WHEN {assets} < 10000000 THEN 3 WHEN {assets} < 100000000 THEN 4 ELSE 5 END"""


def as_json(expr: str) -> str:
    """Return SQL that casts a string to JSON, yielding null if it is malformed."""
    return f"try_cast({expr} AS JSON)"


def text_field(name: str) -> str:
    """Return SQL that extracts a field from the `record` column as a string."""
    return f"json_extract_string(record, '$.{name}')"


def number_field(name: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that casts a `record` field if it is a number or decimal string, else null."""
    field_expr = text_field(name)
    decimal_expr = field_expr
    double_expr = f"try_cast({field_expr} AS DOUBLE)"
    if sql_type != "DOUBLE":
        decimal_expr = f"split_part({field_expr}, '.', 1)"
        double_expr = f"trunc({double_expr})"
    return rf"""CASE
        WHEN regexp_full_match({field_expr}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({decimal_expr} AS {sql_type})
        WHEN json_type(record, '$.{name}') = 'DOUBLE' THEN try_cast({double_expr} AS {sql_type}) END"""


RECORD = """CASE WHEN json_type(element, '$.data') = 'OBJECT'
            THEN json_extract(element, '$.data') ELSE element END"""

FIELD_COUNT = "(CASE WHEN json_type(record) = 'OBJECT' THEN len(json_keys(record)) ELSE 0 END)::INT"

BALANCES = ("asset", "dep", "lnlsnet")
MEASURES = (
    "intinc",
    "eintexp",
    "niexp",
    "netinc",
    *BALANCES,
    "nperfv",
    "rbc1rwaj",
    "roa",
    "roe",
)

FILING_FIELDS = ", ".join(
    [
        f"nullif({text_field('REPDTE')}, '') AS repdte",
        f"{number_field('CERT', 'BIGINT')} AS cert",
        *(
            f"{number_field(name.upper(), 'BIGINT' if name in BALANCES else 'DOUBLE')} AS {name}"
            for name in MEASURES
        ),
    ]
)

SILVER_MEASURES = """asset AS total_assets, dep AS total_deposits, lnlsnet AS net_loans,
    intinc AS interest_income, eintexp AS interest_expense, netinc AS net_income,
    nperfv AS nonperforming_assets, rbc1rwaj AS tier1_capital_ratio, roa, roe"""


def cleaned_bronze_sql(bronze_relation: str) -> str:
    """Return a bronze subquery that nulls non-finite measures and parses the report date."""
    replacements = ", ".join(
        f"{finite_or_null(name)} AS {name}" for name in MEASURES if name not in BALANCES
    )
    return f"(SELECT * REPLACE ({replacements}), {parse_date('repdte')} AS report_date FROM {bronze_relation})"


def silver_sql(
    bronze_relation: str,
    order_by: str = "ingested_at DESC, record_seq DESC",
    lineage_columns: str = "ingested_at, source, batch_id",
) -> str:
    """Return a subquery for the latest row per bank and report date, in the silver schema."""
    return f"""(
        SELECT report_date, cert, {SILVER_MEASURES}, {lineage_columns} FROM {cleaned_bronze_sql(bronze_relation)}
        QUALIFY row_number() OVER (PARTITION BY cert, report_date ORDER BY {order_by}) = 1)"""


def gold_sql(silver_relation: str) -> str:
    """Return a subquery that adds the gold metrics to silver rows."""
    return f"""(
        SELECT *,
            CASE WHEN lag(total_assets) OVER bank > 0
                THEN (total_assets - lag(total_assets) OVER bank)
                    / lag(total_assets) OVER bank * 100 END AS assets_qoq_chg,
            nim - lag(nim) OVER bank AS nim_qoq_chg,
            npl_ratio - lag(npl_ratio) OVER bank AS npl_ratio_qoq_chg,
            roa - lag(roa) OVER bank AS roa_qoq_chg
        FROM (
            SELECT *,
                interest_income - interest_expense AS net_interest_income,
                CASE WHEN total_assets > 0 THEN (interest_income - interest_expense)
                    / total_assets * 100 * (4 / quarter(report_date)) END AS nim,
                nonperforming_assets AS npl_ratio,
                ['Community (<$100M)', 'Mid-Size ($100M-$1B)', 'Regional ($1B-$10B)',
                    'Large ($10B-$100B)', 'Mega (>$100B)'][{size_group("total_assets")}]
                    AS peer_group,
                {size_group("total_assets")} AS peer_group_sort
            FROM {silver_relation})
        WINDOW bank AS (PARTITION BY cert ORDER BY report_date NULLS FIRST))"""


def staging_sql(documents_relation: str, order_by: str) -> str:
    """Return a subquery that builds silver rows from documents with an `element` column."""
    typed_sql = f"""(
        SELECT *, {FILING_FIELDS} FROM (SELECT *, {RECORD} AS record FROM {documents_relation})
        WHERE {text_field("CERT")} IS NOT NULL AND {text_field("REPDTE")} IS NOT NULL)"""
    return silver_sql(
        typed_sql, order_by, "loaded_at AS ingested_at, source_file AS source"
    )


DELIVERIES = f"""(
    SELECT *,
        CASE WHEN asset > 0
            THEN (intinc - eintexp) / asset * 100 * (4 / quarter(report_date)) END AS nim,
        {size_group("asset")} AS peer_group_sort,
        year(report_date) * 4 + quarter(report_date) AS quarter_no,
        make_timestamp(epoch_us(ingested_at)) AS ingested_utc
    FROM {cleaned_bronze_sql("financials")})"""

LATEST_FILINGS = f"""(
    SELECT * FROM {DELIVERIES} QUALIFY row_number() OVER (
        PARTITION BY cert, report_date ORDER BY ingested_at DESC, record_seq DESC) = 1)"""

IS_QUARTER_END = "strftime(report_date, '%m%d') IN ('0331', '0630', '0930', '1231')"

CURRENT_FILINGS = (
    f"(SELECT * FROM {LATEST_FILINGS} WHERE cert IS NOT NULL AND {IS_QUARTER_END})"
)

DOCUMENTS = f"(SELECT *, {as_json('raw_data')} AS element FROM financial_documents)"

STAGED_FILINGS = staging_sql(DOCUMENTS, "loaded_at DESC, record_seq DESC")

LATEST_INSTITUTIONS = """(
    SELECT * FROM institutions WHERE cert IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cert ORDER BY loaded_at DESC, record_seq DESC) = 1)"""

FAIL_DATES = f"""(
    SELECT cert, min({parse_date("faildate")}) AS fail_date FROM bank_failures GROUP BY cert)"""

DATED_EVENTS = f"""(
    SELECT DISTINCT *, {parse_date("procdate")} AS event_date FROM bank_history
    WHERE cert IS NOT NULL AND event_date IS NOT NULL)"""

MERGERS = f"""(
    SELECT cert, acq_cert, event_date AS merged_on FROM {DATED_EVENTS} WHERE acq_cert <> cert
    QUALIFY row_number() OVER (PARTITION BY cert ORDER BY event_date DESC, event_id DESC) = 1)"""

PAGES = f"""(
    SELECT run_id, endpoint, page_offset, count(*) AS responses,
        count(*) FILTER (status = 429) AS rate_limited, max(fetched_at) AS ended_at,
        min(response_id) FILTER (usable) AS response_id,
        arg_min(page, response_id) FILTER (usable) AS page
    FROM (SELECT *, {as_json("body")} AS page,
              status = 200 AND json_type(page, '$.data') = 'ARRAY' AS usable FROM api_responses)
    GROUP BY run_id, endpoint, page_offset)"""

FEED_RECORDS = f"""(
    SELECT *, {RECORD} AS record FROM (
        SELECT * EXCLUDE (items), unnest(items) AS element,
            (generate_subscripts(items, 1) - 1)::INT AS element_no
        FROM (
            SELECT response_id, run_id, endpoint, page_offset,
                json_extract(page, '$.data[*]') AS items,
                max(ended_at) OVER (PARTITION BY run_id, endpoint) AS fetch_ended_at
            FROM {PAGES}
            QUALIFY bool_and(response_id IS NOT NULL) OVER (PARTITION BY run_id, endpoint))))"""

CHECKED_FILES = rf"""(
    SELECT * EXCLUDE (lines), CASE
        WHEN layout = 'array' AND json_type({as_json("content")}) = 'ARRAY'
            THEN json_extract({as_json("content")}, '$[*]')
        WHEN layout = 'ndjson'
            AND len([line FOR line IN lines IF json_type(line) IS DISTINCT FROM 'OBJECT']) = 0
            THEN lines END AS items
    FROM (SELECT *, [{as_json("line")} FOR line IN regexp_split_to_array(content, '\r?\n')
                     IF NOT regexp_full_match(line, '[ \t]*')] AS lines FROM landing_files))"""

LANDED_ELEMENTS = f"""(
    SELECT file_id, file_name AS source_file, dataset, layout, landed_at, unnest(items) AS element,
        (generate_subscripts(items, 1) - 1)::INT AS element_no
    FROM {CHECKED_FILES})"""

LANDED_RECORDS = f"(SELECT *, {RECORD} AS record FROM {LANDED_ELEMENTS})"


def explode_normalized_fields(records_relation: str) -> str:
    """Return SQL for one row per record and uppercased `field`, its value in `record.VALUE`."""
    return f"""(
        SELECT * EXCLUDE (record, name), upper(name) AS field, json_object('VALUE', json_extract(
            record, '/' || replace(replace(name, '~', '~0'), '/', '~1'))) AS record
        FROM (SELECT *, unnest(json_keys(record)) AS name
              FROM (SELECT *, row_number() OVER () AS record_no FROM {records_relation}))
        QUALIFY row_number() OVER (PARTITION BY record_no, field ORDER BY name) = 1)"""
