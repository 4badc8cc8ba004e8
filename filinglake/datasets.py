"""Schemas for the filings API datasets and the raw tables that store them.

The API uses abbreviated field names. Amounts are in thousands of dollars and ratios in percent.

    cert      bank certificate number            repdte    report date (yyyyMMdd)
    asset     total assets                       intinc    interest income, year to date
    dep       total deposits                     eintexp   interest expense, year to date
    lnlsnet   net loans and leases               nonii     noninterest income, year to date
    nperfv    non-performing ratio               niexp     noninterest expense, year to date
    rbc1rwaj  tier 1 capital ratio               netinc    net income, year to date
    roa, roe  return on assets, on equity        procdate  structure event date
    stname    state name                         pstalp    state code
    restype   failure resolution type            savr      insurance fund that paid
    qbfdep    deposits before the failure        cost      estimated loss
"""

from collections.abc import Iterable

# API field names and their storage types, by dataset.
# Dates remain strings in bronze so that invalid values can still be inspected.
DATASET_FIELDS = {
    "financials": {
        "REPDTE": "string",
        "CERT": "bigint",
        "INTINC": "double",
        "EINTEXP": "double",
        "NIEXP": "double",
        "NETINC": "double",
        "ASSET": "bigint",
        "DEP": "bigint",
        "LNLSNET": "bigint",
        "NPERFV": "double",
        "RBC1RWAJ": "double",
        "ROA": "double",
        "ROE": "double",
    },
    "institutions": {
        "CERT": "bigint",
        "NAME": "string",
        "CITY": "string",
        "STNAME": "string",
        "ASSET": "bigint",
        "DEP": "bigint",
        "NETINC": "double",
        "REPDTE": "string",
        "ACTIVE": "int",
    },
    "history": {
        "CERT": "bigint",
        "INSTNAME": "string",
        "CLASS": "string",
        "PCITY": "string",
        "PSTALP": "string",
        "PROCDATE": "string",
        "ACTION": "string",
    },
    "summary": {
        "REPDTE": "string",
        "ASSET": "bigint",
        "DEP": "bigint",
        "INTINC": "double",
        "NONII": "double",
        "NETINC": "double",
        "LNLSNET": "bigint",
    },
    "failures": {
        "CERT": "bigint",
        "NAME": "string",
        "FAILDATE": "string",
        "SAVR": "string",
        "RESTYPE": "string",
        "COST": "double",
        "QBFDEP": "bigint",
        "ASSET": "bigint",
    },
}

# A field has the same meaning and type across datasets.
FIELD_TYPES = {
    field: sql_type
    for fields in DATASET_FIELDS.values()
    for field, sql_type in fields.items()
}

# Unique key fields by dataset. Event and summary datasets have only the API's record ID.
UNIQUE_KEYS = {"financials": ["REPDTE", "CERT"], "institutions": ["CERT"]}
RECORD_ID = "ID"

# The eleven numeric measures of a filing, keyed by bronze column name.
MEASURES = {
    field.lower(): sql_type
    for field, sql_type in DATASET_FIELDS["financials"].items()
    if field not in ("REPDTE", "CERT")
}

# Schemas of the raw tables in a data directory, each stored as `<name>.parquet`.
RAW_TABLE_SCHEMAS = {
    "financials": """
        record_seq bigint, repdte string, cert bigint, intinc double, eintexp double, niexp double,
        netinc double, asset bigint, dep bigint, lnlsnet bigint, nperfv double, rbc1rwaj double,
        roa double, roe double, ingested_at timestamp_ltz, source string, batch_id string""",
    "financial_documents": """
        record_seq bigint, raw_data string, source_file string, loaded_at timestamp_ntz""",
    "api_responses": """
        response_id bigint, run_id bigint, endpoint string, page_offset bigint, page_limit int,
        attempt int, status int, fetched_at timestamp_ltz, body string""",
    "landing_files": """
        file_id bigint, file_name string, dataset string, layout string, landed_at timestamp_ltz,
        content string""",
    "institutions": """
        record_seq bigint, cert bigint, name string, city string, stname string, asset bigint,
        dep bigint, netinc double, repdte string, active int, loaded_at timestamp_ltz""",
    "bank_history": """
        event_id bigint, cert bigint, instname string, class string, pcity string, pstalp string,
        procdate string, action string, acq_cert bigint""",
    "bank_failures": """
        record_seq bigint, cert bigint, name string, faildate string, savr string, restype string,
        cost double, qbfdep bigint, asset bigint""",
    "industry_summary": """
        repdte string, asset bigint, dep bigint, intinc double, nonii double, netinc double,
        lnlsnet bigint""",
}


def get_field_types(
    dataset: str, fields: Iterable[str] | None = None
) -> dict[str, str]:
    """Return the SQL types of `fields` (case-insensitive), or of all the dataset's fields.

    Undeclared fields default to string.
    """
    if fields is None:
        return DATASET_FIELDS[dataset]
    declared_types = DATASET_FIELDS.get(dataset, {})
    return {
        field: declared_types.get(field, "string") for field in map(str.upper, fields)
    }
