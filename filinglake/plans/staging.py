"""Silver layer over document tables, written as a SQL query so that it can be stored as a view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filinglake.datasets import MEASURES
from filinglake.functions.dates import parse_compact_date
from filinglake.functions.documents import (
    allow_duplicate_keys,
    field_value,
    has_field,
    unwrap_record,
    parse_strict_json,
)
from filinglake.functions.expressions import (
    aliased_exprs,
    pushdown_barrier,
    quote_columns,
)
from filinglake.plans.silver import SILVER_MEASURES

DOCUMENT_ORDER = ("loaded_at", "record_seq")
STAGING_COLUMNS = ("report_date", "cert", *SILVER_MEASURES, "ingested_at", "source")

HAS_KEYS = f"{has_field('record', 'CERT')} AND {has_field('record', 'REPDTE')}"


def document_element(documents_df: DataFrame) -> str:
    """Return SQL that reads `raw_data` as a variant, parsing it if it is stored as JSON text."""
    allow_duplicate_keys(documents_df.sparkSession)
    is_string = dict(documents_df.dtypes)["raw_data"] == "string"
    return (
        pushdown_barrier(parse_strict_json("raw_data", name="source_file"))
        if is_string
        else "raw_data"
    )


def staging_query(
    relation: str, element_expr: str, order_by: Sequence[str] = DOCUMENT_ORDER
) -> str:
    """Return a query for the latest typed document per bank and report date in `relation`.

    Records missing `CERT` or `REPDTE` are dropped. If a key is present but invalid, the record is
    kept with a null key for the not-null tests to catch.

    Spark applies `n = 1` in every task before the shuffle, so duplicate filings do not cause
    skew, and it casts only the fields selected from the view.
    """
    typed_exprs = aliased_exprs(
        repdte=field_value("record", "REPDTE", "string"),
        cert=field_value("record", "CERT", "bigint"),
        **{
            name: field_value("record", bronze_name.upper(), MEASURES[bronze_name])
            for name, bronze_name in SILVER_MEASURES.items()
        },
    )
    order_clause = ", ".join(f"{name} DESC" for name in order_by)
    return f"""
        WITH elements AS (SELECT *, {element_expr} AS element FROM {relation}),
        records AS (SELECT *, {pushdown_barrier(unwrap_record("element"))} AS record FROM elements),
        typed AS (SELECT *, {", ".join(typed_exprs)} FROM records WHERE {HAS_KEYS}),
        dated AS (SELECT *, {pushdown_barrier(parse_compact_date("repdte"))} AS report_date FROM typed),
        ranked AS (
            SELECT *, row_number() OVER (PARTITION BY cert, report_date ORDER BY {order_clause}) n
            FROM dated)
        SELECT report_date, cert, {quote_columns(SILVER_MEASURES)},
            loaded_at AS ingested_at, source_file AS source
        FROM ranked WHERE n = 1"""


def build_staged_filings(
    documents_df: DataFrame, order_by: Sequence[str] = DOCUMENT_ORDER
) -> DataFrame:
    """Apply `staging_query` to a DataFrame."""
    query = staging_query("<documents>", document_element(documents_df), order_by)
    template = (
        query.replace("{", "{{")
        .replace("}", "}}")
        .replace("<documents>", "{documents}")
    )
    return documents_df.sparkSession.sql(template, documents=documents_df)
