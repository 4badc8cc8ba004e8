"""Audits of the raw feeds: API fetches, landing files and JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.datasets import DATASET_FIELDS
from filinglake.functions.dates import parse_compact_date
from filinglake.functions.documents import (
    allow_duplicate_keys,
    field_value,
    has_field,
    is_object,
    json_type,
    record_to_map,
)
from filinglake.functions.expressions import (
    aliased_exprs,
    pushdown_barrier,
    aliased_columns,
    concat_matching_names,
)
from filinglake.operators.records import unwrap_records
from filinglake.plans.silver import SILVER_MEASURES
from filinglake.plans.staging import HAS_KEYS, document_element
from filinglake.sinks.tables import ensure_database, write_table
from filinglake.sources.landing import file_elements
from filinglake.sources.responses import summarize_fetches, read_response_log
from filinglake.sources.tables import read_table, repartition_for_parsing
from filinglake.workspace import materialize, run_concurrently

STAGED_NUMERIC_FIELDS = sorted(
    ["CERT", *(raw_name.upper() for raw_name in SILVER_MEASURES.values())]
)


def api_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the completeness, retries and rate limiting of each API fetch.

    The outcome is `failed` if any page never received a successful response, and `short` if the
    fetch returned fewer records than the total reported by the API.
    """
    return summarize_fetches(read_response_log(spark, data_dir))


def landing_file_validation(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Validate each landing file, count its records and detect duplicate files.

    Malformed files are written unchanged to the `quarantined_files` table. Contents are read once,
    and duplicates are detected by SHA-256 digest rather than by comparing contents.
    """
    files_df = _read_landing_files(spark, data_dir)
    record_count_expr = (
        f"BIGINT(array_size({file_elements('layout', 'content', 'file_name')}))"
    )
    checked_df = materialize(
        files_df.selectExpr("*", f"{record_count_expr} AS record_count").selectExpr(
            "* EXCEPT (content)",
            "BIGINT(octet_length(content)) AS byte_count",
            "unhex(sha2(content, 256)) AS digest",
            "IF(record_count IS NULL, content, NULL) AS content",
        )
    )
    invalid_df = checked_df.where("record_count IS NULL").selectExpr(*files_df.columns)
    quarantine_table = f"{ensure_database(spark, database)}.quarantined_files"
    duplicates_df = (
        checked_df.groupBy("dataset", "digest")
        .agg(*aliased_columns(original="min(file_id)", copies="count(*)"))
        .where("copies > 1")
    )
    # Materialize the duplicates so the join input is a plain scan, which lets Spark split skewed
    # partitions.
    _, originals_df = run_concurrently(
        spark,
        lambda: write_table(invalid_df, quarantine_table),
        lambda: materialize(duplicates_df),
    )
    return checked_df.join(originals_df, ["dataset", "digest"], "left").selectExpr(
        "file_id",
        "dataset",
        "layout",
        "record_count IS NOT NULL AS valid",
        "byte_count",
        "record_count",
        "nullif(original, file_id) AS copy_of",
    )


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's fields and JSON types, with first-seen and last-seen timestamps.

    Only well-formed files are included. No schema is assumed, so this shows when a source adds or
    drops a field or starts sending numbers as strings. Field names are case-sensitive.
    """
    elements_df = _read_landing_files(spark, data_dir).selectExpr(
        "dataset",
        "file_id",
        "landed_at",
        f"explode({file_elements('layout', 'content', 'file_name')}) AS element",
    )
    counts_by_file_df = (
        unwrap_records(elements_df)
        .selectExpr("*", f"explode({record_to_map('record')}) AS (field, value)")
        .groupBy(
            "dataset",
            "field",
            *aliased_columns(json_type=json_type("value")),
            "file_id",
            "landed_at",
        )
        .agg(*aliased_columns(records="count(*)"))
    )
    return counts_by_file_df.groupBy("dataset", "field", "json_type").agg(
        *aliased_columns(
            record_count="sum(records)",
            file_count="count(*)",
            first_landed_at="min(landed_at)",
            last_landed_at="max(landed_at)",
        )
    )


def document_rejects(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Quarantine documents that staging drops or cannot fully cast, with a rejection reason.

    The reason is the first match among `not_object`, `missing_key`, `bad_date` and `bad_number`.
    For `bad_number`, `bad_fields` lists the invalid fields. Rejects are written to the
    `rejected_documents` table.
    """
    documents_df = repartition_for_parsing(
        read_table(spark, data_dir, "financial_documents")
    )
    records_df = unwrap_records(
        documents_df.selectExpr("*", f"{document_element(documents_df)} AS element")
    )
    field_types = DATASET_FIELDS["financials"]
    cast_failure_conditions = {
        name: f"{field_value('record', name, field_types[name])} IS NULL AND {has_field('record', name)}"
        for name in STAGED_NUMERIC_FIELDS
    }
    checked_df = records_df.selectExpr(
        "*",
        *aliased_exprs(
            repdte=field_value("record", "REPDTE", "string"),
            unusable=concat_matching_names(cast_failure_conditions),
        ),
    )
    reason_expr = f"""CASE
        WHEN NOT {is_object("record")} THEN 'not_object'
        WHEN NOT ({HAS_KEYS}) THEN 'missing_key'
        WHEN {parse_compact_date("repdte")} IS NULL THEN 'bad_date'
        WHEN unusable <> '' THEN 'bad_number'
    END"""
    rejects_df = (
        checked_df.selectExpr("*", f"{pushdown_barrier(reason_expr)} AS reason")
        .where("reason IS NOT NULL")
        .selectExpr(
            "record_seq",
            "reason",
            "IF(reason = 'bad_number', unusable, NULL) AS bad_fields",
            "source_file",
            "raw_data",
        )
    )
    return write_table(
        rejects_df, f"{ensure_database(spark, database)}.rejected_documents"
    )


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    return repartition_for_parsing(read_table(spark, data_dir, "landing_files"))
