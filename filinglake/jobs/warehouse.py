"""Document warehouse jobs: a staging view over raw documents, a gold table, and not-null tests.

Each layer has its own database: `<database>_bronze`, `_silver` and `_gold`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.expressions import is_in, stack_expr
from filinglake.jobs.layers import GOLD_TABLE
from filinglake.operators.quality import check_not_null, find_null_rows
from filinglake.operators.unions import union_with_labels
from filinglake.plans.gold import bank_metrics
from filinglake.plans.staging import (
    DOCUMENT_ORDER,
    STAGING_COLUMNS,
    document_element,
    build_staged_filings,
    staging_query,
)
from filinglake.reporting import log, warn_rows
from filinglake.sinks.tables import (
    ensure_database,
    ensure_layer,
    publish_view,
    write_table,
)
from filinglake.sources.tables import (
    read_table,
    repartition_for_parsing,
    repartitioned_relation,
)
from filinglake.streaming.documents import (
    LOADED_ORDER,
    ensure_document_table,
    load_documents,
)

STAGING_VIEW = "stg_financials"
TEST_RESULTS_TABLE = "test_results"
TEST_FAILURES_TABLE = "test_failures"

# Non-nullable columns for each model.
NOT_NULL_TESTS = {
    STAGING_VIEW: ("cert", "report_date", "total_assets"),
    GOLD_TABLE: ("cert", "report_date"),
}

COLUMN_DESCRIPTIONS = {
    "cert": "The bank's certificate number.",
    "report_date": "The last day of the quarter that the filing reports on.",
    "total_assets": "The balance sheet total, in thousands of dollars.",
}


@dataclass(frozen=True)
class WarehouseRun:
    """Test results and overall pass/fail status of a warehouse build."""

    tests: DataFrame
    passed: bool


def publish_staging(
    spark: SparkSession,
    documents: str,
    database: str,
    order_by: Sequence[str] = DOCUMENT_ORDER,
) -> str:
    """Publish the staging view over the table or subquery `documents`, and return its name."""
    element_expr = document_element(spark.sql(f"SELECT raw_data FROM {documents}"))
    view = f"{ensure_layer(spark, database, 'silver')}.{STAGING_VIEW}"
    publish_view(
        spark,
        view,
        staging_query(documents, element_expr, order_by),
        comment="The latest typed document per bank and report date.",
        column_comments={
            name: COLUMN_DESCRIPTIONS.get(name) for name in STAGING_COLUMNS
        },
    )
    return view


def build_models(
    spark: SparkSession,
    documents: str,
    database: str,
    order_by: Sequence[str] = DOCUMENT_ORDER,
) -> dict[str, DataFrame]:
    """Publish the staging view, rebuild the gold table from it, and return both keyed by name."""
    staging = spark.table(publish_staging(spark, documents, database, order_by))
    gold = write_table(
        bank_metrics(staging.selectExpr("cert", "* EXCEPT (cert)")),
        f"{ensure_layer(spark, database, 'gold')}.{GOLD_TABLE}",
        comment="Interest margin, size peer group and changes per bank and report date.",
        column_comments=COLUMN_DESCRIPTIONS,
    )
    return {STAGING_VIEW: staging, GOLD_TABLE: gold}


def build_and_test(
    spark: SparkSession, stage: str, database: str, listing: DataFrame | None = None
) -> WarehouseRun:
    """Load new files from `stage`, build both models from the financials, and run their tests.

    Malformed files are quarantined. A failed test fails the run, but the remaining tests still run.
    """
    bronze_database = ensure_layer(spark, ensure_database(spark, database), "bronze")
    documents_table = ensure_document_table(spark, bronze_database, "financials")
    load_documents(spark, stage, bronze_database, listing=listing)
    spark.catalog.refreshTable(documents_table)
    models = build_models(spark, documents_table, database, LOADED_ORDER)
    checks = {
        name: check_not_null(models[name], columns)
        for name, columns in NOT_NULL_TESTS.items()
    }
    test_results = write_table(
        union_with_labels(checks, "model"), f"{database}.{TEST_RESULTS_TABLE}"
    )
    has_failures = warn_rows(
        "The warehouse build FAILED these tests", test_results.where("NOT passed")
    )
    if not has_failures:
        log.info("The warehouse build passed all tests")
    return WarehouseRun(test_results, passed=not has_failures)


def staging_financials_view(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish a typed view over raw documents, keeping the latest per bank and report date.

    The view is not materialized, so newly added documents are visible immediately.
    """
    database = ensure_database(spark, database)
    documents = repartitioned_relation(spark, data_dir, "financial_documents")
    return spark.table(publish_staging(spark, documents, database))


def gold_mart_from_documents(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build the gold table, with catalog comments, from the staging view over raw documents.

    The metrics match those of gold built from the wide table. The source file is kept for lineage.
    """
    database = ensure_database(spark, database)
    documents = repartitioned_relation(spark, data_dir, "financial_documents")
    return build_models(spark, documents, database)[GOLD_TABLE]


def not_null_failing_rows(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    tests: Mapping[str, Sequence[str]] = NOT_NULL_TESTS,
) -> DataFrame:
    """Write the staging and gold rows that fail a not-null test to `test_failures`.

    Gold contains every staging row and column, so a single document scan covers both models.
    """
    gold = bank_metrics(
        build_staged_filings(
            repartition_for_parsing(read_table(spark, data_dir, "financial_documents"))
        )
    )
    id_columns = ["cert", "report_date", "source"]
    tested_columns = list(dict.fromkeys(chain(*tests.values())))
    predicates_by_model = {
        model: [is_in("column_name", columns)] for model, columns in tests.items()
    }
    failures = (
        find_null_rows(gold, tested_columns, id_columns)
        .selectExpr(stack_expr(predicates_by_model, ("model", "applies")), "*")
        .where("applies")
        .drop("applies")
    )
    return write_table(
        failures, f"{ensure_database(spark, database)}.{TEST_FAILURES_TABLE}"
    )
