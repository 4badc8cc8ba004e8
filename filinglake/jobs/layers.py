"""Full refreshes of the bronze, silver and gold tables, individually or as a resumable run."""

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession

from filinglake.audits.tables import audit_database, summarize_by_report_date
from filinglake.functions.expressions import literal
from filinglake.operators.quality import enforce, flag_count_aggregates
from filinglake.operators.unions import union_with_labels
from filinglake.plans.bronze import (
    RAW_DATE_COLUMN,
    FEED_ORDER,
    bronze_financials,
    restore_raw_date,
    sanitize_partition_date,
)
from filinglake.plans.gold import build_gold_metrics, summarize_latest_periods
from filinglake.plans.silver import (
    ARRIVAL_ORDER,
    build_flagged_filings,
    build_silver_filings,
)
from filinglake.reporting import format_log_line, log, log_rows
from filinglake.sinks.tables import (
    ensure_database,
    set_properties,
    table_property,
    write_table,
)
from filinglake.sources.responses import read_feed, read_response_log
from filinglake.sources.tables import refresh_and_read_table, read_table
from filinglake.workspace import run_concurrently, unique_name

BRONZE_TABLE = "bronze_financials"
SILVER_TABLE = "silver_financials"
GOLD_TABLE = "gold_bank_metrics"
FAILED_FETCHES_TABLE = "failed_fetches"

LAYER_TABLES = {"bronze": BRONZE_TABLE, "silver": SILVER_TABLE, "gold": GOLD_TABLE}

_BUILT_BY = "filinglake.built_by"
_REFRESH_NO = "filinglake.refresh_no"


class RefreshFailed(RuntimeError):
    """Raised when a table overwrite fails, leaving the table unchanged."""


def refresh_bronze(responses: DataFrame, database: str) -> DataFrame:
    """Overwrite the bronze and `failed_fetches` tables from a response log."""
    feed = read_feed(responses, ["financials"], timed=True)
    financials = sanitize_partition_date(bronze_financials(feed))
    bronze, _ = run_concurrently(
        responses.sparkSession,
        lambda: write_table(financials, f"{database}.{BRONZE_TABLE}", ["repdte"]),
        lambda: write_table(feed.failed_fetches, f"{database}.{FAILED_FETCHES_TABLE}"),
    )
    return restore_raw_date(bronze)


def refresh_silver(
    bronze: DataFrame,
    database: str,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    properties: Mapping[str, str] | None = None,
    constraint: str | None = None,
) -> DataFrame:
    """Overwrite the silver table and log its row count and data quality flag counts.

    The counts are observed during the write. The write fails if any row violates `constraint`.
    """
    flagged = build_flagged_filings(bronze, order_by)
    observation = Observation()
    silver = write_table(
        flagged,
        f"{database}.{SILVER_TABLE}",
        ["report_date"],
        properties=properties,
        while_writing=lambda df: enforce(df, constraint).observe(
            observation, *flag_count_aggregates(flagged)
        ),
        gather=False,
    )
    log.info("Silver rows and quality flags: %s", format_log_line(observation.get))
    return silver


def refresh_gold(
    silver: DataFrame,
    database: str,
    properties: Mapping[str, str] | None = None,
    constraint: str | None = None,
) -> DataFrame:
    """Overwrite the gold table and its schema. The write fails if any row violates `constraint`."""
    return write_table(
        build_gold_metrics(silver),
        f"{database}.{GOLD_TABLE}",
        ["report_date"],
        properties=properties,
        while_writing=lambda df: enforce(df, constraint),
        gather=False,
    )


def refresh_silver_and_gold(
    bronze: DataFrame,
    database: str,
    refresh_no: int,
    constraints: Mapping[str, str] | None = None,
) -> None:
    """Overwrite silver, rebuild gold from the stored silver table, and tag both with `refresh_no`.

    `constraints` maps table names to predicates that every row must satisfy. If a write fails on
    a constraint or for any other reason, that table is unchanged and `RefreshFailed` is raised.
    """
    properties = {_REFRESH_NO: str(refresh_no)}
    constraints = constraints or {}
    df = bronze
    for table, refresh in {
        SILVER_TABLE: refresh_silver,
        GOLD_TABLE: refresh_gold,
    }.items():
        try:
            df = refresh(
                df, database, properties=properties, constraint=constraints.get(table)
            )
        except (PySparkException, Py4JJavaError) as error:
            raise RefreshFailed(
                f"refresh {refresh_no} could not write {table}"
            ) from error


def get_refresh_status(spark: SparkSession, database: str) -> DataFrame:
    """Return silver and gold totals per report date, with the refresh number as `written_by`."""

    def get_table_status(table: str) -> DataFrame:
        written_by_expr = (
            f"INT({literal(table_property(spark, table, _REFRESH_NO))}) AS written_by"
        )
        totals = summarize_by_report_date(refresh_and_read_table(spark, table))
        return totals.selectExpr(
            "report_date", written_by_expr, "* EXCEPT (report_date)"
        )

    status_by_table = {
        name: get_table_status(f"{database}.{name}")
        for name in (SILVER_TABLE, GOLD_TABLE)
    }
    return union_with_labels(status_by_table, "table_name")


def run_medallion(
    responses: DataFrame, database: str, stop_after: str = "gold"
) -> list[str]:
    """Build bronze, silver and gold in order, and return the layers built by this call.

    Each task reads the previous task's table. Completed tables are tagged with the run ID, which
    serves as a checkpoint. If the last run did not complete gold, this call resumes from the first
    incomplete task. Otherwise it starts a new run.
    """
    if stop_after not in LAYER_TABLES:
        raise ValueError(
            f"stop_after is one of {', '.join(LAYER_TABLES)}, not {stop_after!r}"
        )
    spark = responses.sparkSession
    ensure_database(spark, database)
    tables = {layer: f"{database}.{table}" for layer, table in LAYER_TABLES.items()}

    def run_gold_task() -> None:
        gold = refresh_gold(spark.table(tables["silver"]), database)
        log_rows("Newest periods", summarize_latest_periods(gold))

    tasks = {
        "bronze": lambda: refresh_bronze(responses, database),
        "silver": lambda: refresh_silver(
            spark.table(tables["bronze"]), database, FEED_ORDER
        ),
        "gold": run_gold_task,
    }
    run_id_by_layer = {
        layer: table_property(spark, table, _BUILT_BY)
        for layer, table in tables.items()
    }
    should_resume = run_id_by_layer["bronze"] not in (None, run_id_by_layer["gold"])
    run_id = run_id_by_layer["bronze"] if should_resume else unique_name("run")
    built_layers = []
    for layer, task in tasks.items():
        if run_id_by_layer[layer] == run_id:
            log.info("%s was finished before %s stopped", tables[layer], run_id)
        else:
            task()
            set_properties(spark, tables[layer], {_BUILT_BY: run_id})
            built_layers.append(layer)
        if layer == stop_after:
            break
    return built_layers


def read_gold(spark: SparkSession, database: str) -> DataFrame:
    """Read the gold table with `report_date` as the first column."""
    gold = refresh_and_read_table(spark, f"{database}.{GOLD_TABLE}")
    return gold.selectExpr("report_date", "* EXCEPT (report_date)")


def bronze_financials_ingest(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Unwrap and cast the paginated financials feed, add ingestion metadata, and overwrite bronze.

    Duplicates and invalid dates are left for the silver layer to handle. The table is partitioned
    by raw report date, and failed fetches are written to `failed_fetches`.
    """
    return refresh_bronze(
        read_response_log(spark, data_dir), ensure_database(spark, database)
    )


def silver_financials_flagged(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the silver table with the latest record per filing and its data quality flags.

    Rows that fail quality checks are kept so that totals stay complete and consumers can apply
    their own filters. The table is partitioned by report date.
    """
    bronze = read_table(spark, data_dir, "financials")
    return refresh_silver(bronze, ensure_database(spark, database))


def gold_bank_metrics(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite gold with margin, size peer group and period changes per bank and report date.

    The table has one row per silver row and is partitioned by report date. See `bank_metrics`.
    """
    silver = build_silver_filings(read_table(spark, data_dir, "financials"))
    return refresh_gold(silver, ensure_database(spark, database))


def medallion_job_run(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build all three layers from the paginated feed and return the gold table.

    The run stops after logging the silver data quality report, then resumes to build gold.
    """
    database = ensure_database(spark, database)
    responses = read_response_log(spark, data_dir)
    run_medallion(responses, database, stop_after="silver")
    run_medallion(responses, database)
    return read_gold(spark, database)


def database_inventory(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build all three layers from the paginated feed and list their stored columns and sizes.

    The inventory comes from `audit_database`, which works on any database.
    """
    database = ensure_database(spark, database)
    run_medallion(read_response_log(spark, data_dir), database)
    inventory = audit_database(spark, database, list(LAYER_TABLES.values()))
    return inventory.where(f"column_name <> '{RAW_DATE_COLUMN}'").drop("column_no")
