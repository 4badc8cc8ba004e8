"""Extract jobs for the paginated API and the raw filings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from filinglake.datasets import get_field_types
from filinglake.functions.dates import parse_compact_date
from filinglake.functions.documents import field_count, field_value, is_wrapped
from filinglake.functions.expressions import aliased_exprs, literal
from filinglake.operators.records import records_to_table, unwrap_records
from filinglake.operators.top import newest_records
from filinglake.reporting import warn_rows
from filinglake.sources.paged import PAGE_SIZE, PagedService, ReplayService
from filinglake.sources.responses import (
    Feed,
    find_incomplete_fetches,
    read_feed,
    read_response_log,
)
from filinglake.sources.tables import read_table, table_path
from filinglake.workspace import ensure_folder


def feed_records(feed: Feed) -> DataFrame:
    """Return each feed record as a JSON string, with its offset within the fetch."""
    return unwrap_records(feed.elements).selectExpr(
        "response_id",
        "element_no",
        "run_id",
        "endpoint",
        *aliased_exprs(
            record_offset="page_offset + element_no",
            wrapped=is_wrapped("element"),
            field_count=field_count("record"),
            record="to_json(record)",
        ),
    )


def extract_records(
    service: PagedService, fetches: DataFrame, max_records: int | None = None
) -> DataFrame:
    """Run `fetches` against the service and return the records from the successful ones.

    Logs a warning for fetches that failed or returned fewer records than their declared total.
    """
    responses = service.extract(fetches, max_records)
    partial_fetches = find_incomplete_fetches(responses, max_records).where(
        "outcome = 'short'"
    )
    warn_rows(
        "Fetches that fell short",
        partial_fetches.select("run_id", "endpoint", "records", "declared_total"),
    )
    records = feed_records(read_feed(responses))
    return records.selectExpr(
        "run_id", "endpoint", "record_offset", "field_count", "record"
    )


def record_fetches(
    service: PagedService,
    fetches: DataFrame,
    data_dir: str,
    max_records: int | None = None,
) -> bool:
    """Run `fetches` and append the responses to the Parquet response log directory in `data_dir`.

    Logs a warning for fetches that failed or returned fewer records than both their declared
    total and `max_records`. Returns True if all fetches completed.
    """
    spark = fetches.sparkSession
    path = table_path(data_dir, "api_responses")
    responses = service.extract(fetches, max_records)
    ensure_folder(spark, path)
    response_log = read_table(spark, data_dir, "api_responses")
    next_id = response_log.selectExpr("coalesce(max(response_id), 0) + 1").first()[0]
    renumbered = responses.selectExpr(
        f"response_id + {next_id}L AS response_id", "* EXCEPT (response_id)"
    )
    renumbered.write.parquet(path, mode="append")
    return not warn_rows(
        "Incomplete fetches", find_incomplete_fetches(responses, max_records)
    )


def extract_fields(
    responses: DataFrame,
    endpoint: str,
    fields: Sequence[str],
    equal_to: Mapping[str, str | float],
) -> DataFrame:
    """Select `fields` from the endpoint's records that match every filter in `equal_to`.

    Field names are case-insensitive. Fields missing from the dataset schema are read as strings.
    """
    records = read_feed(responses, [endpoint]).records_of(endpoint)
    for (field, sql_type), value in zip(
        get_field_types(endpoint, equal_to).items(), equal_to.values()
    ):
        records = records.where(
            f"{field_value('record', field, sql_type)} = {literal(value)}"
        )
    return records_to_table(
        records, get_field_types(endpoint, fields), ["response_id", "element_no"]
    )


def api_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unwrapped records for all endpoints in the response log, deduplicated by page.

    `record` is a JSON string and `record_offset` is its position within the fetch. Retries and
    later responses for a page do not affect the result. Failed fetches are reported and excluded.
    """
    return feed_records(read_feed(read_response_log(spark, data_dir)))


def api_filtered_extract(
    spark: SparkSession,
    data_dir: str,
    endpoint: str = "institutions",
    fields: Sequence[str] = ("cert", "name", "stname", "asset"),
    equal_to: Mapping[str, str | float] | None = None,
) -> DataFrame:
    """Select `fields` from matching records (default: active banks' cert, name, state, assets)."""
    filters = {"active": 1} if equal_to is None else equal_to
    return extract_fields(read_response_log(spark, data_dir), endpoint, fields, filters)


def live_api_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded fetch through the parallel client, including pagination and retries.

    Recorded responses replace network calls. To run against the live API, pass
    `PagedService(HttpFetcher(url))` to `extract_records`.
    """
    service = ReplayService(read_table(spark, data_dir, "api_responses"))
    return extract_records(service, service.fetches())


def newest_filings_extract(
    spark: SparkSession,
    data_dir: str,
    max_records: int = 50_000,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest raw filings with deterministic row numbers and page offsets.

    Rows are ranked by report date, then arrival order, so `max_records` may truncate a date but
    always at the same row. Duplicates are kept, and filings without a valid date sort last.
    """
    filings = read_table(spark, data_dir, "financials").selectExpr(
        "record_seq",
        f"{parse_compact_date('repdte')} AS report_date",
        "cert",
        "asset",
        "dep",
    )
    return newest_records(filings, "report_date", "record_seq", max_records).selectExpr(
        "record_seq",
        "row_no",
        f"row_no DIV {page_size} * {page_size} AS page_offset",
        "report_date",
        "cert",
        "asset",
        "dep",
    )
