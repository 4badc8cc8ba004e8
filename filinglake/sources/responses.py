"""Extract data elements from the paginated API's response log.

The log has the `api_responses` schema, whether it was recorded earlier or comes directly from
`filinglake.sources.paged`. A *fetch* is one endpoint in one run, and a *page* is one offset of a
fetch. Pages are deduplicated by keeping the first valid response. If any page has no valid
response, the whole fetch is dropped, because partial data would look like banks that stopped filing.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.documents import allow_duplicate_keys, parse_strict_json
from filinglake.functions.expressions import (
    aliased_exprs,
    pushdown_barrier,
    is_in,
    quote_columns,
    literal,
    aliased_columns,
)
from filinglake.operators.records import unwrap_records
from filinglake.reporting import warn_rows
from filinglake.sources.tables import read_table, repartition_for_parsing
from filinglake.workspace import materialize

FETCH_KEY = ("run_id", "endpoint")
PAGE_KEY = (*FETCH_KEY, "page_offset")

# Buckets a fetch's pages by start offset into ranges of 100,000 records (the `stretch` column).
_OFFSET_BUCKET = "page_offset DIV 100000"


@dataclass(frozen=True)
class Feed:
    """The elements from all successful fetches, along with the list of failed fetches.

    `elements` has the columns `response_id`, `run_id`, `endpoint`, `page_offset`, `element_no`,
    the variant `element` and, if read with `timed=True`, `fetch_ended_at`.
    """

    elements: DataFrame
    failed_fetches: DataFrame

    def elements_of(self, endpoint: str) -> DataFrame:
        """Return the elements for one endpoint. The filter is pushed down to the scan."""
        return self.elements.where(f"endpoint = {literal(endpoint)}")

    def records_of(self, endpoint: str) -> DataFrame:
        """Return the result of `elements_of` with an added `record` column."""
        return unwrap_records(self.elements_of(endpoint))


def read_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response log from `data_dir`, repartitioned for parsing if needed."""
    return repartition_for_parsing(read_table(spark, data_dir, "api_responses"))


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return one row per page with response counts and its first valid response (`used`), if any."""
    allow_duplicate_keys(responses.sparkSession)
    page_schema = "struct<data: array<struct<>>, meta: struct<total: variant>>"
    page_expr = parse_strict_json(
        "IF(status = 200, body, NULL)", page_schema, "concat('response ', response_id)"
    )
    total_expr = "page.meta.total"
    parsed_responses = responses.selectExpr(
        "*", f"{pushdown_barrier(page_expr)} AS page"
    ).selectExpr(
        *PAGE_KEY,
        "response_id",
        "status",
        "fetched_at",
        *aliased_exprs(
            records="array_size(page.data)",
            declared_total=f"IF(schema_of_variant({total_expr}) = 'BIGINT', BIGINT({total_expr}), NULL)",
        ),
    )
    return parsed_responses.groupBy(*PAGE_KEY).agg(
        *aliased_columns(
            responses="count(*)",
            good_responses="count(records)",
            rate_limited="count_if(status = 429)",
            ended_at="max(fetched_at)",
            used="min(IF(records IS NULL, NULL, struct(response_id, records, declared_total)))",
        )
    )


def summarize_fetches(responses: DataFrame) -> DataFrame:
    """Return each fetch's request counts, record counts and outcome (failed, short or complete)."""
    outcome_expr = """CASE
        WHEN failed_pages > 0 THEN 'failed'
        WHEN records < declared_total THEN 'short'
        ELSE 'complete'
    END"""
    return (
        summarize_pages(responses)
        .groupBy(*FETCH_KEY)
        .agg(
            *aliased_columns(
                responses="sum(responses)",
                rate_limited="sum(rate_limited)",
                pages="count(*)",
                failed_pages="count_if(used IS NULL)",
                records="coalesce(sum(used.records), 0)",
                declared_total="max(used.declared_total)",
            )
        )
        .selectExpr("*", f"{outcome_expr} AS outcome")
    )


def find_incomplete_fetches(
    responses: DataFrame, max_records: int | None = None
) -> DataFrame:
    """Return the `summarize_fetches` rows that failed, or are short without reaching `max_records`."""
    is_capped = (
        f"outcome = 'short' AND records >= {max_records}" if max_records else "false"
    )
    return summarize_fetches(responses).where(
        f"outcome <> 'complete' AND NOT ({is_capped})"
    )


def read_feed(
    responses: DataFrame, endpoints: Iterable[str] | None = None, timed: bool = False
) -> Feed:
    """Build the feed for `endpoints` (default: all), logging a warning for failed fetches.

    The first pass aggregates the log into an index much smaller than the response bodies. The
    index covers only failed fetches and pages with duplicate valid responses, unless `timed`
    requests each element's fetch end time. If Spark can broadcast the index, the second pass
    parses the bodies without a shuffle. Otherwise, the offset bucket in the join key distributes
    even a very large fetch across many tasks.
    """
    if endpoints is not None:
        responses = responses.where(is_in("endpoint", endpoints))
    index_filter = "true" if timed else "failed_pages > 0 OR size(first_answers) > 0"
    fetch_index = materialize(_build_fetch_index(responses).where(index_filter))
    page_expr = parse_strict_json("body", "struct<data: array<variant>>")
    elements = (
        responses.where("status = 200")
        .selectExpr("*", f"{_OFFSET_BUCKET} AS stretch")
        .join(fetch_index, [*FETCH_KEY, "stretch"], "left")
        .where("coalesce(failed_pages, 0) = 0")
        .where("response_id = coalesce(first_answers[page_offset], response_id)")
        .selectExpr(
            "response_id",
            *PAGE_KEY,
            *(["fetch_ended_at"] if timed else []),
            f"posexplode({page_expr}.data) AS (element_no, element)",
        )
    )
    failed_fetches = fetch_index.where("failed_pages > 0 AND opens_fetch").selectExpr(
        *FETCH_KEY, "failed_pages"
    )
    warn_rows("Fetches that failed and were left out", failed_fetches)
    return Feed(elements, failed_fetches)


def _build_fetch_index(responses: DataFrame) -> DataFrame:
    """Return, per offset bucket, the fetch status and the response to keep for duplicated pages."""
    duplicate_page_entry = (
        "IF(good_responses > 1, struct(page_offset, used.response_id), NULL)"
    )
    fetch_window = f"OVER (PARTITION BY {quote_columns(FETCH_KEY)})"
    return (
        summarize_pages(responses)
        .groupBy(*FETCH_KEY, *aliased_columns(stretch=_OFFSET_BUCKET))
        .agg(
            *aliased_columns(
                failed="count_if(used IS NULL)",
                ended_at="max(ended_at)",
                first_answers=f"map_from_entries(collect_list({duplicate_page_entry}))",
            )
        )
        .selectExpr(
            *FETCH_KEY,
            "stretch",
            "first_answers",
            f"sum(failed) {fetch_window} AS failed_pages",
            f"max(ended_at) {fetch_window} AS fetch_ended_at",
            f"stretch = min(stretch) {fetch_window} AS opens_fetch",
        )
    )
