"""A distributed source for the paginated API.

Page requests are planned as a DataFrame and sent from executors, and the responses are
materialized as a response log. All downstream steps read that log, so pages are not fetched again
when a later task is retried.
"""

import dataclasses
import math
import urllib.parse
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from filinglake.datasets import RECORD_ID, UNIQUE_KEYS, get_field_types
from filinglake.functions.expressions import ROW_IN_TASK, literal, aliased_columns
from filinglake.operators.records import records_to_table
from filinglake.reporting import warn_rows
from filinglake.sources import fetching
from filinglake.sources.fetching import Fetcher, FetchPolicy, fetch_pages, replay_pages
from filinglake.sources.responses import (
    FETCH_KEY,
    PAGE_KEY,
    find_incomplete_fetches,
    read_feed,
)
from filinglake.workspace import materialize_with_metrics, release

# Pickle the fetch loop by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(fetching)

PAGE_SIZE = 1000

# Maximum pages per fetch in one wave (a round of requests materialized before the next starts).
PAGES_PER_WAVE = 100_000

_LOG_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "endpoint": pa.string(),
        "page_offset": pa.int64(),
        "page_limit": pa.int32(),
        "attempt": pa.int32(),
        "status": pa.int32(),
        "fetched_at": pa.timestamp("us", tz="UTC"),
        "body": pa.string(),
        "records": pa.int32(),
        "declared_total": pa.int64(),
        "last_try": pa.bool_(),
    }
)


class PagedService:
    """A paginated API client that sends requests through `fetcher`, subject to `policy`."""

    def __init__(self, fetcher: Fetcher, policy: FetchPolicy = FetchPolicy()):
        self.fetcher = fetcher
        self.policy = policy

    def send(self, requests: DataFrame) -> DataFrame:
        """Send page `requests` and return a row per attempt. The fetcher receives every column."""
        partitioned_df = requests.repartition(self.policy.workers, *PAGE_KEY)
        return _execute_requests(
            partitioned_df,
            partial(fetch_pages, fetcher=self.fetcher, policy=self.policy),
        )

    def extract(self, fetches: DataFrame, max_records: int | None = None) -> DataFrame:
        """Paginate through `fetches`, as built by `plan_fetches`, and return the response log.

        The first page of a fetch declares its total, and the remaining pages are then requested in
        parallel. If no total is declared, each wave doubles the offset reached, until its last
        page is empty. Records missing from a partial page are requested in the next wave.
        `max_records` limits each fetch to exactly that many records.
        """
        record_limit = f"{2**62 if max_records is None else max_records}L"
        offset_ranges = fetches.selectExpr(
            "*", "0L AS _start", "1L AS _end", "true AS _leads"
        )
        wave_logs: list[DataFrame] = []
        next_id = 0

        def run_wave(requests: DataFrame) -> DataFrame:
            nonlocal next_id
            id_expr = f"{next_id}L + {ROW_IN_TASK} * {self.policy.workers} + spark_partition_id()"
            wave_log, wave_metrics = materialize_with_metrics(
                self.send(requests).selectExpr(f"{id_expr} AS response_id", "*"),
                following="max(response_id) + 1",
            )
            next_id = wave_metrics["following"] or next_id
            wave_logs.append(wave_log.drop("records", "declared_total", "last_try"))
            return wave_log

        materialized_ranges, range_metrics = [], {"open": True}
        while range_metrics["open"]:
            requests = offset_ranges.selectExpr(
                "*", "explode(sequence(_start, _end - 1, page_size)) AS page_offset"
            ).selectExpr(
                *fetches.columns,
                "page_offset",
                f"INT(least(page_size, IF(_leads, {record_limit}, _end) - page_offset)) AS page_limit",
            )
            next_ranges = _plan_next_spans(
                offset_ranges, run_wave(requests), record_limit
            )
            offset_ranges, range_metrics = materialize_with_metrics(
                next_ranges, open="count(*)"
            )
            materialized_ranges.append(offset_ranges)
        release(*materialized_ranges)
        if (
            extra_requests := self.unplanned(
                fetches, reduce(DataFrame.unionByName, wave_logs)
            )
        ) is not None:
            run_wave(extra_requests.where(f"page_offset < {record_limit}"))
        return reduce(DataFrame.unionByName, wave_logs)

    def unplanned(
        self, fetches: DataFrame, response_log: DataFrame
    ) -> DataFrame | None:
        """Return requests for any known pages that pagination did not reach."""
        return None


class ReplayService(PagedService):
    """Replays a response log through the client to simulate an extract offline.

    Each page returns its recorded responses, including errors, without rate limiting or backoff.
    Unrecorded requests get no response, and recorded pages that the client would not request are
    replayed in a final wave. The extract therefore contains exactly the records in the log.
    """

    def __init__(self, responses: DataFrame, policy: FetchPolicy = FetchPolicy()):
        workers = responses.sparkSession.sparkContext.defaultParallelism
        unthrottled = {
            "workers": workers,
            "requests_per_second": math.inf,
            "first_wait_seconds": 0,
        }
        self.policy = dataclasses.replace(policy, **unthrottled)
        self.responses = responses

    def fetches(self) -> DataFrame:
        """Return the recorded fetches in the format that `extract` expects."""
        return self.responses.groupBy(*FETCH_KEY).agg(
            *aliased_columns(page_size="greatest(max(page_limit), 1)")
        )

    def send(self, requests: DataFrame) -> DataFrame:
        matched_df = requests.join(
            self.responses.select(*PAGE_KEY, "response_id", "status", "body"),
            [*PAGE_KEY],
        )
        partitioned_df = matched_df.repartition(self.policy.workers, *PAGE_KEY)
        sorted_df = partitioned_df.sortWithinPartitions(*PAGE_KEY, "response_id")
        return _execute_requests(sorted_df, partial(replay_pages, policy=self.policy))

    def unplanned(self, fetches: DataFrame, response_log: DataFrame) -> DataFrame:
        pages = self.responses.groupBy(*PAGE_KEY).agg(
            *aliased_columns(page_limit="max(page_limit)")
        )
        return pages.join(response_log, list(PAGE_KEY), "left_anti").join(
            fetches, list(FETCH_KEY)
        )


def plan_fetches(
    spark: SparkSession,
    endpoints: Sequence[str],
    run_id: int,
    fields: Sequence[str] | None = None,
    filters: str | None = None,
    sort_by: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Plan one fetch per endpoint, pushing column pruning, filtering and sorting down to the API.

    `fields` defaults to the fields of the endpoint's dataset, and `filters` uses the API's own
    syntax. Records are sorted in descending order by `sort_by`, if given, and then by the dataset's
    unique key. Without that tiebreaker, separately fetched pages could overlap or skip records.
    """

    def build_query(endpoint: str) -> str:
        field_names = list(get_field_types(endpoint, fields))
        sort_keys = [
            *([sort_by.upper()] if sort_by else []),
            *UNIQUE_KEYS.get(endpoint, [RECORD_ID]),
        ]
        parameters = {
            "fields": ",".join(field_names),
            "filters": filters,
            "sort_by": ",".join(dict.fromkeys(sort_keys)),
            "sort_order": "DESC",
            "output": "json",
        }
        return urllib.parse.urlencode(
            {name: value for name, value in parameters.items() if value}
        )

    queries = ", ".join(
        f"{literal(name)}, {literal(build_query(name))}" for name in endpoints
    )
    return spark.range(1).selectExpr(
        f"{run_id}L AS run_id",
        f"explode(map({queries})) AS (endpoint, query)",
        f"{page_size} AS page_size",
    )


def read_pages(
    spark: SparkSession,
    service: PagedService,
    endpoint: str,
    fields: Sequence[str] | None = None,
    filters: str | None = None,
    sort_by: str | None = None,
    page_size: int = PAGE_SIZE,
    max_records: int | None = None,
    allow_short: bool = False,
) -> DataFrame:
    """Read an endpoint into a DataFrame with one column per field.

    Raises ConnectionError if a page cannot be fetched, or if the API returns fewer records than
    its declared total. `allow_short` downgrades the latter to a warning.
    """
    fetches = plan_fetches(spark, [endpoint], 0, fields, filters, sort_by, page_size)
    responses = service.extract(fetches, max_records)
    for fetch in warn_rows(
        "Incomplete fetches", find_incomplete_fetches(responses, max_records)
    ):
        if fetch.outcome == "failed":
            raise ConnectionError(
                f"the service did not deliver every page of {endpoint}"
            )
        if not allow_short:
            counts = f"{fetch.records} of {fetch.declared_total}"
            raise ConnectionError(
                f"the service delivered only {counts} records of {endpoint}"
            )
    return records_to_table(
        read_feed(responses).records_of(endpoint), get_field_types(endpoint, fields)
    )


def _execute_requests(
    requests: DataFrame, fetch_fn: Callable[[Iterable], Iterable[dict]]
) -> DataFrame:
    """Apply `fetch_fn` to each partition of `requests` and return the resulting log rows."""
    schema = _LOG_SCHEMA

    def fetch_partition(batches):
        for log_row in fetch_fn(
            request for batch in batches for request in batch.to_pylist()
        ):
            yield pa.RecordBatch.from_pylist([log_row], schema)

    return requests.mapInArrow(fetch_partition, from_arrow_schema(schema))


def _plan_next_spans(
    offset_ranges: DataFrame, wave_log: DataFrame, record_limit: str
) -> DataFrame:
    """Return the next offset ranges: gaps left by partial pages, and each fetch's new leading range.

    `_leads` marks the range with the highest offsets in its fetch. A fetch ends when its last page
    is empty or any page fails. A partial first page that does not hold all the records indicates a
    server-side page size limit. The fetch then adopts that page size and requests one more page
    before relying on the declared total.
    """
    columns = [
        name
        for name in offset_ranges.columns
        if name not in ("_start", "_end", "_leads")
    ]
    page_end = "least(page_offset + page_limit, declared_total)"
    is_partial = f"records > 0 AND page_offset + records < {page_end}"
    pages = wave_log.where("last_try").selectExpr(
        "*", f"IF(page_offset = 0 AND {is_partial}, records, NULL) AS own_limit"
    )
    progress = pages.groupBy(*FETCH_KEY).agg(
        *aliased_columns(
            _sound="count(records) = count(*)",
            _more="max_by(records, page_offset) > 0",
            _reached="max(page_offset + coalesce(own_limit, page_limit))",
            _total="max(IF(own_limit IS NULL, declared_total, NULL))",
            _own_limit="max(own_limit)",
        )
    )
    fetches = offset_ranges.groupBy(*columns).agg(
        *aliased_columns(_leads="bool_or(_leads)")
    )
    fetches = fetches.join(progress.where("_sound"), list(FETCH_KEY))
    end_offset = f"least(coalesce(_total, 2 * _reached), _reached + {PAGES_PER_WAVE}L * page_size, {record_limit})"
    leading_ranges = (
        fetches.where("_leads AND _more")
        .selectExpr(
            "* EXCEPT (page_size)", "coalesce(_own_limit, page_size) AS page_size"
        )
        .selectExpr(*columns, "_reached AS _start", f"{end_offset} AS _end", "_leads")
    )
    gap_ranges = (
        pages.where(f"{is_partial} AND own_limit IS NULL")
        .selectExpr(
            *FETCH_KEY, "page_offset + records AS _start", f"{page_end} AS _end"
        )
        .join(fetches, list(FETCH_KEY))
        .selectExpr(*columns, "_start", "_end", "false AS _leads")
    )
    return leading_ranges.union(gap_ranges).where("_start < _end")
