"""Tests for the paginated API client using fake services. No test opens a network connection."""

import io
import json
import math
import urllib.error
import urllib.parse
import urllib.request

import pytest
from pyspark.errors import SparkRuntimeException

from filinglake.jobs.extracts import (
    api_filtered_extract,
    extract_records,
    record_fetches,
)
from filinglake.sources.fetching import FetchPolicy, HttpFetcher, fetch_pages
from filinglake.sources.paged import (
    PagedService,
    ReplayService,
    plan_fetches,
    read_pages,
)
from filinglake.sources.responses import read_feed
from tests.building import make_raw_df, make_page_body, collect_sorted_tuples

UNTHROTTLED_POLICY = FetchPolicy(
    workers=3, requests_per_second=math.inf, first_wait_seconds=0
)
OK_RESPONSE = (200, make_page_body({"CERT": 1}, total=1))


class FakeClock:
    """Clock that advances only when sleep() is called."""

    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def record_request_times(
    responses, num_requests=1, policy=FetchPolicy(workers=1, requests_per_second=10)
):
    clock = FakeClock()
    request_times = []
    response_iter = iter(responses)

    def fetcher(request, attempt):
        request_times.append(clock.now)
        return next(response_iter)

    return request_times, list(fetch_pages([{}] * num_requests, fetcher, policy, clock))


def test_rate_limited_request_makes_five_attempts_with_exponential_backoff():
    request_times, log = record_request_times([(429, "")] * 9)
    assert request_times == [0, 1, 3, 7, 15]
    assert [row["last_try"] for row in log] == [False] * 4 + [True]


def test_retries_timeouts_and_truncated_pages():
    _, log = record_request_times(
        [(None, None), (200, '{"data": [{'), (429, ""), OK_RESPONSE]
    )
    assert [row["records"] for row in log] == [None, None, None, 1]


def test_non_retryable_error_fails_page_immediately():
    request_times, _ = record_request_times([(500, ""), OK_RESPONSE])
    assert request_times == [0]


def test_rate_limit_is_split_across_workers():
    request_times, _ = record_request_times(
        [OK_RESPONSE] * 3, 3, FetchPolicy(workers=4, requests_per_second=2)
    )
    assert request_times == [0, 2, 4]


def test_http_fetcher_builds_url_from_plan_and_returns_errors_as_responses(
    spark, monkeypatch
):
    plan_df = plan_fetches(
        spark, ["institutions"], 1, fields=["cert", "Name"], filters="ACTIVE:1"
    )
    request = plan_df.first().asDict() | {"page_offset": 2000, "page_limit": 1000}
    ok_response = io.BytesIO("é".encode())
    ok_response.status = 200
    rate_limit_error = urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow"))
    outcomes = [ok_response, rate_limit_error, TimeoutError()]
    urls = []

    def fake_urlopen(url, timeout):
        urls.append(url)
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    fetcher = HttpFetcher("https://filings.example/api/")
    assert [fetcher(request, 1) for _ in range(3)] == [
        (200, "é"),
        (429, "slow"),
        (None, None),
    ]
    endpoint_url, query = urls[0].split("?")
    assert endpoint_url == "https://filings.example/api/institutions"
    assert dict(urllib.parse.parse_qsl(query)) == {
        "fields": "CERT,NAME",
        "filters": "ACTIVE:1",
        "sort_by": "CERT",
        "sort_order": "DESC",
        "output": "json",
        "offset": "2000",
        "limit": "1000",
    }


def fake_api_service():
    """Return a fake service where each endpoint simulates an edge case, with up to 25 records."""

    def fetcher(request, attempt):
        endpoint = request["endpoint"]
        offset = request["page_offset"]
        if endpoint == "financials" and attempt < 3:
            return 429, "{}"
        if endpoint == "failures" and offset == 10:
            return 500, "{}"
        record_count = 0 if endpoint == "summary" else 25
        limit = min(request["page_limit"], 4 if endpoint == "financials" else 1000)
        certs = range(offset, min(offset + limit, record_count))
        reported_total = {"history": None, "institutions": 47}.get(
            endpoint, record_count
        )
        elements = [{"data": {"CERT": cert, "ACTIVE": cert % 2}} for cert in certs]
        return 200, json.dumps({"meta": {"total": reported_total}, "data": elements})

    return PagedService(fetcher, UNTHROTTLED_POLICY)


@pytest.mark.parametrize(("cap", "expected"), [(None, 25), (15, 15)])
def test_extract_paginates_to_end_or_limit_regardless_of_reported_total(
    spark, cap, expected, caplog
):
    endpoints = ["failures", "financials", "history", "institutions", "summary"]
    fetches_df = plan_fetches(spark, endpoints, run_id=7, page_size=10)
    records_df = extract_records(fake_api_service(), fetches_df, cap)
    cert_expr = "INT(get_json_object(record, '$.CERT'))"
    assert collect_sorted_tuples(
        records_df, "endpoint", "record_offset", cert_expr
    ) == [(endpoint, n, n) for endpoint in endpoints[1:4] for n in range(expected)]
    assert "run_id=7, endpoint=failures" in caplog.text


def test_read_pages_returns_typed_dataframe_or_raises(spark):
    banks_df = read_pages(
        spark, fake_api_service(), "institutions", ["cert", "active"], max_records=2
    )
    assert collect_sorted_tuples(banks_df) == [(0, 0), (1, 1)]
    with pytest.raises(ConnectionError, match="failures"):
        read_pages(spark, fake_api_service(), "failures", page_size=10)


def test_recorded_runs_are_appended_to_data_dir(spark, tmp_path):
    for run_id in (1, 2):
        fetches_df = plan_fetches(spark, ["financials"], run_id)
        assert record_fetches(fake_api_service(), fetches_df, str(tmp_path))
    fields = ["Cert", "active"]
    result_df = api_filtered_extract(
        spark, str(tmp_path), "financials", fields, {"CERT": 3}
    )
    assert collect_sorted_tuples(result_df, "cert", "active") == [(3, "1"), (3, "1")]
    assert result_df.select("response_id").distinct().count() == 2


def test_failed_page_invalidates_only_its_own_fetch(spark):
    responses = [
        {"run_id": 1, "body": make_page_body(1)},
        {"run_id": 1, "page_offset": 25, "status": 429, "body": make_page_body(2)},
        {"run_id": 1, "endpoint": "history", "body": make_page_body(3)},
        {"run_id": 2, "body": make_page_body(4, 5)},
        {"run_id": 2, "body": make_page_body(5, 4)},
    ]
    feed = read_feed(make_raw_df(spark, "api_responses", responses))
    assert collect_sorted_tuples(feed.elements, "INT(element)", "element_no") == [
        (3, 0),
        (4, 0),
        (5, 1),
    ]
    assert collect_sorted_tuples(feed.failed_fetches) == [(1, "financials", 1)]


def test_requests_remainder_of_partial_page(spark):
    def fetcher(request, attempt):
        offset = request["page_offset"]
        count = min(
            {10: 3, 13: 1, 30: 9}.get(offset, 10), request["page_limit"], 40 - offset
        )
        return 200, json.dumps(
            {
                "meta": {"total": 40},
                "data": [{"CERT": offset + n} for n in range(count)],
            }
        )

    banks_df = read_pages(
        spark,
        PagedService(fetcher, UNTHROTTLED_POLICY),
        "history",
        ["cert"],
        page_size=10,
    )
    assert collect_sorted_tuples(banks_df) == [(cert,) for cert in range(40)]


def test_fewer_records_than_reported_total_raises_or_warns(spark, caplog):
    with pytest.raises(ConnectionError, match="only 25 of 47"):
        read_pages(spark, fake_api_service(), "institutions")
    caplog.clear()
    assert (
        read_pages(spark, fake_api_service(), "institutions", allow_short=True).count()
        == 25
    )
    assert "outcome=short" in caplog.text


def test_pages_are_sorted_by_a_unique_key(spark):
    def get_sort_keys(**options):
        plan_df = plan_fetches(spark, ["financials", "history"], 1, **options).orderBy(
            "endpoint"
        )
        return [
            urllib.parse.parse_qs(fetch.query)["sort_by"][0]
            for fetch in plan_df.collect()
        ]

    assert get_sort_keys() == ["REPDTE,CERT", "ID"]
    assert get_sort_keys(sort_by="cert") == ["CERT,REPDTE", "CERT,ID"]


def test_replay_returns_exactly_the_recorded_responses(spark):
    responses = [
        {"run_id": 1, "body": make_page_body(1, 2, total=9)},
        {"run_id": 1, "page_offset": 25, "body": make_page_body(3, total=9)},
        {"run_id": 2, "body": make_page_body()},
        {"run_id": 2, "page_offset": 31, "body": make_page_body(4)},
        *({"run_id": 3, "status": status} for status in [429] * 6 + [500]),
        {"run_id": 3, "body": make_page_body(5)},
        {"run_id": 4, "body": make_page_body(6)},
        {"run_id": 4, "page_offset": 50, "status": 429},
    ]
    service = ReplayService(make_raw_df(spark, "api_responses", responses))
    log_df = service.extract(service.fetches())
    response_cols = ("run_id", "page_offset", "status", "body")
    assert collect_sorted_tuples(log_df, *response_cols) == collect_sorted_tuples(
        service.responses, *response_cols
    )
    assert collect_sorted_tuples(read_feed(log_df).elements, "INT(element)") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_parses_duplicate_keys_and_long_strings_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    bodies = [
        '{"data": [{"A": "x", "A": "yy"}]}',
        make_page_body({"A": "z" * 21_000_000}),
    ]
    responses = [
        {"page_offset": offset, "body": body} for offset, body in enumerate(bodies)
    ]
    elements_df = read_feed(
        make_raw_df(strict_session, "api_responses", responses)
    ).elements
    assert collect_sorted_tuples(elements_df, "length(STRING(element:A))") == [
        (2,),
        (21_000_000,),
    ]


def test_oversized_page_raises_with_response_id_unless_malformed(spark):
    def make_oversized_response_df(suffix):
        # Small numbers take more bytes as parsed variants than as JSON text.
        body_expr = f"""concat('{{"data": [', repeat('0.1,', 14000000 * attempt), '{suffix}') AS body"""
        return (
            make_raw_df(spark, "api_responses", [{}], 7)
            .repartition(1)
            .selectExpr("* EXCEPT (body)", body_expr)
        )

    assert read_feed(make_oversized_response_df("0]")).failed_fetches.count() == 1
    with pytest.raises(SparkRuntimeException, match="128 MiB in response 7"):
        read_feed(make_oversized_response_df("0]}"))
