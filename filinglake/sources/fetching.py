"""Executor-side page fetching for the paginated API source, with rate limiting and retries."""

import datetime
import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

Request = Mapping[str, Any]

# A fetcher takes a request and a 1-based attempt number, and returns the HTTP status and
# body. Both are None if no response was received.
Response = tuple[int | None, str | None]
Fetcher = Callable[[Request, int], Response]


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches `<base_url>/<endpoint>?<query>&offset=...&limit=...`."""

    base_url: str
    timeout_seconds: float = 30.0

    def url(self, request: Request) -> str:
        """Build the URL for a page request."""
        pagination = f"offset={request['page_offset']}&limit={request['page_limit']}"
        return f"{self.base_url.rstrip('/')}/{request['endpoint']}?{request['query']}&{pagination}"

    def __call__(self, request: Request, attempt: int) -> Response:
        try:
            with urllib.request.urlopen(
                self.url(request), timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, rate limit and retry settings for the API.

    `requests_per_second` is split evenly across `workers` tasks. A request that returns HTTP 429,
    times out or gets a truncated response is attempted up to `tries` times, with exponential
    backoff starting at `first_wait_seconds`. Any other non-200 status fails it immediately.
    """

    workers: int = 4
    requests_per_second: float = 2.0
    tries: int = 5
    first_wait_seconds: float = 1.0


def fetch_pages(
    requests: Iterable[Request],
    fetcher: Fetcher,
    policy: FetchPolicy,
    clock: Any = time,
) -> Iterator[dict[str, Any]]:
    """Send one worker's requests and yield a log row for each attempt."""
    interval = policy.workers / policy.requests_per_second
    next_request_at = clock.monotonic()
    for request in requests:
        for attempt in range(1, policy.tries + 1):
            if (delay := next_request_at - clock.monotonic()) > 0:
                clock.sleep(delay)
            next_request_at = clock.monotonic() + interval
            status, body = fetcher(request, attempt)
            record_count, total = (
                _page_size_and_total(body) if status == 200 else (None, None)
            )
            is_terminal = record_count is not None or status not in (200, 429, None)
            is_last_attempt = is_terminal or attempt == policy.tries
            yield {
                **request,
                "attempt": attempt,
                "status": status,
                "fetched_at": datetime.datetime.now(datetime.UTC),
                "body": body,
                "records": record_count,
                "declared_total": total,
                "last_try": is_last_attempt,
            }
            if is_last_attempt:
                break
            backoff = policy.first_wait_seconds * 2 ** (attempt - 1)
            next_request_at = max(next_request_at, clock.monotonic() + backoff)


class _ReplayExhaustedError(Exception):
    """Raised when no recorded responses remain for a page."""


def replay_pages(
    recorded: Iterable[Request], policy: FetchPolicy
) -> Iterator[dict[str, Any]]:
    """Replay requests through `fetch_pages` in order, given one per recorded `status` and `body`.

    Responses are never synthesized: a page whose log ends without a valid response stays failed.
    If the log continues after the client's last attempt, the page was requested again, and the
    replay does the same.
    """
    for _, responses in groupby(
        recorded, itemgetter("run_id", "endpoint", "page_offset")
    ):
        for request in responses:
            succeeded = yield from _replay_request(request, responses, policy)
            if succeeded:
                break


def _replay_request(
    request: Request, later: Iterator[Request], policy: FetchPolicy
) -> Generator[dict[str, Any], None, bool]:
    def fetch_recorded(_: Request, attempt: int) -> Response:
        if (response := request if attempt == 1 else next(later, None)) is None:
            raise _ReplayExhaustedError
        return response["status"], response["body"]

    with suppress(_ReplayExhaustedError):
        for log_row in fetch_pages([request], fetch_recorded, policy):
            yield log_row
    return log_row["records"] is not None


def _page_size_and_total(body: str | None) -> tuple[int | None, int | None]:
    try:
        # NaN and Infinity are invalid JSON; parsing them with int() raises ValueError.
        page = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None, None
    match page:
        case {"data": list(elements), "meta": {"total": int(total)}}:
            return len(elements), min(max(int(total), 0), 2**62)
        case {"data": list(elements)}:
            return len(elements), None
    return None, None
