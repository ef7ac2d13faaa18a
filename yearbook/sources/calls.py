"""Executor-side logic for fetching one page: send the request, validate the response and retry on failure."""

from __future__ import annotations

import datetime
import http.client
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa

from yearbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

TIMEOUT = "timeout"
_YEAR = re.compile("[0-9]{4}")

# Larger page counts reported by the API are capped at this value.
MAX_PAGE_COUNT = 2**63 - 1


class ApiResponse(NamedTuple):
    """The result of one API call. If the service did not respond, only ``error`` is set.

    For a replayed response, ``recorded_id`` is its ID in the original download.
    """

    http_status: int | None = None
    body: str | None = None
    error: str | None = None
    recorded_id: int | None = None


# Takes the request row, the attempt number and the timeout in seconds.
RequestFn = Callable[[Mapping[str, Any], int, float], ApiResponse]
SleepFn = Callable[[float], None]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per page, with the timeout and delays in seconds."""

    attempts: int = 3
    timeout: float = 30.0
    between_requests: float = 0.3
    after_error: float = 1.0
    after_timeout: float = 2.0

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A page needs at least one attempt")


NO_DELAY_POLICY = RetryPolicy(between_requests=0.0, after_error=0.0, after_timeout=0.0)


def call_service(
    request: Mapping[str, Any], attempt: int, timeout: float
) -> ApiResponse:
    """GET the request's ``url``. Network failures are returned as error responses rather than raised."""
    try:
        with urllib.request.urlopen(
            urllib.parse.quote(request["url"], safe=":/?&=%[]"), timeout=timeout
        ) as response:
            return ApiResponse(
                response.status, response.read().decode("utf-8-sig", errors="replace")
            )
    except urllib.error.HTTPError as http_error:
        http_error.close()
        return ApiResponse(http_error.code)
    except (OSError, http.client.HTTPException) as exc:
        cause = getattr(exc, "reason", exc)
        return ApiResponse(
            error=TIMEOUT if isinstance(cause, TimeoutError) else str(cause)
        )


def call_recording(
    request: Mapping[str, Any], attempt: int, timeout: float
) -> ApiResponse:
    """Return the ``recorded`` response for this attempt, or a timeout if the recorded responses are exhausted."""
    recorded = request["recorded"] or []
    return (
        ApiResponse(**recorded[attempt - 1])
        if attempt <= len(recorded)
        else ApiResponse(error=TIMEOUT)
    )


def validate_response(response: ApiResponse) -> tuple[int, int | None] | None:
    """Return the record count and reported page count of a valid response, or None if it should be retried."""
    if response.http_status != 200 or response.body is None:
        return None
    try:
        payload = json.loads(response.body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(payload, list):
        return None
    pagination, records = (*payload, None, None)[:2]
    if records is not None and not (
        isinstance(records, list) and all(map(_is_valid_record, records))
    ):
        return None
    page_count = pagination.get("pages") if isinstance(pagination, dict) else None
    return len(records or ()), (
        min(page_count, MAX_PAGE_COUNT)
        if type(page_count) is int and page_count > 0
        else None
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_valid_record(record: object) -> bool:
    return (
        isinstance(record, dict)
        and _YEAR.fullmatch(str(record.get("date"))) is not None
        and type(record.get("value", "absent")) in (int, float, type(None))
    )


def fetch_page(
    request: Mapping[str, Any],
    call: RequestFn,
    policy: RetryPolicy,
    wait: SleepFn = time.sleep,
) -> dict[str, Any]:
    """Fetch one page with retries. Return a row with the final response, valid or not, and earlier failed attempts."""
    attempts = []
    for attempt in range(1, policy.attempts + 1):
        requested_at = datetime.datetime.now(datetime.UTC)
        start_time = time.monotonic()
        response = call(request, attempt, policy.timeout)
        elapsed_ms = round(1000 * (time.monotonic() - start_time))
        attempts.append(
            {
                **response._asdict(),
                "attempt": attempt,
                "requested_at": requested_at,
                "elapsed_ms": elapsed_ms,
            }
        )
        counts = validate_response(response)
        if counts or attempt == policy.attempts:
            break
        wait(policy.after_timeout if response.error == TIMEOUT else policy.after_error)
    if policy.between_requests:
        wait(policy.between_requests)
    record_count, page_count = counts or (0, None)
    outcome = {
        "succeeded": bool(counts),
        "records": record_count,
        "pages": page_count,
        "earlier_calls": attempts[:-1],
    }
    return {**request, **attempts[-1], **outcome}


def fetch_batches(
    batches: Iterator[pa.RecordBatch],
    fetch: Callable[[Mapping[str, Any]], dict[str, Any]],
    schema: pa.Schema,
    pages_per_batch: int = 500,
) -> Iterator[pa.RecordBatch]:
    """Fetch a task's requests sequentially, yielding the responses in batches to bound memory usage."""
    for batch in batches:
        for start in range(0, batch.num_rows, pages_per_batch):
            requests = batch.slice(start, pages_per_batch).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [fetch(request) for request in requests], schema
            )
