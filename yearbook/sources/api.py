"""Fetch the paginated source API on the executors and log every response."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.rows import union_by_name
from yearbook.schemas import RESPONSE_FIELDS, to_ddl
from yearbook.sources.envelope import parse_envelope
from yearbook.sources.scratch import create_local_df, staged
from yearbook.sources.settings import SourceSettings

# Takes a URL and a timeout in seconds and returns the status and body. Raises OSError if no
# response is received.
Transport = Callable[[str, float], tuple[int, str]]

HTTP_OK = 200

# Initial and maximum number of pages requested per indicator in one round.
_FIRST_WAVE, _LARGEST_WAVE = 16, 1 << 16

_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("indicator_code", pa.string()),
        ("page", pa.int32()),
        ("attempt", pa.int32()),
        ("status", pa.int32()),
        ("received_at", pa.timestamp("us", "UTC")),
        ("body", pa.string()),
    ]
)


@dataclass(frozen=True)
class RetryPolicy:
    """Timeout, retry and backoff settings for page requests."""

    timeout_seconds: float = 120
    retries: int = 3
    first_wait_seconds: int = 2
    # Retryable HTTP statuses. Includes 400 because the API returns it transiently for valid requests.
    statuses: tuple[int, ...] = (400, 500, 502, 503, 504)

    @property
    def attempts(self) -> int:
        return self.retries + 1

    def wait_before(self, attempt: int) -> int:
        """Return the exponential backoff delay in seconds, or 0 for the first attempt."""
        return 0 if attempt == 1 else self.first_wait_seconds * 2 ** (attempt - 2)

    def is_retryable(self, status: Column) -> Column:
        """Return whether a logged status is retryable. A null status means no response and is retried."""
        return status.isNull() | status.isin(*self.statuses)


DEFAULT_RETRY_POLICY = RetryPolicy()


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. This is the default transport."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8-sig", "replace")
    except urllib.error.HTTPError as http_error:
        return http_error.code, http_error.read().decode("utf-8-sig", "replace")
    except http.client.HTTPException as error:
        raise ConnectionError(f"incomplete answer from {url}") from error


def build_page_url(source: SourceSettings, indicator_code: str, page: int) -> str:
    """Build the URL for one page of an indicator's history across all countries."""
    query = {
        "format": "json",
        "per_page": source.per_page,
        "date": f"{source.first_year}:{source.last_year}",
        "page": page,
    }
    path = f"country/all/indicator/{quote(indicator_code, safe='')}"
    return f"{source.base_url.rstrip('/')}/{path}?{urlencode(query, safe=':')}"


def paged_source(
    spark: SparkSession,
    source: SourceSettings,
    run_started_at: datetime,
    *,
    on_demand: DataFrame | None = None,
    connections: int = 8,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    transport: Transport = http_get,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Request every page of every indicator and return the log of all attempts.

    Fetches the indicators in ``source`` plus any in the ``indicator_code`` column of ``on_demand``.

    Page 1 is fetched first because it declares the page count. The remaining pages are fetched in rounds of
    increasing size, distributed evenly across tasks so that one long history does not create a straggler.
    Each task requests pages in order and stops an indicator at its first empty or failed page, regardless of
    the declared page count; that indicator is excluded from later rounds. At most ``connections`` requests
    run concurrently. The log is materialized before it is returned, so downstream actions never call the API
    again. Failed pages are logged rather than raised: ingestion decides how they affect the indicator.
    """
    if None in (source.per_page, source.first_year, source.last_year):
        raise ValueError(f"page size and years must be integers: {source}")

    def request_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stopped_code = None
        for page in (page for batch in batches for page in batch.to_pylist()):
            if page["indicator_code"] != stopped_code:
                url = build_page_url(source, page["indicator_code"], page["page"])
                attempts = [
                    page | response
                    for response in _request_with_retries(url, policy, transport, sleep)
                ]
                stopped_code = (
                    page["indicator_code"]
                    if _is_terminal_response(attempts[-1])
                    else None
                )
                yield pa.RecordBatch.from_pylist(attempts, _RESPONSE_ARROW_SCHEMA)

    def fetch_pages(pages_df: DataFrame) -> DataFrame:
        response_fields = {
            name: RESPONSE_FIELDS[name] for name in _RESPONSE_ARROW_SCHEMA.names
        }
        sorted_df = pages_df.repartition(
            connections, "indicator_code", "page"
        ).sortWithinPartitions("indicator_code", "page")
        return staged(sorted_df.mapInArrow(request_pages, to_ddl(response_fields)))

    codes_df = create_local_df(
        spark, [(code,) for code in source.indicators], {"indicator_code": "string"}
    )
    if on_demand is not None:
        codes_df = codes_df.union(on_demand.select("indicator_code")).distinct()
    response_dfs = [fetch_pages(codes_df.withColumn("page", F.lit(1)))]
    active_df = _get_non_empty_pages(response_dfs[0]).select(
        "indicator_code", "declared_pages"
    )
    last_page, round_size = 1, _FIRST_WAVE
    while not (
        active_df := staged(active_df.filter(F.col("declared_pages") > last_page))
    ).isEmpty():
        page_numbers = F.sequence(
            F.lit(last_page + 1),
            F.least("declared_pages", F.lit(last_page + round_size).cast("int")),
        )
        response_dfs.append(
            fetch_pages(
                active_df.select(
                    "indicator_code", F.explode(page_numbers).alias("page")
                )
            )
        )
        full_round_df = (
            _get_non_empty_pages(response_dfs[-1])
            .groupBy("indicator_code")
            .count()
            .filter(F.col("count") == round_size)
        )
        active_df = active_df.join(full_round_df, "indicator_code", "left_semi")
        last_page = last_page + round_size
        round_size = min(8 * round_size, _LARGEST_WAVE)
    responses_df = union_by_name(response_dfs)
    return responses_df.select(F.lit(run_started_at).alias("run_started_at"), "*")


def _get_non_empty_pages(responses_df: DataFrame) -> DataFrame:
    return parse_envelope(responses_df.filter(F.col("status") == HTTP_OK)).filter(
        F.col("record_count") > 0
    )


def _is_terminal_response(response: dict) -> bool:
    """Return whether a page's final response ends pagination: a failure or an envelope with no records."""
    if response["status"] != HTTP_OK:
        return True
    try:
        envelope = json.loads(response["body"] or "")
    except (ValueError, RecursionError):
        return False
    return isinstance(envelope, list) and not any(envelope[1:2])


def _request_with_retries(
    url: str, policy: RetryPolicy, transport: Transport, sleep: Callable[[float], None]
) -> Iterator[dict]:
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            sleep(policy.wait_before(attempt))
        try:
            status, body = transport(url, policy.timeout_seconds)
        except OSError:
            status, body = None, None
        now = datetime.now(timezone.utc)
        yield {"attempt": attempt, "status": status, "received_at": now, "body": body}
        if status is not None and status not in policy.statuses:
            return
