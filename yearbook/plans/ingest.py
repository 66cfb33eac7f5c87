"""Ingest the API response log into raw snapshots and report on fetch outcomes.

A fetch is identified by its run and indicator. All processing is per page, so the pages of a very
large fetch are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.jsontext import (
    encode_json,
    get_object_fields,
    json_type,
    to_json_lines_with_field,
    quote_high_precision_numbers,
    unquote_high_precision_numbers,
)
from yearbook.functions.scalars import to_utc_date, format_utc_timestamp
from yearbook.operators.ranking import top_n_per_group
from yearbook.operators.rows import add_ingest_timestamp
from yearbook.operators.skew import join_summary
from yearbook.schemas import (
    FETCH_KEY,
    PAGE_KEY,
    SNAPSHOT_KEY,
    SOURCE_FIELDS,
    INGESTED_AT_COL,
)
from yearbook.session import run_concurrently
from yearbook.sources.api import DEFAULT_RETRY_POLICY, HTTP_OK, RetryPolicy
from yearbook.sources.envelope import (
    explode_records,
    parse_envelope_as_text,
    parse_envelope,
)
from yearbook.sources.parquet import overwrite_table
from yearbook.sources.raw import write_raw_snapshot
from yearbook.sources.scratch import checkpoint, new_scratch_path, workspace

# Schema of the record fields that identify an observation and hold its value.
MEASUREMENT_SCHEMA = "country struct<id:string,value:string>, date string, value double"

_PAGE_METADATA_COLUMNS = (
    "is_envelope",
    "declared_pages",
    "declared_total",
    "record_count",
)
_MAX_FAILURES_SHOWN = 10


class FetchError(Exception):
    """Some fetches failed; the rest were still ingested. ``table`` is the path of the table listing all failures."""

    def __init__(self, message: str, table: str | None = None):
        self.table = table
        super().__init__(message)


def get_latest_run_start(responses: DataFrame) -> datetime:
    """Return the start time of the latest run in a response log, or the Unix epoch if the log is empty."""
    micros = responses.agg(F.max(F.unix_micros("run_started_at"))).first()[0]
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros or 0)


def page_outcomes(
    responses: DataFrame, retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Classify each page's outcome under the retry policy as 'ok', 'rejected' or 'exhausted'.

    The outcome comes from the first non-retryable attempt, or else the last attempt the policy allows.
    ``backoff_seconds`` is the total wait before that attempt.
    """
    status = F.col("status")
    attempts = F.col("attempts")
    terminal_attempt = F.when(~retry_policy.is_retryable(status), F.col("attempt"))
    final_attempts = (
        responses.filter(F.col("attempt").between(1, retry_policy.attempts))
        .groupBy(*PAGE_KEY)
        .agg(
            F.coalesce(F.min(terminal_attempt), F.max("attempt")).alias("attempts"),
            F.coalesce(
                F.min_by(status, terminal_attempt), F.max_by(status, "attempt")
            ).alias("status"),
        )
    )
    cumulative_backoff = list(
        accumulate(
            retry_policy.wait_before(attempt)
            for attempt in range(1, retry_policy.attempts + 1)
        )
    )
    outcome = F.when(status == HTTP_OK, "ok").when(
        retry_policy.is_retryable(status), "exhausted"
    )
    return final_attempts.withColumns(
        {
            "outcome": outcome.otherwise("rejected"),
            "backoff_seconds": F.lit(cumulative_backoff)[attempts - 1],
        }
    )


def unwrap_envelope(responses: DataFrame) -> DataFrame:
    """Return one row per record in each page's first successful response, independently of other pages.

    ``extra_keys`` lists the record's fields that are not in the declared schema. The log is scanned
    once, and each selected body is parsed once.
    """

    def extract_field(path: str, data_type: str = "string") -> Column:
        return F.try_variant_get("record", f"$.{path}", data_type)

    successful_responses = responses.filter(F.col("status") == HTTP_OK)
    extra_keys = F.array_except(
        F.map_keys(get_object_fields(F.col("record"))), F.lit(list(SOURCE_FIELDS))
    )
    return explode_records(
        parse_envelope(_first_response_per_page(successful_responses, F.lit(True)))
    ).select(
        *PAGE_KEY,
        "position",
        "declared_pages",
        "declared_total",
        extract_field("country.id").alias("country_code"),
        extract_field("country.value").alias("country_name"),
        extract_field("date").alias("date"),
        F.when(
            json_type(extract_field("value", "variant")) == "number",
            extract_field("value", "double"),
        ).alias("value"),
        F.concat_ws(",", F.sort_array(extra_keys)).alias("extra_keys"),
    )


def fetch_completeness(responses: DataFrame) -> DataFrame:
    """Compare the pages and records each fetch received with the totals declared on its first page."""
    is_successful = F.col("status") == HTTP_OK
    # Reduce each body to three numbers on the map side so that bodies are never shuffled.
    parsed = parse_envelope(responses, F.when(is_successful, F.col("body")))
    pages = checkpoint(
        _first_attempt_per_page(parsed, is_successful, _PAGE_METADATA_COLUMNS)
    )
    declared_pages = F.col("declared_pages")
    is_filled_page = F.col("page").between(1, declared_pages) & (
        F.col("record_count") > 0
    )
    fetch_totals = (
        join_summary(
            pages.select(*PAGE_KEY, "record_count"),
            _summarise_pagination(pages),
            list(FETCH_KEY),
        )
        .groupBy(*FETCH_KEY, "declared_pages", "declared_total", "first_unfilled")
        .agg(
            F.count_if(is_filled_page).cast("int").alias("pages_filled"),
            F.sum(F.when(is_filled_page, F.col("record_count")).otherwise(0)).alias(
                "records_received"
            ),
        )
    )
    has_gap = F.col("first_unfilled") <= declared_pages
    is_complete = ~has_gap & (F.col("records_received") == F.col("declared_total"))
    return fetch_totals.withColumns(
        {
            "first_gap": F.when(has_gap, F.col("first_unfilled")).cast("int"),
            "complete": F.coalesce(is_complete, F.lit(False)),
        }
    ).drop("first_unfilled")


def bronze_ingest(
    responses: DataFrame,
    root: str,
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    failures: str | None = None,
) -> None:
    """Write the latest successful fetch per day and indicator as a raw snapshot.

    A fetch is read from page 1 up to the declared page count or the first empty page. It fails,
    and writes nothing, if any of those pages has no valid response within the retry policy or if
    page 1 declares no page count. Record order and all fields are preserved, as is the text of numbers
    that exceed double precision. The run's start time is used as the ingestion timestamp. If any fetch
    failed, the table at ``failures`` (by default a new one in the scratch directory) is overwritten with
    all failed fetches, and ``FetchError`` is raised after the snapshots are written.
    """
    spark = responses.sparkSession
    status = F.col("status")
    is_terminal = F.col("attempt").between(
        1, retry_policy.attempts
    ) & ~retry_policy.is_retryable(status)
    final_responses = _first_response_per_page(responses, is_terminal).withColumn(
        "body", quote_high_precision_numbers("body")
    )
    # Keep each page's JSON lines in a single string so that only pages need sorting, not records.
    json_lines = to_json_lines_with_field(
        F.transform("records", _as_json_object), INGESTED_AT_COL, F.col(INGESTED_AT_COL)
    )
    serialized_pages = add_ingest_timestamp(
        parse_envelope_as_text(final_responses), "run_started_at"
    ).withColumn("line", json_lines)
    expected_pages = F.greatest("declared_pages", F.lit(1))
    is_truncated = (F.col("first_unfilled") <= expected_pages) & ~F.col("ends_soundly")
    with workspace(spark) as stage:
        pages = serialized_pages.select(
            *PAGE_KEY,
            *_PAGE_METADATA_COLUMNS,
            unquote_high_precision_numbers("line").alias("line"),
        )
        pages = stage(
            pages.withColumns(
                {"bytes": F.octet_length("line"), "lines": F.col("record_count")}
            )
        )
        fetches = _summarise_pagination(pages).select(
            *FETCH_KEY,
            to_utc_date("run_started_at").alias("run_date"),
            (F.col("declared_pages").isNull() | is_truncated).alias("failed"),
            F.least(
                expected_pages, F.greatest(F.col("first_unfilled") - 1, F.lit(1))
            ).alias("last_page"),
        )
        latest_successful_run = F.max(
            F.when(~F.col("failed"), F.col("run_started_at"))
        ).over(Window.partitionBy(*SNAPSHOT_KEY))
        fetches = stage(
            fetches.withColumn(
                "lands", F.col("run_started_at") == latest_successful_run
            )
        )
        pages_to_write = pages.join(fetches.filter("lands"), list(FETCH_KEY)).filter(
            F.col("page").between(1, F.col("last_page"))
        )
        # An empty fetch keeps one blank line, so its directory is overwritten with an empty snapshot.
        run_concurrently(
            spark,
            lambda: write_raw_snapshot(pages_to_write, root, ["page"], block_rows=1),
            lambda: _raise_for_failures(
                fetches.filter("failed").select(*FETCH_KEY), failures
            ),
        )


def _first_response_per_page(responses: DataFrame, is_eligible: Column) -> DataFrame:
    """Return one row per page with the ``body`` of its first eligible attempt, or null unless that attempt succeeded.

    Spark deduplicates each page on the map side, so those duplicates are not shuffled. Bodies are never
    compared directly: ties between responses to the same attempt are broken by the lowest body hash.
    """
    body = F.when(is_eligible & (F.col("status") == HTTP_OK), F.col("body"))
    candidates = responses.select(
        *PAGE_KEY,
        F.when(is_eligible, F.col("attempt")).alias("attempt"),
        body.alias("body"),
    )
    return top_n_per_group(
        candidates, PAGE_KEY, [F.asc_nulls_last("attempt"), F.xxhash64("body")], 1
    ).select(*PAGE_KEY, "body")


def _first_attempt_per_page(
    responses: DataFrame, is_eligible: Column, columns: Sequence[str]
) -> DataFrame:
    """Return one row per page with ``columns`` from its first eligible attempt, or nulls if there is none."""
    first_attempt = F.min(F.when(is_eligible, F.struct("attempt", *columns))).alias(
        "_first"
    )
    return (
        responses.groupBy(*PAGE_KEY)
        .agg(first_attempt)
        .select(*PAGE_KEY, *(f"_first.{name}" for name in columns))
    )


def _summarise_pagination(pages: DataFrame) -> DataFrame:
    """Return, per fetch, the totals declared on page 1 and where its consecutive non-empty pages end.

    ``first_unfilled`` is the lowest page number without records, and ``ends_soundly`` indicates whether that
    page was a valid but empty response. It is either page 1 or follows a non-empty page, so only those
    candidates are checked, regardless of the declared page count.
    """
    page = F.col("page")
    has_records = F.col("record_count") > 0
    candidate_pages = F.array(
        page.cast("bigint"), F.lit(1), F.when(has_records, page.cast("bigint") + 1)
    )
    is_same_page = F.col("place") == page
    page_flags = (
        pages.withColumn("place", F.explode(candidate_pages))
        .filter(F.col("place") >= 1)
        .groupBy(*FETCH_KEY, "place")
        .agg(
            (F.count_if(is_same_page & has_records) > 0).alias("filled"),
            (F.count_if(is_same_page & F.col("is_envelope")) > 0).alias("sound"),
            *(
                F.max(F.when(page == 1, F.col(name))).alias(name)
                for name in ("declared_pages", "declared_total")
            ),
        )
    )
    unfilled_page = F.when(~F.col("filled"), F.col("place"))
    return page_flags.groupBy(*FETCH_KEY).agg(
        F.max("declared_pages").alias("declared_pages"),
        F.max("declared_total").alias("declared_total"),
        F.min(unfilled_page).alias("first_unfilled"),
        F.min_by("sound", unfilled_page).alias("ends_soundly"),
    )


def _as_json_object(element: Column) -> Column:
    """Return an array element's JSON text, wrapping non-object values in an object under the key 'record'."""
    text = element["text"]
    return F.when(element["is_object"], text).otherwise(
        encode_json(text.alias("record"))
    )


def _raise_for_failures(failed_fetches: DataFrame, table: str | None) -> None:
    if count := failed_fetches.count():
        table = table or new_scratch_path(failed_fetches.sparkSession, "failures")
        name = F.concat(
            "indicator_code", F.lit(" of "), format_utc_timestamp("run_started_at")
        ).alias("name")
        preview = ", ".join(
            row.name
            for row in overwrite_table(failed_fetches, table)
            .select(name)
            .orderBy("name")
            .take(_MAX_FAILURES_SHOWN)
        )
        suffix = (
            f" and {count - _MAX_FAILURES_SHOWN} more, all listed in {table}"
            if count > _MAX_FAILURES_SHOWN
            else ""
        )
        raise FetchError(f"failed fetches: {preview}{suffix}", table)
