"""Streaming jobs over API responses: source health monitoring and fetch completion tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearbook.functions.scalars import to_utc_date
from yearbook.schemas import FETCH_KEY, PAGE_KEY
from yearbook.sources.api import DEFAULT_RETRY_POLICY, HTTP_OK
from yearbook.sources.envelope import parse_envelope
from yearbook.sources.keyed import KeyedTable
from yearbook.streaming.runner import for_each_batch, for_each_update, start

HEALTH_FIELDS = {
    "window_start": "timestamp",
    **dict.fromkeys(("responses", "ok", "timeouts", "retryable", "rejected"), "bigint"),
    "day": "date",
}
COMPLETION_FIELDS = {
    "run_started_at": "timestamp",
    "indicator_code": "string",
    "declared_pages": "int",
    "pages_arrived": "int",
    "completed_at": "timestamp",
    "run_date": "date",
}
_ARRIVAL_FIELDS = {
    "run_date": "date",
    "run_started_at": "timestamp",
    "indicator_code": "string",
    "page": "int",
    "arrived_at": "timestamp",
    "declaration": "struct<attempt:int,declared_pages:int>",
}


def start_fetch_monitor(
    responses: DataFrame,
    table: str,
    progress: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Count deduplicated responses by outcome in five-minute tumbling windows.

    By default state is unbounded, so late responses are never dropped. A ``horizon`` such as '7 days'
    sets a watermark that bounds the state, at the cost of dropping responses logged later than that.
    """
    attempts_df = responses.select(*PAGE_KEY, "attempt", "received_at", "status")
    if horizon:
        attempts_df = attempts_df.withWatermark("received_at", horizon)
    status = F.col("status")
    is_retryable = status.isin(*DEFAULT_RETRY_POLICY.statuses)
    counts_df = (
        attempts_df.dropDuplicates([*PAGE_KEY, "attempt", "received_at"])
        .groupBy(F.window("received_at", "5 minutes"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(status == HTTP_OK).alias("ok"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(is_retryable).alias("retryable"),
            F.count_if((status != HTTP_OK) & ~is_retryable).alias("rejected"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "day": to_utc_date("window.start")}
        )
        .select(*HEALTH_FIELDS)
    )
    return start(
        for_each_update(counts_df, health_table(table).merge), progress, interval
    )


def read_fetch_monitor(spark: SparkSession, table: str) -> DataFrame:
    """Read the response counts for every window so far."""
    return health_table(table).read(spark).drop("day")


def start_fetch_completion(
    responses: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Track which fetches have received all their declared pages, and when they completed.

    State is stored in a table with one row per page rather than a list per fetch, so a fetch may
    have any number of pages and page 1 may arrive last. Merges only take minimums, so duplicate
    rows and replayed batches are idempotent.
    """
    is_success = F.col("status") == HTTP_OK
    is_first_page_ok = is_success & (F.col("page") == 1)
    arrivals_df = parse_envelope(
        responses, F.when(is_first_page_ok, F.col("body"))
    ).select(
        to_utc_date("run_started_at").alias("run_date"),
        *PAGE_KEY,
        F.when(is_success, F.col("received_at")).alias("arrived_at"),
        F.when(is_first_page_ok, F.struct("attempt", "declared_pages")).alias(
            "declaration"
        ),
    )

    pages_table = KeyedTable(f"{table}/pages", _ARRIVAL_FIELDS, PAGE_KEY, "run_date")
    min_cols = ("arrived_at", "declaration")

    def keep_earliest(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.least(name, f"stored.{name}") for name in min_cols}
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        pages_table.merge(
            batch_df.groupBy("run_date", *PAGE_KEY).agg(
                *(F.min(name).alias(name) for name in min_cols)
            ),
            keep_earliest,
        )
        affected_pages_df = pages_table.lookup(
            batch_df.select("run_date", *FETCH_KEY).distinct()
        )
        completion_table(table).merge(_aggregate_fetch_completion(affected_pages_df))

    return start(for_each_batch(arrivals_df, upsert_batch), progress, interval)


def read_fetch_completion(spark: SparkSession, table: str) -> DataFrame:
    """Read the status of every fetch so far; ``completed_at`` is null while pages are outstanding."""
    return completion_table(table).read(spark).drop("run_date")


def health_table(path: str) -> KeyedTable:
    """Return the table maintained by ``start_fetch_monitor``."""
    return KeyedTable(path, HEALTH_FIELDS, ["window_start"], "day")


def completion_table(root: str) -> KeyedTable:
    """Return the fetch status table maintained by ``start_fetch_completion``."""
    return KeyedTable(f"{root}/fetches", COMPLETION_FIELDS, FETCH_KEY, "run_date")


def _aggregate_fetch_completion(pages_df: DataFrame) -> DataFrame:
    declared_pages_df = pages_df.filter(F.col("page") == 1).select(
        *FETCH_KEY, "declaration.declared_pages"
    )
    expected_pages = F.greatest("declared_pages", F.lit(1))
    arrived_at = F.when(F.col("page").between(1, expected_pages), F.col("arrived_at"))
    is_complete = F.col("declared_pages").isNotNull() & (
        F.count(arrived_at) == expected_pages
    )
    return (
        pages_df.join(declared_pages_df, list(FETCH_KEY), "left")
        .groupBy("run_date", *FETCH_KEY, "declared_pages")
        .agg(
            F.count(arrived_at).cast("int").alias("pages_arrived"),
            F.when(is_complete, F.max(arrived_at)).alias("completed_at"),
        )
    )
