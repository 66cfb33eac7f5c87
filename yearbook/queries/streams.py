"""Queries that run a streaming job over a table and return the job's output.

The input is replayed as a backfill in two batches: the job processes the history and stops, then
restarts from its checkpoint to process the latest day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yearbook.functions.scalars import to_utc_date
from yearbook.plans.merges import read_cells
from yearbook.queries import sql
from yearbook.queries.tables import Tables, split_latest_day
from yearbook.schemas import INGESTED_AT_COL
from yearbook.sources.scratch import new_scratch_path
from yearbook.streaming import records, responses
from yearbook.streaming.runner import read_landing_stream

_CELL_INPUTS = ("run_date", "country", "indicator", "date", "value", INGESTED_AT_COL)


def run_backfill(
    df: DataFrame, job: Callable[[DataFrame, str, str], StreamingQuery]
) -> str:
    """Replay a DataFrame with a ``run_date`` column through a streaming job, and return the output path."""
    spark = df.sparkSession
    root = new_scratch_path(spark, "stream")
    for batch_df in split_latest_day(df):
        batch_df.write.mode("append").parquet(f"{root}/landing")
        stream_df = read_landing_stream(spark, f"{root}/landing", df.schema)
        job(stream_df, f"{root}/table", f"{root}/progress").awaitTermination()
    return f"{root}/table"


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw lines and load each exactly once into a table partitioned by year."""
    table_path = run_backfill(
        Tables(spark, data_dir)["bronze_lines"], records.start_silver_load
    )
    return records.read_silver_load(spark, table_path)


STREAM_SILVER_LOAD_SQL = f"""
WITH {sql.LINES}, {sql.SILVER_OF_LINES} SELECT run_date, indicator_code, line_number, {sql.SILVER_COLUMNS} FROM silver
"""


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest value of each observation from a stream of bronze records."""
    bronze_df = Tables(spark, data_dir)["bronze_records"].select(*_CELL_INPUTS)
    return read_cells(spark, run_backfill(bronze_df, records.start_latest_upsert))


STREAM_LATEST_UPSERT_SQL = f"WITH {sql.CELLS} SELECT * FROM cells"


def stream_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running data quality counts per run date and folder, to detect failing checks early."""
    bronze_df = Tables(spark, data_dir)["bronze_records"].select(
        "folder_code", *_CELL_INPUTS
    )
    return records.read_run_quality(
        spark, run_backfill(bronze_df, records.start_run_quality)
    )


STREAM_RUN_QUALITY_SQL = f"""
WITH {sql.SILVER}
SELECT run_date, folder_code, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(*) FILTER (country_id IS NULL OR indicator_id IS NULL) AS null_codes, count(*) - count(year) AS null_years,
       count(*) FILTER (year NOT BETWEEN 1960 AND 2030) AS bad_years, null_codes > 0 OR bad_years > 0 AS alert
FROM typed GROUP BY run_date, folder_code
"""


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the observations whose value has changed by more than 1% since it was first reported."""
    bronze_df = Tables(spark, data_dir)["bronze_records"].select(*_CELL_INPUTS)
    return records.read_revision_alerts(
        spark, run_backfill(bronze_df, records.start_revision_alerts)
    )


STREAM_REVISION_ALERTS_SQL = f"""
WITH {sql.CELLS},
reports AS (
    SELECT country_code, indicator_code, year, _ingested_at, max(value) AS value
    FROM deliveries WHERE value IS NOT NULL GROUP BY ALL
),
ends AS (
    SELECT country_code, indicator_code, year, min(_ingested_at) AS first_seen, max(_ingested_at) AS last_seen,
           arg_min(value, _ingested_at) AS first_value, arg_max(value, _ingested_at) AS last_value
    FROM reports GROUP BY ALL
)
SELECT * FROM ends WHERE abs(last_value - first_value) > 0.01::DOUBLE * abs(first_value)
"""


def _read_responses_with_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["api_responses"].withColumn(
        "run_date", to_utc_date("received_at")
    )


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor API health by counting responses, errors, timeouts and rejections in five-minute windows."""
    table_path = run_backfill(
        _read_responses_with_run_date(spark, data_dir).drop("body"),
        responses.start_fetch_monitor,
    )
    return responses.read_fetch_monitor(spark, table_path)


STREAM_FETCH_MONITOR_SQL = """
SELECT to_timestamp(floor(epoch(received_at) / 300) * 300) AS window_start, count(*) AS responses,
       count(*) FILTER (status = 200) AS ok, count(*) - count(status) AS timeouts,
       count(*) FILTER (status IN (400, 500, 502, 503, 504)) AS retryable,
       count(*) FILTER (status NOT IN (200, 400, 500, 502, 503, 504)) AS rejected
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY window_start
"""


def stream_fetch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incoming pages and report when each fetch has received all of its pages."""
    table_path = run_backfill(
        _read_responses_with_run_date(spark, data_dir), responses.start_fetch_completion
    )
    return responses.read_fetch_completion(spark, table_path)


STREAM_FETCH_COMPLETION_SQL = f"""
WITH {sql.envelopes("status = 200 AND page = 1")},
arrivals AS (
    SELECT run_started_at, indicator_code, page AS arrived, min(received_at) FILTER (status = 200) AS arrived_at
    FROM api_responses GROUP BY ALL
),
needed AS (
    SELECT run_started_at, indicator_code, declared_pages,
           CASE WHEN arrived BETWEEN 1 AND greatest(declared_pages, 1) THEN arrived_at END AS arrived_at
    FROM arrivals LEFT JOIN pages USING (run_started_at, indicator_code)
)
SELECT run_started_at, indicator_code, declared_pages, count(arrived_at)::INT AS pages_arrived,
       CASE WHEN declared_pages IS NOT NULL AND count(arrived_at) = greatest(declared_pages, 1)
            THEN max(arrived_at) END AS completed_at
FROM needed GROUP BY run_started_at, indicator_code, declared_pages
"""
