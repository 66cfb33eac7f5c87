"""Queries over the source API's response log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from yearbook.functions.jsontext import parse_object
from yearbook.functions.scalars import is_blank
from yearbook.plans import ingest
from yearbook.queries import sql
from yearbook.queries.tables import Tables
from yearbook.schemas import LINE, INGESTED_AT_COL
from yearbook.sources.raw import scan_raw_lines
from yearbook.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_NUMERIC_VALUE_SQL = "CASE WHEN json_type(doc, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc->>'$.value')::DOUBLE END"


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every run in the response log as raw snapshots and read the records back."""
    bronze_root = new_scratch_path(spark, "bronze")
    try:
        ingest.bronze_ingest(Tables(spark, data_dir)["api_responses"], bronze_root)
    except ingest.FetchError as error:
        log.info("%s", error)
    lines = scan_raw_lines(spark, bronze_root).filter(~is_blank("line"))
    records = lines.withColumn(
        "record",
        parse_object("line", f"{ingest.MEASUREMENT_SCHEMA}, {INGESTED_AT_COL} string"),
    )
    return records.select(
        *LINE,
        records["record.country.id"].alias("country_code"),
        "record.date",
        "record.value",
        f"record.{INGESTED_AT_COL}",
    )


# CTEs: `fetches` flags each fetch that `failed`; `fetched` has one `doc` per record of the successful fetches.
FETCHED = f"""{sql.envelopes(f"attempt BETWEEN 1 AND 4 AND NOT {sql.RETRYABLE}")},
runs AS (
    SELECT run_started_at, indicator_code, page, len(records) AS size,
           page = count(*) OVER (PARTITION BY run_started_at, indicator_code ORDER BY page) AS unbroken
    FROM pages WHERE page >= 1 AND len(records) > 0
),
ends AS (
    SELECT f.run_started_at, f.indicator_code,
           (SELECT count(*) FROM runs r WHERE unbroken AND r.run_started_at = f.run_started_at
                AND r.indicator_code = f.indicator_code) AS filled
    FROM (SELECT DISTINCT run_started_at, indicator_code FROM api_responses) f
),
fetches AS (
    SELECT e.run_started_at, e.indicator_code, {sql.day("e.run_started_at")} AS run_date,
           least(filled, greatest(opening.declared_pages, 1)) AS last_page,
           opening.declared_pages IS NULL
               OR (filled < greatest(opening.declared_pages, 1) AND NOT coalesce(closing.sound, false)) AS failed
    FROM ends e
    LEFT JOIN pages opening ON (opening.run_started_at, opening.indicator_code, opening.page)
        = (e.run_started_at, e.indicator_code, 1)
    LEFT JOIN pages closing ON (closing.run_started_at, closing.indicator_code, closing.page)
        = (e.run_started_at, e.indicator_code, filled + 1)
),
fetched AS (
    SELECT run_started_at, run_date, indicator_code, page, unnest(records) AS doc,
           generate_subscripts(records, 1) AS place
    FROM fetches JOIN pages USING (run_started_at, indicator_code)
    WHERE NOT failed AND page BETWEEN 1 AND last_page
)"""

BRONZE_INGEST_SQL = f"""
WITH {FETCHED},
newest AS (
    SELECT run_date, indicator_code, max(run_started_at) AS run_started_at FROM fetches WHERE NOT failed GROUP BY ALL
)
SELECT run_date, indicator_code,
       row_number() OVER (PARTITION BY run_date, indicator_code ORDER BY page, place)::INT AS line_number,
       doc->>'$.country.id' AS country_code, doc->>'$.date' AS date, {_NUMERIC_VALUE_SQL} AS value,
       {sql.stamp("run_started_at")} AS _ingested_at
FROM fetched JOIN newest USING (run_date, indicator_code, run_started_at)
"""


def page_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's outcome (ok, rejected or retries exhausted) and total backoff time."""
    return ingest.page_outcomes(Tables(spark, data_dir)["api_responses"])


PAGE_RETRY_OUTCOMES_SQL = f"""
SELECT run_started_at, indicator_code, page, attempt AS attempts, status,
       CASE WHEN status = 200 THEN 'ok' WHEN {sql.RETRYABLE} THEN 'exhausted' ELSE 'rejected' END AS outcome,
       [0, 2, 6, 14][attempt] AS backoff_seconds
FROM api_responses WHERE attempt BETWEEN 1 AND 4
QUALIFY row_number() OVER (
    PARTITION BY run_started_at, indicator_code, page
    ORDER BY CASE WHEN NOT {sql.RETRYABLE} THEN attempt END NULLS LAST, attempt DESC) = 1
"""


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each successful response into records, listing any fields that are not in the declared schema."""
    return ingest.unwrap_envelope(Tables(spark, data_dir)["api_responses"])


UNWRAP_ENVELOPE_SQL = f"""
WITH {sql.envelopes("status = 200")},
records AS (SELECT * EXCLUDE (records), unnest(records) AS doc, generate_subscripts(records, 1) AS place FROM pages)
SELECT run_started_at, indicator_code, page, place::INT AS position, declared_pages, declared_total,
       doc->>'$.country.id' AS country_code, doc->>'$.country.value' AS country_name,
       doc->>'$.date' AS date, {_NUMERIC_VALUE_SQL} AS value,
       coalesce(array_to_string(list_sort(list_distinct(list_filter(json_keys(doc), lambda key: key NOT IN (
           'indicator', 'country', 'countryiso3code', 'date', 'value', 'unit', 'obs_status', 'decimal')))), ','), '')
           AS extra_keys
FROM records
"""


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fetch's received and declared page and record counts to detect silent truncation."""
    return ingest.fetch_completeness(Tables(spark, data_dir)["api_responses"])


FETCH_COMPLETENESS_SQL = f"""
WITH {sql.envelopes("status = 200")},
fetches AS (
    SELECT run_started_at, indicator_code, declared_pages, declared_total
    FROM (SELECT DISTINCT run_started_at, indicator_code FROM api_responses)
    LEFT JOIN (FROM pages WHERE page = 1) USING (run_started_at, indicator_code)
),
filled AS (
    SELECT f.*, p.page, len(p.records) AS size,
           p.page = count(p.page) OVER (PARTITION BY f.run_started_at, f.indicator_code ORDER BY p.page) AS unbroken
    FROM fetches f LEFT JOIN pages p ON p.run_started_at = f.run_started_at AND p.indicator_code = f.indicator_code
        AND p.page BETWEEN 1 AND f.declared_pages AND len(p.records) > 0
)
SELECT run_started_at, indicator_code, declared_pages, declared_total, count(page)::INT AS pages_filled,
       coalesce(sum(size), 0)::BIGINT AS records_received,
       CASE WHEN count(page) < declared_pages THEN count(*) FILTER (unbroken) + 1 END::INT AS first_gap,
       coalesce(count(page) >= declared_pages AND coalesce(sum(size), 0) = declared_total, false) AS complete
FROM filled GROUP BY run_started_at, indicator_code, declared_pages, declared_total
"""
