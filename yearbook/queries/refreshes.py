"""Queries that run an end-to-end refresh into an empty lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.checks import QualityError
from yearbook.plans import gold, refresh
from yearbook.plans.ingest import get_latest_run_start
from yearbook.plans.lake import LakeConfig
from yearbook.queries import sql
from yearbook.queries.ingest import FETCHED
from yearbook.queries.tables import Tables
from yearbook.schemas import CELL_KEY, INGESTED_AT_COL
from yearbook.sources.scratch import create_local_df

log = logging.getLogger(__name__)

_FACT_FIELDS = {
    "country_id": "int",
    "country_code": "string",
    "country_name": "string",
    "indicator_id": "int",
    "indicator_code": "string",
    "year_id": "int",
    "year": "int",
    "decade": "int",
    "value": "double",
    INGESTED_AT_COL: "string",
}


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest run through every layer and quality gate, and return the registered facts.

    If a fetch or a quality gate fails, nothing is registered and the result is empty.
    """
    responses_df = Tables(spark, data_dir)["api_responses"]
    lake = LakeConfig.scratch(spark)
    try:
        refresh.full_refresh(responses_df, lake, get_latest_run_start(responses_df))
    except refresh.StageError as error:
        if not isinstance(error.__cause__, refresh.DATA_ERRORS):
            raise
        log.warning("%s", error)
        return create_local_df(spark, [], _FACT_FIELDS)
    return _read_registered_facts(spark, lake)


FULL_REFRESH_SQL = f"""
WITH {FETCHED},
newest AS (SELECT max(run_started_at) AS run_started_at FROM api_responses),
lines AS (
    SELECT CASE WHEN json_type(doc) = 'OBJECT' THEN doc ELSE json_object('record', doc) END AS doc,
           {sql.stamp("run_started_at")} AS stamp
    FROM fetched SEMI JOIN newest USING (run_started_at)
), {sql.PATHS}, {sql.SILVER_OF_LINES}, {sql.STAR.replace("s._ingested_at", "s.stamp AS _ingested_at")}
SELECT {", ".join(_FACT_FIELDS)} FROM facts
WHERE NOT EXISTS (FROM fetches SEMI JOIN newest USING (run_started_at) WHERE failed)
  AND (SELECT list_sort(list_distinct(list_append(list(path), '_ingested_at'))) FROM paths) = {sql.RECORD_PATHS}
  AND NOT EXISTS (FROM silver WHERE country_id IS NULL OR indicator_id IS NULL OR year NOT BETWEEN 1960 AND 2030)
  AND EXISTS (FROM years)
"""


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with a quality gate before each layer is overwritten, and return the status of each layer."""
    lake = LakeConfig.scratch(spark)
    try:
        refresh.gated_refresh(Tables(spark, data_dir)["bronze_records"], lake)
    except QualityError as error:
        log.info("%s", error)
    return refresh.read_status(spark, lake)


GATED_REFRESH_SQL = f"""
WITH {sql.SILVER},
sizes AS (
    SELECT (SELECT count(*) FROM bronze_records) AS raw, count(*) AS cleaned,
           count(*) FILTER (country_id IS NULL OR indicator_id IS NULL OR year NOT BETWEEN 1960 AND 2030) AS bad,
           count(DISTINCT (country_id, indicator_id, year)) FILTER (year IS NOT NULL) + count(*) - count(year) AS facts,
           count(year) > 0 AS dated,
           cleaned > 0 AND bad = 0 AS sound
    FROM silver
)
SELECT 'bronze' AS layer, if(raw > 0, 'passed', 'failed') AS status, raw AS row_count, 0::BIGINT AS bad_rows FROM sizes
UNION ALL
SELECT 'silver', if(raw = 0, 'skipped', if(sound, 'passed', 'failed')),
       if(raw > 0, cleaned, NULL), if(raw > 0, bad, NULL)
FROM sizes
UNION ALL
SELECT 'gold', if(sound, if(dated, 'passed', 'failed'), 'skipped'), if(sound, facts, NULL), if(sound, 0, NULL)
FROM sizes
"""


def quarantine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a deduplicated star schema from all valid records, and return its facts.

    If no record is valid, the silver quality gate stops the refresh and the result is empty.
    """
    lake = LakeConfig.scratch(spark)
    columns = [*gold.NATURAL_KEYS, *CELL_KEY, "value", INGESTED_AT_COL]
    try:
        refresh.refresh_with_quarantine(Tables(spark, data_dir)["bronze_records"], lake)
    except QualityError as error:
        log.warning("%s", error)
        return create_local_df(spark, [], _FACT_FIELDS).select(columns)
    return _read_registered_facts(spark, lake).select(columns)


QUARANTINE_REFRESH_SQL = f"""
WITH {sql.SILVER},
kept AS (
    FROM (SELECT country_id AS country_code, indicator_id AS indicator_code, year, value, _ingested_at FROM silver)
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year BETWEEN 1960 AND 2030
    QUALIFY {sql.LATEST_CELL}
)
SELECT dense_rank() OVER (ORDER BY country_code)::INT AS country_id,
       dense_rank() OVER (ORDER BY indicator_code)::INT AS indicator_id,
       dense_rank() OVER (ORDER BY year)::INT AS year_id, *
FROM kept
"""


def _read_registered_facts(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    star = gold.StarSchema(*(spark.table(lake.table(name)) for name in gold.GOLD_NAMES))
    return gold.flatten_star(star, "left").select(
        *(F.col(name).cast(dtype) for name, dtype in _FACT_FIELDS.items())
    )
