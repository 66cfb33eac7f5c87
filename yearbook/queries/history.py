"""Queries that track data changes across ingestion runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans import history
from yearbook.queries import sql
from yearbook.queries.tables import Tables
from yearbook.sources.scratch import new_scratch_path


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each folder's consecutive snapshots, labeling changes as added, removed, filled, withdrawn or revised."""
    return history.snapshot_changes(Tables(spark, data_dir)["bronze_records"])


SNAPSHOT_CHANGES_SQL = """
WITH steps AS (
    SELECT folder_code, _ingested_at AS later,
           lag(_ingested_at) OVER (PARTITION BY folder_code ORDER BY _ingested_at) AS earlier
    FROM (SELECT DISTINCT folder_code, _ingested_at FROM bronze_records) QUALIFY earlier IS NOT NULL
),
seen AS (
    SELECT folder_code AS folder, _ingested_at AS stamp, country.id AS country_code, date,
           max(value) FILTER (isfinite(value)) AS value
    FROM bronze_records WHERE country.id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
olds AS (FROM steps JOIN seen ON folder = folder_code AND stamp = earlier),
news AS (FROM steps JOIN seen ON folder = folder_code AND stamp = later)
SELECT folder_code, later AS _ingested_at, country_code, date, earlier AS previous_ingested_at,
       CASE WHEN olds.stamp IS NULL THEN 'added' WHEN news.stamp IS NULL THEN 'removed'
            WHEN olds.value IS NULL THEN 'filled' WHEN news.value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       olds.value AS old_value, news.value AS new_value
FROM olds FULL JOIN news USING (folder_code, later, earlier, country_code, date)
WHERE olds.stamp IS NULL OR news.stamp IS NULL OR olds.value IS DISTINCT FROM news.value
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each observation's value, with validity intervals."""
    return history.revision_history(Tables(spark, data_dir)["bronze_records"])


def _scd2_history_sql(source: str, key: str, value: str) -> str:
    return f"""
sightings AS (
    SELECT *, (row_number() OVER in_time = 1 OR held IS DISTINCT FROM lag(held) OVER in_time)::INT AS starts
    FROM (SELECT {key}, _ingested_at, max({value}) AS held FROM {source} GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY {key} ORDER BY _ingested_at)
),
versions AS (
    SELECT {key}, version, max(held) AS {value}, min(_ingested_at) AS valid_from, count(*)::INT AS times_seen
    FROM (SELECT *, sum(starts) OVER (PARTITION BY {key} ORDER BY _ingested_at)::INT AS version FROM sightings)
    GROUP BY {key}, version
),
history AS (
    SELECT * EXCLUDE (times_seen), lead(valid_from) OVER (PARTITION BY {key} ORDER BY version) AS valid_to, times_seen
    FROM versions
)"""


REVISION_HISTORY_SQL = f"""
WITH {sql.CELLS}, {_scd2_history_sql("deliveries", "country_code, indicator_code, year", "value")} SELECT * FROM history
"""


def country_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each country's name, with validity intervals."""
    return history.country_name_history(Tables(spark, data_dir)["bronze_records"])


COUNTRY_NAME_HISTORY_SQL = f"""
WITH names AS (
    SELECT country.id AS country_code, country.value AS country_name, _ingested_at
    FROM bronze_records WHERE country.id IS NOT NULL
), {_scd2_history_sql("names", "country_code", "country_name")}
SELECT * EXCLUDE (times_seen) FROM history
"""


def observations_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the observations at the end of each month that had a run."""
    return history.observations_as_of(Tables(spark, data_dir)["bronze_records"])


OBSERVATIONS_AS_OF_SQL = f"""
WITH {sql.CELLS}
SELECT as_of, country_code, indicator_code, year, value, _ingested_at
FROM (SELECT DISTINCT last_day(run_date) AS as_of FROM bronze_records) JOIN deliveries ON run_date <= as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, country_code, indicator_code, year ORDER BY _ingested_at DESC, value DESC NULLS LAST) = 1
"""


def linked_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country codes into connected components by shared ISO3 code to detect recoded countries."""
    return history.linked_country_codes(Tables(spark, data_dir)["bronze_records"])


LINKED_COUNTRY_CODES_SQL = """
WITH RECURSIVE codes AS (
    SELECT DISTINCT country.id AS code, nullif(countryiso3code, '') AS second
    FROM bronze_records WHERE country.id IS NOT NULL
),
links AS (SELECT DISTINCT a.code AS here, b.code AS there FROM codes a JOIN codes b USING (second)),
reach(origin, code) AS (
    SELECT DISTINCT code, code FROM codes UNION SELECT origin, there FROM reach JOIN links ON code = here
)
SELECT origin AS country_code, min(code) AS group_code, count(*) AS group_size FROM reach GROUP BY origin
"""


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct country and observation counts per folder and run date.

    A small summary is persisted per folder and day, and the cumulative counts use only those summaries.
    """
    summary_path = new_scratch_path(spark, "coverage")
    history.write_coverage_summary(
        Tables(spark, data_dir)["bronze_records"], summary_path
    )
    return history.read_cumulative_coverage(spark, summary_path)
