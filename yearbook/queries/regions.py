"""Queries for the development-trends dashboard, which compares countries with their regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans import regions
from yearbook.queries import sql
from yearbook.queries.tables import Tables

_CELLS_WITH_REGION = f"{sql.CELLS}, placed AS (FROM reported JOIN country_lookup USING (country_code) WHERE region IS NOT NULL)"


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country with the other countries in its region, for every indicator and year."""
    tables = Tables(spark, data_dir)
    return regions.peer_comparison(tables.values(), tables["country_lookup"])


PEER_COMPARISON_SQL = f"""
WITH {_CELLS_WITH_REGION}
SELECT country_code, indicator_code, year, region, value, count(*) OVER peers AS peer_count,
       avg(value) OVER peers AS peer_mean, value - peer_mean AS gap,
       rank() OVER (PARTITION BY region, indicator_code, year ORDER BY value DESC)::INT AS region_rank
FROM placed
WINDOW peers AS (
    PARTITION BY region, indicator_code, year
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""


def regional_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate output per capita, life expectancy, education spending and poverty by region and year."""
    tables = Tables(spark, data_dir)
    return regions.regional_trends(tables.values(), tables["country_lookup"])


REGIONAL_TRENDS_SQL = f"""
WITH {_CELLS_WITH_REGION},
weights AS (
    SELECT country_code, year, value AS weight FROM reported WHERE indicator_code = 'DM.POP.HEADS' AND value > 0
)
SELECT region, indicator_code, year, count(*) AS countries, avg(value) AS mean_value, median(value) AS median_value,
       sum(weight) AS population, sum(weight * value) / sum(weight) AS weighted_mean
FROM placed LEFT JOIN weights USING (country_code, year)
WHERE indicator_code IN ('EC.OUT.PERHEAD', 'HL.LIFE.YEARS', 'ED.SPEND.SHARE', 'EC.POOR.SHARE')
GROUP BY region, indicator_code, year
"""


def decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each indicator by decade at three levels: income group within region, region and overall."""
    tables = Tables(spark, data_dir)
    return regions.decade_rollup(tables.values(), tables["country_lookup"])


DECADE_ROLLUP_SQL = f"""
WITH {_CELLS_WITH_REGION}
SELECT indicator_code, decade, ['income_group', 'region', '', 'all'][grouping(region, class) + 1] AS level,
       coalesce(region, '*') AS region, coalesce(class, '*') AS income_group, count(*) AS cell_count,
       count(DISTINCT country_code) AS countries,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, year // 10 * 10 AS decade, coalesce(income_group, 'unclassified') AS class FROM placed)
GROUP BY indicator_code, decade, ROLLUP (region, class)
"""


def top_improvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five countries per region that improved most in each health outcome from 1990 to 2020."""
    tables = Tables(spark, data_dir)
    return regions.top_improvers(tables.values(), tables["country_lookup"])


TOP_IMPROVERS_SQL = f"""
WITH {_CELLS_WITH_REGION},
changes AS (
    SELECT a.region, indicator_code, country_code, a.value AS start_value, b.value AS end_value,
           if(indicator_code = 'HL.LIFE.YEARS', b.value - a.value, a.value - b.value) AS improvement
    FROM placed a JOIN placed b USING (country_code, indicator_code)
    WHERE a.year = 1990 AND b.year = 2020 AND indicator_code IN ('HL.LIFE.YEARS', 'HL.MORT.CHILD', 'HL.MORT.INFANT')
)
SELECT region, indicator_code,
       row_number() OVER (PARTITION BY region, indicator_code ORDER BY improvement DESC, country_code)::INT AS position,
       country_code, start_value, end_value, improvement
FROM changes QUALIFY position <= 5
"""
