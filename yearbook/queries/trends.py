"""Time series queries per country and indicator, based on the latest value of each cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.functions.scalars import decade
from yearbook.operators import series
from yearbook.operators.correlation import pairwise_correlations
from yearbook.operators.sketches import approximate_quantiles
from yearbook.queries import sql
from yearbook.queries.tables import Tables
from yearbook.schemas import FIRST_YEAR, LAST_YEAR, SERIES_KEY

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
MIN_CORRELATED_PAIRS = 30

_SERIES_JOIN_CONDITION = "other.country_code = cell.country_code AND other.indicator_code = cell.indicator_code"


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value with its change from the year before."""
    return series.year_over_year(Tables(spark, data_dir).values(), SERIES_KEY)


YEAR_OVER_YEAR_SQL = f"""
WITH {sql.CELLS}
SELECT cell.*, other.value AS previous_value, cell.value - other.value AS change,
       change / nullif(abs(other.value), 0) AS change_ratio
FROM reported cell LEFT JOIN reported other ON {_SERIES_JOIN_CONDITION} AND other.year = cell.year - 1
"""


def long_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change in each series from its first to its last reported year."""
    return series.long_run_trend(Tables(spark, data_dir).values(), SERIES_KEY)


LONG_RUN_TREND_SQL = f"""
WITH {sql.CELLS},
ends AS (
    SELECT country_code, indicator_code, count(*)::INT AS years_observed,
           min(year) AS first_year, max(year) AS last_year,
           arg_min(value, year) AS first_value, arg_max(value, year) AS last_value,
           CASE WHEN count(*) > 1 THEN regr_slope(value, year) END AS slope
    FROM reported GROUP BY country_code, indicator_code
)
SELECT * EXCLUDE (slope), last_value - first_value AS change,
       CASE WHEN first_value > 0 AND last_value > 0 AND last_year > first_year
            THEN pow(last_value / first_value, 1 / (last_year - first_year)) - 1 END AS annual_growth, slope
FROM ends
"""


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value with its trailing average over five calendar years, including its own."""
    return series.moving_average(Tables(spark, data_dir).values(), SERIES_KEY)


MOVING_AVERAGE_SQL = f"""
WITH {sql.CELLS}
SELECT cell.*, count(*)::INT AS years_used, CASE WHEN count(*) >= 3 THEN avg(other.value) END AS moving_mean
FROM reported cell JOIN reported other ON {_SERIES_JOIN_CONDITION} AND cell.year - other.year BETWEEN 0 AND 4
GROUP BY cell.country_code, cell.indicator_code, cell.year, cell.value
"""


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to both adjacent years, which are typical of unit, zero and sign errors."""
    return series.value_spikes(Tables(spark, data_dir).values(), SERIES_KEY)


VALUE_SPIKES_SQL = f"""
WITH {sql.CELLS},
judged AS (
    SELECT cell.*, max(other.value) FILTER (other.year < cell.year) AS previous_value,
           max(other.value) FILTER (other.year > cell.year) AS next_value,
           CASE WHEN cell.value > 5 * max(other.value) THEN 'up'
                WHEN 5 * cell.value < min(other.value) THEN 'down' END AS direction
    FROM reported cell JOIN reported other ON {_SERIES_JOIN_CONDITION} AND abs(other.year - cell.year) = 1 AND other.value > 0
    GROUP BY cell.country_code, cell.indicator_code, cell.year, cell.value HAVING count(*) = 2
)
SELECT * FROM judged WHERE direction IS NOT NULL
"""


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing years in each series by linear interpolation between reported values."""
    return series.interpolate_missing_years(
        Tables(spark, data_dir).values(), SERIES_KEY
    )


FILL_SERIES_GAPS_SQL = f"""
WITH {sql.CELLS},
calendar AS (
    SELECT country_code, indicator_code, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM reported GROUP BY country_code, indicator_code
)
SELECT cell.*,
       CASE WHEN earlier.year = cell.year THEN earlier.value
            ELSE earlier.value
                 + (later.value - earlier.value) * (cell.year - earlier.year) / (later.year - earlier.year)
       END AS value, earlier.year < cell.year AS is_filled
FROM calendar cell
ASOF JOIN reported earlier ON {_SERIES_JOIN_CONDITION.replace("other", "earlier")} AND cell.year >= earlier.year
ASOF JOIN reported later ON {_SERIES_JOIN_CONDITION.replace("other", "later")} AND cell.year <= later.year
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range of consecutive years in which a series has no value."""
    return series.series_gaps(
        Tables(spark, data_dir).cells(), SERIES_KEY, FIRST_YEAR, LAST_YEAR
    )


SERIES_GAPS_SQL = f"""
WITH {sql.CELLS},
calendar AS (
    SELECT *, unnest(generate_series(1990, 2024))::INT AS year
    FROM (SELECT DISTINCT country_code, indicator_code FROM cells)
),
missing AS (
    SELECT *, year - row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS stretch
    FROM calendar LEFT JOIN cells USING (country_code, indicator_code, year) WHERE value IS NULL
)
SELECT country_code, indicator_code, min(year) AS gap_start, max(year) AS gap_end, count(*)::INT AS gap_years,
       count(_ingested_at)::INT AS null_years,
       CASE WHEN count(*) = 35 THEN 'whole' WHEN gap_start = 1990 THEN 'leading'
            WHEN gap_end = 2024 THEN 'trailing' ELSE 'inner' END AS kind
FROM missing GROUP BY country_code, indicator_code, stretch
"""


def latest_available_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent value of each series and its lag behind the indicator's latest reported year."""
    return series.latest_available(
        Tables(spark, data_dir).cells(), SERIES_KEY, ["indicator_code"]
    )


LATEST_AVAILABLE_VALUE_SQL = f"""
WITH {sql.CELLS},
latest AS (FROM reported QUALIFY year = max(year) OVER (PARTITION BY country_code, indicator_code))
SELECT *, max(year) OVER (PARTITION BY indicator_code) - year AS years_behind
FROM (SELECT DISTINCT country_code, indicator_code FROM cells) LEFT JOIN latest USING (country_code, indicator_code)
"""


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each indicator pair with enough country-years in common."""
    values = Tables(spark, data_dir).values()
    correlations = pairwise_correlations(
        values,
        ["country_code", "year"],
        "indicator_code",
        "value",
        MIN_CORRELATED_PAIRS,
    )
    return correlations.withColumnsRenamed(
        {"variable_a": "indicator_a", "variable_b": "indicator_b"}
    )


INDICATOR_CORRELATIONS_SQL = f"""
WITH {sql.CELLS}
SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b, count(*) AS pairs,
       {sql.pearson("a.value", "b.value")} AS correlation
FROM reported a JOIN reported b USING (country_code, year) WHERE a.indicator_code < b.indicator_code
GROUP BY a.indicator_code, b.indicator_code HAVING count(*) >= {MIN_CORRELATED_PAIRS}
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each indicator's values per decade."""
    values = Tables(spark, data_dir).values().withColumn("decade", decade("year"))
    quantiles_df = approximate_quantiles(
        values, ["indicator_code", "decade"], "value", QUANTILES
    )
    return quantiles_df.withColumnRenamed("count", "cell_count")
