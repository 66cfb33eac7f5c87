"""Queries for the health dashboard that compare spending with outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans import health
from yearbook.queries import sql
from yearbook.queries.tables import Tables
from yearbook.schemas import PANEL_COLUMNS

_PANEL_VALUES = ", ".join(
    f"max(value) FILTER (indicator_code = '{code}') AS {name}"
    for name, code in PANEL_COLUMNS.items()
)

PANEL = f"""{sql.CELLS},
panel AS (
    SELECT country_code, year, {_PANEL_VALUES}
    FROM cells WHERE indicator_code IN {tuple(PANEL_COLUMNS.values())} GROUP BY country_code, year
),
classed AS (FROM panel JOIN country_lookup USING (country_code) WHERE income_group IS NOT NULL),
outcomes AS (
    SELECT country_code, year, indicator_code AS outcome_code, value AS y
    FROM reported WHERE indicator_code IN ('HL.LIFE.YEARS', 'HL.MORT.CHILD', 'HL.MORT.INFANT')
)"""


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the eight main indicators into columns, with one row per country and year."""
    return health.indicator_panel(Tables(spark, data_dir).cells())


INDICATOR_PANEL_SQL = f"WITH {PANEL} SELECT * FROM panel"


def indicator_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress life expectancy and mortality on health spending within each income group."""
    tables = Tables(spark, data_dir)
    return health.spending_relationship(tables.values(), tables["country_lookup"])


INDICATOR_RELATIONSHIP_SQL = f"""
WITH {PANEL}
SELECT income_group, outcome_code, count(*) AS pairs,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope, avg(y) - slope * avg(x) AS intercept,
       {sql.pearson("x", "y")} AS correlation, correlation * correlation AS r_squared
FROM (SELECT *, health_spending AS x FROM classed) JOIN outcomes USING (country_code, year)
WHERE x IS NOT NULL GROUP BY income_group, outcome_code
"""


def lagged_spending_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate health outcomes with log spending lagged by up to ten years, per income group."""
    tables = Tables(spark, data_dir)
    return health.lagged_correlation(tables.values(), tables["country_lookup"])


LAGGED_SPENDING_CORRELATION_SQL = f"""
WITH {PANEL},
spent AS (
    SELECT country_code, income_group, year AS spent_in, ln(health_spending) AS x FROM classed WHERE health_spending > 0
)
SELECT income_group, outcome_code, year - spent_in AS lag_years, count(*) AS pairs,
       {sql.pearson("x", "y")} AS correlation
FROM spent JOIN outcomes USING (country_code) WHERE year - spent_in BETWEEN 0 AND 10
GROUP BY income_group, outcome_code, lag_years
"""


def spending_quintile_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean outcomes for low- and middle-income countries by year and health spending quintile."""
    tables = Tables(spark, data_dir)
    return health.quintile_outcomes(tables.values(), tables["country_lookup"])


SPENDING_QUINTILE_OUTCOMES_SQL = f"""
WITH {PANEL},
ranked AS (
    SELECT *, 5 * (row_number() OVER (PARTITION BY year ORDER BY health_spending, country_code) - 1)
              // count(*) OVER (PARTITION BY year) + 1 AS fifth
    FROM classed WHERE health_spending IS NOT NULL AND income_group IN {health.LOW_AND_MIDDLE_INCOME}
)
SELECT year, fifth::INT AS quintile, count(*) AS countries, min(health_spending) AS min_spending,
       max(health_spending) AS max_spending, avg(life_expectancy) AS life_expectancy,
       avg(child_mortality) AS child_mortality, avg(infant_mortality) AS infant_mortality
FROM ranked GROUP BY year, fifth
"""


def spending_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals of life expectancy regressed on log spending for low- and middle-income countries."""
    tables = Tables(spark, data_dir)
    return health.spending_efficiency(tables.values(), tables["country_lookup"])


SPENDING_EFFICIENCY_SQL = f"""
WITH {PANEL},
pairs AS (
    SELECT country_code, year, health_spending AS spending, life_expectancy, ln(health_spending) AS x FROM classed
    WHERE health_spending > 0 AND life_expectancy IS NOT NULL AND income_group IN {health.LOW_AND_MIDDLE_INCOME}
),
lines AS (
    SELECT year, regr_intercept(life_expectancy, x) AS a, regr_slope(life_expectancy, x) AS b
    FROM pairs GROUP BY year HAVING min(x) < max(x)
)
SELECT country_code, year, spending, life_expectancy, a + b * x AS expected, life_expectancy - expected AS residual
FROM pairs LEFT JOIN lines USING (year)
"""


def spending_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of child mortality to spending with country and year fixed effects."""
    tables = Tables(spark, data_dir)
    return health.mortality_elasticity(tables.values(), tables["country_lookup"])


def robust_spending_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress life expectancy on log spending per income group, using a loss that is robust to outliers."""
    tables = Tables(spark, data_dir)
    return health.robust_spending_fit(tables.values(), tables["country_lookup"])
