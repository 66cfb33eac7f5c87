"""Machine learning queries: nearest neighbors, clustering, classification, regression and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans import models
from yearbook.queries import sql
from yearbook.queries.tables import Tables

_PROFILE_MEANS = ", ".join(
    f"avg(ln(value)) FILTER (indicator_code = '{code}') AS {name}"
    for name, code in models.PROFILE.items()
)

PROFILES = f"""{sql.CELLS},
profiles AS (
    FROM (SELECT country_code, {_PROFILE_MEANS} FROM reported WHERE year >= 2015 AND value > 0 GROUP BY country_code)
    WHERE COLUMNS(*) IS NOT NULL
)"""


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbors by economic output, health spending and child mortality."""
    return models.nearest_peers(
        models.build_country_profiles(Tables(spark, data_dir).values())
    )


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign countries to five development clusters by economic output, health spending and child mortality."""
    return models.assign_peer_clusters(
        models.build_country_profiles(Tables(spark, data_dir).values())
    )


def income_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's income group, using the other countries' groups as training labels."""
    tables = Tables(spark, data_dir)
    return models.classify_income(
        models.build_country_profiles(tables.values()), tables["country_lookup"]
    )


def life_expectancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted life expectancy from 2018 onward, using a model trained on earlier years."""
    return models.predict_life_expectancy(Tables(spark, data_dir).values())


def population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's population for 2020 to 2024 from its history, alongside the actual values."""
    return models.forecast_population(Tables(spark, data_dir).values())


POPULATION_FORECAST_SQL = f"""
WITH {sql.CELLS},
heads AS (FROM reported WHERE indicator_code = 'DM.POP.HEADS' AND value > 0),
trends AS (
    SELECT country_code, regr_intercept(ln(value), year - 2019) AS level, regr_slope(ln(value), year) AS growth
    FROM heads WHERE year <= 2019 GROUP BY country_code HAVING count(*) >= 8
)
SELECT country_code, year, value AS actual, exp(level + growth * (year - 2019)) AS forecast
FROM (SELECT *, unnest(generate_series(2020, 2024))::INT AS year FROM trends) LEFT JOIN heads USING (country_code, year)
"""


def impute_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the poverty rate for each country and year that has no measurement usable for training."""
    return models.impute_poverty(Tables(spark, data_dir).values())
