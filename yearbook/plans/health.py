"""Analyses of health spending versus health outcomes, using the income groups in the country lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.statistics import correlation, intercept, slope
from yearbook.operators.ranking import rank_in_group
from yearbook.operators.regression import (
    fit_huber_regression,
    fit_two_way_fixed_effects,
    add_yearly_residuals,
)
from yearbook.operators.rows import filter_not_null
from yearbook.operators.series import pivot_to_panel
from yearbook.schemas import FIRST_YEAR, LAST_YEAR, PANEL_COLUMNS
from yearbook.sources.scratch import staged

OUTCOMES = ("life_expectancy", "child_mortality", "infant_mortality")
LOW_AND_MIDDLE_INCOME = ("low", "lower_middle", "upper_middle")


def indicator_panel(
    cells: DataFrame, columns: Sequence[str] = tuple(PANEL_COLUMNS)
) -> DataFrame:
    """Pivot to one row per country and year that has a cell for any of ``columns``, even if its value is null."""
    indicator_codes = {name: PANEL_COLUMNS[name] for name in columns}
    return pivot_to_panel(
        cells, ["country_code", "year"], "indicator_code", indicator_codes
    )


def spending_relationship(cells: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Fit a linear regression of each outcome on spending per income group, and report goodness of fit."""
    pairs = _spending_outcome_panel(OUTCOMES, cells, country_lookup).select(
        "income_group", "health_spending", _explode_outcomes()
    )
    x, y = "health_spending", "outcome"
    fitted = (
        filter_not_null(pairs, x, y)
        .groupBy("income_group", "outcome_code")
        .agg(
            F.count("*").alias("pairs"),
            slope(x, y).alias("slope"),
            intercept(x, y).alias("intercept"),
            correlation(x, y).alias("correlation"),
        )
    )
    return fitted.withColumn("r_squared", F.col("correlation") ** 2)


def lagged_correlation(
    cells: DataFrame, country_lookup: DataFrame, max_lag: int = 10
) -> DataFrame:
    """Correlate each outcome with lagged log spending, per income group and lag in years."""
    lookback_window = (
        Window.partitionBy("country_code").orderBy("year").rangeBetween(-max_lag, 0)
    )
    spending_struct = F.struct(
        F.col("year").alias("spent_in"), F.ln("health_spending").alias("log_spending")
    )
    spending_history = F.collect_list(
        F.when(F.col("health_spending") > 0, spending_struct)
    ).over(lookback_window)
    outcomes = (
        _spending_outcome_panel(OUTCOMES, cells, country_lookup)
        .withColumn("history", spending_history)
        .select("income_group", "year", "history", _explode_outcomes())
    )
    return (
        filter_not_null(outcomes, "outcome")
        .select("income_group", "year", "outcome_code", "outcome", F.inline("history"))
        .groupBy(
            "income_group",
            "outcome_code",
            (F.col("year") - F.col("spent_in")).alias("lag_years"),
        )
        .agg(
            F.count("*").alias("pairs"),
            correlation("log_spending", "outcome").alias("correlation"),
        )
    )


def quintile_outcomes(cells: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Return the mean outcomes of low- and middle-income countries per year and health spending quintile."""
    panel = filter_not_null(
        _spending_outcome_panel(
            OUTCOMES, cells, _filter_low_and_middle_income(country_lookup)
        ),
        "health_spending",
    )
    ranked = rank_in_group(staged(panel), ["year"], ["health_spending", "country_code"])
    quintile = (F.floor(5 * (F.col("rank") - 1) / F.col("group_size")) + 1).cast("int")
    return ranked.groupBy("year", quintile.alias("quintile")).agg(
        F.count("*").alias("countries"),
        F.min("health_spending").alias("min_spending"),
        F.max("health_spending").alias("max_spending"),
        *(F.avg(outcome).alias(outcome) for outcome in OUTCOMES),
    )


def spending_efficiency(cells: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Return the residuals of yearly fits of life expectancy on log spending for low- and middle-income countries."""
    pairs = _life_expectancy_spending_pairs(
        cells, _filter_low_and_middle_income(country_lookup)
    ).drop("income_group")
    return add_yearly_residuals(pairs, "log_spending", "life_expectancy").select(
        "country_code",
        "year",
        F.col("health_spending").alias("spending"),
        "life_expectancy",
        "expected",
        "residual",
    )


def mortality_elasticity(cells: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Estimate the within-country elasticity of child mortality with respect to spending, per income group.

    Uses a log-log regression with country and year fixed effects.
    """
    log_panel = _spending_outcome_panel(
        ["child_mortality"], cells, country_lookup
    ).withColumns({"x": F.ln("health_spending"), "y": F.ln("child_mortality")})
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    fitted = fit_two_way_fixed_effects(
        filter_not_null(log_panel, "x", "y"),
        "income_group",
        "country_code",
        years,
        "x",
        "y",
    )
    return fitted.withColumnsRenamed({"entities": "countries", "slope": "elasticity"})


def robust_spending_fit(
    cells: DataFrame,
    country_lookup: DataFrame,
    threshold: float = 3.0,
    min_pairs: int = 30,
) -> DataFrame:
    """Fit a Huber regression of life expectancy on log spending per income group, limiting the influence of outliers."""
    pairs = _life_expectancy_spending_pairs(cells, country_lookup)
    return fit_huber_regression(
        pairs, "income_group", "log_spending", "life_expectancy", threshold, min_pairs
    )


def _spending_outcome_panel(
    outcomes: Sequence[str], cells: DataFrame, country_lookup: DataFrame
) -> DataFrame:
    income_groups = filter_not_null(country_lookup, "income_group").select(
        "country_code", "income_group"
    )
    return indicator_panel(cells, ["health_spending", *outcomes]).join(
        income_groups, "country_code"
    )


def _life_expectancy_spending_pairs(
    cells: DataFrame, country_lookup: DataFrame
) -> DataFrame:
    # ln returns null for non-positive values, so the null filter drops those rows too.
    pairs = _spending_outcome_panel(
        ["life_expectancy"], cells, country_lookup
    ).withColumn("log_spending", F.ln("health_spending"))
    return filter_not_null(pairs, "log_spending", "life_expectancy")


def _filter_low_and_middle_income(country_lookup: DataFrame) -> DataFrame:
    return country_lookup.filter(F.col("income_group").isin(*LOW_AND_MIDDLE_INCOME))


def _explode_outcomes() -> Column:
    outcomes_by_code = F.create_map(
        *(
            expr
            for name in OUTCOMES
            for expr in (F.lit(PANEL_COLUMNS[name]), F.col(name))
        )
    )
    return F.explode(outcomes_by_code).alias("outcome_code", "outcome")
