"""Check regression fits against dense NumPy solutions and optimality conditions."""

import random

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows, fetch_sql_rows
from yearbook.operators.regression import (
    fit_huber_regression,
    fit_least_squares,
    fit_two_way_fixed_effects,
)
from yearbook.queries import health


def assert_is_huber_optimum(fit, points, threshold=3.0):
    """Assert that the Huber loss has zero gradient at the fit. The loss is convex, so this is a minimum."""
    x, y = np.array(points).T
    residual = y - fit.intercept - fit.slope * x
    clipped_residual = np.clip(residual, -threshold, threshold)
    loss = np.where(
        np.abs(residual) <= threshold,
        residual**2 / 2,
        threshold * (np.abs(residual) - threshold / 2),
    )
    assert fit.pairs == len(points)
    assert fit.mean_loss == pytest.approx(loss.mean(), rel=1e-9, abs=1e-12)
    assert [
        clipped_residual.mean(),
        (clipped_residual * (x - x.mean())).mean(),
    ] == pytest.approx([0, 0], abs=1e-6)


def fit_dummy_variable_slope(rows):
    """Return the slope of a dense regression with a dummy variable for each entity and year."""
    entities, years, x, y = zip(*rows)
    dummies = np.hstack(
        [np.equal.outer(labels, np.unique(labels)) for labels in (entities, years)]
    ).astype(float)
    x_resid, y_resid = (
        values - dummies @ np.linalg.lstsq(dummies, values, rcond=1e-10)[0]
        for values in map(np.array, (x, y))
    )
    return (
        float(x_resid @ y_resid / (x_resid @ x_resid))
        if np.mean(x_resid**2) >= 1e-12
        else None
    )


def fit_dummy_variable_models(groups):
    return [
        (name, len(rows), len({row[0] for row in rows}), fit_dummy_variable_slope(rows))
        for name, rows in groups.items()
    ]


def test_least_squares_handles_collinear_and_constant_features(spark):
    points = [(x, 2 * x, 0.1, 3 * x - 1) for x in np.arange(20.0)]
    df = make_df(spark, "x double, twice double, steady double, y double", points)
    predictions = df.select(
        "y", fit_least_squares(df.repartition(3), ["x", "twice", "steady"], "y")
    ).collect()
    assert [row[1] for row in predictions] == pytest.approx(
        [row.y for row in predictions], abs=1e-9
    )
    assert df.select(fit_least_squares(df.limit(0), ["x"], "y")).first()[0] is None


def test_huber_regression_converges_to_optimum(spark):
    rng = random.Random(5)

    def make_points(size, noise):
        return [
            (x, 40 + 5 * x + noise()) for x in (rng.uniform(2, 9) for _ in range(size))
        ]

    groups = {
        "slips": [
            (x, y * rng.choice((1,) * 12 + (10, 0, -1)))
            for x, y in make_points(300, lambda: rng.gauss(0, 2))
        ],
        "wild": make_points(60, lambda: rng.gauss(0, 5000)),
        "one far off": [*make_points(40, lambda: rng.gauss(0, 1)), (3.0, 1e9)],
        "exact": make_points(30, lambda: 0),
        "none inside": [(float(x % 2), 100.0 * (-1) ** (x // 2)) for x in range(40)],
    }
    excluded_groups = {
        "few": make_points(29, rng.random),
        "upright": [(0.1, float(y)) for y in range(40)],
    }
    rows = [
        (name, *point)
        for name, points in (groups | excluded_groups).items()
        for point in points
    ]
    fits = fit_huber_regression(
        make_df(spark, "name string, a double, b double", rows),
        "name",
        "a",
        "b",
        3.0,
        30,
    ).collect()
    assert {fit.name for fit in fits} == set(groups)
    for fit in fits:
        assert_is_huber_optimum(fit, groups[fit.name])


def test_two_way_slope_matches_dummy_variables(spark):
    rng = random.Random(6)

    def make_observations(entity, years):
        x_by_year = {year: rng.random() for year in years}
        return [
            (entity, year, x, entity - 0.4 * x + year / 9 + rng.gauss(0, 0.1))
            for year, x in x_by_year.items()
        ]

    def sample_years():
        return rng.sample(range(10), rng.randint(1, 9))

    groups = {
        "unbalanced": [
            row
            for entity in range(25)
            for row in make_observations(entity, sample_years())
        ],
        "disconnected": [
            row
            for entity in range(8)
            for row in make_observations(
                entity, range(4) if entity % 2 else range(6, 9)
            )
        ],
        "explained": [
            (entity, year, 7 * entity + year**2 / 3, rng.random())
            for entity in range(5)
            for year in range(entity, 9)
        ],
        "one entity": make_observations(1, range(10)),
        "one row": make_observations(1, [3]),
    }
    rows = [
        (name, *row) for name, observations in groups.items() for row in observations
    ]
    panel_df = make_df(
        spark, "name string, entity int, year int, a double, b double", rows
    )
    expected = fit_dummy_variable_models(groups)
    assert_same_rows(
        fit_two_way_fixed_effects(
            panel_df, "name", "entity", range(10), "a", "b"
        ).collect(),
        expected,
    )
    assert [row[3] is None for row in expected] == [False, False, True, True, True]


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


def load_rows_by_income_group(columns, condition, data_dir):
    groups = {}
    for row in fetch_sql_rows(
        f"WITH {health.PANEL} SELECT income_group, {columns} FROM classed WHERE {condition}",
        data_dir,
    ):
        group, *values = row.values()
        groups.setdefault(group, []).append(values)
    return groups


def test_spending_fixed_effects(spark, data_dir):
    columns = "country_code, year, ln(health_spending), ln(child_mortality)"
    groups = load_rows_by_income_group(
        columns, "health_spending > 0 AND child_mortality > 0", data_dir
    )
    expected = fit_dummy_variable_models(groups)
    assert_same_rows(health.spending_fixed_effects(spark, data_dir).collect(), expected)


def test_robust_spending_fit(spark, data_dir):
    columns = "ln(health_spending), life_expectancy"
    groups = load_rows_by_income_group(
        columns, "health_spending > 0 AND life_expectancy IS NOT NULL", data_dir
    )
    fits = health.robust_spending_fit(spark, data_dir).collect()
    assert {fit.income_group for fit in fits} == {
        name for name, points in groups.items() if len(points) >= 30
    }
    for fit in fits:
        assert_is_huber_optimum(fit, groups[fit.income_group])
