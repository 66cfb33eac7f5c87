"""Check connected components, nearest neighbours and correlations against brute-force results."""

import itertools
import random

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows
from yearbook.operators import correlation, neighbours
from yearbook.operators.components import connected_components


def brute_force_components(edges):
    components = {node: {node} for node, _ in edges if node is not None}
    first_node_by_link = {}
    for node, link in edges:
        if node is not None and link is not None:
            merged = (
                components[node] | components[first_node_by_link.setdefault(link, node)]
            )
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(1)
    nodes = [f"m{number:03d}" for number in rng.sample(range(1000), 400)]
    chain_edges = [
        (node, f"link{position + step}")
        for position, node in enumerate(nodes[:150])
        for step in (0, 1)
    ]
    hub_edges = [(node, "hub") for node in nodes[150:300]]
    random_edges = [
        (rng.choice(nodes[300:]), f"t{rng.randrange(70)}") for _ in range(110)
    ]
    edges = [
        *chain_edges,
        *hub_edges,
        *hub_edges,
        *random_edges,
        (None, "hub"),
        (None, "link0"),
        ("", None),
        ("unlinked", None),
    ]
    components_df = connected_components(
        make_df(spark, "code string, link string", edges), "code", "link"
    )
    assert collect_sorted_rows(components_df) == brute_force_components(edges)


def make_point_clouds():
    rng = random.Random(2)

    def make_cluster(size, centre, stddev):
        return [tuple(rng.gauss(centre, stddev) for _ in range(3)) for _ in range(size)]

    return {
        "uneven": [
            *make_cluster(150, 5, 1),
            *make_cluster(80, -3, 1e-9),
            *make_cluster(3, 600, 50),
            *[(1.0, 1.0, 1.0)] * 120,
        ],
        "lattice": [
            tuple(map(float, point))
            for point in itertools.product(range(-2, 3), repeat=3)
        ],
        "one place": [(0.0, -0.0, 0.0), (0.0, 0.0, 0.0)] * 5,
        "too few": make_cluster(3, 0, 1),
        "alone": make_cluster(1, 0, 1),
    }


@pytest.mark.parametrize("shape", make_point_clouds())
def test_nearest_neighbours_are_exact(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 50)
    points = {
        f"p{number:03d}": point
        for number, point in enumerate(make_point_clouds()[shape])
    }
    points_df = make_df(
        spark,
        "name string, x double, y double, z double",
        [(name, *coords) for name, coords in points.items()],
    )
    expected = []
    for name, coords in points.items():
        distances = (
            (float(np.sqrt((np.subtract(coords, other_coords) ** 2).sum())), other)
            for other, other_coords in points.items()
        )
        nearest = sorted(pair for pair in distances if pair[1] != name)[:5]
        expected += [
            (name, rank, other, distance)
            for rank, (distance, other) in enumerate(nearest, 1)
        ]
    assert_same_rows(
        neighbours.nearest_neighbours(points_df, "name", ["x", "y", "z"], 5).collect(),
        expected,
    )


def test_nearest_neighbours_bounds_join_skew_for_dense_cluster_with_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 50)
    cluster = np.random.default_rng(0).normal(0.5, 1e-6, (1000, 2)).tolist()
    points_df = make_df(
        spark,
        "name int, x double, y double",
        [(index, *xy) for index, xy in enumerate([*cluster, (1e6, 1e6)])],
    )
    original_join = type(points_df).join
    max_rows_per_key = []

    def instrumented_join(left, right, on=None, how=None):
        if "other" in right.columns:
            max_rows_per_key.append(
                right.groupBy(on).count().agg({"count": "max"}).first()[0]
            )
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(points_df), "join", instrumented_join)
    assert (
        neighbours.nearest_neighbours(points_df, "name", ["x", "y"], 5).count()
        == 5 * 1001
    )
    assert max_rows_per_key and max(max_rows_per_key) < 100


@pytest.mark.parametrize("block", [3, 256])
def test_correlations_use_pairwise_complete_observations(spark, monkeypatch, block):
    monkeypatch.setattr(correlation, "BLOCK_VARIABLES", block)
    monkeypatch.setattr(correlation, "SHARD_VALUES", 40)
    rng = random.Random(4)
    variables = {
        f"v{number}": {
            unit: unit * number + rng.gauss(0, 40)
            for unit in rng.sample(range(90), 30 + 8 * number)
        }
        for number in range(7)
    }
    variables["far off"] = {unit: 1e9 + unit / 8 for unit in range(60)}
    variables["early"] = {unit: float(unit % 7) for unit in range(40)}
    variables["steady early on"] = {
        unit: 0.1 if unit < 40 else rng.random() for unit in range(90)
    }
    variables["rare"] = {0: 1.0, 1: 2.0}
    rows = [
        (str(unit), name, value)
        for name, values in variables.items()
        for unit, value in values.items()
    ]
    expected = []
    for a, b in itertools.combinations(sorted(variables), 2):
        shared_units = sorted(variables[a].keys() & variables[b].keys())
        x, y = ([variables[name][unit] for unit in shared_units] for name in (a, b))
        if len(shared_units) >= 20:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(shared_units),
                    float(np.corrcoef(x, y)[0, 1]) if has_variance else None,
                )
            )
    long_df = make_df(spark, "unit string, name string, amount double", rows)
    assert_same_rows(
        correlation.pairwise_correlations(
            long_df, ["unit"], "name", "amount", 20
        ).collect(),
        expected,
    )
    assert ("early", "steady early on", 40, None) in expected
