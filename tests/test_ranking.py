import math
import random
import re
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows
from yearbook.operators import ranking
from yearbook.operators.ranking import (
    median_from_ranks,
    rank_in_group,
    add_leave_one_out_sum,
    add_surrogate_key,
    top_n_per_group,
)


@settings(
    max_examples=6,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.sets(st.none() | st.text("aA é\uffee\U0001f600", max_size=3), max_size=60),
    st.integers(1, 5),
)
def test_surrogate_keys_are_consecutive_in_code_point_order(
    spark, many_tasks, codes, num_partitions
):
    df = make_df(spark, "code string", [(code,) for code in codes]).repartition(
        num_partitions
    )
    sorted_codes = sorted(codes, key=lambda code: (code is not None, code))
    assert collect_sorted_rows(add_surrogate_key(df, ["code"], "key")) == list(
        enumerate(sorted_codes, 1)
    )


def test_surrogate_key_assignment_is_distributed_across_tasks(spark, many_tasks):
    keyed_df = add_surrogate_key(
        spark.range(0, 3000, 3), ["id"], "key", start=2**40, data_type="bigint"
    )
    assert collect_sorted_rows(keyed_df) == [(2**40 + i, 3 * i) for i in range(1000)]
    assert (
        keyed_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 300
    )


def test_surrogate_key_overflow_raises(spark, configure):
    configure("spark.sql.ansi.enabled", "false")
    with pytest.raises(OverflowError):
        add_surrogate_key(spark.range(3), ["id"], "key", start=2**31 - 2)


@pytest.fixture(params=[16, ranking.SLICE_ROWS], ids=["sliced", "whole"])
def scores(request, monkeypatch):
    """Return skewed rows: most belong to one group, and most of that group share the same score."""
    monkeypatch.setattr(ranking, "SLICE_ROWS", request.param)
    rng = random.Random(3)
    hot_rows = [
        ("hot", name, rng.choice((0.0, 0.0, 0.0, -0.0, rng.random())))
        for name in range(400)
    ]
    return [
        *hot_rows,
        *((f"g{name % 7}", name, float(rng.randrange(4))) for name in range(40)),
        ("alone", 0, 1.0),
    ]


def test_ranks_match_brute_force_reference(spark, many_tasks, scores):
    df = make_df(spark, "team string, name int, score double", scores)
    ranked_df = rank_in_group(df, ["team"], ["score"], row_key=["name"], summed="score")
    expected = []
    for team, name, score in scores:
        team_scores = [
            other_score for other_team, _, other_score in scores if other_team == team
        ]
        expected.append(
            (
                team,
                name,
                score,
                1 + sum(other_score < score for other_score in team_scores),
                len(team_scores),
                sum(team_scores) - score,
            )
        )
    assert_same_rows(ranked_df.collect(), expected)


@pytest.mark.parametrize(
    "score", ["id", "least(id, 20000)"], ids=["distinct", "mostly tied"]
)
def test_skewed_group_is_ranked_across_multiple_tasks(spark, configure, score):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", 2**62)
    df = spark.range(60_000).selectExpr("'hot' team", "id", f"{score} score")
    ranked_df = rank_in_group(df, ["team"], ["score"], row_key=["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    mismatch_count = F.count_if(
        (F.col("rank") != F.col("score") + 1) | (F.col("group_size") != 60_000)
    )
    task_stats = ranked_df.groupBy("task").agg(F.count("*"), mismatch_count).collect()
    assert sum(row[1] for row in task_stats) == 60_000 and all(
        row[1] < 24_000 and row[2] == 0 for row in task_stats
    )


def test_medians_are_exact(spark, many_tasks, scores):
    df = make_df(spark, "team string, name int, score double", scores)
    ranked_df = rank_in_group(df, ["team"], ["score", "name"])
    teams = {team for team, _, _ in scores}
    expected = [
        (
            team,
            statistics.median(
                score for row_team, _, score in scores if row_team == team
            ),
        )
        for team in teams
    ]
    assert_same_rows(
        ranked_df.groupBy("team").agg(median_from_ranks("score")).collect(), expected
    )


def test_leave_one_out_sum_avoids_catastrophic_cancellation(spark):
    scores_by_team = {
        "up": [1e30, 1.5, 2.0],
        "down": [-1e30, 0.25],
        "both": [1e30, -1e30, 7.0],
        "alone": [4.0],
    }
    scores_by_team |= {
        "steps": [1e300, -1e300, 1e100, -1e100, 3.0, 0.0],
        "tiny": [1.0, 5e-324, -0.0],
    }
    rows = [
        (team, score)
        for team, team_scores in scores_by_team.items()
        for score in team_scores
    ]
    summed_df = add_leave_one_out_sum(
        make_df(spark, "team string, score double", rows), ["team"], "score"
    )
    assert_same_rows(
        summed_df.collect(),
        [
            (team, score, math.fsum([*scores_by_team[team], -score]))
            for team, score in rows
        ],
    )


def test_leave_one_out_sum_does_not_sort_or_shuffle_input_rows(spark):
    summed_df = add_leave_one_out_sum(
        spark.range(1000).selectExpr("'hot' team", "double(id) score"),
        ["team"],
        "score",
    )
    assert collect_sorted_rows(summed_df) == [
        ("hot", score, 499_500 - score) for score in range(1000)
    ]
    assert not re.search(
        "Sort|Window|Exchange hash",
        summed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("odd", F.col("id") % 2), ["odd"], [F.desc("id")], 2
    )
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()
