"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import record, table
from yearbook.operators import skew
from yearbook.operators.dimensions import flag_key_exists
from yearbook.plans import gates, silver
from yearbook.queries import named_queries
from yearbook.sources import parquet
from yearbook.sources.parquet import repartition_for_write

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_analysis_pushes_down_indicator_filter_and_prunes_columns(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["indicator_relationship"](spark, awkward_dir))
    (scan,) = (line for line in plan.splitlines() if "bronze_records" in line)
    assert re.search(
        r"PushedFilters: .*In\(indicator\.id, \[HL\.LIFE\.YEARS,HL\.MORT\.CHILD", scan
    )
    assert scan.endswith(
        "struct<indicator:struct<id:string>,country:struct<id:string>,date:string,value:double,_ingested_at:string>"
    )


def test_duplicates_are_partially_aggregated_before_first_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["year_over_year"](spark, awkward_dir))
    assert plan.count("Exchange") == 2
    assert "partial_max" in plan.rsplit("Exchange", 1)[1]


def test_series_query_pushes_filters_down_to_every_scan(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["indicator_series"](spark, awkward_dir))
    assert (
        "EqualTo(country_code,XAA)" in plan
        and "EqualTo(indicator_code,HL.LIFE.YEARS)" in plan
    )
    assert "GreaterThanOrEqual(country_id,1), LessThanOrEqual(country_id,2)" in plan
    assert plan.count("BroadcastHashJoin") == 3


def test_latest_observation_uses_one_scan_and_one_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["latest_observation"](spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        1,
    ) and "partial_max" in plan.split("Exchange")[1]


def test_response_bodies_are_scanned_shuffled_and_parsed_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["unwrap_envelope"](spark, awkward_dir))
    assert [
        plan.count(operator)
        for operator in ("FileScan", "Exchange", "from_json", "variant_explode")
    ] == [1, 1, 1, 1]
    assert "Partial" in plan.split("Exchange")[1] and not re.search(
        "Join|Aggregate", plan
    )


def test_silver_year_filter_prunes_partitions(spark, lake, plan_of):
    silver.write_silver(
        silver.clean_observations(table(spark, "bronze_records", [record()])),
        lake.silver,
    )
    year_df = silver.read_silver(spark, lake.silver).filter("year = 2020")
    assert re.search(r"PartitionFilters: .*= 2020", plan_of(year_df))


def test_row_checks_share_one_scan(spark, awkward_dir, plan_of):
    assert plan_of(QUERIES["silver_suite"](spark, awkward_dir)).count("FileScan") == 1
    assert (
        plan_of(QUERIES["validate_gold"](spark, awkward_dir)).count(
            "published_facts.parquet"
        )
        == 1
    )


@pytest.mark.parametrize("job", [silver.clean_lines, gates.raw_suite])
def test_json_is_parsed_in_a_single_plan_node(spark, awkward_dir, plan_of, job):
    plan = plan_of(job(spark.read.parquet(f"{awkward_dir}/bronze_lines.parquet")))
    assert sum("from_json" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "name",
    [
        "dim_country",
        "check_group_counts",
        "check_coverage",
        "observations_as_of",
        "nearest_peers",
        "peer_comparison",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which a third of the rows have key 0, with broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(0, 60_000, 1, 6).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: skew.join_summary(df, df.groupBy("key").count(), "key"),
        lambda df: flag_key_exists(
            df, "key", df.sparkSession.range(4000), "id", "known"
        ),
    ],
)
def test_skew_join_splits_hot_key_when_joining_to_aggregate(skewed, plan_of, join):
    joined_df = join(skewed)
    aggregated_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
    aggregated_df.collect()
    assert "skew=true" in plan_of(aggregated_df)


def test_duplicates_from_one_input_partition_are_spread_across_write_tasks(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(parquet, "STINT_ROWS", 500)
    duplicates_df = spark.range(0, 6000, 1, 1).select(F.lit(2020).alias("year"))
    partition_sizes = [
        row["count"]
        for row in repartition_for_write(duplicates_df, ["year"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 6000
        and len(partition_sizes) > 1
        and max(partition_sizes) <= 4000
    )


def test_duplicate_rows_are_spread_across_write_tasks(spark, many_tasks):
    duplicates_df = spark.range(0, 6000, 1, 6).select(F.lit(2020).alias("year"))
    assert (
        repartition_for_write(duplicates_df, ["year"])
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_unskewed_rows_are_not_sorted_or_salted(spark, many_tasks, plan_of):
    repartitioned_df = repartition_for_write(
        spark.range(0, 6000, 1, 6).withColumn("year", F.col("id") % 2), ["year"]
    )
    assert "Sort" not in plan_of(repartitioned_df)
    assert (
        repartitioned_df.select("year", F.spark_partition_id()).distinct().count() == 2
    )


def test_only_heavy_hitters_are_salted(spark, many_tasks, plan_of):
    # Two heavy hitters that differ only in which column is null, mixed with unique rows.
    row_type = F.col("id") % 3
    df = spark.range(0, 30_000, 1, 6).select(
        F.lit(2020).alias("year"),
        F.when(row_type == 0, -1).when(row_type == 2, F.col("id")).alias("one"),
        F.when(row_type == 1, F.lit(-1).cast("bigint")).alias("other"),
    )
    assert len(skew.find_heavy_hitters(df)) == 2
    repartitioned_df = repartition_for_write(df, ["year"])
    assert re.findall(
        r"Sort \[(\w+)#\w+ ASC NULLS FIRST\]", plan_of(repartitioned_df)
    ) == ["_salt"]
    partition_ids_df = repartitioned_df.select(
        F.col("one").eqNullSafe(F.abs("one")) & F.isnull("other"),
        F.spark_partition_id(),
    )
    is_unique = [row[0] for row in partition_ids_df.distinct().collect()]
    assert is_unique.count(True) == 1 and is_unique.count(False) > 1
