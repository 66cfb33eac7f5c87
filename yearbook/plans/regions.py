"""Regional comparisons and aggregates. ``cells`` must have one row per cell, with a non-null value.

Aggregate and unlisted codes have no region in the lookup table, so the join drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.scalars import decade
from yearbook.operators.ranking import median_from_ranks, rank_in_group, top_n_per_group
from yearbook.operators.rows import filter_not_null
from yearbook.operators.series import pivot_to_panel
from yearbook.schemas import (
    CELL_KEY,
    CHILD_MORTALITY,
    EDUCATION_SHARE,
    INFANT_MORTALITY,
    LIFE_EXPECTANCY,
    OUTPUT_PER_CAPITA,
    POPULATION,
    POVERTY_SHARE,
    SERIES_KEY,
)
from yearbook.sources.scratch import staged

TREND_INDICATORS = (OUTPUT_PER_CAPITA, LIFE_EXPECTANCY, EDUCATION_SHARE, POVERTY_SHARE)

# 1 if higher values are better, -1 if lower values are better.
IMPROVEMENT_DIRECTION = {LIFE_EXPECTANCY: 1, CHILD_MORTALITY: -1, INFANT_MORTALITY: -1}

_PEER_GROUP_KEYS = ("region", "indicator_code", "year")


def peer_comparison(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compare each value with the region's other countries: peer mean, gap to that mean and regional rank."""
    value = F.col("value")
    with_region = staged(_join_regions(cells, lookup)).withColumn("descending", -value)
    ranked = rank_in_group(
        with_region,
        _PEER_GROUP_KEYS,
        ["descending"],
        row_key=["country_code"],
        summed="value",
    )
    peer_count = F.col("group_size") - 1
    peer_mean = F.try_divide("others_sum", peer_count)
    return ranked.select(
        *CELL_KEY,
        "region",
        value,
        peer_count.alias("peer_count"),
        peer_mean.alias("peer_mean"),
        (value - peer_mean).alias("gap"),
        F.col("rank").cast("int").alias("region_rank"),
    )


def regional_trends(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate the dashboard indicators by region and year: mean, exact median and population-weighted mean.

    A country without a positive population that year is excluded from the weighted metrics only.
    """
    value_cols = {f"value_{i}": code for i, code in enumerate(TREND_INDICATORS)}
    wide_df = pivot_to_panel(
        cells,
        ["country_code", "year"],
        "indicator_code",
        {"heads": POPULATION, **value_cols},
    )
    values_by_code = F.create_map(
        *(
            expr
            for name, code in value_cols.items()
            for expr in (F.lit(code), F.col(name))
        )
    )
    long_df = _join_regions(wide_df, lookup).select(
        "region",
        "country_code",
        "year",
        F.when(F.col("heads") > 0, F.col("heads")).alias("weight"),
        F.explode(values_by_code).alias("indicator_code", "value"),
    )
    ranked = rank_in_group(
        staged(filter_not_null(long_df, "value")),
        _PEER_GROUP_KEYS,
        ["value", "country_code"],
    )
    return ranked.groupBy(*_PEER_GROUP_KEYS).agg(
        F.count("*").alias("countries"),
        F.avg("value").alias("mean_value"),
        median_from_ranks("value").alias("median_value"),
        F.sum("weight").alias("population"),
        (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias(
            "weighted_mean"
        ),
    )


def decade_rollup(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roll up each indicator by decade at three levels: income group within region, region, and overall.

    Cells are pre-aggregated per country, so each level uses a plain count instead of a distinct
    count of countries. '*' marks a column that is rolled up at that level.
    """
    per_country = cells.groupBy(*SERIES_KEY, decade("year").alias("decade")).agg(
        F.count("*").alias("cells"),
        F.sum("value").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    with_region = _join_regions(per_country, lookup, "income_group").fillna(
        "unclassified", ["income_group"]
    )
    group_cols = ["indicator_code", "decade", "region", "income_group"]
    level = F.when(F.col("region").isNull(), "all").when(
        F.col("income_group").isNull(), "region"
    )
    rollup = with_region.groupingSets(
        [group_cols, group_cols[:3], group_cols[:2]], *group_cols
    ).agg(
        F.sum("cells").alias("cell_count"),
        F.count("*").alias("countries"),
        (F.sum("total") / F.sum("cells")).alias("mean_value"),
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
    )
    with_level = rollup.select(
        *group_cols[:2],
        level.otherwise("income_group").alias("level"),
        *rollup.columns[2:],
    )
    return with_level.fillna("*", group_cols[2:])


def top_improvers(
    cells: DataFrame,
    lookup: DataFrame,
    start_year: int = 1990,
    end_year: int = 2020,
    top_n: int = 5,
) -> DataFrame:
    """Return the ``top_n`` countries per region and health outcome, ranked by improvement between two years."""
    code = F.col("indicator_code")
    endpoints = pivot_to_panel(
        cells.filter(code.isin(*IMPROVEMENT_DIRECTION)),
        SERIES_KEY,
        "year",
        {"start_value": start_year, "end_value": end_year},
    )
    start_value = F.col("start_value")
    end_value = F.col("end_value")
    higher_is_better = code.isin(
        [
            outcome
            for outcome, direction in IMPROVEMENT_DIRECTION.items()
            if direction > 0
        ]
    )
    improvements = _join_regions(
        filter_not_null(endpoints, "start_value", "end_value"), lookup
    ).withColumn(
        "improvement",
        F.when(higher_is_better, end_value - start_value).otherwise(
            start_value - end_value
        ),
    )
    group_cols = ["region", "indicator_code"]
    top_df = top_n_per_group(
        improvements, group_cols, [F.desc("improvement"), "country_code"], top_n
    )
    return top_df.select(
        *group_cols, "position", "country_code", start_value, end_value, "improvement"
    )


def _join_regions(df: DataFrame, lookup: DataFrame, *extra_cols: str) -> DataFrame:
    regions = filter_not_null(lookup, "region").select(
        "country_code", "region", *extra_cols
    )
    return df.join(regions, "country_code")
