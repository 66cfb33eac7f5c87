"""Queries that build, maintain and read the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators import dimensions
from yearbook.operators.rows import union_by_name
from yearbook.plans import gold, merges
from yearbook.plans.lake import LakeConfig
from yearbook.plans.publication import PublishedStar
from yearbook.plans.refresh import register_lake
from yearbook.plans.silver import SILVER_TABLE, get_cell_versions, write_silver
from yearbook.plans.star_load import has_new_member, load_star
from yearbook.queries import sql
from yearbook.queries.tables import PUBLISHED_NAMES, Tables
from yearbook.schemas import CELL_KEY, LIFE_EXPECTANCY, INGESTED_AT_COL
from yearbook.session import run_concurrently
from yearbook.sources.catalog import profile_columns, register_table
from yearbook.sources.inputs import get_input_path
from yearbook.sources.parquet import write_table
from yearbook.sources.scratch import new_scratch_path

HOME_COUNTRY = "XAA"


def indicator_series(
    spark: SparkSession,
    data_dir: str,
    country: str = HOME_COUNTRY,
    indicator: str = LIFE_EXPECTANCY,
) -> DataFrame:
    """Register the published star schema and query one country's yearly series for one indicator with SQL."""
    lake = LakeConfig.scratch(spark)
    lake.create_database(spark)
    paths = {
        lake.table(name): get_input_path(data_dir, name) for name in PUBLISHED_NAMES
    }
    run_concurrently(
        spark,
        *(partial(register_table, spark, table, path) for table, path in paths.items()),
    )
    return gold.indicator_series(
        spark, lake.database, country, indicator, PUBLISHED_NAMES
    )


PUBLISHED_STAR = """published_facts
JOIN published_countries USING (country_id)
JOIN published_indicators USING (indicator_id)
JOIN published_years USING (year_id)"""

INDICATOR_SERIES_SQL = f"""
SELECT country_name, indicator_name, year, value FROM {PUBLISHED_STAR}
WHERE country_code = '{HOME_COUNTRY}' AND indicator_code = '{LIFE_EXPECTANCY}' ORDER BY year
"""


def gold_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema from the stored silver layer, and return its fact table."""
    root = new_scratch_path(spark, "gold")
    gold.gold_model(spark, Tables(spark, data_dir).stored_silver(), root)
    return spark.read.parquet(f"{root}/{gold.GOLD_NAMES.fact}")


# All fact columns except the randomly generated `fact_id`.
FACT_ROWS_SQL = f"""
WITH {sql.SILVER}, {sql.STAR} SELECT country_id, indicator_id, year_id, value, _ingested_at FROM facts
"""


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country (code, name) pairs in the silver layer, with surrogate keys in code order."""
    return gold.dim_country(Tables(spark, data_dir).cleaned())


DIM_COUNTRY_SQL = f"WITH {sql.SILVER}, {sql.STAR} SELECT * FROM countries"


def dim_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct indicator (code, name) pairs in the silver layer, with surrogate keys in code order."""
    return gold.dim_indicator(Tables(spark, data_dir).cleaned())


DIM_INDICATOR_SQL = f"WITH {sql.SILVER}, {sql.STAR} SELECT * FROM indicators"


def dim_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed year with its surrogate key and decade."""
    return gold.dim_year(Tables(spark, data_dir).typed())


DIM_YEAR_SQL = f"WITH {sql.SILVER}, {sql.STAR} SELECT * FROM years"


def _latest_members_sql(dimension: str, source: str = "silver") -> str:
    return f"""
members AS (
    SELECT row_number() OVER (ORDER BY {dimension}_code)::INT AS {dimension}_id, * FROM (
        SELECT {dimension}_id AS {dimension}_code, {dimension}_name FROM {source} WHERE {dimension}_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {dimension}_id ORDER BY _ingested_at DESC, {dimension}_name DESC NULLS LAST) = 1)
)"""


def enrich_country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country code, with its latest name, region and income group."""
    tables = Tables(spark, data_dir)
    countries_df = gold.dim_country(tables.cleaned(), "latest")
    return dimensions.enrich_dimension(
        countries_df, tables["country_lookup"], "country_code"
    )


ENRICH_COUNTRY_DIMENSION_SQL = f"""
WITH {sql.SILVER}, {_latest_members_sql("country")}
SELECT members.*, region, income_group, country_lookup.country_code IS NOT NULL AS is_listed
FROM members LEFT JOIN country_lookup USING (country_code)
"""


def enrich_indicator_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per indicator code, with its latest name, category and whether it is configured."""
    tables = Tables(spark, data_dir)
    categories_df = tables["indicator_lookup"].select("indicator_code", "category")
    indicators_df = gold.dim_indicator(tables.cleaned(), "latest")
    enriched_df = dimensions.enrich_dimension(
        indicators_df, categories_df, "indicator_code"
    ).drop("is_listed")
    return enriched_df.withColumn(
        "is_configured", F.col("indicator_code").isin(list(tables.configured()))
    )


ENRICH_INDICATOR_DIMENSION_SQL = f"""
WITH {sql.SILVER}, {sql.CONFIGURED}, {_latest_members_sql("indicator")}
SELECT members.*, category, indicator_code IN (FROM configured) AS is_configured
FROM members LEFT JOIN indicator_lookup USING (indicator_code)
"""


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the countries that a refresh would add, remove or rename, and how surrogate keys would change."""
    tables = Tables(spark, data_dir)
    refreshed_df = gold.dim_country(tables.cleaned(), "latest")
    published_df = tables["published_countries"]
    return dimensions.dimension_drift(
        published_df, refreshed_df, "country_code", "country_id", "country_name"
    )


DIMENSION_DRIFT_SQL = f"""
WITH {sql.SILVER}, {_latest_members_sql("country")},
stored AS (
    FROM published_countries WHERE country_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY country_id DESC, country_name DESC NULLS LAST) = 1
)
SELECT country_code,
       CASE WHEN stored.country_id IS NULL THEN 'added' WHEN members.country_id IS NULL THEN 'removed'
            WHEN stored.country_name IS DISTINCT FROM members.country_name THEN 'renamed' ELSE 'same' END AS change,
       stored.country_id AS old_id, members.country_id::BIGINT AS new_id,
       stored.country_name AS old_name, members.country_name AS new_name
FROM stored FULL JOIN members USING (country_code)
"""


def merge_country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source's countries into a copy of the published dimension, preserving its surrogate keys."""
    tables = Tables(spark, data_dir)
    target_path = new_scratch_path(spark, "countries")
    write_table(tables["published_countries"], target_path)
    return merges.upsert_countries(spark, tables.typed(), target_path)


MERGE_COUNTRY_DIMENSION_SQL = f"""
WITH {sql.SILVER}, {_latest_members_sql("country", "typed")},
claims AS (
    SELECT country_code, min(country_id) AS claimed, max(country_name) AS stored_name
    FROM published_countries WHERE country_code IS NOT NULL GROUP BY ALL
),
everyone AS (
    SELECT country_code, claimed, members.country_id IS NOT NULL AS in_source,
           CASE WHEN in_source THEN members.country_name ELSE stored_name END AS name,
           claimed IS NOT NULL AND row_number() OVER (PARTITION BY claimed ORDER BY country_code) = 1 AS kept
    FROM claims FULL JOIN members USING (country_code)
)
SELECT CASE WHEN kept THEN claimed ELSE (SELECT coalesce(max(country_id), 0) FROM published_countries)
            + row_number() OVER (PARTITION BY kept ORDER BY country_code) END AS country_id,
       country_code, name AS country_name, in_source, CASE WHEN kept THEN 'kept' ELSE 'assigned' END AS action
FROM everyone
"""


def merge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest observations into a copy of the published facts, one row per country, indicator and year."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "facts")
    merges.store_star_as_cells(
        tables.published(), f"{root}/cells", f"{root}/unresolved"
    )
    upserted_df = merges.upsert_cells(
        get_cell_versions(tables.typed()), f"{root}/cells", incoming_wins_ties=True
    )
    is_retained = F.col("action").isNull()
    return (
        merges.read_cells(spark, f"{root}/cells")
        .join(upserted_df, list(CELL_KEY), "left")
        .withColumn(
            "old_value",
            F.when(is_retained, F.col("value")).otherwise(F.col("old_value")),
        )
        .fillna("retained", ["action"])
    )


MERGE_FACTS_SQL = f"""
WITH {sql.CELLS},
stored AS (
    FROM (SELECT country_code, indicator_code, year, CASE WHEN isfinite(value) THEN value END AS value, _ingested_at
          FROM {PUBLISHED_STAR} WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL)
    QUALIFY {sql.LATEST_CELL}
),
compared AS (
    SELECT country_code, indicator_code, year, stored.value AS old_value, cells.value AS new_value,
           greatest(stored._ingested_at, cells._ingested_at) AS stamp,
           CASE WHEN stored._ingested_at IS NULL THEN 'inserted'
                WHEN cells._ingested_at IS NULL OR stored._ingested_at > cells._ingested_at THEN 'retained'
                WHEN stored.value IS DISTINCT FROM cells.value THEN 'updated' ELSE 'confirmed' END AS action
    FROM stored FULL JOIN cells USING (country_code, indicator_code, year)
)
SELECT country_code, indicator_code, year, CASE WHEN action = 'retained' THEN old_value ELSE new_value END AS value,
       stamp AS _ingested_at, old_value, action
FROM compared
"""


def star_join_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published star schema as one denormalized table for reporting tools, and read it back."""
    return gold.export_star(
        Tables(spark, data_dir).published(), new_scratch_path(spark, "export")
    )


STAR_JOIN_EXPORT_SQL = f"SELECT {', '.join(gold.EXPORT_COLUMNS)} FROM {PUBLISHED_STAR}"


def register_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the silver table and the published star schema, and profile each column."""
    tables = Tables(spark, data_dir)
    lake = LakeConfig.scratch(spark)
    run_concurrently(
        spark,
        lambda: write_silver(tables.cleaned(), lake.silver),
        lambda: gold.write_star(tables.published(), lake.gold, PUBLISHED_NAMES),
    )
    register_lake(spark, lake, PUBLISHED_NAMES)
    return union_by_name(
        profile_columns(spark, lake.table(name))
        for name in (SILVER_TABLE, *PUBLISHED_NAMES)
    )


def _inventory_sql(table: str, **columns: str) -> str:
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
       {(table, name) == ("silver", "year")} AS is_partition,
       count(*) AS row_count, count(*) - count({name}) AS null_count
FROM {table}""" for name, data_type in columns.items())


REGISTER_CATALOG_SQL = f"WITH {sql.SILVER} " + " UNION ALL ".join(
    [
        _inventory_sql(
            "silver",
            **dict.fromkeys(
                (
                    "country_id",
                    "country_name",
                    "indicator_id",
                    "indicator_name",
                    INGESTED_AT_COL,
                ),
                "string",
            ),
            year="int",
            value="double",
        ),
        _inventory_sql(
            "published_facts",
            **dict.fromkeys(("country_id", "indicator_id", "year_id"), "bigint"),
            fact_id="string",
            value="double",
            _ingested_at="string",
        ),
        _inventory_sql(
            "published_countries",
            country_id="bigint",
            country_code="string",
            country_name="string",
        ),
        _inventory_sql(
            "published_indicators",
            indicator_id="bigint",
            indicator_code="string",
            indicator_name="string",
        ),
        _inventory_sql("published_years", year_id="bigint", year="int", decade="int"),
    ]
)


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze records into a copy of the published star schema, preserving keys and fact IDs, and read it back."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "publications")
    published = PublishedStar(spark, root)
    published.adopt(tables.published())
    old_star = published.read()
    old_fact_ids_df = old_star.fact.select(
        F.col("fact_id").alias("old_fact_id")
    ).distinct()
    is_new = has_new_member(old_star)
    load_star(published, tables["bronze_records"], f"{root}/quarantine")
    loaded_star = published.read()
    # This join shuffles whole fact rows, so limit it to facts that can have an old ID and run it before denormalizing.
    joined_df = loaded_star.fact.filter(~is_new).join(
        old_fact_ids_df, F.col("fact_id") == F.col("old_fact_id"), "left"
    )
    joined_df = joined_df.unionByName(
        loaded_star.fact.filter(is_new), allowMissingColumns=True
    )
    facts_df = gold.flatten_star(loaded_star._replace(fact=joined_df))
    return facts_df.select(
        "fact_id",
        "old_fact_id",
        *gold.NATURAL_KEYS,
        *CELL_KEY,
        "value",
        INGESTED_AT_COL,
    )


def _members_sql(table: str, surrogate_key: str, natural_key: str) -> str:
    return f"""
{natural_key}_of AS (SELECT {surrogate_key}, min({natural_key}) AS {natural_key} FROM {table} WHERE {natural_key} IS NOT NULL GROUP BY ALL),
{surrogate_key}_of AS (
    SELECT {natural_key}, min({surrogate_key}) AS {surrogate_key} FROM {natural_key}_of GROUP BY ALL
    UNION ALL
    SELECT {natural_key}, (SELECT coalesce(max({surrogate_key}), 0) FROM {table}) + row_number() OVER (ORDER BY {natural_key})
    FROM (SELECT {natural_key} FROM usable EXCEPT SELECT {natural_key} FROM {natural_key}_of)
)"""


# The facts after the incremental load, excluding the `fact_id` column.
LOADED_FACTS_SQL = f"""
WITH {sql.SILVER}, {sql.VALID_OBSERVATIONS},
{",".join(_members_sql(table, *keys) for table, keys in zip(PUBLISHED_NAMES[1:], gold.NATURAL_KEYS.items()))},
versions AS (
    SELECT fact_id, country_code, indicator_code, year, value, _ingested_at
    FROM published_facts JOIN country_code_of USING (country_id)
    JOIN indicator_code_of USING (indicator_id) JOIN year_of USING (year_id)
    UNION ALL SELECT NULL, * FROM usable
),
newest AS (
    SELECT *, min(fact_id) OVER (PARTITION BY country_code, indicator_code, year) AS old_fact_id
    FROM versions QUALIFY {sql.LATEST_CELL}
)
SELECT old_fact_id, country_id, indicator_id, year_id, country_code, indicator_code, year, value, _ingested_at
FROM newest JOIN country_id_of USING (country_code) JOIN indicator_id_of USING (indicator_code)
JOIN year_id_of USING (year)
"""
