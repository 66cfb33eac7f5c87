"""Gold layer: a star schema with one fact table and country, indicator and year dimensions."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.scalars import decade, row_uuid
from yearbook.operators.audits import reconcile_counts
from yearbook.operators.dimensions import (
    OnConflict,
    build_dimension,
    lookup_surrogate_key,
    lookup_surrogate_key_clustered,
    star_join,
)
from yearbook.operators.rows import filter_not_null
from yearbook.plans.silver import SILVER_TABLE, read_silver, with_natural_key_names
from yearbook.schemas import INGESTED_AT_COL
from yearbook.session import run_concurrently
from yearbook.sources.catalog import describe_table
from yearbook.sources.parquet import (
    WRITERS_PER_PARTITION,
    repartition_for_write,
    overwrite_table,
    write_table,
)
from yearbook.sources.paths import exists, delete_path, touch
from yearbook.sources.scratch import staged

log = logging.getLogger(__name__)

# Maps each dimension's surrogate key to its natural key.
NATURAL_KEYS = {
    "country_id": "country_code",
    "indicator_id": "indicator_code",
    "year_id": "year",
}

# Lookup keys for a single series, and the sort order of fact rows within a file.
SERIES_KEYS = ("indicator_id", "country_id")
FACT_ORDER = (*SERIES_KEYS, "year_id")

Writer = Callable[[DataFrame, str], int]

# Marker file that exists next to the four tables while they are being overwritten.
_INCOMPLETE_MARKER = "_unfinished"


class IncompleteStarError(Exception):
    """The star schema is missing, being overwritten, or left partial by a failed refresh. Its keys may be inconsistent."""


class StarSchema(NamedTuple):
    """The fact table and its three dimension tables."""

    fact: DataFrame
    countries: DataFrame
    indicators: DataFrame
    years: DataFrame

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        """Mapping of surrogate key column to dimension table."""
        return dict(zip(NATURAL_KEYS, self[1:]))


class StarTableNames(NamedTuple):
    """Names of the four tables, used both as directory names and in the catalog."""

    fact: str = "fact_observation"
    countries: str = "dim_country"
    indicators: str = "dim_indicator"
    years: str = "dim_year"


GOLD_NAMES = StarTableNames()

EXPORT_COLUMNS = (
    "fact_id",
    "country_code",
    "country_name",
    "indicator_code",
    "indicator_name",
    "year",
    "decade",
    "value",
    INGESTED_AT_COL,
)

_KEY_RANGES_SQL = """
    SELECT min(country_id) AS first_country, max(country_id) AS last_country, count(country_id) AS country_keys,
           min(indicator_id) AS first_indicator, max(indicator_id) AS last_indicator,
           count(indicator_id) AS indicator_keys
    FROM (
        SELECT country_id, NULL AS indicator_id FROM IDENTIFIER(:countries) WHERE country_code = :country
        UNION ALL
        SELECT NULL, indicator_id FROM IDENTIFIER(:indicators) WHERE indicator_code = :indicator
    )
"""

_SERIES_SQL = """
    SELECT country.country_name, indicator.indicator_name, period.year, fact.value
    FROM IDENTIFIER(:fact) AS fact
    JOIN IDENTIFIER(:countries) AS country USING (country_id)
    JOIN IDENTIFIER(:indicators) AS indicator USING (indicator_id)
    JOIN IDENTIFIER(:years) AS period USING (year_id)
    WHERE country.country_code = :country AND indicator.indicator_code = :indicator
      AND fact.country_id BETWEEN :first_country AND :last_country
      AND fact.indicator_id BETWEEN :first_indicator AND :last_indicator
      AND (:country_keys > 2 OR fact.country_id IN (:first_country, :last_country))
      AND (:indicator_keys > 2 OR fact.indicator_id IN (:first_indicator, :last_indicator))
    ORDER BY period.year
"""

_DELIVERIES_SQL = """
    SELECT country_id, indicator_id, year_id, country_code, indicator_code, year, value, _ingested_at, deliveries
    FROM IDENTIFIER(:fact)
    JOIN IDENTIFIER(:countries) USING (country_id)
    JOIN IDENTIFIER(:indicators) USING (indicator_id)
    JOIN IDENTIFIER(:years) USING (year_id)
    LEFT JOIN (
        SELECT country_id AS country_code, indicator_id AS indicator_code, year, count(*) AS deliveries
        FROM IDENTIFIER(:silver) GROUP BY ALL
    ) USING (country_code, indicator_code, year)
"""


def dim_country(
    observations: DataFrame, on_conflict: OnConflict = "keep_all"
) -> DataFrame:
    """Build the country dimension (``country_id``, ``country_code``, ``country_name``), with keys in code order."""
    return build_dimension(
        with_natural_key_names(observations),
        "country_code",
        ["country_name"],
        "country_id",
        on_conflict,
    )


def dim_indicator(
    observations: DataFrame, on_conflict: OnConflict = "keep_all"
) -> DataFrame:
    """Build the indicator dimension (``indicator_id``, ``indicator_code``, ``indicator_name``), with keys in code order."""
    return build_dimension(
        with_natural_key_names(observations),
        "indicator_code",
        ["indicator_name"],
        "indicator_id",
        on_conflict,
    )


def dim_year(observations: DataFrame) -> DataFrame:
    """Build the year dimension (``year_id``, ``year``, ``decade``) from the observed years, without filling gaps."""
    years = build_dimension(
        filter_not_null(observations, "year"), "year", [], "year_id"
    )
    return years.withColumn("decade", decade("year"))


def build_fact(
    observations: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    years: DataFrame,
) -> DataFrame:
    """Build the fact table: replace natural keys with surrogate keys and add a random ``fact_id``.

    A null code or year yields a null key. A code that matches two dimension rows yields a fact row for each.
    Rows are clustered before IDs are assigned, so a retried task cannot give the same ID to a different row.
    The country join already produces the ``cluster_facts`` layout, which avoids a second shuffle.
    """
    fact = with_natural_key_names(observations).select(
        *NATURAL_KEYS.values(), "value", INGESTED_AT_COL
    )
    fact = lookup_surrogate_key(
        lookup_surrogate_key(fact, indicators, "indicator_code", "indicator_id"),
        years,
        "year",
        "year_id",
    )
    fact = lookup_surrogate_key_clustered(
        fact, countries, "country_code", "country_id", WRITERS_PER_PARTITION
    )
    clustered = fact.select(
        *NATURAL_KEYS, "value", INGESTED_AT_COL
    ).sortWithinPartitions(*FACT_ORDER)
    return clustered.select(row_uuid().alias("fact_id"), "*")


def with_surrogate_keys(
    observations: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    years: DataFrame,
) -> DataFrame:
    """Return the rows of ``build_fact`` without clustering or ``fact_id``, which is enough for data quality checks."""
    fact = with_natural_key_names(observations)
    for (surrogate_key, natural_key), dimension in zip(
        NATURAL_KEYS.items(), (countries, indicators, years)
    ):
        fact = lookup_surrogate_key(fact, dimension, natural_key, surrogate_key)
    return fact.select(*NATURAL_KEYS, "value", INGESTED_AT_COL)


def cluster_facts(fact: DataFrame) -> DataFrame:
    """Repartition and sort fact rows so that single-series reads can skip other data, regardless of input order.

    Each country is confined to a few files, so Bloom filters can prune the rest. Each file is sorted
    by indicator and country, so the Parquet page index can locate the series. Unlike a global sort,
    this needs no sampling pass.
    """
    return repartition_for_write(fact, ["country_id"], "spread").sortWithinPartitions(
        *FACT_ORDER
    )


def write_for_lookups(table: DataFrame, path: str, compression: str = "snappy") -> int:
    """Write a star schema table with ``write_table``, adding Bloom filters on the fact table's series keys."""
    return write_table(
        table,
        path,
        SERIES_KEYS if set(SERIES_KEYS) <= set(table.columns) else (),
        compression,
    )


def write_compactly(table: DataFrame, path: str) -> int:
    """Run ``write_for_lookups`` with Zstandard. Fact IDs dominate storage, and unlike Snappy it halves their size."""
    return write_for_lookups(table, path, "zstd")


def build_star(
    observations: DataFrame, on_conflict: OnConflict = "keep_all"
) -> StarSchema:
    """Build a star schema from cleaned observations without publishing it.

    The dimensions are built concurrently and materialized, which keeps their keys stable for later use and
    lets Spark determine whether they are small enough to broadcast. The fact table stays lazy.
    """
    dimensions = run_concurrently(
        observations.sparkSession,
        lambda: staged(dim_country(observations, on_conflict)),
        lambda: staged(dim_indicator(observations, on_conflict)),
        lambda: staged(dim_year(observations)),
    )
    return StarSchema(build_fact(observations, *dimensions), *dimensions)


def write_star(
    star: StarSchema,
    root: str,
    table_names: StarTableNames = GOLD_NAMES,
    write: Writer = write_for_lookups,
) -> dict[str, int]:
    """Overwrite the dimensions, then the fact table, and return the row count of each.

    Every build reassigns surrogate keys, so the four tables are only valid as a set. The star schema is
    marked as incomplete until all of them are written.
    """
    spark = star.fact.sparkSession
    touch(spark, f"{root}/{_INCOMPLETE_MARKER}")
    write_tasks = [
        partial(write, table, f"{root}/{name}")
        for name, table in zip(table_names, star)
    ]
    dimension_counts = run_concurrently(spark, *write_tasks[1:])
    row_counts = dict(zip(table_names, [write_tasks[0](), *dimension_counts]))
    delete_path(spark, f"{root}/{_INCOMPLETE_MARKER}")
    log.info("wrote %s to %s", row_counts, root)
    return row_counts


def read_star(
    spark: SparkSession, root: str, table_names: StarTableNames = GOLD_NAMES
) -> StarSchema:
    """Read the star tables, inferring schemas from their files. Raises ``IncompleteStarError`` if incomplete."""
    _require_complete(spark, root)
    return StarSchema(
        *run_concurrently(
            spark,
            *(partial(spark.read.parquet, f"{root}/{name}") for name in table_names),
        )
    )


def gold_model(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    on_conflict: OnConflict = "keep_all",
) -> dict[str, int]:
    """Rebuild the star schema from the silver table and return the row count of each table."""
    return write_star(
        build_star(read_silver(spark, silver_path), on_conflict), gold_path
    )


def flatten_star(star: StarSchema, how: str = "inner") -> DataFrame:
    """Join the fact table to its dimensions. A 'left' join also keeps fact rows with no matching dimension row."""
    return star_join(star.fact, star.dimensions, how)


def export_star(star: StarSchema, path: str) -> DataFrame:
    """Write the star schema as one denormalized table for tools that cannot join, and return the stored table."""
    return overwrite_table(flatten_star(star).select(*EXPORT_COLUMNS), path)


def indicator_series(
    spark: SparkSession,
    database: str,
    country_code: str,
    indicator_code: str,
    table_names: StarTableNames = GOLD_NAMES,
) -> DataFrame:
    """Query the catalog tables for the yearly values of one country and indicator.

    A join alone would scan the whole fact table, so the surrogate keys are looked up first and pushed down
    to the fact scan, which skips the files and pages of other series; see ``cluster_facts``. The keys are
    checked again after the query is planned, in case a new publication has reassigned them in the meantime.
    Raises ``IncompleteStarError`` if the star schema is being overwritten in place.
    """
    if location := describe_table(spark, f"{database}.{table_names.fact}").get(
        "location"
    ):
        _require_complete(spark, location.rsplit("/", 1)[0])
    sql_params = _qualified_table_names(database, table_names) | {
        "country": country_code,
        "indicator": indicator_code,
    }
    series, planned_key_ranges = None, None
    while (
        key_ranges := spark.sql(_KEY_RANGES_SQL, sql_params).first()
    ) != planned_key_ranges:
        series = spark.sql(_SERIES_SQL, sql_params | key_ranges.asDict())
        planned_key_ranges = key_ranges
        if location:
            break
    return series


def facts_with_source_counts(spark: SparkSession, database: str) -> DataFrame:
    """Query the catalog tables for every fact row with its natural keys and its number of source rows in silver."""
    return spark.sql(
        _DELIVERIES_SQL,
        _qualified_table_names(database, GOLD_NAMES)
        | {"silver": f"{database}.{SILVER_TABLE}"},
    )


def reconcile_star(observations: DataFrame, star: StarSchema) -> DataFrame:
    """Compare silver and fact row counts per indicator and year."""
    grain = ["indicator_code", "year"]
    counts_by_key = star.fact.groupBy("indicator_id", "year_id").count()
    fact_counts = star_join(
        counts_by_key, {"indicator_id": star.indicators, "year_id": star.years}, "left"
    )
    reconciled = reconcile_counts(
        with_natural_key_names(observations).groupBy(*grain).count(), fact_counts, grain
    )
    return reconciled.withColumnsRenamed(
        {"left_rows": "silver_rows", "right_rows": "fact_rows"}
    )


def summarise_series(star: StarSchema) -> DataFrame:
    """Return the fact row count, year range and latest ingestion time per country and indicator."""
    series_stats = (
        star_join(star.fact, {"year_id": star.years})
        .groupBy("country_id", "indicator_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max(INGESTED_AT_COL).alias("last_ingested_at"),
        )
    )
    enriched = star_join(
        series_stats, {"country_id": star.countries, "indicator_id": star.indicators}
    )
    return enriched.select(
        "country_id",
        "country_code",
        "indicator_id",
        "indicator_code",
        *series_stats.columns[2:],
    )


def _qualified_table_names(
    database: str, table_names: StarTableNames
) -> dict[str, str]:
    return {role: f"{database}.{name}" for role, name in table_names._asdict().items()}


def _require_complete(spark: SparkSession, root: str) -> None:
    if exists(spark, f"{root}/{_INCOMPLETE_MARKER}") or not exists(spark, root):
        raise IncompleteStarError(
            f"the star in {root} is unfinished; let the refresh end, or run it again"
        )
