"""Incremental alternatives to a full refresh: upsert incoming records into existing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.scalars import finite_or_null
from yearbook.operators.dimensions import (
    merge_dimension,
    newest_members,
    star_join,
    find_orphans,
)
from yearbook.operators.rows import distinct_combinations
from yearbook.plans.gold import NATURAL_KEYS, StarSchema
from yearbook.plans.silver import newest_cells, with_natural_key_names
from yearbook.schemas import CELL_KEY, CELL_FIELDS, SERIES_KEY, INGESTED_AT_COL
from yearbook.sources.keyed import KeyedTable
from yearbook.sources.parquet import overwrite_table, write_partitioned, write_table
from yearbook.sources.scratch import staged


def cell_table(path: str) -> KeyedTable:
    """Return the cell table at ``path``. It is bucketed and sorted by series unless ``store_cells`` created it."""
    return KeyedTable(path, CELL_FIELDS, CELL_KEY, "year", bucket_by=SERIES_KEY)


def store_cells(deliveries: DataFrame, table: str) -> int:
    """Create a cell table from the latest record for each cell. It is partitioned by year until it is compacted."""
    return write_partitioned(newest_cells(deliveries), table, "year", "none")


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """Read a cell table. If it is bucketed, windows and aggregations by series need no shuffle."""
    return cell_table(table).read(spark)


def merge_cells(
    deliveries: DataFrame, table: str, incoming_wins_ties: bool = False
) -> None:
    """Merge incoming records into a cell table, writing only the cells that change.

    The row with the later ingestion timestamp wins, so late-arriving rows are safe and the merge is
    idempotent. On equal timestamps the greater value wins, or the incoming row if ``incoming_wins_ties`` is set.
    """
    cell_table(table).merge(
        newest_cells(deliveries),
        lambda df: df.filter(_incoming_wins(incoming_wins_ties)),
    )


def upsert_cells(
    deliveries: DataFrame, table: str, incoming_wins_ties: bool = False
) -> DataFrame:
    """Merge as in ``merge_cells`` and return a change report for each cell where the incoming row won.

    The report has the ``old_value`` and an ``action`` of 'inserted', 'updated' or 'confirmed'. The merge and the
    report share one lookup, so they stay consistent even if another job writes to the table concurrently.
    """
    winners_per_attempt = []
    existing = F.col("stored")

    def stage_winning_rows(df: DataFrame) -> DataFrame:
        winners_per_attempt.append(
            staged(df.filter(_incoming_wins(incoming_wins_ties)))
        )
        return winners_per_attempt[-1]

    cell_table(table).merge(newest_cells(deliveries), stage_winning_rows)
    action = F.when(existing.isNull(), "inserted").when(
        F.col("value").eqNullSafe(existing["value"]), "confirmed"
    )
    return winners_per_attempt[-1].select(
        *CELL_KEY,
        existing["value"].alias("old_value"),
        action.otherwise("updated").alias("action"),
    )


def store_star_as_cells(star: StarSchema, table: str, unresolved_path: str) -> None:
    """Copy a star schema's fact rows into a cell table, and write orphaned rows to ``unresolved_path``.

    If a surrogate key maps to several natural keys, the fact row is copied to each of them.
    """
    key_mappings = {
        surrogate_key: distinct_combinations(
            star.dimensions[surrogate_key].dropna(subset=[natural_key]),
            [surrogate_key, natural_key],
        )
        for surrogate_key, natural_key in NATURAL_KEYS.items()
    }
    resolved = star_join(star.fact, key_mappings).withColumn(
        "value", finite_or_null("value")
    )
    store_cells(resolved, table)
    write_table(
        find_orphans(star.fact, key_mappings).select(star.fact.columns), unresolved_path
    )


def upsert_countries(
    spark: SparkSession, observations: DataFrame, table: str
) -> DataFrame:
    """Upsert the countries in flattened observations into a stored dimension, preserving its surrogate keys.

    Existing fact rows that reference a country stay valid. Returns the dimension as stored.
    """
    latest_countries = newest_members(
        with_natural_key_names(observations), "country_code", ["country_name"]
    )
    merged = merge_dimension(
        spark.read.parquet(table),
        latest_countries,
        "country_code",
        "country_id",
        "country_name",
    )
    return overwrite_table(merged, table)


def _incoming_wins(incoming_wins_ties: bool) -> Column:
    """Return a condition that is true when the incoming cell takes precedence over the ``stored`` one."""
    existing = F.col("stored")
    order_cols = [INGESTED_AT_COL] if incoming_wins_ties else [INGESTED_AT_COL, "value"]
    return existing.isNull() | (
        F.struct(*order_cols)
        >= F.struct(*(existing[name].alias(name) for name in order_cols))
    )
