"""Queries that build and maintain the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.rows import union_by_name
from yearbook.plans import merges, silver
from yearbook.queries import sql
from yearbook.queries.tables import Tables, split_latest_day
from yearbook.schemas import CELL_KEY
from yearbook.sources.scratch import new_scratch_path


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw files, write the silver table partitioned by year, and read it back."""
    path = new_scratch_path(spark, "silver")
    silver.silver_transform(spark, Tables(spark, data_dir).raw_folders(), path)
    return silver.read_silver(spark, path)


SILVER_TRANSFORM_SQL = (
    f"WITH {sql.LINES}, {sql.SILVER_OF_LINES} SELECT {sql.SILVER_COLUMNS} FROM silver"
)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and cast the raw records, dropping rows where both year and value are null."""
    return silver.clean_observations(Tables(spark, data_dir)["bronze_records"])


CLEAN_OBSERVATIONS_SQL = f"WITH {sql.SILVER} SELECT {sql.SILVER_COLUMNS} FROM silver"


def select_series_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter records to the indicators and year range configured in the source settings."""
    tables = Tables(spark, data_dir)
    return silver.select_series_range(tables["bronze_records"], tables.sources())


SELECT_SERIES_RANGE_SQL = f"""
WITH {sql.SILVER}
SELECT country_id AS country_code, indicator_id AS indicator_code, year, value, _ingested_at
FROM typed WHERE EXISTS (
    FROM source_settings WHERE list_contains(indicators, indicator_id)
    AND year BETWEEN {sql.parse_integer("date_range_start")} AND {sql.parse_integer("date_range_end")})
"""


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the silver layer, keeping the latest row per country, indicator and year."""
    return silver.deduplicate_observations(Tables(spark, data_dir).cleaned())


LATEST_OBSERVATION_SQL = f"""
WITH {sql.SILVER}
SELECT {sql.SILVER_COLUMNS} FROM silver
QUALIFY country_id IS NULL OR indicator_id IS NULL OR year IS NULL OR row_number() OVER (
    PARTITION BY country_id, indicator_id, year
    ORDER BY _ingested_at DESC, value DESC NULLS LAST, country_name DESC NULLS LAST, indicator_name DESC NULLS LAST) = 1
"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest day into a table of earlier days' cells and return each row with its merge action."""
    history, latest_batch = split_latest_day(Tables(spark, data_dir).typed())
    table_path = new_scratch_path(spark, "cells")
    merges.store_cells(silver.get_cell_versions(history), table_path)
    upserted = merges.upsert_cells(silver.get_cell_versions(latest_batch), table_path)
    changes = upserted.filter(F.col("action") != "confirmed").drop("old_value")
    return (
        merges.read_cells(spark, table_path)
        .join(changes, list(CELL_KEY), "left")
        .fillna("unchanged", ["action"])
    )


SILVER_UPSERT_SQL = f"""
WITH {sql.CELLS},
stored AS (FROM deliveries WHERE run_date < (SELECT max(run_date) FROM bronze_records) QUALIFY {sql.LATEST_CELL})
SELECT cells.*, CASE WHEN stored._ingested_at IS NULL THEN 'inserted'
                     WHEN cells.value IS DISTINCT FROM stored.value THEN 'updated' ELSE 'unchanged' END AS action
FROM cells LEFT JOIN stored USING (country_code, indicator_code, year)
"""


def compact_upserted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and compact the first and last days, then the rest as late data, and read both outputs as plain Parquet."""
    cell_versions = silver.get_cell_versions(
        Tables(spark, data_dir).typed(), ["run_date"]
    )
    table_path = new_scratch_path(spark, "cells")
    run_date = F.col("run_date")
    min_date, max_date = (
        Tables(spark, data_dir)["bronze_records"]
        .agg(F.min(run_date), F.max(run_date))
        .first()
    )
    compacted_paths = []
    for batch_filters in (
        [run_date == min_date, (run_date == max_date) & (run_date != min_date)],
        [(run_date != min_date) & (run_date != max_date)],
    ):
        for batch_filter in batch_filters:
            merges.merge_cells(cell_versions.filter(batch_filter), table_path)
        compacted_paths.append(merges.cell_table(table_path).compact(spark))
    return union_by_name(
        spark.read.parquet(path).select(
            F.lit(compaction_number).alias("compaction"), "*"
        )
        for compaction_number, path in enumerate(compacted_paths, 1)
    )


COMPACT_UPSERTED_TABLE_SQL = f"""
WITH {sql.CELLS}
SELECT 1 AS compaction, * EXCLUDE (run_date) FROM deliveries
WHERE run_date IN (SELECT unnest([min(run_date), max(run_date)]) FROM bronze_records) QUALIFY {sql.LATEST_CELL}
UNION ALL SELECT 2, * FROM cells
"""


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods that cannot be parsed as a year, with counts of the rows dropped and kept by cleaning."""
    return silver.audit_unparseable_periods(Tables(spark, data_dir)["bronze_records"])


CAST_LOSS_AUDIT_SQL = f"""
WITH {sql.SILVER}
SELECT folder_code, date, count(*) - count(value) AS dropped_rows, count(value) AS kept_rows,
       min(run_date) AS first_seen, max(run_date) AS last_seen
FROM typed WHERE year IS NULL GROUP BY folder_code, date
"""
