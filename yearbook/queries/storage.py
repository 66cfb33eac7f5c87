"""Queries that write a table in one of the supported storage layouts and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.rows import row_counts
from yearbook.plans import gold
from yearbook.plans.lake import LakeConfig
from yearbook.plans.refresh import SILVER_PARTITIONS
from yearbook.plans.silver import SILVER_TABLE, read_silver
from yearbook.queries import sql
from yearbook.queries.tables import PUBLISHED_NAMES, Tables
from yearbook.schemas import RECORD_FIELDS, INGESTED_AT_COL, to_ddl
from yearbook.sources import catalog, parquet, raw
from yearbook.sources.inputs import get_input_path
from yearbook.sources.scratch import new_scratch_path


def write_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines to their snapshot partitions in order, and read them back with line numbers."""
    root = new_scratch_path(spark, "bronze")
    raw.write_raw_snapshot(
        Tables(spark, data_dir)["bronze_lines"], root, ["line_number"]
    )
    return raw.scan_raw_lines(spark, root)


WRITE_RAW_SNAPSHOT_SQL = """
SELECT * REPLACE (row_number() OVER (PARTITION BY run_date, indicator_code ORDER BY line_number)::INT AS line_number)
FROM bronze_lines
"""


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw files with Spark's JSON reader. Values that do not match the schema become null."""
    return raw.scan_raw_json(
        spark, Tables(spark, data_dir).raw_bundles(), to_ddl(RECORD_FIELDS)
    )


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer partitioned by year, and return the row count of each partition."""
    silver_df = read_silver(spark, Tables(spark, data_dir).stored_silver())
    return silver_df.groupBy("year").agg(F.count("*").alias("row_count"))


WRITE_PARTITIONED_SQL = (
    f"WITH {sql.SILVER} SELECT year, count(*) AS row_count FROM silver GROUP BY year"
)


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer and read it back, recovering the year from the partition paths."""
    return read_silver(spark, Tables(spark, data_dir).stored_silver())


SCAN_PARTITIONED_SQL = f"WITH {sql.SILVER} SELECT {sql.SILVER_COLUMNS} FROM silver"


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published facts as an unpartitioned table, and read it back."""
    path = new_scratch_path(spark, "facts")
    parquet.write_table(Tables(spark, data_dir)["published_facts"], path)
    return spark.read.parquet(path)


WRITE_TABLE_SQL = "SELECT * FROM published_facts"


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published star schema as a gold layer, read its four tables back and count their rows."""
    root = new_scratch_path(spark, "gold")
    gold.write_star(Tables(spark, data_dir).published(), root)
    return row_counts(parquet.scan_tables(spark, root, gold.GOLD_NAMES))


SCAN_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{gold_name}' AS table_name, count(*) AS row_count FROM {published_name}"
    for gold_name, published_name in zip(gold.GOLD_NAMES, PUBLISHED_NAMES)
)


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the published facts as an external table, and query it for the row count of each load."""
    lake = LakeConfig.scratch(spark)
    lake.create_database(spark)
    table = lake.table(PUBLISHED_NAMES.fact)
    catalog.register_table(spark, table, get_input_path(data_dir, PUBLISHED_NAMES.fact))
    return (
        spark.table(table).groupBy(INGESTED_AT_COL).agg(F.count("*").alias("row_count"))
    )


REGISTER_TABLE_SQL = (
    "SELECT _ingested_at, count(*) AS row_count FROM published_facts GROUP BY ALL"
)


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the silver layer, and list the year partitions that the catalog discovers."""
    lake = LakeConfig.scratch(spark)
    lake.create_database(spark)
    table = lake.table(SILVER_TABLE)
    catalog.register_table(
        spark, table, Tables(spark, data_dir).stored_silver(), SILVER_PARTITIONS
    )
    return catalog.list_partitions(spark, table)


RECOVER_PARTITIONS_SQL = (
    f"WITH {sql.SILVER} SELECT DISTINCT year::VARCHAR AS partition_value FROM silver"
)
