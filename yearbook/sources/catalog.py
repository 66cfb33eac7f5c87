"""Register Parquet directories as catalog tables and keep their metadata in sync with the files.

Tables are external: registering one never writes, moves or deletes its data.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from yearbook.schemas import to_ddl
from yearbook.sources.paths import qualify_path
from yearbook.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Placeholder used in directory names for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class SchemaChange:
    """Columns added to a table, and columns retained in its schema but missing from the files."""

    added: tuple[str, ...] = ()
    undelivered: tuple[str, ...] = ()


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    location_literal = quote_sql_literal(qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {location_literal}",
        {"name": database},
    )


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    partitioned_by: Mapping[str, str] | None = None,
) -> SchemaChange:
    """Register a directory as ``table``, or update an existing registration.

    The schema is inferred from the files. Partition columns and their types must be declared in
    ``partitioned_by``, because directory names carry no type information.
    """
    partition_fields = dict(partitioned_by or {})
    file_schema = (
        spark.read.parquet(path, mergeSchema=True).drop(*partition_fields).schema
    )
    if spark.catalog.tableExists(table):
        _require_location(spark, table, path)
        change = merge_new_columns(spark, table, file_schema)
    else:
        columns_ddl = ", ".join(
            filter(None, [file_schema.toDDL(), to_ddl(partition_fields)])
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_fields))})"
            if partition_fields
            else ""
        )
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({columns_ddl}) USING parquet {partition_clause} OPTIONS (path :path)",
            {"table": table, "path": qualify_path(spark, path)},
        )
        change = SchemaChange()
    if partition_fields:
        recover_partitions(spark, table)
    spark.catalog.refreshTable(table)
    return change


def append_to_table(df: DataFrame, table: str, path: str) -> SchemaChange:
    """Append rows to an unpartitioned table as new files, allowing new or missing columns."""
    spark = df.sparkSession
    is_registered = spark.catalog.tableExists(table)
    if is_registered:
        _require_location(spark, table, path)
    df.write.mode("append").parquet(path, compression="snappy")
    return (
        merge_new_columns(spark, table, df.schema)
        if is_registered
        else register_table(spark, table, path)
    )


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register new partition directories and drop partitions whose directories no longer exist."""
    spark.sql("MSCK REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS", {"table": table})


def merge_new_columns(
    spark: SparkSession, table: str, file_schema: StructType | None = None
) -> SchemaChange:
    """Add columns that are in the files but not in the table schema. Columns are never dropped.

    ``file_schema`` is the schema of the latest files. It defaults to the merged schema of all files.
    """
    metadata = describe_table(spark, table)
    if file_schema is None:
        file_schema = spark.read.parquet(metadata["location"], mergeSchema=True).schema
    table_cols = [column["name"] for column in metadata["columns"]]
    present_cols = {
        name.lower()
        for name in (*file_schema.names, *metadata.get("partition_columns", ()))
    }
    registered_cols = {name.lower() for name in table_cols}
    new_fields = [
        StructField(field.name, field.dataType)
        for field in file_schema
        if field.name.lower() not in registered_cols
    ]
    if new_fields:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({StructType(new_fields).toDDL()})",
            {"table": table},
        )
    spark.catalog.refreshTable(table)
    change = SchemaChange(
        added=tuple(field.name for field in new_fields),
        undelivered=tuple(
            name for name in table_cols if name.lower() not in present_cols
        ),
    )
    if change != SchemaChange():
        log.warning(
            "%s: added %s; no longer delivered %s",
            table,
            change.added,
            change.undelivered,
        )
    return change


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``partition_value`` of each registered partition of a table with one partition column."""
    partitions_df = spark.sql("SHOW PARTITIONS IDENTIFIER(:table)", {"table": table})
    value = F.substring_index("partition", "=", -1)
    return partitions_df.select(
        F.nullif(value, F.lit(NULL_PARTITION)).alias("partition_value")
    )


def count_rows_by_partition(spark: SparkSession, table: str) -> DataFrame:
    """Return a snapshot of each registered partition's row count, queried through the catalog."""
    (partition_col,) = describe_table(spark, table)["partition_columns"]
    counts_df = (
        spark.table(table)
        .groupBy(F.col(_quote_identifier(partition_col)).cast("string").alias("found"))
        .count()
    )
    joined_df = list_partitions(spark, table).join(
        counts_df, F.col("partition_value").eqNullSafe(F.col("found")), "left"
    )
    return checkpoint(
        joined_df.select(
            "partition_value", F.coalesce("count", F.lit(0)).alias("row_count")
        )
    )


def diff_partitions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two ``count_rows_by_partition`` results, labeling each partition 'added', 'dropped' or 'kept'.

    The null partition is reported as 'none'.
    """
    old_df = before_df.fillna("none").toDF("partition_name", "rows_before")
    new_df = after_df.fillna("none").toDF("partition_name", "rows_after")
    change = F.when(F.col("rows_before").isNull(), "added").when(
        F.col("rows_after").isNull(), "dropped"
    )
    return (
        old_df.join(new_df, "partition_name", "full")
        .withColumn("change", change.otherwise("kept"))
        .fillna(0)
    )


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return a table's catalog metadata, including its columns, partition columns and location."""
    metadata_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
    )
    return json.loads(metadata_df.first()[0])


def profile_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return each column's data type, partition flag, row count and null count, queried through the catalog."""
    metadata = describe_table(spark, table)
    df = spark.table(table)
    column_stats = [
        F.struct(
            F.lit(metadata["table_name"]).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(name in metadata.get("partition_columns", ())).alias("is_partition"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(_quote_identifier(name)).isNull()).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def quote_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal, for clauses that do not accept parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _require_location(spark: SparkSession, table: str, path: str) -> None:
    location = describe_table(spark, table).get("location")
    if location is None or qualify_path(spark, location) != qualify_path(spark, path):
        raise ValueError(
            f"{table} is already registered for {location or 'a view'}, not for {path}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
