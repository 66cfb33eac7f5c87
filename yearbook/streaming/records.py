"""Streaming jobs over raw lines and records: cleaning, upserts, quality metrics and revision alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearbook.operators.rows import filter_not_null
from yearbook.plans.merges import merge_cells
from yearbook.plans.silver import (
    get_cell_versions,
    clean_lines,
    flatten_and_cast_records,
)
from yearbook.schemas import (
    CELL_KEY,
    CELL_FIELDS,
    FIRST_SANE_YEAR,
    LAST_SANE_YEAR,
    LINE,
    SERIES_KEY,
    SILVER_FIELDS,
    INGESTED_AT_COL,
    to_ddl,
)
from yearbook.sources.keyed import KeyedTable
from yearbook.sources.parquet import repartition_for_write, scan_or_empty
from yearbook.streaming.runner import for_each_batch, for_each_update, start

LOADED_FIELDS = {
    "run_date": "date",
    "indicator_code": "string",
    "line_number": "int",
    **SILVER_FIELDS,
}
QUALITY_FIELDS = {
    "run_date": "date",
    "folder_code": "string",
    **dict.fromkeys(
        ("row_count", "null_values", "null_codes", "null_years", "bad_years"), "bigint"
    ),
    "alert": "boolean",
}
ALERT_FIELDS = {
    **{name: CELL_FIELDS[name] for name in CELL_KEY},
    "first_seen": "string",
    "last_seen": "string",
    "first_value": "double",
    "last_value": "double",
    "active": "boolean",
}


def start_silver_load(
    lines: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned lines to a table partitioned by year.

    Spark's file sink records the files of each committed batch in a metadata log that readers
    use, which gives exactly-once semantics.
    """
    cleaned_df = repartition_for_write(
        clean_lines(lines, keep=LINE), ["year"], "spread"
    )
    return start(
        cleaned_df.writeStream.format("parquet")
        .option("path", table)
        .partitionBy("year"),
        progress,
        interval,
    )


def read_silver_load(spark: SparkSession, table: str) -> DataFrame:
    """Read the cleaned lines loaded so far, with their source snapshot and line number."""
    return scan_or_empty(spark, table, to_ddl(LOADED_FIELDS))


def start_latest_upsert(
    records: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert records into a cell table, resolving conflicts by ingestion timestamp. The table is the only state."""
    cell_versions = get_cell_versions(flatten_and_cast_records(records))
    return start(
        for_each_batch(cell_versions, lambda batch_df: merge_cells(batch_df, table)),
        progress,
        interval,
    )


def start_run_quality(
    records: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain quality metrics per run date and folder, setting ``alert`` where the silver quality gate would fail."""
    year = F.col("year")
    metrics_df = (
        flatten_and_cast_records(records)
        .groupBy("run_date", "folder_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(
                F.col("country_id").isNull() | F.col("indicator_id").isNull()
            ).alias("null_codes"),
            F.count_if(year.isNull()).alias("null_years"),
            F.count_if(~year.between(FIRST_SANE_YEAR, LAST_SANE_YEAR)).alias(
                "bad_years"
            ),
        )
        .withColumn("alert", F.col("null_codes") + F.col("bad_years") > 0)
    )
    return start(
        for_each_update(metrics_df, quality_table(table).merge), progress, interval
    )


def read_run_quality(spark: SparkSession, table: str) -> DataFrame:
    """Read the current quality metrics."""
    return quality_table(table).read(spark)


def start_revision_alerts(
    records: DataFrame,
    table: str,
    progress: str,
    interval: str | None = None,
    tolerance: float = 0.01,
) -> StreamingQuery:
    """Maintain alerts for cells whose latest value differs from their first by more than the relative ``tolerance``.

    The state store holds each cell's first and latest version. The table holds only cells that have
    triggered an alert; a cell that returns to within tolerance is kept with ``active`` set to false.
    """
    first_value = -F.col("first.negated")
    last_value = F.col("last.value")
    first_last_df = (
        filter_not_null(get_cell_versions(flatten_and_cast_records(records)), "value")
        .groupBy(*CELL_KEY)
        .agg(
            F.min(F.struct(INGESTED_AT_COL, (-F.col("value")).alias("negated"))).alias(
                "first"
            ),
            F.max(F.struct(INGESTED_AT_COL, "value")).alias("last"),
        )
        .select(
            *CELL_KEY,
            F.col("first")[INGESTED_AT_COL].alias("first_seen"),
            F.col("last")[INGESTED_AT_COL].alias("last_seen"),
            first_value.alias("first_value"),
            last_value.alias("last_value"),
            (F.abs(last_value - first_value) > tolerance * F.abs(first_value)).alias(
                "active"
            ),
        )
    )

    def upsert_alerts(batch_df: DataFrame) -> None:
        alert_table(table).merge(
            batch_df, lambda df: df.filter(F.col("active") | F.isnotnull("stored"))
        )

    # A cell with only one ingestion timestamp has never triggered an alert.
    reingested_df = first_last_df.filter(F.col("first_seen") < F.col("last_seen"))
    return start(for_each_update(reingested_df, upsert_alerts), progress, interval)


def read_revision_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Read the active revision alerts."""
    return alert_table(table).read(spark).filter("active").drop("active")


def quality_table(path: str) -> KeyedTable:
    """Return the table maintained by ``start_run_quality``."""
    return KeyedTable(path, QUALITY_FIELDS, ["run_date", "folder_code"], "run_date")


def alert_table(path: str) -> KeyedTable:
    """Return the table maintained by ``start_revision_alerts``."""
    return KeyedTable(path, ALERT_FIELDS, CELL_KEY, "year", bucket_by=SERIES_KEY)
