"""Change history derived from the raw snapshots of successive runs.

``records`` are raw records with the ``run_date`` and ``folder_code`` they were landed under.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.scalars import finite_or_null
from yearbook.operators import sketches, versions
from yearbook.operators.components import connected_components
from yearbook.operators.rows import (
    distinct_combinations,
    filter_not_null,
    deduplicate_before_aggregate,
)
from yearbook.plans.silver import (
    get_cell_versions,
    flatten_and_cast_records,
    with_natural_key_names,
)
from yearbook.schemas import CELL_KEY, SERIES_KEY, INGESTED_AT_COL, to_ddl
from yearbook.sources.parquet import overwrite_partitions, scan_or_empty
from yearbook.sources.scratch import collect_bounded

# Maps each coverage metric to the columns whose distinct combinations it counts.
COVERAGE_COLUMNS = {"countries": ["country.id"], "observations": ["country.id", "date"]}
_SUMMARY_FIELDS = {
    "folder_code": "string",
    "run_date": "date",
    "row_count": "bigint",
    **dict.fromkeys(COVERAGE_COLUMNS, "binary"),
}

# Upper bound on the number of distinct months in the supported date range.
_MAX_MONTHS = 12 * 10_000


def snapshot_changes(records: DataFrame) -> DataFrame:
    """Diff each snapshot against its folder's previous one to find added, removed, filled, withdrawn or revised values.

    Periods are compared as raw source strings, so changes in unparseable periods are reported too.
    """
    flattened = with_natural_key_names(flatten_and_cast_records(records))
    key_cols = ["country_code", "date"]
    observations = filter_not_null(flattened, *key_cols).withColumn(
        "value", finite_or_null("value")
    )
    series_cols = ["folder_code", "country_code"]
    changes = versions.snapshot_changes(
        observations, flattened, "folder_code", key_cols, "value", group=series_cols
    )
    return changes.withColumnRenamed("previous_stamp", "previous_ingested_at")


def revision_history(records: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each cell's value, with the validity interval of each version."""
    return versions.build_scd2_history(
        get_cell_versions(flatten_and_cast_records(records)),
        CELL_KEY,
        "value",
        group=SERIES_KEY,
    )


def country_name_history(records: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each country's name, with the validity interval of each version."""
    country_records = filter_not_null(
        with_natural_key_names(flatten_and_cast_records(records)), "country_code"
    )
    country_names = deduplicate_before_aggregate(
        country_records, ["country_code", "country_name", INGESTED_AT_COL]
    )
    return versions.build_scd2_history(
        country_names, ["country_code"], "country_name"
    ).drop("times_seen")


def observations_as_of(records: DataFrame) -> DataFrame:
    """Return point-in-time snapshots of the cells at the end of each month with a run, for reproducing past reports."""
    with_month_end = flatten_and_cast_records(records).withColumn(
        "month_end", F.last_day("run_date")
    )
    month_rows = collect_bounded(
        distinct_combinations(with_month_end, ["month_end"]), _MAX_MONTHS, "months"
    )
    cell_versions = get_cell_versions(with_month_end, keep=["month_end"])
    as_of_dates = [row[0] for row in month_rows]
    snapshots = versions.snapshot_as_of(
        cell_versions,
        CELL_KEY,
        [INGESTED_AT_COL, "value"],
        "month_end",
        as_of_dates,
        group=SERIES_KEY,
    )
    return snapshots.select("as_of", *CELL_KEY, "value", INGESTED_AT_COL)


def linked_country_codes(records: DataFrame) -> DataFrame:
    """Group country codes into connected components linked by shared ISO3 codes.

    A group with several codes is usually one country whose code changed, splitting its series. Aggregates
    have an empty ISO3 code, which creates no link.
    """
    code_pairs = records.select(
        F.col("country.id").alias("country_code"),
        F.nullif("countryiso3code", F.lit("")).alias("second_code"),
    )
    return connected_components(
        code_pairs, "country_code", "second_code"
    ).withColumnRenamed("group", "group_code")


def write_coverage_summary(records: DataFrame, table: str) -> None:
    """Write distinct-count sketches per folder and run date, overwriting only the dates present in ``records``."""
    summaries = sketches.build_distinct_sketches(
        records, ["folder_code", "run_date"], COVERAGE_COLUMNS
    )
    overwrite_partitions(summaries, table, "run_date", "none")


def read_cumulative_coverage(spark: SparkSession, table: str) -> DataFrame:
    """Return cumulative row counts and approximate distinct countries and observations per folder and run date.

    Reads only the stored summaries, never the raw records.
    """
    summaries = scan_or_empty(spark, table, to_ddl(_SUMMARY_FIELDS))
    return sketches.estimate_cumulative_distinct(
        summaries, "folder_code", "run_date", list(COVERAGE_COLUMNS)
    )
