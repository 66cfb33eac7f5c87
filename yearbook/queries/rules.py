"""Queries that run each type of data quality rule and each layer's suite, using the full report schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import checks
from yearbook.plans import gates, gold
from yearbook.plans.silver import deduplicate_observations
from yearbook.queries import sql
from yearbook.queries.tables import PUBLISHED_NAMES, Tables
from yearbook.schemas import (
    FIRST_YEAR,
    LAST_YEAR,
    RECORD_FIELDS,
    RECORD_PATHS,
    SILVER_FIELDS,
)
from yearbook.session import apply_defaults
from yearbook.sources.raw import scan_raw_json
from yearbook.sources.scratch import create_local_df, staged


def _report_row_sql(
    table: str,
    check_name: str,
    failed_count_expr: str,
    column: str | None = None,
    source: str | None = None,
) -> str:
    column_name_expr, null_count_expr = (
        (f"'{column}'", f"count(*) - count({column})")
        if column
        else ("NULL::VARCHAR", "0::BIGINT")
    )
    return f"""
SELECT '{table}' AS table_name, '{check_name}' AS check_name, {column_name_expr} AS column_name, count(*) AS row_count,
       {null_count_expr} AS null_count, ({failed_count_expr})::BIGINT AS failed_count, failed_count = 0 AS success
FROM {source or table}"""


def _report_sql(*lines: str) -> str:
    return f"WITH {sql.SILVER} " + " UNION ALL ".join(lines)


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the silver layer is not empty."""
    return checks.run_suite(
        Tables(spark, data_dir).cleaned(), "silver", [checks.check_row_count()]
    )


_NOT_EMPTY = _report_row_sql("silver", "not_empty", "count(*) = 0")
CHECK_ROW_COUNT_SQL = _report_sql(_NOT_EMPTY)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the schema Spark infers from the raw files has exactly the source's fields."""
    rule = checks.check_columns(RECORD_PATHS)
    return _run_suite_on_inferred_records(
        spark, data_dir, lambda df: checks.run_suite(df, "bronze", [rule])
    )


def _run_suite_on_inferred_records(
    spark: SparkSession, data_dir: str, suite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a suite in a separate case-sensitive session, so ``Date`` and ``date`` differ, and collect its small report."""
    case_sensitive_spark = apply_defaults(spark.newSession())
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    report_df = suite(
        scan_raw_json(case_sensitive_spark, Tables(spark, data_dir).raw_bundles())
    )
    return create_local_df(spark, report_df.collect(), checks.REPORT_FIELDS)


_COLUMNS = _report_row_sql("silver", "columns", "0")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column of the silver layer for nulls."""
    return checks.run_suite(
        Tables(spark, data_dir).cleaned(),
        "silver",
        map(checks.check_not_null, SILVER_FIELDS),
    )


CHECK_NOT_NULL_SQL = _report_sql(
    *(
        _report_row_sql("silver", f"{name}_not_null", f"count(*) - count({name})", name)
        for name in SILVER_FIELDS
    )
)


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all years in the silver layer are within the requested range."""
    rule = checks.check_between("year", FIRST_YEAR, LAST_YEAR)
    return checks.run_suite(Tables(spark, data_dir).cleaned(), "silver", [rule])


CHECK_BETWEEN_SQL = _report_sql(
    _report_row_sql(
        "silver",
        "year_range",
        "count(*) FILTER (year NOT BETWEEN 1990 AND 2024)",
        "year",
    )
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``fact_id`` is unique in the published fact table."""
    facts_df = Tables(spark, data_dir)["published_facts"]
    return checks.run_suite(
        facts_df, PUBLISHED_NAMES.fact, [checks.check_unique("fact_id")]
    )


def _unique_sql(table: str, key: str) -> str:
    key_counts_sql = (
        f"(SELECT *, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})"
    )
    return _report_row_sql(
        table, "key_unique", "count(*) FILTER (copies > 1)", key, key_counts_sql
    )


CHECK_UNIQUE_SQL = _unique_sql("published_facts", "fact_id")


def check_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the silver layer contains only known statuses and only indicators from the lookup table."""
    tables = Tables(spark, data_dir)
    rules = [
        checks.check_in_set("obs_status", gates.KNOWN_STATUSES),
        checks.check_in_set(
            "indicator_id", tables["indicator_lookup"].select("indicator_code")
        ),
    ]
    return checks.run_suite(tables.cleaned("obs_status"), "silver", rules)


CHECK_IN_SET_SQL = _report_sql(
    _report_row_sql(
        "silver",
        "obs_status_in_set",
        "count(*) FILTER (obs_status NOT IN ('', 'E', 'P'))",
        "obs_status",
    ),
    _report_row_sql(
        "silver",
        "indicator_id_in_set",
        "count(indicator_id) FILTER (indicator_id NOT IN (SELECT indicator_code FROM indicator_lookup))",
        "indicator_id",
    ),
)


def run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the published country dimension has rows, non-null codes and names, and unique keys."""
    rules = [
        checks.check_row_count(),
        checks.check_not_null("country_code"),
        checks.check_not_null("country_name"),
        checks.check_unique("country_id"),
    ]
    return checks.run_suite(
        Tables(spark, data_dir)["published_countries"], PUBLISHED_NAMES.countries, rules
    )


RUN_SUITE_SQL = _report_sql(
    _report_row_sql("published_countries", "not_empty", "count(*) = 0"),
    *(
        _report_row_sql(
            "published_countries", f"{name}_not_null", f"count(*) - count({name})", name
        )
        for name in ("country_code", "country_name")
    ),
    _unique_sql("published_countries", "country_id"),
)


def bronze_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze checks on the raw files, using the schema that Spark infers from them."""
    return _run_suite_on_inferred_records(spark, data_dir, gates.bronze_suite)


_BRONZE_LINES = (
    _report_row_sql("bronze", "not_empty", "count(*) = 0", source="bronze_records"),
    _report_row_sql("bronze", "columns", "0", source="bronze_records"),
    _report_row_sql(
        "bronze",
        "stamp_not_null",
        "count(*) - count(_ingested_at)",
        "_ingested_at",
        "bronze_records",
    ),
)


def silver_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver checks on the cleaned rows before they are written."""
    return gates.silver_suite(Tables(spark, data_dir).cleaned())


_SILVER_LINES = (
    _NOT_EMPTY,
    _COLUMNS,
    _report_row_sql(
        "silver", "country_not_null", "count(*) - count(country_id)", "country_id"
    ),
    _report_row_sql(
        "silver", "indicator_not_null", "count(*) - count(indicator_id)", "indicator_id"
    ),
    _report_row_sql(
        "silver",
        "year_range",
        "count(*) FILTER (year NOT BETWEEN 1960 AND 2030)",
        "year",
    ),
)
SILVER_SUITE_SQL = _report_sql(*_SILVER_LINES)


def gold_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold checks on a star schema built from the latest observations, treating null keys as failures."""
    observations_df = staged(
        deduplicate_observations(Tables(spark, data_dir).cleaned())
    )
    return gates.gold_suite(
        gold.build_star(observations_df, "latest"), allow_null=False
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze and silver suites through a single quality gate, and return the failed checks."""
    failed_checks = []
    records_df = Tables(spark, data_dir)["bronze_records"].select(*RECORD_FIELDS)
    try:
        checks.run_quality_gate(
            gates.bronze_suite(records_df), silver_suite(spark, data_dir)
        )
    except checks.QualityError as error:
        failed_checks = error.failed
    return create_local_df(spark, failed_checks, checks.REPORT_FIELDS)


QUALITY_GATE_SQL = (
    f"SELECT * FROM ({_report_sql(*_BRONZE_LINES, *_SILVER_LINES)}) WHERE NOT success"
)
