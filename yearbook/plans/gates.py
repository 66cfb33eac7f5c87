"""Data quality gates for each layer.

``*_suite`` functions return a lazy report with one row per check. ``validate_*`` functions read the
stored layer, evaluate all its checks and raise ``QualityError`` if any fail.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.jsontext import is_present, map_paths, parse_value
from yearbook.operators.checks import (
    Check,
    check_between,
    check_columns,
    check_in_set,
    check_not_null,
    check_row_count,
    check_rows,
    check_unique,
    column_paths,
    run_quality_gate,
    build_report_row,
    run_suite,
)
from yearbook.operators.rows import union_by_name
from yearbook.plans.archive import read_history_lines
from yearbook.plans.bronze import count_record_schemas
from yearbook.plans.gold import GOLD_NAMES, StarSchema, StarTableNames, read_star
from yearbook.schemas import (
    FIRST_SANE_YEAR,
    FIRST_YEAR,
    LAST_SANE_YEAR,
    LAST_YEAR,
    OBSERVATION_KEY,
    RECORD_FIELDS,
    RECORD_PATHS,
    SILVER_FIELDS,
    INGESTED_AT_COL,
)
from yearbook.sources.parquet import overwrite_table

# Placeholder path for a malformed record, matching Spark's own schema inference.
CORRUPT_PATH = "_corrupt_record"

# The source's status codes for normal, estimated and provisional values.
KNOWN_STATUSES = ("", "E", "P")

AS_DECLARED = "as_declared"


def bronze_checks(columns: Check) -> list[Check]:
    """Return the bronze checks: non-empty input, the given ``columns`` check and non-null ingestion timestamps."""
    return [
        check_row_count(),
        columns,
        check_not_null(INGESTED_AT_COL, "stamp_not_null"),
    ]


def bronze_suite(records: DataFrame) -> DataFrame:
    """Run ``bronze_checks`` on parsed records, requiring exactly the source's fields."""
    return run_suite(records, "bronze", bronze_checks(check_columns(RECORD_PATHS)))


def has_declared_columns(records: DataFrame) -> bool:
    """Return whether parsed records have exactly the source's fields, without scanning any data."""
    return set(column_paths(records.schema)) == set(RECORD_PATHS)


def flag_schema_match(lines: DataFrame) -> DataFrame:
    """Add an ``AS_DECLARED`` flag for lines that have exactly the source's fields, regardless of their values."""

    def untyped_schema(value: Column) -> Column:
        return F.regexp_replace(
            F.schema_of_variant(value), r": [A-Z]++(?:\(\d+,\d+\))?(?=[,>])", ""
        )

    template = {
        name: {"id": 0, "value": 0} if "struct" in data_type else 0
        for name, data_type in RECORD_FIELDS.items()
    }
    matches_schema = untyped_schema(F.col("_value")).eqNullSafe(
        untyped_schema(F.parse_json(F.lit(json.dumps(template))))
    )
    return (
        lines.withColumn("_value", parse_value("line"))
        .withColumn(AS_DECLARED, matches_schema)
        .drop("_value")
    )


def raw_suite(lines: DataFrame) -> DataFrame:
    """Run the ``bronze_suite`` checks on raw JSON lines in a single pass.

    Field names are collected from every record. Schema inference would need an extra pass, and it
    loses an object's nested fields as soon as one record has another type in its place.
    """
    fields = F.col("fields")
    paths = F.coalesce(
        map_paths(fields, lambda path, _: path), F.array(F.lit(CORRUPT_PATH))
    )
    # Explode each schema into one row per path, plus a row with a null path that carries the totals.
    path = F.col("path")
    counts_by_path = (
        count_record_schemas(lines)
        .withColumn("path", F.explode(F.array_append(paths, F.lit(None))))
        .groupBy(path)
        .agg(
            F.sum("count").alias("records"),
            F.sum(F.when(~is_present(fields[INGESTED_AT_COL]), F.col("count"))).alias(
                "unstamped"
            ),
        )
    )
    record_count, missing_timestamps = (
        F.coalesce(F.max(F.when(path.isNull(), F.col(total_col))), F.lit(0))
        for total_col in ("records", "unstamped")
    )
    is_expected = path.isin(*RECORD_PATHS)
    mismatch_count = (
        F.count_if(~is_expected) + len(RECORD_PATHS) - F.count_if(is_expected)
    )
    report = F.array(
        build_report_row(
            "bronze",
            "not_empty",
            None,
            record_count,
            F.lit(0),
            (record_count == 0).cast("int"),
        ),
        build_report_row(
            "bronze", "columns", None, record_count, F.lit(0), mismatch_count
        ),
        build_report_row(
            "bronze",
            "stamp_not_null",
            INGESTED_AT_COL,
            record_count,
            missing_timestamps,
            missing_timestamps,
        ),
    )
    return counts_by_path.agg(report.alias("report")).select(F.inline("report"))


def silver_checks() -> list[Check]:
    """Return the silver checks: non-empty input, exactly the silver columns, non-null IDs and plausible years."""
    return [
        check_row_count(),
        check_columns(SILVER_FIELDS),
        check_not_null("country_id", "country_not_null"),
        check_not_null("indicator_id", "indicator_not_null"),
        check_between("year", FIRST_SANE_YEAR, LAST_SANE_YEAR),
    ]


def silver_suite(observations: DataFrame) -> DataFrame:
    """Run ``silver_checks`` on cleaned observations."""
    return run_suite(observations, "silver", silver_checks())


def gold_suite(
    star: StarSchema, names: StarTableNames = GOLD_NAMES, allow_null: bool = True
) -> DataFrame:
    """Check the star schema for non-empty tables, unique dimension keys and referential integrity.

    Null foreign keys pass if ``allow_null`` is set; ``null_count`` reports them either way.
    """
    foreign_key_checks = [
        check_in_set(
            key, dimension.select(key), f"{key.removesuffix('_id')}_exists", allow_null
        )
        for key, dimension in star.dimensions.items()
    ]
    reports = [
        run_suite(star.fact, names.fact, [check_row_count(), *foreign_key_checks])
    ]
    for name, (key, dimension) in zip(names[1:], star.dimensions.items()):
        reports.append(
            run_suite(dimension, name, [check_row_count(), check_unique(key)])
        )
    return union_by_name(reports)


def strict_rules(country_lookup: DataFrame) -> list[Check]:
    """Return non-blocking checks that each run should pass but that are too strict to fail a refresh.

    They apply to cleaned rows that still have ``obs_status`` and ``folder_code``.
    """
    return [
        check_not_null("year"),
        check_between("year", FIRST_YEAR, LAST_YEAR),
        check_in_set("obs_status", KNOWN_STATUSES, "status_in_set"),
        check_in_set(
            "country_id", country_lookup.select("country_code"), "country_in_set"
        ),
        check_rows("folder_match", F.col("indicator_id") == F.col("folder_code")),
        check_unique(*OBSERVATION_KEY, name="observation_unique"),
    ]


def write_run_quality_report(
    observations: DataFrame, checks: Iterable[Check], path: str
) -> DataFrame:
    """Evaluate ``checks`` on each run's cleaned rows, write the report and return the stored table."""
    return overwrite_table(
        run_suite(observations, "silver", checks, by=[INGESTED_AT_COL]), path
    )


def validate_stored_silver(spark: SparkSession, path: str) -> DataFrame:
    """Run ``silver_suite`` against the actual merged schema of the stored files."""
    return silver_suite(spark.read.parquet(path, mergeSchema=True))


def validate_bronze(
    spark: SparkSession, root: str, archive: str | None = None
) -> list[Row]:
    """Run the quality gate on the raw snapshots under ``root`` and in ``archive``."""
    return run_quality_gate(raw_suite(read_history_lines(spark, root, archive)))


def validate_silver(spark: SparkSession, path: str) -> list[Row]:
    """Run the quality gate on the stored silver table."""
    return run_quality_gate(validate_stored_silver(spark, path))


def validate_gold(
    spark: SparkSession, root: str, names: StarTableNames = GOLD_NAMES
) -> list[Row]:
    """Run the quality gate on the stored star schema."""
    return run_quality_gate(gold_suite(read_star(spark, root, names), names))
