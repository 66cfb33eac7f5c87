"""Data quality queries for the silver layer and star schema. Failures are returned as rows, not raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators import audits, dimensions
from yearbook.operators.rows import distinct_combinations
from yearbook.plans import gates, gold
from yearbook.plans.silver import get_cell_versions, with_natural_key_names
from yearbook.queries import sql
from yearbook.queries.tables import PUBLISHED_NAMES, Tables
from yearbook.schemas import FIRST_YEAR, LAST_YEAR, INGESTED_AT_COL
from yearbook.sources.scratch import new_scratch_path


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored silver table is non-empty and has the expected columns, non-null codes and valid years."""
    report = gates.validate_stored_silver(
        spark, Tables(spark, data_dir).stored_silver()
    )
    return report.drop("column_name", "null_count")


VALIDATE_SILVER_SQL = f"""
WITH {sql.SILVER},
counts AS (
    SELECT count(*) AS row_count, (count(*) = 0)::BIGINT AS not_empty, 0::BIGINT AS "columns",
           count(*) - count(country_id) AS country_not_null, count(*) - count(indicator_id) AS indicator_not_null,
           count(*) FILTER (year NOT BETWEEN 1960 AND 2030) AS year_range
    FROM silver
)
SELECT 'silver' AS table_name, check_name, row_count, failed_count, failed_count = 0 AS success
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME check_name VALUE failed_count)
"""


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the published star schema for empty tables, duplicate keys and orphaned facts."""
    return gates.gold_suite(Tables(spark, data_dir).published(), PUBLISHED_NAMES).drop(
        "column_name"
    )


_DIMENSIONS = {
    "country": "published_countries",
    "indicator": "published_indicators",
    "year": "published_years",
}

_DIMENSION_CHECKS = "".join(f"""
    UNION ALL SELECT '{table}', 'not_empty', count(*), 0, (count(*) = 0)::BIGINT FROM {table}
    UNION ALL SELECT '{table}', 'key_unique', count(*), 0, count(*) FILTER (copies > 1)
    FROM (SELECT count(*) OVER (PARTITION BY {dim_name}_id) AS copies FROM {table})
    UNION ALL SELECT 'published_facts', '{dim_name}_exists', count(*), count(*) - count({dim_name}_id),
        count({dim_name}_id) FILTER ({dim_name}_id NOT IN (SELECT {dim_name}_id FROM {table}))
    FROM published_facts""" for dim_name, table in _DIMENSIONS.items())

VALIDATE_GOLD_SQL = f"""
SELECT *, failed_count = 0 AS success FROM (
    SELECT 'published_facts' AS table_name, 'not_empty' AS check_name, count(*) AS row_count,
           0::BIGINT AS null_count, (count(*) = 0)::BIGINT AS failed_count
    FROM published_facts {_DIMENSION_CHECKS}
)
"""


def run_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the strict rules on each run's silver rows and return the persisted report."""
    tables = Tables(spark, data_dir)
    rules = gates.strict_rules(tables["country_lookup"])
    report = gates.write_run_quality_report(
        tables.cleaned("folder_code", "obs_status"),
        rules,
        new_scratch_path(spark, "report"),
    )
    return report.select(
        INGESTED_AT_COL, "check_name", "row_count", "failed_count", "success"
    )


RUN_RULE_SUITE_SQL = f"""
WITH {sql.SILVER},
counts AS (
    SELECT _ingested_at, count(*) AS row_count, count(*) - count(year) AS year_not_null,
           count(*) FILTER (year NOT BETWEEN 1990 AND 2024) AS year_range,
           count(*) FILTER (obs_status NOT IN ('', 'E', 'P')) AS status_in_set,
           count(country_id) FILTER (country_id NOT IN (SELECT country_code FROM country_lookup)) AS country_in_set,
           count(*) FILTER (indicator_id <> folder_code) AS folder_match,
           count(year) FILTER (copies > 1 AND country_id IS NOT NULL AND indicator_id IS NOT NULL) AS observation_unique
    FROM (SELECT *, count(*) OVER (PARTITION BY _ingested_at, country_id, indicator_id, year) AS copies FROM silver)
    GROUP BY _ingested_at
)
SELECT _ingested_at, check_name, row_count, failed_count, failed_count = 0 AS success
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (_ingested_at, row_count)) INTO NAME check_name VALUE failed_count)
"""


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the null rate of ``value`` is below 20%, per indicator and for the whole table ('*')."""
    null_rates = audits.check_null_rate(
        with_natural_key_names(Tables(spark, data_dir).cleaned()),
        "value",
        "indicator_code",
    )
    scope = F.when(F.col("indicator_code").isNull(), "table").otherwise("indicator")
    return null_rates.select(scope.alias("scope"), "*").fillna("*", ["indicator_code"])


CHECK_NULL_RATE_SQL = f"""
WITH {sql.SILVER},
counts AS (
    SELECT 'indicator' AS scope, indicator_id AS indicator_code, count(*) AS row_count,
           count(*) - count(value) AS null_count
    FROM silver WHERE indicator_id IS NOT NULL GROUP BY indicator_id
    UNION ALL SELECT 'table', '*', count(*), count(*) - count(value) FROM silver
)
SELECT *, null_count / nullif(row_count, 0) AS null_rate, 5 * null_count < row_count AS success FROM counts
"""


def check_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every country in the lookup table has a record for each year and configured indicator."""
    tables = Tables(spark, data_dir)
    indicator_codes = tables.configured()
    expected_groups = audits.explode_literals(
        tables["country_lookup"].select("country_code"),
        "indicator_code",
        indicator_codes,
    )
    records = get_cell_versions(tables.typed()).filter(
        F.col("indicator_code").isin(list(indicator_codes))
    )
    counts = audits.check_group_counts(
        records, expected_groups, "year", LAST_YEAR - FIRST_YEAR + 1
    )
    return counts.withColumnsRenamed(
        {"period_count": "year_count", "missing_periods": "missing_years"}
    )


CHECK_GROUP_COUNTS_SQL = f"""
WITH {sql.CELLS}, {sql.CONFIGURED},
expected AS (SELECT country_code, unnest((SELECT list(code) FROM configured)) AS indicator_code FROM country_lookup)
SELECT country_code, indicator_code, count(year) AS row_count, count(DISTINCT year)::INT AS year_count,
       35 - year_count AS missing_years, year_count = 35 AS success
FROM expected LEFT JOIN deliveries USING (country_code, indicator_code) GROUP BY country_code, indicator_code
"""


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every run loaded every configured indicator into the silver layer."""
    tables = Tables(spark, data_dir)
    runs = distinct_combinations(tables["bronze_records"], [INGESTED_AT_COL])
    return audits.check_coverage(
        with_natural_key_names(tables.cleaned()),
        runs,
        "indicator_code",
        tables.configured(),
    )


CHECK_COVERAGE_SQL = f"""
WITH {sql.SILVER}, {sql.CONFIGURED},
expected AS (
    SELECT _ingested_at, unnest((SELECT list(code) FROM configured)) AS indicator_id
    FROM (SELECT DISTINCT _ingested_at FROM bronze_records)
)
SELECT _ingested_at, indicator_id AS indicator_code, count(run_date) AS row_count, count(value) AS value_count,
       count(run_date) > 0 AS success
FROM expected LEFT JOIN silver USING (_ingested_at, indicator_id) GROUP BY _ingested_at, indicator_id
"""


def check_code_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country codes missing from the lookup table and suggest a correction where possible."""
    tables = Tables(spark, data_dir)
    count_exprs = {
        "row_count": F.count("*"),
        "indicator_count": F.count_distinct("indicator_code"),
    }
    return audits.check_code_standard(
        with_natural_key_names(tables.cleaned()),
        "country_code",
        tables["country_lookup"],
        count_exprs,
    )


CHECK_CODE_STANDARD_SQL = f"""
WITH {sql.SILVER}
SELECT country_id AS country_code, count(*) AS row_count, count(DISTINCT indicator_id) AS indicator_count,
       max(country_lookup.country_code) AS suggestion
FROM silver LEFT JOIN country_lookup ON country_lookup.country_code
    = translate(trim(country_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_code FROM country_lookup)
GROUP BY country_id
"""


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-finite and out-of-range values per indicator."""
    tables = Tables(spark, data_dir)
    observations = with_natural_key_names(tables.cleaned())
    return audits.check_value_ranges(
        observations, "value", "indicator_code", tables["indicator_lookup"]
    )


CHECK_VALUE_RANGES_SQL = f"""
WITH {sql.SILVER}
SELECT indicator_id AS indicator_code, count(value) AS checked_count,
       count(*) FILTER (NOT isfinite(value)) AS not_finite_count,
       count(*) FILTER (isfinite(value) AND NOT isnan(min_value) AND value < min_value) AS below_count,
       count(*) FILTER (isfinite(value) AND NOT isnan(max_value) AND value > max_value) AS above_count,
       not_finite_count + below_count + above_count = 0 AS success
FROM silver LEFT JOIN indicator_lookup ON indicator_id = indicator_lookup.indicator_code
WHERE indicator_id IS NOT NULL GROUP BY indicator_id
"""


def check_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots whose row count dropped by more than 10% from the folder's previous snapshot."""
    snapshots = Tables(spark, data_dir)["bronze_records"].groupBy(
        "folder_code", INGESTED_AT_COL
    )
    snapshot_counts = snapshots.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country.id").alias("country_count"),
    )
    return audits.check_volume_drop(snapshot_counts, "folder_code", INGESTED_AT_COL)


CHECK_VOLUME_DROP_SQL = """
SELECT *, lag(row_count) OVER (PARTITION BY folder_code ORDER BY _ingested_at) AS previous_count,
       row_count / previous_count AS ratio, coalesce(10 * row_count >= 9 * previous_count, true) AS success
FROM (SELECT folder_code, _ingested_at, count(*) AS row_count, count(DISTINCT country.id) AS country_count
      FROM bronze_records GROUP BY ALL)
"""


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each silver column (null count, distinct count, min/max) to help set check thresholds."""
    return audits.profile_columns(Tables(spark, data_dir).cleaned())


def _profile_sql(column: str, number: str = "NULL", text: str = "NULL") -> str:
    return f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count,
       min({number}::DOUBLE) FILTER (isfinite({number}::DOUBLE)) AS min_number,
       max({number}::DOUBLE) FILTER (isfinite({number}::DOUBLE)) AS max_number,
       max(length({text}::VARCHAR))::INT AS max_length
FROM silver"""


SILVER_COLUMN_PROFILE_SQL = f"WITH {sql.SILVER} " + " UNION ALL ".join(
    (
        _profile_sql(name, number=name)
        if name in ("year", "value")
        else _profile_sql(name, text=name)
    )
    for name in sql.SILVER_COLUMNS.split(", ")
)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver and fact row counts to detect join fan-out caused by renamed dimension members."""
    observations = Tables(spark, data_dir).cleaned()
    return gold.reconcile_star(observations, gold.build_star(observations))


RECONCILE_COUNTS_SQL = f"""
WITH {sql.SILVER}, {sql.STAR}
SELECT indicator_code, year, count(*) FILTER (side = 'silver') AS silver_rows,
       count(*) FILTER (side = 'fact') AS fact_rows,
       fact_rows - silver_rows AS surplus, fact_rows = silver_rows AS success
FROM (SELECT indicator_code, year, 'fact' AS side FROM facts UNION ALL SELECT indicator_id, year, 'silver' FROM silver)
GROUP BY indicator_code, year
"""


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the published fact table that are null or have no matching dimension row."""
    star = Tables(spark, data_dir).published()
    orphans = dimensions.fk_orphans(star.fact, star.dimensions, allow_null=False)
    return orphans.select("fact_id", "key_name", "key_value", "problem")


FK_ORPHANS_SQL = " UNION ALL ".join(
    f"""
SELECT fact_id, '{dim_name}_id' AS key_name, {dim_name}_id AS key_value,
       CASE WHEN {dim_name}_id IS NULL THEN 'null' ELSE 'orphan' END AS problem
FROM published_facts ANTI JOIN {table} USING ({dim_name}_id)"""
    for dim_name, table in _DIMENSIONS.items()
)


def duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations in the published fact table and flag those with conflicting values."""
    facts = Tables(spark, data_dir)["published_facts"]
    return audits.duplicate_facts(
        facts,
        list(gold.NATURAL_KEYS),
        "value",
        {"fact_ids": "fact_id", "loads": INGESTED_AT_COL},
    )


DUPLICATE_FACTS_SQL = """
SELECT country_id, indicator_id, year_id, count(*) AS fact_rows, count(DISTINCT fact_id) AS fact_ids,
       count(DISTINCT _ingested_at) AS loads, count(DISTINCT value) + (count(value) < count(*))::INT > 1 AS conflicting
FROM published_facts WHERE country_id IS NOT NULL AND indicator_id IS NOT NULL AND year_id IS NOT NULL
GROUP BY country_id, indicator_id, year_id HAVING count(*) > 1
"""

_PRIMARY_KEYS = dict(zip(PUBLISHED_NAMES, ("fact_id", *gold.NATURAL_KEYS)))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary key values in the published star schema, including fact ids."""
    tables = Tables(spark, data_dir)
    return audits.find_duplicate_keys(
        {name: (tables[name], key) for name, key in _PRIMARY_KEYS.items()}
    )


REPEATED_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM {table} t GROUP BY {key} HAVING count(*) > 1"""
    for table, key in _PRIMARY_KEYS.items()
)
