"""Queries on the bronze layer's raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans import bronze, gates
from yearbook.queries import sql
from yearbook.queries.tables import Tables
from yearbook.sources.raw import scan_raw_records, scan_raw_text
from yearbook.sources.scratch import new_scratch_path


def write_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records as JSON Lines and read them all back. A rerun overwrites its own partitions."""
    root = new_scratch_path(spark, "bronze")
    bronze.write_raw_records(Tables(spark, data_dir)["bronze_records"], root)
    return scan_raw_records(spark, root)


WRITE_RAW_SNAPSHOTS_SQL = """
SELECT * FROM bronze_records QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY run_date, folder_code)
"""


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether bronze records exist, have the source's fields and have an ingestion timestamp."""
    lines_df = scan_raw_text(spark, Tables(spark, data_dir).raw_folders())
    return gates.raw_suite(lines_df).drop("column_name", "null_count")


VALIDATE_BRONZE_SQL = f"""
WITH {sql.LINES}, {sql.PATHS},
seen AS (SELECT path FROM paths UNION SELECT '_corrupt_record' FROM lines WHERE NOT blank AND doc IS NULL),
expected AS (SELECT unnest({sql.RECORD_PATHS}) AS path),
records AS (
    SELECT count(*) AS row_count, count(*) FILTER ((doc->>'$._ingested_at') IS NULL) AS unstamped
    FROM lines WHERE NOT blank
),
checks AS (
    SELECT 'not_empty' AS check_name, row_count, (row_count = 0)::BIGINT AS failed_count FROM records
    UNION ALL SELECT 'stamp_not_null', row_count, unstamped FROM records
    UNION ALL SELECT 'columns', row_count,
        (SELECT count(*) FROM seen FULL JOIN expected ON seen.path = expected.path
         WHERE seen.path IS NULL OR expected.path IS NULL) FROM records
)
SELECT 'bronze' AS table_name, *, failed_count = 0 AS success FROM checks
"""


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw lines into accepted records and quarantined lines, and return the quarantined lines."""
    root = new_scratch_path(spark, "quarantine")
    return bronze.quarantine_lines(
        Tables(spark, data_dir)["bronze_lines"], f"{root}/accepted", f"{root}/rejected"
    )


QUARANTINE_RAW_LINES_SQL = f"""
WITH {sql.LINES},
judged AS (
    SELECT run_date, indicator_code, line_number,
        CASE WHEN doc IS NULL THEN 'broken'
             WHEN list_has_any(json_type(doc, ['$.country', '$.indicator']),
                               ['ARRAY', 'VARCHAR', 'BOOLEAN', 'DOUBLE', 'BIGINT', 'UBIGINT'])
               OR list_has_any(json_type(doc, ['$.value', '$.decimal']), ['OBJECT', 'ARRAY', 'VARCHAR', 'BOOLEAN'])
               OR list_has_any(json_type(doc, ['$.country.id', '$.country.value', '$.indicator.id', '$.indicator.value',
                                               '$.countryiso3code', '$.date', '$.unit', '$.obs_status',
                                               '$._ingested_at']),
                               ['OBJECT', 'ARRAY', 'BOOLEAN', 'DOUBLE', 'BIGINT', 'UBIGINT']) THEN 'wrong_type'
             WHEN (doc->>'$.country.id') IS NULL OR (doc->>'$.indicator.id') IS NULL THEN 'no_code'
             WHEN (doc->>'$._ingested_at') IS NULL THEN 'no_stamp' END AS reason, line
    FROM lines WHERE NOT blank
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types found in the raw files per run date, along with any missing fields."""
    return bronze.detect_schema_drift(Tables(spark, data_dir)["bronze_lines"])


BRONZE_SCHEMA_DRIFT_SQL = f"""
WITH {sql.LINES}, {sql.PATHS},
described AS (
    SELECT DISTINCT run_date, indicator_code, line_number, path,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(kind) END AS json_type
    FROM paths
    UNION ALL
    SELECT *, 'absent' FROM (
        SELECT run_date, indicator_code, line_number, unnest({sql.RECORD_PATHS}) FROM lines WHERE doc IS NOT NULL
        EXCEPT SELECT run_date, indicator_code, line_number, path FROM paths)
)
SELECT run_date, path, json_type, count(*) AS record_count, count(DISTINCT indicator_code) AS file_count,
       list_contains({sql.RECORD_PATHS}, path) AS expected
FROM described GROUP BY run_date, path, json_type
"""


def check_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw files that are empty, truncated, corrupt, not in the manifest or not of the declared record count."""
    tables = Tables(spark, data_dir)
    return bronze.check_files(tables["bronze_lines"], tables["bronze_files"])


CHECK_FILES_SQL = f"""
WITH {sql.LINES},
found AS (
    SELECT run_date, indicator_code, count(*) FILTER (NOT blank) AS counted,
           count(*) FILTER (NOT blank AND doc IS NULL) AS broken,
           max(line_number) FILTER (NOT blank) = max(line_number) FILTER (NOT blank AND doc IS NULL) AS ends_broken
    FROM lines GROUP BY ALL
)
SELECT run_date, indicator_code, coalesce(counted, 0) AS line_count, coalesce(broken, 0) AS broken_lines,
       declared_total,
       CASE WHEN line_count = 0 THEN 'empty' WHEN ends_broken THEN 'truncated' WHEN broken > 0 THEN 'damaged'
            WHEN listed IS NULL THEN 'unlisted' WHEN line_count < declared_total THEN 'short'
            WHEN line_count > declared_total THEN 'long' ELSE 'ok' END AS status
FROM found FULL JOIN (SELECT *, true AS listed FROM bronze_files) USING (run_date, indicator_code)
"""


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys and explicit nulls separately for each file and required field."""
    return bronze.check_required_fields(Tables(spark, data_dir)["bronze_lines"])


CHECK_REQUIRED_FIELDS_SQL = f"""
WITH {sql.LINES},
fields AS (
    SELECT *, json_type(doc, '$.' || field) AS kind
    FROM (SELECT *, unnest(['indicator', 'country', 'countryiso3code', 'date', 'value', 'unit', 'obs_status',
                            'decimal', '_ingested_at']) AS field FROM lines WHERE doc IS NOT NULL)
)
SELECT run_date, indicator_code, field, count(*) AS record_count, count(*) FILTER (kind IS NULL) AS absent_count,
       count(*) FILTER (kind = 'NULL') AS null_count, min(line_number) FILTER (kind IS NULL) AS first_absent_line,
       count(kind) = count(*) AS success
FROM fields GROUP BY run_date, indicator_code, field
"""


def archive_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw snapshots, archive those at least 30 days older than the latest, and return the full history."""
    return Tables(spark, data_dir).tiered_history()


ARCHIVE_RAW_SNAPSHOTS_SQL = """
SELECT if(run_date <= max(run_date) OVER () - 30, 'archive', 'live') AS tier, * FROM bronze_records
"""
