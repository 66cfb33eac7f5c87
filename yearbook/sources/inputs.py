"""Input tables for the named queries, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.schemas import (
    LINE_FIELDS,
    RECORD_FIELDS,
    RESPONSE_FIELDS,
    INGESTED_AT_COL,
    to_ddl,
)
from yearbook.sources.settings import SETTINGS_FIELDS

INPUT_TABLES = {
    "api_responses": RESPONSE_FIELDS,
    "bronze_files": {
        "run_date": "date",
        "indicator_code": "string",
        "declared_total": "bigint",
    },
    "bronze_lines": LINE_FIELDS,
    "bronze_records": {"run_date": "date", "folder_code": "string", **RECORD_FIELDS},
    "country_lookup": {
        "country_code": "string",
        "region": "string",
        "income_group": "string",
    },
    "indicator_lookup": {
        "indicator_code": "string",
        "category": "string",
        "min_value": "double",
        "max_value": "double",
    },
    "published_countries": {
        "country_id": "bigint",
        "country_code": "string",
        "country_name": "string",
    },
    "published_facts": {
        "fact_id": "string",
        "country_id": "bigint",
        "indicator_id": "bigint",
        "year_id": "bigint",
        "value": "double",
        INGESTED_AT_COL: "string",
    },
    "published_indicators": {
        "indicator_id": "bigint",
        "indicator_code": "string",
        "indicator_name": "string",
    },
    "published_years": {"year_id": "bigint", "year": "int", "decade": "int"},
    "source_settings": SETTINGS_FIELDS,
}


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        get_input_path(data_dir, name)
    )
