"""Queries that apply a single pipeline transformation to a whole table.

Running a step in isolation shows its effect on the data, which helps when debugging a job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions import jsontext, scalars
from yearbook.operators import dimensions, ranking, rows, series
from yearbook.plans import gold
from yearbook.plans.silver import (
    CODE_COLUMNS,
    NESTED_COLUMNS,
    clean_observations,
    with_natural_key_names,
)
from yearbook.queries import sql
from yearbook.queries.star import HOME_COUNTRY, PUBLISHED_STAR
from yearbook.queries.tables import PUBLISHED_NAMES, Tables
from yearbook.schemas import (
    FETCH_KEY,
    LIFE_EXPECTANCY,
    LINE,
    PAGE_KEY,
    RECORD_FIELDS,
    SERIES_KEY,
    INGESTED_AT_COL,
)


def stamp_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged API response with the ingestion timestamp of its run."""
    responses = Tables(spark, data_dir)["api_responses"]
    return rows.add_ingest_timestamp(responses, "run_started_at").select(
        *PAGE_KEY, "attempt", INGESTED_AT_COL
    )


STAMP_INGEST_SQL = f"""
SELECT run_started_at, indicator_code, page, attempt, {sql.stamp("run_started_at")} AS _ingested_at FROM api_responses
"""


def get_run_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition date and ingestion timestamp of each fetch."""
    fetches = rows.distinct_combinations(
        Tables(spark, data_dir)["api_responses"], FETCH_KEY
    )
    return fetches.select(
        *FETCH_KEY, *scalars.get_run_date_and_timestamp("run_started_at")
    )


RUN_STAMPS_SQL = f"""
SELECT DISTINCT run_started_at, indicator_code, {sql.day("run_started_at")} AS run_date,
       {sql.stamp("run_started_at")} AS _ingested_at
FROM api_responses
"""


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each bronze record as a JSON line, including null fields."""
    records = Tables(spark, data_dir)["bronze_records"]
    return records.select(
        "run_date", "folder_code", jsontext.encode_json(*RECORD_FIELDS).alias("line")
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the country and indicator structs of the bronze records into top-level columns."""
    records = Tables(spark, data_dir)["bronze_records"].select(
        "country", "indicator", "date", "value", INGESTED_AT_COL
    )
    return rows.flatten_struct(records, NESTED_COLUMNS)


FLATTEN_STRUCT_SQL = f"""
WITH {sql.SILVER} SELECT country_id, country_name, indicator_id, indicator_name, date, value, _ingested_at FROM typed
"""


def try_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the bronze records with its parsed year and row count."""
    date_counts = (
        Tables(spark, data_dir)["bronze_records"]
        .groupBy("date")
        .agg(F.count("*").alias("row_count"))
    )
    return date_counts.select(
        "date", scalars.lenient_int("date").alias("year"), "row_count"
    )


LENIENT_INT_SQL = f"WITH {sql.SILVER} SELECT date, year, count(*) AS row_count FROM typed GROUP BY date, year"


def lenient_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the value of each raw line as a double, whether or not it is quoted."""
    lines = Tables(spark, data_dir)["bronze_lines"]
    parsed = lines.withColumn("record", jsontext.parse_object("line", "value string"))
    return parsed.select(*LINE, scalars.try_cast_double("record.value").alias("value"))


LENIENT_DOUBLE_SQL = f"""
WITH {sql.LINES}, {sql.SILVER_OF_LINES} SELECT run_date, indicator_code, line_number, value FROM parsed
"""


def drop_all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the typed records whose year and value are both null."""
    typed = (
        Tables(spark, data_dir)
        .typed()
        .select("country_id", "indicator_id", "date", "year", "value")
    )
    return rows.drop_all_null(typed, ["value", "year"])


DROP_ALL_NULL_SQL = (
    f"WITH {sql.SILVER} SELECT country_id, indicator_id, date, year, value FROM silver"
)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver measurements, renaming the two ID columns to their natural key names."""
    return rows.project_rename(
        Tables(spark, data_dir).cleaned(),
        {**CODE_COLUMNS, "year": "year", "value": "value"},
    )


PROJECT_RENAME_SQL = f"""
WITH {sql.SILVER} SELECT country_id AS country_code, indicator_id AS indicator_code, year, value FROM silver
"""


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published facts whose three foreign keys are all non-null."""
    return rows.filter_not_null(
        Tables(spark, data_dir)["published_facts"], *gold.NATURAL_KEYS
    )


FILTER_NOT_NULL_SQL = """
SELECT * FROM published_facts WHERE country_id IS NOT NULL AND indicator_id IS NOT NULL AND year_id IS NOT NULL
"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver records for the home country's life expectancy."""
    return rows.filter_equals(
        Tables(spark, data_dir).cleaned(),
        country_id=HOME_COUNTRY,
        indicator_id=LIFE_EXPECTANCY,
    )


FILTER_EQUALS_SQL = f"""
WITH {sql.SILVER}
SELECT {sql.SILVER_COLUMNS} FROM silver WHERE country_id = '{HOME_COUNTRY}' AND indicator_id = '{LIFE_EXPECTANCY}'
"""


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived snapshots, live snapshots and published facts by column name."""
    tables = Tables(spark, data_dir)
    common_cols = [*SERIES_KEY, "year", "value", INGESTED_AT_COL]
    history = with_natural_key_names(
        clean_observations(tables.tiered_history(), ["run_date"])
    ).select("run_date", *common_cols)
    return rows.union_by_name(
        [history, gold.flatten_star(tables.published()).select(*common_cols, "fact_id")]
    )


UNION_SNAPSHOTS_SQL = f"""
WITH {sql.SILVER}
SELECT run_date, country_id AS country_code, indicator_id AS indicator_code, year, value, _ingested_at FROM silver
UNION ALL BY NAME SELECT country_code, indicator_code, year, value, _ingested_at, fact_id FROM {PUBLISHED_STAR}
"""


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country code and name pairs in the silver layer."""
    return rows.distinct_combinations(
        with_natural_key_names(Tables(spark, data_dir).cleaned()),
        ["country_code", "country_name"],
    )


DISTINCT_MEMBERS_SQL = f"WITH {sql.SILVER} SELECT DISTINCT country_id AS country_code, country_name FROM silver"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null country keys in the published facts."""
    return rows.distinct_keys(Tables(spark, data_dir)["published_facts"], "country_id")


DISTINCT_KEYS_SQL = (
    "SELECT DISTINCT country_id FROM published_facts WHERE country_id IS NOT NULL"
)


def decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows per decade."""
    by_decade = (
        Tables(spark, data_dir)
        .cleaned()
        .groupBy(scalars.decade("year").alias("decade"))
    )
    return by_decade.agg(F.count("*").alias("row_count"))


DECADE_SQL = f"""
WITH {sql.SILVER}
SELECT TRY_CAST(floor(year / 10) * 10 AS INT) AS decade, count(*) AS row_count FROM silver GROUP BY ALL
"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a gapless surrogate key to each silver series, ordered by country and indicator code."""
    all_series = rows.distinct_combinations(
        with_natural_key_names(Tables(spark, data_dir).cleaned()), SERIES_KEY
    )
    return ranking.add_surrogate_key(
        all_series, SERIES_KEY, "series_id", data_type="bigint"
    )


SURROGATE_KEY_SQL = f"""
WITH {sql.SILVER}
SELECT row_number() OVER (ORDER BY country_code NULLS FIRST, indicator_code NULLS FIRST) AS series_id, *
FROM (SELECT DISTINCT country_id AS country_code, indicator_id AS indicator_code FROM silver)
"""


def add_row_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a new UUID to each published fact so that duplicate rows can be distinguished."""
    return Tables(spark, data_dir)["published_facts"].withColumn(
        "fact_id", scalars.row_uuid()
    )


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each silver row's surrogate key in the published country dimension (null if unmatched)."""
    tables = Tables(spark, data_dir)
    observations = with_natural_key_names(tables.cleaned()).select(
        *SERIES_KEY, "year", "value"
    )
    return dimensions.lookup_surrogate_key(
        observations, tables["published_countries"], "country_code", "country_id"
    )


LOOKUP_KEY_SQL = f"""
WITH {sql.SILVER}
SELECT indicator_id AS indicator_code, year, value, published_countries.country_id
FROM silver LEFT JOIN published_countries ON silver.country_id = country_code
"""


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the silver layer, using the surrogate keys of the published dimensions."""
    tables = Tables(spark, data_dir)
    return gold.build_fact(tables.cleaned(), *tables.published().dimensions.values())


# SQL equivalent of build_fact, without the random fact_id.
REKEYED_ROWS_SQL = f"""
WITH {sql.SILVER}
SELECT c.country_id, i.indicator_id, y.year_id, value, _ingested_at
FROM silver s
LEFT JOIN published_countries c ON s.country_id = c.country_code
LEFT JOIN published_indicators i ON s.indicator_id = i.indicator_code
LEFT JOIN published_years y ON s.year = y.year
"""


def enrich_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the published country dimension with region and income group."""
    tables = Tables(spark, data_dir)
    return dimensions.enrich_dimension(
        tables["published_countries"], tables["country_lookup"], "country_code"
    )


ENRICH_DIMENSION_SQL = """
SELECT published_countries.*, region, income_group, country_lookup.country_code IS NOT NULL AS is_listed
FROM published_countries LEFT JOIN country_lookup USING (country_code)
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published facts to their dimensions to resolve the codes and year."""
    return gold.flatten_star(Tables(spark, data_dir).published()).select(
        "fact_id", *SERIES_KEY, "year", "value"
    )


STAR_JOIN_SQL = (
    f"SELECT fact_id, country_code, indicator_code, year, value FROM {PUBLISHED_STAR}"
)


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all published values in ascending year order."""
    return rows.order_series(star_join(spark, data_dir))


ORDER_SERIES_SQL = f"{STAR_JOIN_SQL} ORDER BY year"


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the published star schema."""
    return rows.row_counts(
        dict(zip(PUBLISHED_NAMES, Tables(spark, data_dir).published()))
    )


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in PUBLISHED_NAMES
)


def indicator_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value with its change from the year before and since its series began."""
    return series.indicator_trend(Tables(spark, data_dir).values(), SERIES_KEY)


INDICATOR_TREND_SQL = f"""
WITH {sql.CELLS},
firsts AS (FROM reported QUALIFY year = min(year) OVER (PARTITION BY country_code, indicator_code))
SELECT cell.*, earlier.value AS previous_value, cell.value - earlier.value AS change,
       change / nullif(abs(earlier.value), 0) AS change_ratio,
       firsts.year AS first_year, cell.value - firsts.value AS change_since_first
FROM reported cell JOIN firsts USING (country_code, indicator_code)
LEFT JOIN reported earlier ON earlier.country_code = cell.country_code
    AND earlier.indicator_code = cell.indicator_code AND earlier.year = cell.year - 1
"""
