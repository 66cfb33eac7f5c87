"""Common table expressions shared by the queries' SQL statements, in DuckDB's dialect."""

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def parse_integer(expr: str, data_type: str = "INT") -> str:
    """Return SQL that parses a string as an integer, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_WHITESPACE_PATTERN}[+-]?[0-9]+{_WHITESPACE_PATTERN}') "
        f"THEN TRY_CAST(regexp_extract({expr}, '[+-]?[0-9]+') AS {data_type}) END"
    )


def decimal(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null if it is invalid."""
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{_WHITESPACE_PATTERN}{number_pattern}{_WHITESPACE_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"


def stamp(timestamp_expr: str) -> str:
    """Return SQL that formats a timestamp as the ISO 8601 UTC string used in ``_ingested_at``."""
    return f"strftime(make_timestamp(epoch_us({timestamp_expr})), '%Y-%m-%dT%H:%M:%S.%f+00:00')"


def day(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def pearson(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, yielding null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({y}, {x}) END"
    )


SILVER_COLUMNS = (
    "country_id, country_name, indicator_id, indicator_name, year, value, _ingested_at"
)

SILVER = f"""
typed AS (
    SELECT *, country.id AS country_id, country.value AS country_name,
           indicator.id AS indicator_id, indicator.value AS indicator_name, {parse_integer("date")} AS year
    FROM bronze_records
),
silver AS (SELECT * FROM typed WHERE year IS NOT NULL OR value IS NOT NULL)"""

LATEST_CELL = """row_number() OVER (
    PARTITION BY country_code, indicator_code, year ORDER BY _ingested_at DESC, value DESC NULLS LAST) = 1"""

CELLS = f"""{SILVER},
deliveries AS (
    SELECT country_id AS country_code, indicator_id AS indicator_code, year,
           CASE WHEN isfinite(value) THEN value END AS value, _ingested_at, run_date
    FROM silver
    WHERE country_id IS NOT NULL AND indicator_id IS NOT NULL AND year BETWEEN 1990 AND 2024
),
cells AS (SELECT * EXCLUDE (run_date) FROM deliveries QUALIFY {LATEST_CELL}),
reported AS (SELECT * EXCLUDE (_ingested_at) FROM cells WHERE value IS NOT NULL)"""

VALID_OBSERVATIONS = """
usable AS (
    SELECT country_id AS country_code, indicator_id AS indicator_code, year, value, _ingested_at
    FROM silver WHERE country_id IS NOT NULL AND indicator_id IS NOT NULL AND year BETWEEN 1960 AND 2030
)"""

CONFIGURED = """
configured AS (
    SELECT DISTINCT code FROM (SELECT unnest(indicators) AS code FROM source_settings) WHERE code IS NOT NULL
)"""

# Star schema built from the `silver` CTE, with one dimension member per distinct (code, name) pair.
STAR = """
countries AS (
    SELECT row_number() OVER (ORDER BY country_code NULLS FIRST, country_name NULLS FIRST)::INT AS country_id, *
    FROM (SELECT DISTINCT country_id AS country_code, country_name FROM silver)
),
indicators AS (
    SELECT row_number() OVER (ORDER BY indicator_code NULLS FIRST, indicator_name NULLS FIRST)::INT AS indicator_id, *
    FROM (SELECT DISTINCT indicator_id AS indicator_code, indicator_name FROM silver)
),
years AS (
    SELECT row_number() OVER (ORDER BY year)::INT AS year_id, year, TRY_CAST(floor(year / 10) * 10 AS INT) AS decade
    FROM (SELECT DISTINCT year FROM silver WHERE year IS NOT NULL)
),
facts AS (
    SELECT c.*, i.*, y.*, s.value, s._ingested_at
    FROM silver s
    LEFT JOIN countries c ON s.country_id = c.country_code
    LEFT JOIN indicators i ON s.indicator_id = i.indicator_code
    LEFT JOIN years y ON s.year = y.year
)"""

# Raw lines with a `doc` column: the parsed JSON if the line is a single object, otherwise null.
LINES = f"""
lines AS (
    SELECT *, regexp_full_match(line, '{_WHITESPACE_PATTERN}') AS blank,
           CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS doc
    FROM bronze_lines
)"""

RECORD_PATHS = """['_ingested_at', 'country', 'country.id', 'country.value', 'countryiso3code', 'date',
    'decimal', 'indicator', 'indicator.id', 'indicator.value', 'obs_status', 'unit', 'value']"""

# One row per top-level field of each line's `doc`, and per field nested one level deep.
PATHS = """
top_fields AS (
    SELECT l.* EXCLUDE (doc), field.key AS path, field.value AS content, field.type AS kind
    FROM lines l, json_each(l.doc) AS field
),
paths AS (
    SELECT * FROM top_fields
    UNION ALL
    SELECT t.* REPLACE (t.path || '.' || child.key AS path, child.value AS content, child.type AS kind)
    FROM (FROM top_fields WHERE kind = 'OBJECT') t, json_each(t.content) AS child
)"""

# Silver rows parsed from the `lines` CTE.
SILVER_OF_LINES = f"""
parsed AS (
    SELECT *, doc->>'$.country.id' AS country_id, doc->>'$.country.value' AS country_name,
           doc->>'$.indicator.id' AS indicator_id, doc->>'$.indicator.value' AS indicator_name,
           {parse_integer("(doc->>'$.date')")} AS year, {decimal("(doc->>'$.value')")} AS value,
           doc->>'$._ingested_at' AS _ingested_at
    FROM lines
),
silver AS (SELECT * FROM parsed WHERE year IS NOT NULL OR value IS NOT NULL)"""

RETRYABLE = "(status IS NULL OR status IN (400, 500, 502, 503, 504))"


def envelopes(condition: str) -> str:
    """Return SQL for the ``pages`` CTE: each page's first attempt matching ``condition``, with its body parsed."""
    return f"""
answers AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body)
                   THEN CASE WHEN json_type(body) = 'ARRAY' THEN body::JSON END END AS doc
    FROM api_responses WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY run_started_at, indicator_code, page ORDER BY attempt) = 1
),
pages AS (
    SELECT run_started_at, indicator_code, page,
           doc IS NOT NULL AND coalesce(json_type(doc, '$[1]'), 'NULL') IN ('NULL', 'ARRAY') AS sound,
           {parse_integer("(doc->>'$[0].pages')")} AS declared_pages,
           {parse_integer("(doc->>'$[0].total')", "BIGINT")} AS declared_total,
           coalesce(json_extract(doc, '$[1][*]'), []) AS records
    FROM answers
)"""
