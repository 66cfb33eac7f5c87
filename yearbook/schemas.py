"""Schemas and keys for each layer, and the indicators and year ranges used in the analyses."""

INGESTED_AT_COL = "_ingested_at"

# Source schema of an observation. RECORD_FIELDS adds the ingestion timestamp.
SOURCE_FIELDS = {
    "indicator": "struct<id:string,value:string>",
    "country": "struct<id:string,value:string>",
    "countryiso3code": "string",
    "date": "string",
    "value": "double",
    "unit": "string",
    "obs_status": "string",
    "decimal": "bigint",
}
RECORD_FIELDS = {**SOURCE_FIELDS, INGESTED_AT_COL: "string"}
NESTED_PATHS = ("indicator.id", "indicator.value", "country.id", "country.value")
RECORD_PATHS = (*RECORD_FIELDS, *NESTED_PATHS)

# Silver schema. The two ID columns are natural keys (the source's text codes), not surrogate keys.
SILVER_FIELDS = {
    "country_id": "string",
    "country_name": "string",
    "indicator_id": "string",
    "indicator_name": "string",
    "year": "int",
    "value": "double",
    INGESTED_AT_COL: "string",
}
OBSERVATION_KEY = ("country_id", "indicator_id", "year")

# A cell is the latest value for one country, indicator and year.
SERIES_KEY = ("country_code", "indicator_code")
CELL_KEY = (*SERIES_KEY, "year")
CELL_FIELDS = {
    "country_code": "string",
    "indicator_code": "string",
    "year": "int",
    "value": "double",
    INGESTED_AT_COL: "string",
}

# API response log schema. A null status means the request received no response.
RESPONSE_FIELDS = {
    "run_started_at": "timestamp",
    "indicator_code": "string",
    "page": "int",
    "attempt": "int",
    "status": "int",
    "received_at": "timestamp",
    "body": "string",
}
FETCH_KEY = ("run_started_at", "indicator_code")
PAGE_KEY = (*FETCH_KEY, "page")

# A raw snapshot is the partition directory for one run date and indicator.
SNAPSHOT_KEY = ("run_date", "indicator_code")
LINE = (*SNAPSHOT_KEY, "line_number")
LINE_FIELDS = {
    "run_date": "date",
    "indicator_code": "string",
    "line_number": "int",
    "line": "string",
}

# The year range to fetch and analyse, and the wider valid range. Years outside the latter are treated as corrupt.
FIRST_YEAR, LAST_YEAR = 1990, 2024
FIRST_SANE_YEAR, LAST_SANE_YEAR = 1960, 2030

POPULATION = "DM.POP.HEADS"
OUTPUT_PER_CAPITA = "EC.OUT.PERHEAD"
LIFE_EXPECTANCY = "HL.LIFE.YEARS"
HEALTH_SPENDING = "HL.SPEND.PERHEAD"
EDUCATION_SHARE = "ED.SPEND.SHARE"
CHILD_MORTALITY = "HL.MORT.CHILD"
INFANT_MORTALITY = "HL.MORT.INFANT"
POVERTY_SHARE = "EC.POOR.SHARE"

PANEL_COLUMNS = {
    "population": POPULATION,
    "output_per_head": OUTPUT_PER_CAPITA,
    "life_expectancy": LIFE_EXPECTANCY,
    "health_spending": HEALTH_SPENDING,
    "education_share": EDUCATION_SHARE,
    "child_mortality": CHILD_MORTALITY,
    "infant_mortality": INFANT_MORTALITY,
    "poverty_share": POVERTY_SHARE,
}


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark readers and ``from_json``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
