"""The silver (cleaned) layer, and the cells (one value per country, indicator and year) read by analyses."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.jsontext import parse_object
from yearbook.functions.scalars import (
    finite_or_null,
    is_blank,
    try_cast_double,
    lenient_year,
)
from yearbook.operators.rows import (
    any_of,
    drop_all_null,
    filter_not_null,
    flatten_struct,
    in_series_range,
    project_rename,
)
from yearbook.operators.skew import reduce_by_group
from yearbook.operators.versions import greatest_per_key, latest_observation
from yearbook.plans.archive import read_history_lines
from yearbook.schemas import (
    CELL_KEY,
    FIRST_SANE_YEAR,
    FIRST_YEAR,
    LAST_SANE_YEAR,
    LAST_YEAR,
    OBSERVATION_KEY,
    RECORD_FIELDS,
    SERIES_KEY,
    SILVER_FIELDS,
    INGESTED_AT_COL,
    to_ddl,
)
from yearbook.sources.parquet import (
    RepartitionStrategy,
    scan_partitioned,
    write_partitioned,
)
from yearbook.sources.paths import exists
from yearbook.sources.settings import SourceSettings

log = logging.getLogger(__name__)

SILVER_TABLE = "silver"
# Subdirectory of a lake's silver path that holds each publication's silver table.
SILVER_RELEASES = "_releases"

NESTED_COLUMNS = {
    "country.id": "country_id",
    "country.value": "country_name",
    "indicator.id": "indicator_id",
    "indicator.value": "indicator_name",
}
# Silver's ids are natural keys. Downstream they are named *_code, and *_id means a surrogate key.
CODE_COLUMNS = {"country_id": "country_code", "indicator_id": "indicator_code"}

# Deduplication keeps the row with the greatest values in these columns, compared in order.
DEDUP_ORDER = (INGESTED_AT_COL, "value", "country_name", "indicator_name")
_SERIES_LEVEL_COLUMNS = (*NESTED_COLUMNS.values(), INGESTED_AT_COL)

# Read the value as a string because the source may quote it.
_LINE_FIELDS = {**RECORD_FIELDS, "value": "string"}
# JSON cannot represent non-finite numbers, so Spark writes them as strings.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")
_CLEANED_FIELDS = ("country", "indicator", "date", "value", INGESTED_AT_COL)


def flatten_and_cast_records(records: DataFrame) -> DataFrame:
    """Flatten raw records, derive ``year`` and cast ``value`` to double. Unparseable values become null."""
    flat_df = flatten_struct(records, NESTED_COLUMNS)
    return flat_df.withColumns(
        {"year": lenient_year("date"), "value": try_cast_double("value")}
    )


def clean_observations(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert raw records to the silver schema, with any extra ``keep`` columns first.

    Only rows with neither a year nor a value are dropped. Nothing is trimmed or deduplicated, so the
    quality gate sees what the source sent.
    """
    return silver_rows(flatten_and_cast_records(records), keep)


def silver_rows(typed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like ``clean_observations``, for records that are already flattened and cast."""
    return drop_all_null(typed_df, ["value", "year"]).select(*keep, *SILVER_FIELDS)


def parse_lines(
    lines: DataFrame,
    fields: Sequence[str] = tuple(RECORD_FIELDS),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each non-blank line as a JSON record. A malformed line yields null in every field."""
    record = parse_object("line", to_ddl({name: _LINE_FIELDS[name] for name in fields}))
    return (
        lines.filter(~is_blank("line"))
        .select(*keep, record.alias("record"))
        .select(*keep, "record.*")
    )


def parse_landed_records(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like ``parse_lines``, with a numeric ``value``. NaN and infinities landed from typed records are preserved."""
    value = F.col("value")
    numeric_value = F.when(
        value.isin(*_NON_FINITE_LITERALS), value.cast("double")
    ).otherwise(try_cast_double(value))
    return parse_lines(lines, keep=keep).withColumn("value", numeric_value)


def clean_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``clean_observations`` to JSON lines, batch or streaming. Malformed lines are dropped."""
    return clean_observations(parse_lines(lines, _CLEANED_FIELDS, keep), keep)


def silver_transform(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    archive_path: str | None = None,
) -> int:
    """Rebuild the silver table from all raw snapshots, including any in ``archive_path``, and return its row count."""
    return write_silver(
        clean_lines(read_history_lines(spark, bronze_path, archive_path)),
        silver_path,
        "spread",
    )


def write_silver(
    observations: DataFrame,
    path: str,
    repartition_strategy: RepartitionStrategy = "sketch",
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Overwrite the silver table, partitioned by year, and return its row count. See ``write_partitioned``."""
    if exists(observations.sparkSession, f"{path}/{SILVER_RELEASES}"):
        raise ValueError(
            f"{path} holds published tables, which replacing it would destroy"
        )
    row_count = write_partitioned(
        observations, path, "year", repartition_strategy, transform
    )
    log.info("wrote %d rows to %s", row_count, path)
    return row_count


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver table. Rows written without a year have a null ``year``."""
    return scan_partitioned(spark, path, to_ddl(SILVER_FIELDS))


def with_natural_key_names(observations: DataFrame) -> DataFrame:
    """Rename silver's two id columns to their natural key names."""
    return observations.withColumnsRenamed(CODE_COLUMNS)


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the latest row per observation across runs. A newer null supersedes an older non-null value."""
    return latest_observation(observations, OBSERVATION_KEY, DEDUP_ORDER)


def rejection_reason(require_year: bool = True) -> Column:
    """Return the reason a cleaned row cannot be published, or null if it is valid."""
    year = F.col("year")
    return (
        F.when(F.col("country_id").isNull(), "no_country")
        .when(F.col("indicator_id").isNull(), "no_indicator")
        .when(year.isNull(), "no_year" if require_year else None)
        .when(~year.between(FIRST_SANE_YEAR, LAST_SANE_YEAR), "impossible_year")
    )


def get_valid_observations(records: DataFrame) -> DataFrame:
    """Return the latest row per observation among raw records with no ``rejection_reason``, in the silver schema.

    Rows are shuffled by series, since the series-level codes, names and timestamps make up most of their size.
    """
    valid_df = (
        flatten_and_cast_records(records)
        .filter(rejection_reason().isNull())
        .select(*_SERIES_LEVEL_COLUMNS, "value", "year")
    )
    latest_df = reduce_by_group(
        valid_df,
        list(CODE_COLUMNS),
        lambda df: greatest_per_key(df, OBSERVATION_KEY, DEDUP_ORDER),
    )
    return latest_df.select(*SILVER_FIELDS)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid raw records, flattened and with their ``rejection_reason`` in a ``reason`` column."""
    return filter_not_null(
        flatten_and_cast_records(records).withColumn("reason", rejection_reason()),
        "reason",
    )


def select_series_range(
    records: DataFrame, sources: Sequence[SourceSettings]
) -> DataFrame:
    """Filter records to the indicators and years that at least one source is configured to fetch."""
    in_scope = any_of(
        in_series_range(
            "indicator_code",
            "year",
            source.indicators,
            source.first_year,
            source.last_year,
        )
        for source in sources
    )
    return (
        with_natural_key_names(flatten_and_cast_records(records))
        .filter(in_scope)
        .select(*CELL_KEY, "value", INGESTED_AT_COL)
    )


def audit_unparseable_periods(records: DataFrame) -> DataFrame:
    """Count the rows that cleaning drops and keeps, per folder and ``date`` that does not parse as a year."""
    return (
        records.filter(lenient_year("date").isNull())
        .groupBy("folder_code", "date")
        .agg(
            F.count_if(F.col("value").isNull()).alias("dropped_rows"),
            F.count("value").alias("kept_rows"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
        )
    )


def get_cell_versions(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return every version of each cell: the rows with both codes and a year within the analysed range.

    Non-finite values are replaced with null.
    """
    column_mapping = {
        **CODE_COLUMNS,
        **{name: name for name in ("year", "value", INGESTED_AT_COL, *keep)},
    }
    keyed_df = filter_not_null(
        project_rename(observations, column_mapping), *SERIES_KEY
    )
    in_range_df = keyed_df.filter(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    return in_range_df.withColumn("value", finite_or_null("value"))


def newest_cells(deliveries: DataFrame) -> DataFrame:
    """Return each cell's most recently ingested value, which may be null. The greatest value breaks ties."""
    return greatest_per_key(deliveries, CELL_KEY, [INGESTED_AT_COL, "value"]).select(
        *CELL_KEY, "value", INGESTED_AT_COL
    )


def get_latest_cells(observations: DataFrame) -> DataFrame:
    """Return the latest row per cell, including cells whose value is missing or has been withdrawn.

    Finding the latest version requires a sort, so large inputs are first repartitioned by series to bound task size.
    """
    return reduce_by_group(
        get_cell_versions(observations), SERIES_KEY, newest_cells, unless_small=True
    ).drop(INGESTED_AT_COL)


def get_non_null_cells(observations: DataFrame) -> DataFrame:
    """Return one row per cell whose latest value is not null."""
    return filter_not_null(get_latest_cells(observations), "value")
