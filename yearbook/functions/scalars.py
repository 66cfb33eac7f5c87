"""Safe casts, date arithmetic and ID generation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearbook.schemas import FIRST_YEAR, LAST_SANE_YEAR, INGESTED_AT_COL

# Stricter than Spark's built-in casts, which also accept control characters, 'NaN', '1d' and hexadecimal floats.
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)

_VALID_YEAR_STRINGS = [str(year) for year in range(FIRST_YEAR, LAST_SANE_YEAR + 1)]

_MICROS_PER_DAY = 86_400_000_000


def as_column(column: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(column) if isinstance(column, str) else column


def lenient_int(column: Column | str, data_type: str = "int") -> Column:
    """Cast a signed ASCII integer string to ``data_type``. Anything else, such as '2020Q1', becomes null."""
    text = as_column(column).cast("string")
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def lenient_year(column: Column | str) -> Column:
    """Cast a period like ``lenient_int``. Plain year strings skip the regex, which halves the cost of a scan."""
    text = as_column(column).cast("string")
    return F.when(
        text.isin(_VALID_YEAR_STRINGS) | text.rlike(_INTEGER_PATTERN),
        text.try_cast("int"),
    )


def try_cast_double(column: Column | str) -> Column:
    """Cast a number or decimal string to double. Other strings, such as '..', become null."""
    value = as_column(column)
    is_castable = (F.typeof(value) != "string") | value.cast("string").rlike(
        _DECIMAL_PATTERN
    )
    return F.when(is_castable, value.try_cast("double"))


def is_finite(column: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(as_column(column)) < float("inf")


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), as_column(column))


def is_blank(column: Column | str) -> Column:
    """Return whether a string is empty or contains only ASCII whitespace."""
    return as_column(column).rlike(r"\A\s*+\z")


def normalize_code(column: Column | str) -> Column:
    """Trim surrounding spaces from a code and uppercase its ASCII letters."""
    return F.translate(
        F.trim(as_column(column)), string.ascii_lowercase, string.ascii_uppercase
    )


def decade(column: Column | str) -> Column:
    """Round a year down to a multiple of ten: 2019 becomes 2010 and -5 becomes -10."""
    year = as_column(column).cast("bigint")
    return (year - F.pmod(year, F.lit(10))).try_cast("int")


def row_uuid() -> Column:
    """Generate a random UUID for each row."""
    return F.expr("uuid()")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_micros = F.unix_micros(as_column(timestamp))
    midnight_micros = epoch_micros - F.pmod(epoch_micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00``, regardless of the session time zone.

    The format is fixed-width so that lexicographic order matches chronological order.
    """
    micros_of_day = F.pmod(F.unix_micros(as_column(timestamp)), F.lit(_MICROS_PER_DAY))
    seconds_of_day = F.floor(micros_of_day / 1_000_000)
    time_part = F.format_string(
        "T%02d:%02d:%02d.%06d+00:00",
        F.floor(seconds_of_day / 3600),
        F.floor(seconds_of_day / 60) % 60,
        seconds_of_day % 60,
        micros_of_day % 1_000_000,
    )
    return F.concat(to_utc_date(timestamp).cast("string"), time_part)


def get_run_date_and_timestamp(started_at: Column | str) -> tuple[Column, Column]:
    """Derive the partition date and ingestion timestamp from a run's start time."""
    return to_utc_date(started_at).alias("run_date"), format_utc_timestamp(
        started_at
    ).alias(INGESTED_AT_COL)
