"""Operators for annual time series: tables with one ``value`` per series and ``year``.

The ``by`` columns form the series key. A series has at most one row per year, so window partitions
and arrays stay small regardless of skew in the raw data. Values must be non-null unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yearbook.functions.statistics import slope
from yearbook.operators.skew import join_summary


def year_over_year(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the change from the previous calendar year, or null if that year is missing.

    ``change_ratio`` divides by the absolute previous value, so an increase is always positive.
    """
    previous_value = F.col("previous_value")
    change = F.col("value") - previous_value
    return df.withColumn("previous_value", _adjacent_year_value(by, -1)).withColumns(
        {"change": change, "change_ratio": F.try_divide(change, F.abs(previous_value))}
    )


def indicator_trend(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the ``year_over_year`` columns and the change since the first year of each series."""
    first_year, first_value = (
        F.first(name).over(_year_window(by)) for name in ("year", "value")
    )
    return year_over_year(df, by).withColumns(
        {"first_year": first_year, "change_since_first": F.col("value") - first_value}
    )


def long_run_trend(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize each series with its endpoints, total change, compound annual growth rate and slope."""
    summary = df.groupBy(*by).agg(
        F.count("*").cast("int").alias("years_observed"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"),
        F.max_by("value", "year").alias("last_value"),
        slope("year", "value").alias("slope"),
    )
    first = F.col("first_value")
    last = F.col("last_value")
    year_span = F.col("last_year") - F.col("first_year")
    cagr = F.when(
        (first > 0) & (last > 0) & (year_span > 0),
        F.expm1((F.ln(last) - F.ln(first)) / year_span),
    )
    return summary.select(
        *summary.columns[:-1],
        (last - first).alias("change"),
        cagr.alias("annual_growth"),
        "slope",
    )


def moving_average(
    df: DataFrame, by: Sequence[str], window_years: int = 5, min_periods: int = 3
) -> DataFrame:
    """Add the mean over the trailing ``window_years`` calendar years; null with fewer than ``min_periods`` values."""
    window = _year_window(by).rangeBetween(1 - window_years, 0)
    count = F.count("value").over(window)
    return df.withColumns(
        {
            "years_used": count.cast("int"),
            "moving_mean": F.when(count >= min_periods, F.avg("value").over(window)),
        }
    )


def value_spikes(df: DataFrame, by: Sequence[str], factor: float = 5.0) -> DataFrame:
    """Return rows more than ``factor`` times above or below both adjacent years, whose values must be positive."""
    value = F.col("value")
    prev_value = F.col("previous_value")
    next_value = F.col("next_value")
    direction = F.when(value > factor * F.greatest(prev_value, next_value), "up").when(
        factor * value < F.least(prev_value, next_value), "down"
    )
    return (
        df.withColumns(
            {
                "previous_value": _adjacent_year_value(by, -1),
                "next_value": _adjacent_year_value(by, 1),
            }
        )
        .withColumn("direction", direction)
        .filter((prev_value > 0) & (next_value > 0) & F.col("direction").isNotNull())
    )


def interpolate_missing_years(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fill the missing years within each series by linear interpolation."""
    start_year, value = F.col("year"), F.col("value")
    segments = df.select(
        *by,
        start_year,
        value,
        F.coalesce(F.lead("year").over(_year_window(by)) - start_year, F.lit(1)).alias(
            "_length"
        ),
        F.lead("value").over(_year_window(by)).alias("_end_value"),
    ).withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_length") - 1)))
    step = F.col("_step")
    interpolated = value + (F.col("_end_value") - value) * step / F.col("_length")
    return segments.select(
        *by,
        (start_year + step).alias("year"),
        F.when(step == 0, value).otherwise(interpolated).alias("value"),
        (step > 0).alias("is_filled"),
    )


def series_gaps(
    df: DataFrame, by: Sequence[str], start_year: int, end_year: int
) -> DataFrame:
    """Return one row per gap of consecutive years without a value, from ``start_year`` to ``end_year``.

    Values may be null; ``null_years`` counts the years in a gap that have a row with a null value.
    """
    has_value = F.col("value").isNotNull()
    years_by_series = (
        df.filter(F.col("year").between(start_year, end_year))
        .groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(F.when(has_value, F.col("year")))).alias(
                "_reported"
            ),
            F.collect_list(F.when(~has_value, F.col("year"))).alias("_unreported"),
        )
    )
    gap_bounds = F.arrays_zip(
        F.array_prepend("_reported", start_year - 1).alias("_after"),
        F.array_append("_reported", end_year + 1).alias("_before"),
    )
    gap_start = F.col("_after") + 1
    gap_end = F.col("_before") - 1
    null_years = F.filter("_unreported", lambda year: year.between(gap_start, gap_end))
    gap_kind = (
        F.when((gap_start == start_year) & (gap_end == end_year), "whole")
        .when(gap_start == start_year, "leading")
        .when(gap_end == end_year, "trailing")
        .otherwise("inner")
    )
    return (
        years_by_series.select(*by, "_unreported", F.inline(gap_bounds))
        .filter(gap_start <= gap_end)
        .select(
            *by,
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (gap_end - gap_start + 1).alias("gap_years"),
            F.array_size(null_years).alias("null_years"),
            gap_kind.alias("kind"),
        )
    )


def latest_available(
    df: DataFrame, by: Sequence[str], peer_key: Sequence[str]
) -> DataFrame:
    """Return each series' latest non-null value and its ``years_behind`` the latest year for its ``peer_key``."""
    reported_year = F.when(F.col("value").isNotNull(), F.col("year"))
    latest = df.groupBy(*by).agg(
        F.max(reported_year).alias("year"),
        F.max_by("value", reported_year).alias("value"),
    )
    # Aggregate and join, because a window would send all series of a group to a single task.
    peer_max_year = latest.groupBy(*peer_key).agg(F.max("year").alias("_frontier"))
    return join_summary(latest, peer_max_year, list(peer_key), "left").select(
        *by, "year", "value", (F.col("_frontier") - F.col("year")).alias("years_behind")
    )


def pivot_to_panel(
    df: DataFrame, by: Sequence[str], code_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot from long to wide format, with one row per ``by`` and one column per code in ``columns``.

    Values may be null. The filter on codes is pushed down to the scan.
    """
    value_columns = (
        F.max(F.when(F.col(code_col) == code, F.col("value"))).alias(name)
        for name, code in columns.items()
    )
    return (
        df.filter(F.col(code_col).isin(list(columns.values())))
        .groupBy(*by)
        .agg(*value_columns)
    )


def _year_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("year")


def _adjacent_year_value(by: Sequence[str], offset: int) -> Column:
    adjacent_year = F.lead("year", offset).over(_year_window(by))
    return F.when(
        adjacent_year == F.col("year") + offset,
        F.lead("value", offset).over(_year_window(by)),
    )
