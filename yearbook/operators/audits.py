"""Data quality checks that report which groups, keys or columns fail, not just an overall pass or fail."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from yearbook.functions.scalars import finite_or_null, is_finite, normalize_code
from yearbook.operators.rows import filter_not_null, union_by_name
from yearbook.sources.scratch import create_local_df


def check_null_rate(
    df: DataFrame, column: str, by: str, threshold: float = 0.2
) -> DataFrame:
    """Return the null rate for each non-null ``by`` value, plus a grand total row in which ``by`` is null.

    ``success`` requires a rate strictly below ``threshold``, so an empty table fails.
    """
    group_counts_df = df.groupBy(by).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(column).isNull()).alias("null_count"),
    )
    # Each group contributes to its own row and the grand total. The zero row ensures a total for empty input.
    rollup_df = group_counts_df.withColumn(
        by, F.explode(F.array_distinct(F.array(F.col(by), F.lit(None))))
    )
    zero_row_df = create_local_df(
        df.sparkSession, [(None, 0, 0)], dict(group_counts_df.dtypes)
    )
    totals_df = (
        rollup_df.unionByName(zero_row_df)
        .groupBy(by)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
        )
    )
    null_rate = F.try_divide("null_count", "row_count")
    return totals_df.withColumns(
        {
            "null_rate": null_rate,
            "success": F.coalesce(null_rate < threshold, F.lit(False)),
        }
    )


def explode_literals(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Repeat every row once for each literal in a short list of ``values``, stored in ``column``."""
    return df.withColumn(column, F.explode(F.lit(list(values)).cast("array<string>")))


def count_expected_groups(
    df: DataFrame, expected_df: DataFrame, counts: Mapping[str, Column]
) -> DataFrame:
    """Compute the ``counts`` aggregates for each group in ``expected_df``, using 0 for groups with no rows."""
    keys = expected_df.columns
    actual_df = df.groupBy(*keys).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return expected_df.join(actual_df, keys, "left").fillna(0, list(counts))


def check_group_counts(
    df: DataFrame, expected_df: DataFrame, period_col: str, expected_periods: int
) -> DataFrame:
    """Check that each expected group has all its periods. Counts distinct periods, so duplicates cannot mask a gap."""
    counts = {
        "row_count": F.count("*"),
        "period_count": F.count_distinct(period_col).cast("int"),
    }
    missing_periods = expected_periods - F.col("period_count")
    return count_expected_groups(df, expected_df, counts).withColumns(
        {"missing_periods": missing_periods, "success": missing_periods <= 0}
    )


def check_coverage(
    df: DataFrame, loads_df: DataFrame, column: str, required_codes: Sequence[str]
) -> DataFrame:
    """Check that each load has at least one row for every required code, even if its ``value`` is null."""
    counts = {"row_count": F.count("*"), "value_count": F.count("value")}
    coverage_df = count_expected_groups(
        df.filter(F.col(column).isin(list(required_codes))),
        explode_literals(loads_df, column, required_codes),
        counts,
    )
    return coverage_df.withColumn("success", F.col("row_count") > 0)


def check_code_standard(
    df: DataFrame, column: str, reference_df: DataFrame, counts: Mapping[str, Column]
) -> DataFrame:
    """Return the codes missing from ``reference_df``, with their ``counts`` aggregates and a ``suggestion``.

    The suggestion is the trimmed, uppercased code, if that exists in the reference table.
    """
    valid_codes_df = reference_df.select(column)
    invalid_codes_df = (
        filter_not_null(df, column)
        .groupBy(column)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(valid_codes_df, column, "left_anti")
    )
    suggestions_df = valid_codes_df.distinct().toDF("suggestion")
    return invalid_codes_df.join(
        suggestions_df, normalize_code(column) == F.col("suggestion"), "left"
    )


def check_value_ranges(
    df: DataFrame, column: str, by: str, bounds_df: DataFrame
) -> DataFrame:
    """Count the values in each ``by`` group that are non-finite or outside ``min_value`` to ``max_value``.

    Null, NaN and missing bounds are treated as unbounded.
    """
    value = F.col(column)
    finite_value = finite_or_null(column)
    lower_bound, upper_bound = (
        F.nanvl(bound, F.lit(None)) for bound in ("min_value", "max_value")
    )
    counts_df = (
        filter_not_null(df, by)
        .join(
            bounds_df.select(by, lower_bound.alias("_low"), upper_bound.alias("_high")),
            by,
            "left",
        )
        .groupBy(by)
        .agg(
            F.count(value).alias("checked_count"),
            F.count_if(~is_finite(value)).alias("not_finite_count"),
            F.count_if(finite_value < F.col("_low")).alias("below_count"),
            F.count_if(finite_value > F.col("_high")).alias("above_count"),
        )
    )
    violation_count = (
        F.col("not_finite_count") + F.col("below_count") + F.col("above_count")
    )
    return counts_df.withColumn("success", violation_count == 0)


def check_volume_drop(
    loads_df: DataFrame, source_col: str, timestamp_col: str, max_loss_percent: int = 10
) -> DataFrame:
    """Compare each load's ``row_count`` with the previous load from the same source."""
    lagged_count = F.lag("row_count").over(
        Window.partitionBy(source_col).orderBy(timestamp_col)
    )
    row_count = F.col("row_count")
    previous_count = F.col("previous_count")
    exceeds_max_loss = 100 * row_count < (100 - max_loss_percent) * previous_count
    return loads_df.withColumn("previous_count", lagged_count).withColumns(
        {
            "ratio": F.try_divide(row_count, previous_count),
            "success": ~F.coalesce(exceeds_max_loss, F.lit(False)),
        }
    )


def reconcile_counts(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare ``count`` per ``by`` key between two tables, using null-safe key matching.

    Returns ``left_rows``, ``right_rows``, ``surplus`` (right minus left) and ``success``.
    """
    count, zero = F.col("count"), F.lit(0)
    combined_df = left.select(
        *by, count.alias("left_rows"), zero.alias("right_rows")
    ).unionByName(right.select(*by, zero.alias("left_rows"), count.alias("right_rows")))
    totals_df = combined_df.groupBy(*by).agg(
        *(F.sum(side).alias(side) for side in ("left_rows", "right_rows"))
    )
    surplus = F.col("right_rows") - F.col("left_rows")
    return totals_df.withColumns({"surplus": surplus, "success": surplus == 0})


def duplicate_facts(
    fact_df: DataFrame,
    grain: Sequence[str],
    value_col: str,
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Return each duplicated ``grain`` key and whether its values conflict. Keys containing a null are ignored.

    ``distinct_counts`` maps additional output column names to the columns whose distinct values they count.
    """
    row_count = F.count("*")
    non_null_count = F.count(value_col)
    has_conflict = F.when(non_null_count == 0, False).otherwise(
        (non_null_count < row_count) | (F.min(value_col) < F.max(value_col))
    )
    return (
        filter_not_null(fact_df, *grain)
        .groupBy(*grain)
        .agg(
            row_count.alias("fact_rows"),
            *(
                F.count_distinct(column).alias(name)
                for name, column in distinct_counts.items()
            ),
            has_conflict.alias("conflicting"),
        )
        .filter(F.col("fact_rows") > 1)
    )


def find_duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return the duplicate key values in each table, with their total and distinct row counts."""

    def find_table_duplicates(table_name: str, df: DataFrame, key: str) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .agg(F.count("*").alias("_copies"))
            .groupBy(
                F.lit(table_name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
            )
            .agg(
                F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
            )
            .filter(F.col("row_count") > 1)
        )

    return union_by_name(
        find_table_duplicates(table_name, df, key)
        for table_name, (df, key) in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in a single scan: row count, null count, exact distinct count and extremes.

    Numeric columns report their minimum and maximum finite values; others report their maximum string length.
    """
    column_structs = []
    for position, field in enumerate(df.schema):
        is_numeric = isinstance(field.dataType, NumericType)
        number, text = (
            (F.col(field.name), F.lit(None))
            if is_numeric
            else (F.lit(None), F.col(field.name))
        )
        column_structs.append(
            F.struct(
                F.lit(position).alias("position"),
                number.cast("double").alias("number"),
                text.cast("string").alias("text"),
            )
        )
    value_counts_df = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy("position", "number", "text")
        .count()
    )
    # A zero-count placeholder row per column keeps every column in the profile when the table is empty.
    placeholder_rows = [
        (position, None, None, 0) for position in range(len(column_structs))
    ]
    is_null = F.col("number").isNull() & F.col("text").isNull()
    return (
        value_counts_df.unionByName(
            create_local_df(
                df.sparkSession, placeholder_rows, dict(value_counts_df.dtypes)
            )
        )
        .groupBy(F.lit(df.columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(finite_or_null("number")).alias("min_number"),
            F.max(finite_or_null("number")).alias("max_number"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
