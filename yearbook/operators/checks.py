"""Declarative data quality checks, a suite runner, and a quality gate that enforces the results.

Bounds are inclusive, a single invalid row fails a check, and only ``check_not_null`` rejects nulls by default.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearbook.operators.dimensions import flag_key_exists
from yearbook.operators.rows import all_of, union_by_name
from yearbook.schemas import to_ddl
from yearbook.sources.scratch import collect_bounded

REPORT_FIELDS = {
    "table_name": "string",
    "check_name": "string",
    "column_name": "string",
    "row_count": "bigint",
    "null_count": "bigint",
    "failed_count": "bigint",
    "success": "boolean",
}

# The quality gate collects reports to the driver. Only a grouped report can reach this limit.
MAX_GATE_LINES = 100_000

# Number of source rows that each evaluated row represents.
_WEIGHT = "_weight"


@dataclass(frozen=True)
class Check:
    """A single data quality rule. Create instances with the ``check_*`` functions.

    ``failures`` takes the table schema and returns an aggregate expression that counts violations.
    ``prepare`` may add columns that the expression needs. If ``grain`` is set, the check runs on one row
    per distinct value of those columns instead of on the source rows; ``None`` is compatible with any grain.
    """

    name: str
    failures: Callable[[StructType], Column]
    column: str | None = None
    grain: tuple[str, ...] | None = ()
    prepare: Callable[[DataFrame], DataFrame] | None = None


class QualityError(Exception):
    """Raised when a quality gate fails. ``results`` holds all report rows and ``failed`` the failing ones."""

    def __init__(self, results: Sequence[Row]):
        self.results = list(results)
        self.failed = [row for row in results if not row.success]
        summaries = (
            f"{row.table_name}.{row.check_name} ({row.failed_count})"
            for row in self.failed
        )
        super().__init__(f"failed checks: {', '.join(summaries)}")


class ObservedSuite:
    """Checks evaluated as observed metrics during a write or other action, avoiding a separate scan.

    Checks that require a join or a grain are not supported. Observe the DataFrame after its last shuffle,
    where Spark counts each task once even if it is retried.
    """

    def __init__(self, table: str, checks: Iterable[Check]):
        self._table = table
        self._checks = list(checks)
        self._observation = Observation()
        if unsupported := [
            check.name for check in self._checks if check.grain or check.prepare
        ]:
            raise ValueError(
                f"these checks need a scan of their own: {', '.join(unsupported)}"
            )

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the checks attached. The first action on the result evaluates them."""
        metrics = (
            _build_check_result(self._table, check, df.schema).alias(str(i))
            for i, check in enumerate(self._checks)
        )
        return (
            df.withColumn(_WEIGHT, F.lit(1))
            .observe(self._observation, *metrics)
            .drop(_WEIGHT)
        )

    def results(self) -> list[Row]:
        """Return the same report rows as ``run_suite``. Blocks until the observed action completes."""
        return list(self._observation.get.values())


def check_rows(name: str, condition: Column, column: str | None = None) -> Check:
    """Check that every row satisfies ``condition``. Rows where it evaluates to null pass."""
    return Check(name, lambda _: _count_where(~condition), column)


def check_row_count(
    min_rows: int = 1, max_rows: int | None = None, name: str = "not_empty"
) -> Check:
    """Check that the row count is within bounds. A failure is reported with a count of 1."""

    def count_failures(_: StructType) -> Column:
        row_count = _row_count()
        return F.when(
            (row_count < min_rows) | (row_count > F.lit(max_rows)), 1
        ).otherwise(0)

    return Check(name, count_failures, grain=None)


def check_columns(expected: Collection[str], name: str = "columns") -> Check:
    """Check for exactly these columns, in any order, including struct fields as ``parent.child``."""
    return Check(
        name,
        lambda schema: F.lit(len(set(column_paths(schema)) ^ set(expected))),
        grain=None,
    )


def check_not_null(column: str, name: str | None = None) -> Check:
    """Check that the column contains no nulls."""
    return check_rows(name or f"{column}_not_null", F.col(column).isNotNull(), column)


def check_between(
    column: str, low: object, high: object, name: str | None = None
) -> Check:
    """Check that the column's values are between ``low`` and ``high``."""
    return check_rows(
        name or f"{column}_range", F.col(column).between(low, high), column
    )


def check_in_set(
    column: str,
    allowed: Collection[object] | DataFrame,
    name: str | None = None,
    allow_null: bool = True,
) -> Check:
    """Check that the column's values are in ``allowed``: literals, or a single-column DataFrame of any size."""
    name = name or f"{column}_in_set"
    value, flag_col = F.col(column), f"_known_{name}"
    if not isinstance(allowed, DataFrame):
        return check_rows(
            name,
            F.when(value.isNull(), allow_null).otherwise(value.isin(*allowed)),
            column,
        )
    (allowed_column,) = allowed.columns
    is_valid = F.when(value.isNull(), allow_null).otherwise(F.col(flag_col))
    return Check(
        name,
        lambda _: _count_where(~is_valid),
        column,
        prepare=lambda df: flag_key_exists(
            df, column, allowed, allowed_column, flag_col
        ),
    )


def check_unique(*columns: str, name: str = "key_unique") -> Check:
    """Check that the columns form a unique key. Every row with a duplicate key counts as a failure."""
    is_duplicate = all_of(F.col(column).isNotNull() for column in columns) & (
        F.col(_WEIGHT) > 1
    )
    column = columns[0] if len(columns) == 1 else None
    return Check(name, lambda _: _count_where(is_duplicate), column, grain=columns)


def run_suite(
    df: DataFrame, table: str, checks: Iterable[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all checks and return one report row per check, or per check and ``by`` group.

    All checks share one scan and one aggregation; each uniqueness check adds a scan of its key columns.
    ``null_count`` is the number of nulls in the checked column; a missing column is treated as all null.
    """
    checks = list(checks)
    default_grain = next(
        (check.grain for check in checks if check.grain is not None), ()
    )
    checks_by_grain: dict[tuple[str, ...], list[Check]] = {}
    for check in checks:
        checks_by_grain.setdefault(
            default_grain if check.grain is None else check.grain, []
        ).append(check)
    return union_by_name(
        _evaluate_checks(df, table, group, by, grain)
        for grain, group in checks_by_grain.items()
    )


def build_report_row(
    table: str,
    check_name: str,
    column: str | None,
    rows: Column,
    null_count: Column,
    failed_count: Column,
) -> Column:
    """Build a check result as a struct with the ``REPORT_FIELDS`` schema."""
    result = F.struct(
        F.lit(table),
        F.lit(check_name),
        F.lit(column),
        rows,
        null_count,
        failed_count,
        failed_count == 0,
    )
    return result.cast(f"struct<{to_ddl(REPORT_FIELDS)}>")


def run_quality_gate(*reports: DataFrame) -> list[Row]:
    """Collect all reports and return their rows, or raise a single ``QualityError`` listing every failure.

    Raises ``ValueError`` above ``MAX_GATE_LINES`` rows. Write such a report to storage and pass only its failed rows.
    """
    return enforce_results(
        collect_bounded(union_by_name(reports), MAX_GATE_LINES, "report lines")
    )


def enforce_results(results: list[Row]) -> list[Row]:
    """Return ``results`` if all checks passed, otherwise raise a single ``QualityError`` listing every failure."""
    if not all(row.success for row in results):
        raise QualityError(results)
    return results


def column_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield each column name, followed by the dotted paths of its nested struct fields."""
    for field in schema:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from column_paths(field.dataType, f"{prefix}{field.name}.")


def _evaluate_checks(
    df: DataFrame,
    table: str,
    checks: Sequence[Check],
    by: Sequence[str],
    grain: Sequence[str],
) -> DataFrame:
    missing_cols = {check.column for check in checks} - {None, *column_paths(df.schema)}
    prepared_df = (
        df.withColumns(dict.fromkeys(missing_cols, F.lit(None))) if missing_cols else df
    )
    if grain:
        prepared_df = prepared_df.groupBy(*dict.fromkeys([*by, *grain])).agg(
            F.count("*").alias(_WEIGHT)
        )
    else:
        prepared_df = prepared_df.withColumn(_WEIGHT, F.lit(1))
    for check in checks:
        prepared_df = check.prepare(prepared_df) if check.prepare else prepared_df
    results = [_build_check_result(table, check, df.schema) for check in checks]
    return (
        prepared_df.groupBy(*by)
        .agg(F.array(*results).alias("_lines"))
        .select(*by, F.inline("_lines"))
    )


def _build_check_result(table: str, check: Check, schema: StructType) -> Column:
    null_count = (
        _count_where(F.col(check.column).isNull()) if check.column else F.lit(0)
    )
    return build_report_row(
        table,
        check.name,
        check.column,
        _row_count(),
        null_count,
        check.failures(schema),
    )


def _row_count() -> Column:
    return F.zeroifnull(F.sum(_WEIGHT))


def _count_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(_WEIGHT))))
