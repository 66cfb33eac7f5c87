"""Helpers for passing input columns through an operator without name collisions with its internal columns."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row() -> Column:
    """Pack all columns into a single struct column named ``row``."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the columns packed by ``pack_row``, followed by ``result_cols``, which replace any of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator. Use it as a top-level ``select`` or ``withColumn`` expression.

    Spark inlines an ordinary expression into every downstream filter that references it, which recomputes it.
    """
    return F.explode(F.array(value))


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Evaluate an expensive struct once and add the given fields as columns, replacing any of the same name."""
    return df.withColumn(field_names[0], evaluate_once(struct)).withColumns(
        {name: F.col(field_names[0])[name] for name in field_names}
    )


def write_order_id(df: DataFrame) -> Column:
    """Return a non-consecutive id that increases in Spark's write order, or in current row order without file metadata.

    A scan orders files by size, so it does not preserve the write order by itself.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    partition_id = F.regexp_extract(
        file_metadata["file_name"], r"^part-(\d+)", 1
    ).try_cast("bigint")
    return F.shiftleft(F.zeroifnull(partition_id), 33) + file_metadata["row_index"]
