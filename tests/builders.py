"""Builders for small test inputs. All countries, values and malformed lines are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from yearbook.schemas import RECORD_FIELDS, to_ddl
from yearbook.sources.inputs import INPUT_TABLES, get_input_path

JANUARY = "2025-01-06T06:00:00.500000+00:00"
FEBRUARY = "2025-02-03T06:00:00+00:00"
RUN_STARTED_AT = datetime(2025, 3, 17, 6, 0, 3, 846125, timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    RECORD_FIELDS["country"]: pa.struct([("id", pa.string()), ("value", pa.string())]),
}


def make_source_record(
    country="AA", indicator="LIFE", period="2020", value=1.5, **changes
) -> dict:
    """Build a record in the source API's format."""
    return {
        "indicator": {"id": indicator, "value": f"Name of {indicator}"},
        "country": {"id": country, "value": changes.pop("name", f"Land {country}")},
        "countryiso3code": "",
        "date": period,
        "value": value,
        "unit": "",
        "obs_status": "",
        "decimal": 1,
        **changes,
    }


def record(
    country="AA",
    indicator="LIFE",
    period="2020",
    value=1.5,
    stamp=JANUARY,
    /,
    **changes,
) -> dict:
    """Build a bronze record: a source record plus its partition values and ingestion timestamp."""
    partition_values = {
        "run_date": date.fromisoformat(stamp[:10]),
        "folder_code": indicator or "NONE",
    }
    source_record = make_source_record(
        country, indicator, period, value, name=changes.pop("name", f"Land {country}")
    )
    return {**partition_values, **source_record, "_ingested_at": stamp, **changes}


def line(*omitted_fields: str, **changes) -> str:
    """Build an ingested record as a JSON line, excluding ``omitted_fields``."""
    fields = {**make_source_record(), "_ingested_at": JANUARY, **changes}
    return json.dumps(
        {name: value for name, value in fields.items() if name not in omitted_fields}
    )


def page(pages: object, records: Sequence | None, total: object = None) -> str:
    """Build the JSON body of one API response page."""
    return json.dumps([{"pages": pages, "total": total}, records])


def make_response(
    code: str, number: int, body: str | None, status=200, attempt=1, run=RUN_STARTED_AT
) -> dict:
    """Build a row of the API response log."""
    return {
        "run_started_at": run,
        "indicator_code": code,
        "page": number,
        "attempt": attempt,
        "status": status,
        "received_at": run
        + timedelta(seconds=97 * (abs(number) % 1000) + 11 * attempt),
        "body": body,
    }


def make_raw_lines(
    lines: Iterable[str], code: str = "LIFE", run_date: date = date(2025, 1, 6)
) -> list[dict]:
    """Build one row per line of a raw file."""
    return [
        {
            "run_date": run_date,
            "indicator_code": code,
            "line_number": line_number,
            "line": text,
        }
        for line_number, text in enumerate(lines, 1)
    ]


def make_arrow_table(
    fields: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields.items()]
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_TABLES[name], rows), to_ddl(INPUT_TABLES[name])
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as ``'code string, value double'``."""
    fields = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(make_arrow_table(fields, rows), schema)


def write_input_tables(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every input table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, fields in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(fields, tables.get(name, ())),
            get_input_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each data file under ``directory``."""
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("part-*")}


def with_read_logging(df: DataFrame, log_path: Path) -> DataFrame:
    """Coalesce ``df`` to one partition and append a line to ``log_path`` each time it is evaluated."""

    def log_read(batches):
        with log_path.open("a") as file:
            file.write("read\n")
        yield from batches

    return df.coalesce(1).mapInArrow(log_read, df.schema)


def count_scanned_rows(executed_df: DataFrame, table_name: str) -> int:
    """Count the rows output by a table's scans. The query must already have run, with AQE disabled."""
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if table_name in scan.nodeName()
    )


def cells(spark, countries: range, value: float | None = 1.0, stamp: str = JANUARY):
    """Generate ten years of observations per country, with incompressible values."""
    value_expr = "NULL" if value is None else f"{value} + sqrt(id)"
    return spark.range(10 * countries.start, 10 * countries.stop, 1, 2).selectExpr(
        "string(id div 10) country_code",
        "'LIFE' indicator_code",
        "int(2000 + id % 10) year",
        f"double({value_expr}) value",
        f"'{stamp}' _ingested_at",
    )


def inject_concurrent_job(monkeypatch, target, func_name: str, concurrent_job) -> None:
    """Simulate a race by running ``concurrent_job`` to completion just before the next ``func_name`` call."""
    original_func = getattr(target, func_name)

    def wrapper(*args):
        monkeypatch.setattr(target, func_name, original_func)
        concurrent_job()
        return original_func(*args)

    monkeypatch.setattr(target, func_name, wrapper)
