"""Bronze layer: write raw records and validate raw files line by line.

``lines`` is a DataFrame of ``run_date``, ``indicator_code``, ``line_number`` and ``line``, as
returned by ``scan_raw_lines``. Blank lines are not records; any other line that is not a single
JSON object is a malformed record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.jsontext import (
    encode_json,
    get_object_fields,
    is_present,
    json_type,
    map_paths,
    parse_fields,
    parse_object,
    parse_value,
)
from yearbook.functions.scalars import is_blank
from yearbook.operators.rows import (
    any_of,
    filter_not_null,
    deduplicate_before_aggregate,
)
from yearbook.operators.versions import greatest_per_key
from yearbook.schemas import (
    LINE,
    NESTED_PATHS,
    RECORD_FIELDS,
    RECORD_PATHS,
    SNAPSHOT_KEY,
    INGESTED_AT_COL,
    to_ddl,
)
from yearbook.sources.parquet import overwrite_table, write_table
from yearbook.sources.raw import write_raw_snapshot
from yearbook.sources.scratch import staged

_JSON_TYPES = {"string": "string", "double": "number", "bigint": "number"}
DECLARED_JSON_TYPES = {
    **{
        name: _JSON_TYPES.get(data_type, "object")
        for name, data_type in RECORD_FIELDS.items()
    },
    **dict.fromkeys(NESTED_PATHS, "string"),
}


def write_raw_records(records: DataFrame, root: str) -> None:
    """Write typed records to the raw partitions given by their ``run_date`` and ``folder_code``.

    If several runs share a partition, only the latest is written, which gives the same result as
    writing them in sequence.
    """
    partition_cols = ["run_date", "folder_code"]
    latest_runs = greatest_per_key(
        deduplicate_before_aggregate(records, [*partition_cols, INGESTED_AT_COL]),
        partition_cols,
        [INGESTED_AT_COL],
    )
    lines = records.join(
        staged(latest_runs), [*partition_cols, INGESTED_AT_COL]
    ).select(
        "run_date",
        F.col("folder_code").alias("indicator_code"),
        encode_json(*RECORD_FIELDS).alias("line"),
    )
    write_raw_snapshot(lines, root)


def count_record_schemas(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the record ``count`` for each distinct schema (keys and types), per group.

    There are very few distinct schemas, and deriving a record's schema is much cheaper than extracting
    its fields. Checks then inspect the ``fields`` of one sample record per schema (null if malformed).
    """
    parsed = lines.filter(~is_blank("line")).select(
        *by, parse_value("line").alias("value")
    )
    schema_counts = parsed.groupBy(*by, F.schema_of_variant("value")).agg(
        F.count("*").alias("count"), F.any_value("value").alias("example")
    )
    return schema_counts.select(
        *by, "count", get_object_fields(F.col("example")).alias("fields")
    )


def check_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Report the status of every snapshot that exists or is listed in ``manifest`` with a ``declared_total``.

    ``status`` is the first match among 'empty', 'truncated' (the last record is malformed),
    'damaged', 'unlisted', 'short', 'long' and 'ok'.
    """
    is_record = ~is_blank("line")
    is_malformed = is_record & F.col("record").isNull()
    snapshot_stats = (
        lines.withColumn("record", parse_object("line", ""))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count_if(is_record).alias("line_count"),
            F.count_if(is_malformed).alias("broken_lines"),
            F.max_by(is_malformed, F.when(is_record, F.col("line_number"))).alias(
                "ends_broken"
            ),
        )
    )
    files = snapshot_stats.join(
        manifest.withColumn("listed", F.lit(True)), list(SNAPSHOT_KEY), "full"
    ).fillna(0, ["line_count", "broken_lines"])
    line_count = F.col("line_count")
    declared_total = F.col("declared_total")
    status = (
        F.when(line_count == 0, "empty")
        .when(F.col("ends_broken"), "truncated")
        .when(F.col("broken_lines") > 0, "damaged")
        .when(F.col("listed").isNull(), "unlisted")
        .when(line_count < declared_total, "short")
        .when(line_count > declared_total, "long")
        .otherwise("ok")
    )
    return files.select(
        *SNAPSHOT_KEY,
        line_count,
        "broken_lines",
        declared_total,
        status.alias("status"),
    )


def check_required_fields(
    lines: DataFrame, required: Sequence[str] = tuple(RECORD_FIELDS)
) -> DataFrame:
    """Count the records where each required field is missing and where it is null, per snapshot."""

    def build_field_stats(name: str) -> Column:
        value = F.col("fields")[name]
        return F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("record_count"),
            F.count_if(value.isNull()).alias("absent_count"),
            F.count_if(F.is_variant_null(value)).alias("null_count"),
            F.min(F.when(value.isNull(), F.col("line_number"))).alias(
                "first_absent_line"
            ),
        )

    return (
        filter_not_null(_with_parsed_fields(lines), "fields")
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.array(*map(build_field_stats, required)).alias("tallies"))
        .select(*SNAPSHOT_KEY, F.inline("tallies"))
        .withColumn("success", F.col("absent_count") == 0)
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count records and files per run date, field path and JSON type, and flag whether the path is expected.

    An expected path that is missing from records is reported with the type 'absent'.
    """

    def build_field_struct(path: Column, field_type: Column) -> Column:
        return F.struct(path.alias("path"), field_type.alias("json_type"))

    field_types = map_paths(
        F.col("fields"), lambda path, value: build_field_struct(path, json_type(value))
    )
    schema_counts = filter_not_null(
        count_record_schemas(lines, SNAPSHOT_KEY), "fields"
    ).withColumn("shape", field_types)
    missing_paths = F.array_except(F.lit(list(RECORD_PATHS)), F.col("shape.path"))
    all_fields = F.array_union(
        "shape",
        F.transform(
            missing_paths, lambda path: build_field_struct(path, F.lit("absent"))
        ),
    )
    return (
        schema_counts.select(*SNAPSHOT_KEY, "count", F.inline(all_fields))
        .groupBy("run_date", "path", "json_type")
        .agg(
            F.sum("count").alias("record_count"),
            F.count_distinct("indicator_code").alias("file_count"),
        )
        .withColumn("expected", F.col("path").isin(*RECORD_PATHS))
    )


def quarantine_lines(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write the records that match the declared schema, and quarantine the rest with a reason.

    The reason is the first match among 'broken', 'wrong_type', 'no_code' and 'no_stamp'.
    Every record that is not quarantined is accepted, so each ends up in exactly one of the two tables.
    Returns the stored quarantine table.
    """
    has_type_mismatch = any_of(
        ~json_type(_field_at(path)).isin(declared_type, "null")
        for path, declared_type in DECLARED_JSON_TYPES.items()
    )
    reason = (
        F.when(F.col("fields").isNull(), "broken")
        .when(has_type_mismatch, "wrong_type")
        .when(
            ~is_present(_field_at("country.id"))
            | ~is_present(_field_at("indicator.id")),
            "no_code",
        )
        .when(~is_present(_field_at(INGESTED_AT_COL)), "no_stamp")
    )
    classified = _with_parsed_fields(lines).select(
        *LINE, reason.alias("reason"), "line"
    )
    quarantine = overwrite_table(filter_not_null(classified, "reason"), quarantine_path)

    accepted = lines.filter(~is_blank("line")).join(
        quarantine.select(*LINE), list(LINE), "left_anti"
    )
    records = accepted.select(
        *LINE, parse_object("line", to_ddl(RECORD_FIELDS)).alias("record")
    )
    write_table(records.select(*LINE, "record.*"), accepted_path)
    return quarantine


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add a ``fields`` map, which is null for malformed records."""
    return lines.filter(~is_blank("line")).withColumn("fields", parse_fields("line"))


def _field_at(path: str) -> Column:
    parent, _, child = path.partition(".")
    value = F.col("fields")[parent]
    return get_object_fields(value)[child] if child else value
