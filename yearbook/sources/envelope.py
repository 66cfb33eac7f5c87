"""Parse the source API's response envelope, a JSON array ``[meta, records]``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.jsontext import is_present, json_type, parse_array, parse_value
from yearbook.functions.scalars import as_column, lenient_int

# Matches a JSON string whose content starts like an object or array. May yield false positives.
_QUOTED_JSON_PATTERN = r'"(\[|\{|\\u00[57][bB])'


def parse_envelope(pages_df: DataFrame, body: Column | str = "body") -> DataFrame:
    """Add pagination metadata and record columns from a single strict parse of each response body.

    ``declared_pages`` and ``declared_total`` may be quoted in the body. ``records`` is the record array as a
    variant, or null if empty, and ``record_count`` is its length. ``is_envelope`` is false if the body or its
    records element is not a JSON array; a page with missing or null records is a valid, empty page.
    """

    def extract(path: str, data_type: str = "variant") -> Column:
        return F.try_variant_get("_page", path, data_type)

    def extract_meta_int(name: str, data_type: str) -> Column:
        is_int_or_string = F.schema_of_variant(extract(f"$[0].{name}")).isin(
            "BIGINT", "STRING"
        )
        return lenient_int(
            F.when(is_int_or_string, extract(f"$[0].{name}", "string")), data_type
        )

    records_array = extract("$[1]", "array<variant>")
    envelope_cols = {
        "is_envelope": extract("$", "array<variant>").isNotNull()
        & (~is_present(extract("$[1]")) | records_array.isNotNull()),
        "declared_pages": extract_meta_int("pages", "int"),
        "declared_total": extract_meta_int("total", "bigint"),
        "record_count": F.zeroifnull(F.array_size(records_array)),
        "records": F.when(extract("$[1][0]").isNotNull(), extract("$[1]")),
    }
    return (
        pages_df.withColumn("_page", parse_value(body))
        .withColumns(envelope_cols)
        .drop("_page")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per ``record`` (a variant), with its 1-based ``position``."""
    elements_df = parsed_df.sparkSession.tvf.variant_explode(F.col("records").outer())
    exploded_df = parsed_df.lateralJoin(elements_df)
    return exploded_df.select(
        *parsed_df.columns,
        (F.col("pos") + 1).alias("position"),
        F.col("value").alias("record"),
    )


def parse_envelope_as_text(
    pages_df: DataFrame, body: Column | str = "body"
) -> DataFrame:
    """Like ``parse_envelope``, but keep records as text for landing, because a variant reorders their fields.

    ``records`` is an array of structs with each record's ``text`` and an ``is_object`` flag.
    """
    body = as_column(body)
    # When parsed as text, a string containing JSON is indistinguishable from the JSON itself. The few
    # bodies where this could matter are parsed again as variants to recover the types.
    parsed_df = pages_df.withColumn("_parts", parse_array(body)).withColumn(
        "_typed", parse_value(F.when(body.rlike(_QUOTED_JSON_PATTERN), body))
    )
    meta_text = F.get("_parts", 0)
    records_text = F.get("_parts", 1)
    has_meta = meta_text.startswith("{") & ~_is_string(
        F.try_variant_get("_typed", "$[0]", "variant")
    )
    meta = F.from_json(F.when(has_meta, meta_text), "pages string, total string")
    is_array = records_text.startswith("[") & ~_is_string(
        F.try_variant_get("_typed", "$[1]", "variant")
    )

    def build_record_struct(text: Column, variant: Column) -> Column:
        is_object = F.coalesce(
            text.startswith("{") & ~_is_string(variant), F.lit(False)
        )
        return F.struct(text.alias("text"), is_object.alias("is_object"))

    variants = F.coalesce(
        F.try_variant_get("_typed", "$[1]", "array<variant>"), F.array()
    )
    parsed_df = parsed_df.withColumns(
        {
            "is_envelope": F.col("_parts").isNotNull()
            & (records_text.isNull() | is_array),
            "declared_pages": lenient_int(meta["pages"]),
            "declared_total": lenient_int(meta["total"], "bigint"),
            "records": F.when(
                is_array,
                F.zip_with(
                    F.from_json(records_text, "array<string>"),
                    variants,
                    build_record_struct,
                ),
            ),
        }
    )
    return parsed_df.withColumn(
        "record_count", F.zeroifnull(F.array_size("records"))
    ).drop("_parts", "_typed")


def _is_string(value: Column) -> Column:
    return json_type(value).eqNullSafe("string")
