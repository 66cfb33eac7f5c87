"""Strict JSON parsing that distinguishes malformed lines from records with a field type mismatch.

Spark's JSON functions stop reading at the end of the first value, so two concatenated records
would be accepted as one. These parsers embed the text as the first of exactly two members of a
wrapper object. Its keys are random, so the input cannot close the wrapper and forge the rest.

The ``parse_*`` functions return single-row generator expressions, for use at the top level of
``select`` or ``withColumn``. Spark does not push filters through a generator, so the text is parsed
only once, regardless of how often downstream expressions reference the result.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearbook.functions.scalars import as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_FIELD_MAP_TYPE = "map<string,variant>"
_ITEM = secrets.token_hex(8)
_END = secrets.token_hex(8)
_NUMBER = secrets.token_hex(8)

# Matches numbers that may exceed the precision or exponent range of a double.
_EXCEEDS_DOUBLE_PATTERN = r"\d(?:[\d.]{18}|[eE][-+]?\d{3})"
_HIGH_PRECISION_NUMBER_PATTERN = rf"(?=[-\d.]*?{_EXCEEDS_DOUBLE_PATTERN})-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,\]}}])"
_OTHER_TOKEN_PATTERN = rf'"(?:[^"\\]++|\\.)*+"|[\s,:\[\]{{}}]++|(?!{_HIGH_PRECISION_NUMBER_PATTERN})[^"\s,:\[\]{{}}]++'


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse a single JSON object with the given schema. Return null for any other input.

    A field whose type does not match the schema is null and does not affect the other fields.
    """

    def extract_record(parsed: Column) -> Column:
        # An error is either a syntax error or a type mismatch. Reparsing with an empty schema distinguishes them.
        is_well_formed = (
            parsed["error"].isNull()
            | _extract_single_value(_parse_wrapped(text, "struct<>")).isNotNull()
        )
        return F.when(is_well_formed & _is_single_value(parsed), parsed["items"][_ITEM])

    return _evaluate_once(_parse_wrapped(text, f"struct<{schema}>"), extract_record)


def parse_fields(text: Column | str) -> Column:
    """Parse a single JSON object into a map of variants. Return null for any other input."""
    return _evaluate_once(_parse_wrapped(text, _FIELD_MAP_TYPE), _extract_single_value)


def parse_value(text: Column | str) -> Column:
    """Parse a single JSON value of any type into a variant. Return null for any other input."""
    return _evaluate_once(_parse_wrapped(text, "variant"), _extract_single_value)


def parse_array(text: Column | str) -> Column:
    """Parse a single JSON array into an array of strings. Return null for any other input."""
    return _evaluate_once(_parse_wrapped(text, "array<string>"), _extract_single_value)


def get_object_fields(value: Column) -> Column:
    """Return a variant's fields as a map, or null if it is not an object."""
    return value.try_cast(_FIELD_MAP_TYPE)


def is_present(value: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type ('object', 'array', 'string', 'number', 'boolean' or 'null'), or null if absent."""
    types_by_prefix = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
    }
    types_by_prefix |= dict.fromkeys(("BIG", "DEC", "DOU"), "number")
    type_map = F.create_map(
        *(F.lit(item) for pair in types_by_prefix.items() for item in pair)
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def map_paths(fields: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(path, value)`` to each field and its direct children, which have ``parent.child`` paths."""

    def map_field_and_children(field: Column) -> Column:
        child_results = F.transform(
            F.map_entries(get_object_fields(field["value"])),
            lambda child: func(
                F.concat_ws(".", field["key"], child["key"]), child["value"]
            ),
        )
        parent_result = func(field["key"], field["value"])
        return F.coalesce(
            F.array_prepend(child_results, parent_result), F.array(parent_result)
        )

    return F.flatten(F.transform(F.map_entries(fields), map_field_and_children))


def encode_json(*columns: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def to_json_lines_with_field(records: Column, name: str, value: Column) -> Column:
    """Join an array of compact JSON objects into JSON Lines, appending a field to each. Return null if it is empty.

    Existing fields are left unchanged, and the new field is serialized once for all records.
    """

    def to_record_prefix(record: Column) -> Column:
        record_bytes = record.cast("binary")
        without_closing_brace = F.substring(
            record_bytes, 1, F.octet_length(record) - 1
        ).cast("string")
        return F.when(record == "{}", without_closing_brace).otherwise(
            F.concat(without_closing_brace, F.lit(","))
        )

    suffix = F.substr(encode_json(value.alias(name)), F.lit(2))
    joined = F.call_function(
        "array_join",
        F.transform(records, to_record_prefix),
        F.concat(suffix, F.lit("\n")),
    )
    return F.transform(
        F.array(joined), lambda text: F.when(text != "", F.concat(text, suffix))
    )[0]


def quote_high_precision_numbers(text: Column | str) -> Column:
    """Replace JSON numbers that could lose precision as doubles with marker-prefixed strings."""
    text = as_column(text)
    quoted = F.regexp_replace(
        text,
        rf"\G((?:{_OTHER_TOKEN_PATTERN})*+)({_HIGH_PRECISION_NUMBER_PATTERN})",
        f'$1"{_NUMBER}$2"',
    )
    return F.when(text.rlike(_EXCEEDS_DOUBLE_PATTERN), quoted).otherwise(text)


def unquote_high_precision_numbers(text: Column | str) -> Column:
    """Restore the original number literals in JSON text processed by ``quote_high_precision_numbers``."""
    text = as_column(text)
    return F.when(
        text.contains(_NUMBER), F.regexp_replace(text, f'"{_NUMBER}([^"]++)"', "$1")
    ).otherwise(text)


def _parse_wrapped(text: Column | str, item_type: str) -> Column:
    wrapped_json = F.concat(
        F.lit(f'{{"items":{{"{_ITEM}":'), as_column(text), F.lit(f',"{_END}":null}}}}')
    )
    return F.from_json(
        wrapped_json,
        f"items map<string,{item_type}>, error string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_value(parsed: Column) -> Column:
    return F.map_keys(parsed["items"]) == F.array(F.lit(_ITEM), F.lit(_END))


def _extract_single_value(parsed: Column) -> Column:
    return F.when(
        parsed["error"].isNull() & _is_single_value(parsed), parsed["items"][_ITEM]
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return F.explode(F.transform(F.array(value), func))
