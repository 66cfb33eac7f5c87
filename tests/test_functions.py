"""Tests for column expressions. The malformed JSON samples are synthetic."""

import json
import math
import re
from datetime import date, datetime, timezone
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df
from yearbook.functions import jsontext, scalars, statistics


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, f"position int, x {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.select("position", expression).collect())]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", [scalars.lenient_int, scalars.lenient_year])
def test_int_and_year_parsing_accept_only_ascii_integers(spark, configure, ansi, read):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "2020": 2020,
        " 2020 ": 2020,
        "+2020": 2020,
        "02020": 2020,
        "-5": -5,
        "\t1\n": 1,
        "2147483647": 2**31 - 1,
    }
    invalid_inputs = [
        None,
        "",
        "2020Q1",
        "2020.7",
        "1e3",
        "２０２０",
        "2147483648",
        "\x012020",
        "202\x01",
        "20 20",
        "+",
    ]
    assert evaluate(spark, read("x"), [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.text("0129+-. \t\x00\x1f\x7fe٣", max_size=11), min_size=60, max_size=60)
)
def test_year_parsing_matches_python_reference(spark, texts):
    def parse_int32(text):
        number = int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII) else None
        return number if number is not None and -(2**31) <= number < 2**31 else None

    assert evaluate(spark, scalars.lenient_year("x"), texts) == list(
        map(parse_int32, texts)
    )


def test_try_cast_double_accepts_numbers_and_decimal_strings(spark):
    texts = [
        "1.5",
        " -2e3 ",
        ".5",
        "7.",
        "..",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "",
        None,
    ]
    assert evaluate(spark, scalars.try_cast_double("x"), texts) == [
        1.5,
        -2000.0,
        0.5,
        7.0,
        *[None] * 7,
    ]
    assert evaluate(spark, scalars.try_cast_double("x"), [3, None], "bigint") == [
        3.0,
        None,
    ]
    assert math.isnan(
        evaluate(spark, scalars.try_cast_double("x"), [math.nan], "double")[0]
    )


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None, -1.7e308]
    assert evaluate(spark, scalars.finite_or_null("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
        -1.7e308,
    ]


def test_decade_rounds_down(spark):
    years = [2019, 2020, -5, -10, 0, None, -(2**31)]
    assert evaluate(spark, scalars.decade("x"), years, "int") == [
        2010,
        2020,
        -10,
        -10,
        0,
        None,
        None,
    ]


def test_normalize_code_trims_only_spaces_and_uppercases_only_ascii(spark):
    assert evaluate(spark, scalars.normalize_code("x"), [" xa a ", "ßé", "\tx"]) == [
        "XA A",
        "ßé",
        "\tX",
    ]


def test_row_ids_are_distinct_uuids(spark):
    ids = evaluate(spark, scalars.row_uuid(), ["same"] * 50)
    assert len(set(ids)) == 50
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value)
        for value in ids
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_run_date_and_timestamp_are_utc_in_any_session_time_zone(
    spark, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    instants = [
        datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc),
        datetime(2025, 11, 2, 5, 30, 0, 7, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc),
    ]
    run_date, timestamp = scalars.get_run_date_and_timestamp("x")
    assert evaluate(spark, run_date, instants, "timestamp") == [
        date(2025, 3, 9),
        date(2025, 11, 2),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, timestamp, instants, "timestamp") == [
        instant.isoformat(timespec="microseconds") for instant in instants
    ]


INVALID_JSON_OBJECTS = [
    *(
        "",
        " ",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1},"b":2',
        '{"a":1}]}',
        '{"z":"\\q","a":1}',
        None,
    ),
    *(
        '{"a":1}],"x":[1',
        '{"a":1}],"end":true} junk',
        '{"a":1}},"x":{"y":1',
        '{"a":1}}} junk',
        '{"a":1},"items":{}',
    ),
]


@pytest.mark.parametrize(
    "parser", [partial(jsontext.parse_object, schema="a int"), jsontext.parse_fields]
)
def test_object_parsers_return_null_unless_input_is_single_json_object(spark, parser):
    valid_objects = [
        "{}",
        ' {"a":1}\r',
        '{"a":1,"a":2}',
        '{"b":{"c":1,"c":2}}',
        '{"a":"mistyped"}',
    ]
    parsed = evaluate(spark, parser("x"), [*valid_objects, *INVALID_JSON_OBJECTS])
    assert [value is not None for value in parsed] == [True] * len(valid_objects) + [
        False
    ] * len(INVALID_JSON_OBJECTS)


def get_strict_json_type(text: str) -> type | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return type(json.loads(text, parse_constant=reject_constant))
    except ValueError:
        return None


JSON_FRAGMENTS = [
    *'{}[],:" 1',
    '"a"',
    '"a":',
    '"items":',
    '"error":',
    "null",
    "NaN",
    '{"a":1}',
    '{"a":"x"}',
]
JSON_FRAGMENTS += ["[1]", "},", "],"]


@settings(max_examples=4, deadline=None)
@given(st.randoms(use_true_random=True))
def test_parsers_accept_same_inputs_as_strict_json_parser(spark, rng):
    texts = [
        "".join(rng.choices(JSON_FRAGMENTS, k=rng.randint(1, 7))) for _ in range(3000)
    ]
    texts += [prefix + text for text in texts for prefix in ('{"a":1}', '{"a":', "[")]
    for parse_expr, expected_type in (
        (jsontext.parse_object("x", "a int"), dict),
        (jsontext.parse_fields("x"), dict),
        (jsontext.parse_array("x"), list),
    ):
        parsed_df = make_df(spark, "x string", zip(texts)).select(
            "x", parse_expr.alias("parsed")
        )
        accepted = {
            row.x
            for row in parsed_df.filter("parsed IS NOT NULL").select("x").collect()
        }
        assert accepted == {
            text for text in texts if get_strict_json_type(text) is expected_type
        }


def test_type_mismatch_does_not_affect_other_fields(spark):
    texts = [
        json.dumps({"a": 1, "nested": nested, "b": 2})
        for nested in ("text", "", 5, [{"id": 1}], {"id": [3]})
    ]
    parsed = evaluate(
        spark, jsontext.parse_object("x", "a int, nested struct<id:int>, b int"), texts
    )
    assert [(row.a, row.b) for row in parsed] == [(1, 2)] * len(texts)


def test_appends_field_without_reserializing_record(spark):
    json_lines_expr = jsontext.to_json_lines_with_field(
        F.col("x"), "at", F.lit('"now"')
    )
    actual = evaluate(
        spark,
        json_lines_expr,
        [["{}", '{"z":1.50,"é":null}'], [], None],
        "array<string>",
    )
    assert actual == [
        '{"at":"\\"now\\""}\n{"z":1.50,"é":null,"at":"\\"now\\""}',
        None,
        None,
    ]


def test_quoting_high_precision_numbers_round_trips_for_any_text_length(spark):
    texts = [
        '["' + '\\"' * 100_000 + '",' + "1.5, " * 100_000 + "1e400 ]",
        '{"a":"1e400"}',
        '["1e400,',
        "",
        None,
    ]
    quoted = jsontext.quote_high_precision_numbers("x")
    assert evaluate(spark, quoted != F.col("x"), texts, "string") == [
        True,
        False,
        False,
        False,
        None,
    ]
    assert (
        evaluate(
            spark, jsontext.unquote_high_precision_numbers(quoted), texts, "string"
        )
        == texts
    )


def test_encode_json_preserves_nulls(spark):
    assert evaluate(spark, jsontext.encode_json("x"), [None, ""]) == [
        '{"x":null}',
        '{"x":""}',
    ]


def test_statistics_of_constant_input_are_null_or_exactly_zero(spark):
    pairs_df = make_df(
        spark,
        "steady double, rising double",
        [(0.1, float(step)) for step in range(50)],
    ).repartition(7)
    result = pairs_df.agg(
        statistics.correlation("steady", "rising"),
        statistics.slope("steady", "rising"),
        statistics.slope("rising", "steady"),
        statistics.correlation("rising", -F.col("rising")),
    ).first()
    assert tuple(result) == (None, None, 0.0, pytest.approx(-1.0))
