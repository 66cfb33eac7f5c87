"""Small input tables that cover as many edge cases as their schemas allow.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta

from tests.builders import (
    RUN_STARTED_AT,
    line,
    make_raw_lines,
    page,
    record,
    make_response,
    make_source_record,
)
from yearbook import schemas

NAN, INFINITY = math.nan, math.inf

# Compared as strings, a timestamp without fractional seconds sorts before a later one in the same second.
TIMESTAMPS = (
    "2025-01-06T06:00:02.481207+00:00",
    "2025-01-31T23:59:59+00:00",
    "2025-01-31T23:59:59.000001+00:00",
    "2025-04-01T00:00:00+00:00",
    "2025-04-02T06:00:00.250000+00:00",
)
# The last two codes sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_CODES = ("xaa", " XAA ", "", "*", "ß", "\uffee", "\U0001f600")
COUNTRIES = ("XAA", *(f"C{number:02d}" for number in range(24)), *EDGE_CASE_CODES)
EDGE_CASE_PERIODS = (
    *(
        None,
        "",
        " ",
        " 2020 ",
        "\t2001\r\n",
        "+2020",
        "02020",
        "-5",
        "-0",
        "1899",
        "1960",
        "2030",
        "2031",
    ),
    *(
        "2020Q1",
        "2020.7",
        "2020.",
        "1e3",
        "２０２０",
        "20 20",
        "+",
        "\x012020",
        "2020\x7f",
        "\u00a02020",
    ),
    *("2147483640", "2147483648", "000000000000002019"),
)
EDGE_CASE_PARTITION_VALUES = (
    "",
    " ",
    "007",
    "a/b",
    "x=y%41",
    "a+b c",
    "_hidden",
    "é*",
    "null",
)


def tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "bronze_records": _generate_bronze_records(rng),
        "api_responses": _generate_api_responses(),
        **_generate_raw_file_tables(),
        **_generate_lookup_tables(),
        **_generate_published_tables(rng),
    }


def _generate_bronze_records(rng: random.Random) -> list[dict]:
    rows = []
    for index, country in enumerate(COUNTRIES):
        base_log_income = rng.uniform(6, 11)
        for indicator in (*schemas.PANEL_COLUMNS.values(), "FLAT"):
            for year in (1990, 1991, 1992, 1999, 2000, *range(2011, 2025)):
                for timestamp in rng.sample(TIMESTAMPS, rng.choice((0, 1, 1, 1, 2, 3))):
                    value = _value(rng, indicator, base_log_income, year)
                    name = (
                        rng.choice((f"Land {country}",) * 40 + (None, "Renamed"))
                        if index % 6 == 1
                        else country
                    )
                    iso3_code = f"L{(index + TIMESTAMPS.index(timestamp) % 2) if index < 9 else index * 3}"
                    rows.append(
                        record(
                            country,
                            indicator,
                            str(year),
                            value,
                            timestamp,
                            name=name,
                            countryiso3code=iso3_code,
                        )
                    )
    for original in rng.sample(rows, 150):
        rows += [original, {**original, "value": rng.choice((None, 0.0, 3.25, NAN))}]
    for period in EDGE_CASE_PERIODS:
        rows += [
            record("C01", "FLAT", period, value, rng.choice(TIMESTAMPS))
            for value in (None, 0.1, NAN)
        ]
    for partition_value in EDGE_CASE_PARTITION_VALUES:
        rows += [
            record("C02", "ODD", "2001", 1e-300, timestamp, folder_code=partition_value)
            for timestamp in TIMESTAMPS[1:3]
        ]
    for overrides in (
        {"country": None},
        {"indicator": None},
        {"country": {"id": None, "value": "Nameless"}},
        {"country": {"id": None, "value": None}},
        {"indicator": {"id": "FLAT", "value": None}},
        {"unit": None, "obs_status": None, "decimal": None, "countryiso3code": None},
        {
            "unit": 'a "quoted"\\ unit\n\u2028\x00',
            "obs_status": "x" * 5000,
            "decimal": 2**63 - 1,
        },
        {"run_date": date(2025, 4, 2)},
    ):
        rows += [
            record("C03", "FLAT", "2005", 0.1 + 0.2, TIMESTAMPS[0], **overrides)
        ] * 2
    rows.append(record(None, "FLAT", "2005", folder_code="NOBODY"))
    rows.append(record("ONLY", "DROPPED", "junk", None, "2025-03-01T00:00:00+00:00"))
    hot_key_record = record("XAA", schemas.LIFE_EXPECTANCY, "2020", 71.5, TIMESTAMPS[3])
    rows += [hot_key_record] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _value(
    rng: random.Random, indicator: str, base_log_income: float, year: int
) -> float | None:
    if rng.random() < 0.12:
        return rng.choice(
            (None, None, None, NAN, INFINITY, -INFINITY, 0.0, -0.0, -4.0, 50.0, 5000.0)
        )
    log_income = base_log_income + 0.02 * (year - 2000) + rng.gauss(0, 0.05)
    typical_values = {
        "FLAT": 0.1,
        schemas.LIFE_EXPECTANCY: round(30 + 4.5 * log_income),
        schemas.POVERTY_SHARE: max(0.0, 110 - 10 * log_income),
        schemas.CHILD_MORTALITY: math.exp(9 - 0.7 * log_income + rng.gauss(0, 0.1)),
    }
    return round(typical_values.get(indicator, math.exp(log_income)), 2)


def _generate_api_responses() -> list[dict]:
    def make_records(code: str, *years: int) -> list[dict]:
        return [make_source_record("AA", code, str(year), year / 8) for year in years]

    def make_valid_response(
        code: str, page_number: int, pages: object = 3, **kwargs
    ) -> dict:
        return make_response(
            code,
            page_number,
            page(pages, make_records(code, 1990 + 2 * page_number % 30, 1991), 6),
            **kwargs,
        )

    statuses = enumerate((503, None, 400, 502), 1)
    failures = [
        make_response("EXHAUSTED", 2, None, status, attempt)
        for attempt, status in statuses
    ]
    rerun = RUN_STARTED_AT + timedelta(hours=17, minutes=59)
    latest_run = RUN_STARTED_AT + timedelta(days=2, microseconds=-846125)
    edge_case_records = [
        {
            **make_source_record(value=None),
            "zeta": {"deep": [1]},
            "Alpha": None,
            "é": 1,
        },
        make_source_record(period=2001, value="12.5"),
        {**make_source_record(name='Ç "quoted"\n'), "country": "flat"},
        {},
        None,
        7,
    ]
    return [
        *(
            make_valid_response(code, page_number)
            for code in ("OK", "RERUN", "EMPTIED", "KEPT")
            for page_number in (1, 2, 3, 4)
        ),
        *[make_valid_response("OK", 2)] * 40,
        make_valid_response("OK", 2, attempt=2, pages=9),
        *(make_valid_response("QUOTED", page_number, "2") for page_number in (0, 1, 2)),
        make_response("RETRIED", 1, "<html>", 400),
        make_response("RETRIED", 1, None, None, 2),
        make_valid_response("RETRIED", 1, 1, attempt=4),
        *(
            make_valid_response(code, 1)
            for code in (
                "EXHAUSTED",
                "REJECTED",
                "CUT",
                "GAP",
                "ENDS",
                "NOBODY",
                "GLUED",
                "NOLIST",
            )
        ),
        *failures,
        make_valid_response("EXHAUSTED", 2, attempt=5),
        make_response("REJECTED", 2, "<html>", 404),
        make_valid_response("REJECTED", 2, attempt=2),
        make_response("CUT", 2, page(3, make_records("CUT", 2000))[:-9]),
        make_valid_response("GAP", 3),
        make_response("ENDS", 2, page(3, None)),
        make_response("ENDS", 3, "<html>", 404),
        make_response("NOBODY", 2, None),
        make_response("GLUED", 2, page(3, []) * 2),
        make_response("NOLIST", 2, json.dumps([{"pages": 3}, {"date": "2000"}])),
        make_response("MESSAGE", 1, json.dumps([{"message": "unknown series"}])),
        make_response("OBJECT", 1, json.dumps({"pages": 1})),
        make_response("FRACTION", 1, page(1.5, make_records("FRACTION", 2000))),
        make_response("ZERO", 1, page(0, make_records("ZERO", 2000), 0)),
        make_response("NOTHING", 1, json.dumps([{"pages": "0", "total": "0"}])),
        make_response("HUGE", 1, page(2**31 - 1, make_records("HUGE", 2000), 2**40)),
        make_valid_response("HUGE", 2**31 - 1),
        make_valid_response("HEADLESS", 2),
        make_valid_response("LATE", 1, 1, attempt=5),
        make_response("a/b ç", 1, " \n" + page(1, edge_case_records, 6) + "\n"),
        make_valid_response("RERUN", 1, 1, run=rerun),
        make_response("EMPTIED", 1, page(0, []), run=rerun),
        make_response("KEPT", 1, "<html>", 404, run=rerun),
        *(
            make_valid_response(code, page_number, 2, run=latest_run)
            for code in ("A", "B")
            for page_number in (1, 2)
        ),
        make_response(
            "C",
            1,
            page(
                1,
                [
                    make_source_record(period="2020Q1"),
                    make_source_record(period="", value=None),
                ],
            ),
            run=latest_run,
        ),
        make_response(
            "D", 1, page(1, [make_source_record(name="Renamed")] * 2), run=latest_run
        ),
    ]


def _generate_raw_file_tables() -> dict[str, list]:
    valid_line = line()
    first_date = date(2025, 3, 10)
    second_date = date(2025, 3, 11)
    schema_drift_lines = [
        *(
            line(value=value)
            for value in (
                "7.5",
                " 1e3 ",
                "..",
                "NaN",
                "1d",
                "0x10",
                "",
                True,
                [1],
                {"a": 1},
                None,
            )
        ),
        *(
            line(date=period)
            for period in (
                2001,
                2001.0,
                1e21,
                -5,
                None,
                True,
                "2020Q1",
                " +2020 ",
                [2020],
            )
        ),
        *(
            line(country=country)
            for country in (
                None,
                "AA",
                5,
                [{"id": "AA"}],
                {},
                {"id": 5},
                {"code": "AA"},
            )
        ),
        line(date=None, value=None),
        line(indicator={"id": None, "value": "Nameless"}),
        line(decimal=1.5),
        line(decimal="1"),
        line(unit={"date": "1999"}),
        line(_ingested_at=None),
        line("_ingested_at"),
        line("unit", "value", Unit="x", VALUE=3, footnote="é" * 3000),
        line(
            Date=[{"a": 1, "A": "x"}, {"a": [None]}, 2],
            **{"": {"": 0}, "a`: b, c>": 1e30, "country.id": 1},
        ),
        json.dumps(dict(reversed(json.loads(valid_line).items()))),
        f" \t{valid_line}\r",
        "{}",
    ]
    malformed_lines = [
        valid_line[:-1],
        valid_line[:40],
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        f"{valid_line} x",
    ]
    malformed_lines += [f"[{valid_line}]", "null", "7", '"text"', "{'a': 1}"]
    files = {
        (first_date, "OK"): [valid_line, "", valid_line, "  "],
        (first_date, "TYPES"): schema_drift_lines,
        (first_date, "BROKEN"): [*malformed_lines, valid_line],
        (first_date, "CUT"): [valid_line, valid_line[:70], " "],
        (first_date, "BLANK"): ["", "\t"],
        (second_date, "SHORT"): [valid_line],
        (second_date, "LONG"): [valid_line] * 60,
        (second_date, "UNKNOWN"): [valid_line],
        **{
            (second_date, partition_value): [line(value=index)]
            for index, partition_value in enumerate(EDGE_CASE_PARTITION_VALUES)
        },
    }
    reported_totals = {
        "OK": 2,
        "TYPES": len(schema_drift_lines),
        "CUT": 2,
        "MISSING": 5,
        "SHORT": 2,
        "LONG": 59,
        "UNKNOWN": None,
        "": 1,
    }
    return {
        "bronze_lines": [
            row
            for (run_date, code), lines in files.items()
            for row in make_raw_lines(lines, code, run_date)
        ],
        "bronze_files": [
            (run_date, code, total)
            for code, total in reported_totals.items()
            for run_date in (first_date, second_date)
        ],
    }


def _generate_lookup_tables() -> dict[str, list]:
    regions = ("North", "North", "North", "Sür", None)
    income_groups = ("low", "lower_middle", "low", "high", "upper_middle", "low", None)
    countries = [
        (code, regions[i % 5], income_groups[i % 7])
        for i, code in enumerate(COUNTRIES[:22])
    ]
    return {
        "country_lookup": [
            *countries,
            ("*", "*", "lonely"),
            ("SS", None, None),
            ("UNUSED", "North", "low"),
        ],
        "indicator_lookup": [
            (schemas.LIFE_EXPECTANCY, "health", 15.0, 100.0),
            (schemas.POPULATION, None, 0.0, None),
            (schemas.POVERTY_SHARE, "economy", NAN, NAN),
            (schemas.CHILD_MORTALITY, "health", 50.0, 20.0),
            ("RETIRED", "other", None, INFINITY),
        ],
        "source_settings": [
            (
                "https://one.invalid",
                "2",
                [schemas.POPULATION, None, schemas.POPULATION, "ABSENT"],
                " 1991 ",
                "+2020",
            ),
            ("https://two.invalid", "2", [schemas.POPULATION, "FLAT"], "2019", "2031"),
            ("https://three.invalid", "many", ["ODD"], "1990Q1", "2024"),
            ("https://four.invalid", "2", [], "1990", "2024"),
        ],
    }


def _generate_published_tables(rng: random.Random) -> dict[str, list]:
    facts = [
        (
            f"fact-{i}",
            rng.choice((1, 1, 1, 2, 3, 4, 5, 77, None)),
            rng.choice((1, 1, 2, 3, 4, 77, None)),
            rng.choice((1, 2, 3, 4, 77, None)),
            rng.choice((None, NAN, INFINITY, 0.0, -0.0, 71.5, 71.5, 60.25)),
            rng.choice(
                (
                    "2024-11-01T00:00:00+00:00",
                    TIMESTAMPS[3],
                    "2026-01-01T00:00:00+00:00",
                )
            ),
        )
        for i in range(300)
    ]
    return {
        "published_facts": facts + facts[:20],
        "published_countries": [
            *(
                (1, "XAA", "Home"),
                (1, "XAA", "Home"),
                (2, "XAA", None),
                (3, "C01", "Land C01"),
                (3, "C00", "Old"),
            ),
            *(
                (4, None, "Nameless"),
                (5, "GONE", "Gone"),
                (9, "C02", None),
                (40, None, None),
            ),
        ],
        "published_indicators": [
            *(
                (1, schemas.LIFE_EXPECTANCY, "Life"),
                (2, schemas.LIFE_EXPECTANCY, "Life again"),
            ),
            *((3, "FLAT", None), (4, None, None)),
        ],
        "published_years": [
            (1, 2020, 2020),
            (2, 2019, 2010),
            (2, 2019, 2010),
            (3, 1899, 1890),
            (4, 2020, 2020),
        ],
    }
