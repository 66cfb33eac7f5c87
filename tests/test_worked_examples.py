"""Tests of named queries against hand-computed results, covering gaps, ties, NaN, withdrawn values and thresholds."""

import math
from datetime import date, datetime, timezone

import pytest

from tests.builders import FEBRUARY, JANUARY, record, write_input_tables
from tests.compare import assert_same_rows
from yearbook.queries import named_queries
from yearbook.schemas import CHILD_MORTALITY, LIFE_EXPECTANCY, POPULATION

QUERIES = named_queries()
MARCH = "2025-03-04T06:00:00+00:00"
LIFE, CHILD = LIFE_EXPECTANCY, CHILD_MORTALITY


def values(
    country: str, indicator: str, values_by_year: dict, ingested_at: str = JANUARY
) -> list[dict]:
    return [
        record(country, indicator, str(year), value, ingested_at)
        for year, value in values_by_year.items()
    ]


# AA resolves to -4, 0, 2 and 10 for 2000-2002 and 2005: 2003 is withdrawn, 2004 is NaN and 2002 has a timestamp tie.
SERIES_TABLES = {
    "bronze_records": [
        *values(
            "AA",
            "X",
            {
                2000: -4.0,
                2001: 0.0,
                2002: 1.0,
                2003: 7.0,
                2004: math.nan,
                2005: 99.0,
                2025: 1.0,
            },
        ),
        *values("AA", "X", {2002: 2.0}),
        *values("AA", "X", {2003: None, 2005: 10.0}, FEBRUARY),
        *values("BB", "X", {1990: 2.0, 1992: 8.0}),
        *values("CC", "X", {2024: None}),
    ]
}
ZIGZAG_VALUES = [10.0, 50.0, 10.0, 50.5, 10.0, 2.0, 10.0, 0.0, 10.0]
SPIKE_TABLES = {
    "bronze_records": values("AA", "X", dict(enumerate(ZIGZAG_VALUES, 2000)))
}
HISTORY_TABLES = {
    "bronze_records": [
        *values("AA", "X", {2000: 1.0, 2001: None, 2002: 5.0, 2003: 3.0}),
        *values("AA", "X", {2000: 2.0, 2001: 4.0, 2002: math.inf, 2004: 6.0}, FEBRUARY),
        *values("AA", "X", {2000: 1.0, 2001: 4.0, 2002: None, 2004: 6.0}, MARCH),
        *values("AA", "X", {2000: 0.5}, MARCH),
    ]
}
NAME_TABLES = {
    "bronze_records": [
        *(
            record("AA", "X", "2000", 1.0, JANUARY, name=name)
            for name in ("Alba", "Zed", None)
        ),
        record("AA", "X", "2000", 1.0, FEBRUARY, name="zed"),
        record("AA", "X", "2000", 1.0, MARCH, name="Zed"),
        *(
            record("BB", "X", "2000", 1.0, ingested_at, name=None)
            for ingested_at in (JANUARY, MARCH)
        ),
    ]
}
PERIOD_TABLES = {
    "bronze_records": values(
        "AA", "X", dict.fromkeys([" 2020 ", "+2020", "02019", "-5", "2020Q1", "1e3"])
    )
}
RUN_FIELDS = {
    "run_started_at": datetime(2025, 3, 4, tzinfo=timezone.utc),
    "indicator_code": "X",
}
STATUSES_BY_PAGE = {
    1: [200, 500],
    2: [None, 400, 200],
    3: [503, 404, 200],
    4: [500, 502, 504, None, 200],
}
RETRY_TABLES = {
    "api_responses": [
        {**RUN_FIELDS, "page": page, "attempt": attempt, "status": status}
        for page, statuses in STATUSES_BY_PAGE.items()
        for attempt, status in enumerate(statuses, 1)
    ]
}
ORPHAN_TABLES = {
    "published_countries": [(1, "AA", "Alba"), (1, "BB", "Zed")],
    "published_indicators": [(1, "X", "Ex")],
    "published_years": [(1, 2000, 2000)],
    "published_facts": [
        ("sound", 1, 1, 1, None, JANUARY),
        ("lost", None, 7, 8, 1.0, JANUARY),
        *[("twice", 9, 1, 1, 1.0, JANUARY)] * 2,
    ],
}
REGION_TABLES = {
    "country_lookup": [
        ("AA", "North", "low"),
        ("BB", "North", "low"),
        ("CC", "North", None),
        ("DD", "South", "high"),
    ],
    "bronze_records": [
        *values("AA", LIFE, {1990: 60.0, 2020: 70.0}),
        *values("BB", LIFE, {1990: 50.0, 2020: 60.0}),
        *values("CC", LIFE, {1990: 60.0, 2020: 59.0}),
        *values("DD", LIFE, {1990: 80.0, 2020: None}),
        *values("DD", CHILD, {1990: 9.0, 2020: 4.0}),
        *values("UNLISTED", LIFE, {1990: 1.0, 2020: 99.0}),
        *values("AA", POPULATION, {1990: 1.0}),
        *values("BB", POPULATION, {1990: 3.0}),
        *values("CC", POPULATION, {1990: 0.0}),
    ],
}
AUDIT_TABLES = {
    "country_lookup": [("AA", "North", None), ("ZZ", None, None)],
    "indicator_lookup": [("X", None, 1.0, 3.0), ("Y", None, math.nan, None)],
    "source_settings": [
        ("https://source.invalid", "2", ["X", "X", None], "1990", "2024")
    ],
    "bronze_records": [
        *values(
            "AA", "X", {2000: 1.0, 2001: 3.0, 2002: 3.5, 2003: None, 2004: math.nan}
        )
        * 2,
        *values("AA", "X", {2000: 0.5}, FEBRUARY) * 9,
        *values("AA", "X", {2000: 2.0}, MARCH) * 8,
        record(" aa", "Y", "2000", -1.0, MARCH),
        record("AA", "Y", "junk", None, MARCH),
        *values("QQ", "Z", {2000: None, 2001: 1.0, 2002: 1.0, 2003: 1.0}),
        record("QQ", "Z", "2003", 1.0, name="Renamed"),
    ],
    "published_facts": [
        *[("a", 1, 1, 1, math.nan, JANUARY), ("b", 1, 1, 1, math.nan, FEBRUARY)],
        *[
            ("c", 1, 1, 2, 0.0, JANUARY),
            ("c", 1, 1, 2, 0.0, JANUARY),
            ("d", 1, 1, 2, -0.0, JANUARY),
        ],
        *[("e", 1, 1, 3, None, JANUARY), ("f", 1, 1, 3, 1.0, JANUARY)],
        *[
            ("g", None, 1, 1, 1.0, JANUARY),
            ("h", None, 1, 1, 1.0, JANUARY),
            ("i", 2, 1, 1, 1.0, JANUARY),
        ],
    ],
}

# Query name -> (input tables, result filter, selected columns, expected rows).
EXAMPLES = {
    "year_over_year": (
        SERIES_TABLES,
        "country_code = 'AA'",
        "year value previous_value change change_ratio",
        [
            (2000, -4.0, None, None, None),
            (2001, 0.0, -4.0, 4.0, 1.0),
            (2002, 2.0, 0.0, 2.0, None),
            (2005, 10.0, None, None, None),
        ],
    ),
    "moving_average": (
        SERIES_TABLES,
        "country_code = 'AA'",
        "year years_used moving_mean",
        [(2000, 1, None), (2001, 2, None), (2002, 3, -2 / 3), (2005, 3, 4.0)],
    ),
    "fill_series_gaps": (
        SERIES_TABLES,
        "is_filled",
        "country_code year value",
        [("AA", 2003, 14 / 3), ("AA", 2004, 22 / 3), ("BB", 1991, 5.0)],
    ),
    "series_gaps": (
        SERIES_TABLES,
        "true",
        "country_code gap_start gap_end gap_years null_years kind",
        [
            ("AA", 1990, 1999, 10, 0, "leading"),
            ("AA", 2003, 2004, 2, 2, "inner"),
            ("AA", 2006, 2024, 19, 0, "trailing"),
            ("BB", 1991, 1991, 1, 0, "inner"),
            ("BB", 1993, 2024, 32, 0, "trailing"),
            ("CC", 1990, 2024, 35, 1, "whole"),
        ],
    ),
    "long_run_trend": (
        SERIES_TABLES,
        "true",
        "country_code years_observed first_year last_year change annual_growth slope",
        [
            ("AA", 4, 2000, 2005, 14.0, None, 38 / 14),
            ("BB", 2, 1990, 1992, 6.0, 1.0, 3.0),
        ],
    ),
    "latest_available_value": (
        SERIES_TABLES,
        "true",
        "country_code year value years_behind",
        [("AA", 2005, 10.0, 0), ("BB", 1992, 8.0, 13), ("CC", None, None, None)],
    ),
    "value_spikes": (
        SPIKE_TABLES,
        "true",
        "year value direction",
        [(2003, 50.5, "up"), (2007, 0.0, "down")],
    ),
    "snapshot_changes": (
        HISTORY_TABLES,
        "true",
        "_ingested_at date change old_value new_value",
        [
            (FEBRUARY, "2000", "revised", 1.0, 2.0),
            (FEBRUARY, "2001", "filled", None, 4.0),
            (FEBRUARY, "2002", "withdrawn", 5.0, None),
            (FEBRUARY, "2003", "removed", 3.0, None),
            (FEBRUARY, "2004", "added", None, 6.0),
            (MARCH, "2000", "revised", 2.0, 1.0),
        ],
    ),
    "revision_history": (
        HISTORY_TABLES,
        "year <> 2001",
        "year version value valid_from valid_to times_seen",
        [
            (2000, 1, 1.0, JANUARY, FEBRUARY, 1),
            (2000, 2, 2.0, FEBRUARY, MARCH, 1),
            (2000, 3, 1.0, MARCH, None, 1),
            (2002, 1, 5.0, JANUARY, FEBRUARY, 1),
            (2002, 2, None, FEBRUARY, None, 2),
            (2003, 1, 3.0, JANUARY, None, 1),
            (2004, 1, 6.0, FEBRUARY, None, 2),
        ],
    ),
    "observations_as_of": (
        HISTORY_TABLES,
        "year >= 2002 AND month(as_of) < 3",
        "as_of year value _ingested_at",
        [
            (date(2025, 1, 31), 2002, 5.0, JANUARY),
            (date(2025, 1, 31), 2003, 3.0, JANUARY),
            (date(2025, 2, 28), 2002, None, FEBRUARY),
            (date(2025, 2, 28), 2003, 3.0, JANUARY),
            (date(2025, 2, 28), 2004, 6.0, FEBRUARY),
        ],
    ),
    "peer_comparison": (
        REGION_TABLES,
        f"indicator_code = '{LIFE}' AND year = 1990",
        "country_code peer_count peer_mean gap region_rank",
        [
            ("AA", 2, 55.0, 5.0, 1),
            ("BB", 2, 60.0, -10.0, 3),
            ("CC", 2, 55.0, 5.0, 1),
            ("DD", 0, None, None, 1),
        ],
    ),
    "regional_trends": (
        REGION_TABLES,
        "true",
        "region year countries mean_value median_value population weighted_mean",
        [
            ("North", 1990, 3, 170 / 3, 60.0, 4.0, 52.5),
            ("North", 2020, 3, 63.0, 60.0, None, None),
            ("South", 1990, 1, 80.0, 80.0, None, None),
        ],
    ),
    "decade_rollup": (
        REGION_TABLES,
        f"indicator_code = '{LIFE}' AND decade = 1990",
        "level region income_group cell_count mean_value",
        [
            ("income_group", "North", "low", 2, 55.0),
            ("income_group", "North", "unclassified", 1, 60.0),
            ("income_group", "South", "high", 1, 80.0),
            ("region", "North", "*", 3, 170 / 3),
            ("region", "South", "*", 1, 80.0),
            ("all", "*", "*", 4, 62.5),
        ],
    ),
    "top_improvers": (
        REGION_TABLES,
        "true",
        "indicator_code position country_code improvement",
        [
            (LIFE, 1, "AA", 10.0),
            (LIFE, 2, "BB", 10.0),
            (LIFE, 3, "CC", -1.0),
            (CHILD, 1, "DD", 5.0),
        ],
    ),
    "check_null_rate": (
        AUDIT_TABLES,
        "true",
        "indicator_code row_count null_count success",
        [("X", 27, 2, True), ("Y", 1, 0, True), ("Z", 5, 1, False), ("*", 33, 3, True)],
    ),
    "check_volume_drop": (
        AUDIT_TABLES,
        "folder_code = 'X'",
        "row_count previous_count ratio success",
        [(10, None, None, True), (9, 10, 0.9, True), (8, 9, 8 / 9, False)],
    ),
    "check_group_counts": (
        AUDIT_TABLES,
        "true",
        "country_code indicator_code row_count year_count missing_years success",
        [("AA", "X", 27, 5, 30, False), ("ZZ", "X", 0, 0, 35, False)],
    ),
    "check_coverage": (
        AUDIT_TABLES,
        "true",
        "_ingested_at row_count value_count success",
        [(JANUARY, 10, 8, True), (FEBRUARY, 9, 9, True), (MARCH, 8, 8, True)],
    ),
    "check_value_ranges": (
        AUDIT_TABLES,
        "true",
        "indicator_code checked_count not_finite_count below_count above_count success",
        [("X", 25, 2, 9, 2, False), ("Y", 1, 0, 0, 0, True), ("Z", 4, 0, 0, 0, True)],
    ),
    "check_code_standard": (
        AUDIT_TABLES,
        "true",
        "country_code row_count indicator_count suggestion",
        [(" aa", 1, 1, "AA"), ("QQ", 5, 1, None)],
    ),
    "reconcile_counts": (
        AUDIT_TABLES,
        "year IN (2000, 2003)",
        "indicator_code year silver_rows fact_rows success",
        [
            ("X", 2000, 19, 19, True),
            ("X", 2003, 2, 2, True),
            ("Y", 2000, 1, 1, True),
            ("Z", 2000, 1, 2, False),
            ("Z", 2003, 2, 4, False),
        ],
    ),
    "duplicate_facts": (
        AUDIT_TABLES,
        "true",
        "year_id fact_rows fact_ids loads conflicting",
        [(1, 2, 2, 2, False), (2, 3, 2, 1, False), (3, 2, 2, 1, True)],
    ),
    "fk_orphans": (
        ORPHAN_TABLES,
        "true",
        "fact_id key_name key_value problem",
        [
            ("lost", "country_id", None, "null"),
            ("lost", "indicator_id", 7, "orphan"),
            ("lost", "year_id", 8, "orphan"),
            ("twice", "country_id", 9, "orphan"),
            ("twice", "country_id", 9, "orphan"),
        ],
    ),
    "country_name_history": (
        NAME_TABLES,
        "true",
        "country_code version country_name valid_from valid_to",
        [
            ("AA", 1, "Zed", JANUARY, FEBRUARY),
            ("AA", 2, "zed", FEBRUARY, MARCH),
            ("AA", 3, "Zed", MARCH, None),
            ("BB", 1, None, JANUARY, None),
        ],
    ),
    "dim_year": (
        PERIOD_TABLES,
        "true",
        "year_id year decade",
        [(1, -5, -10), (2, 2019, 2010), (3, 2020, 2020)],
    ),
    "page_retry_outcomes": (
        RETRY_TABLES,
        "true",
        "page attempts status outcome backoff_seconds",
        [
            (1, 1, 200, "ok", 0),
            (2, 3, 200, "ok", 6),
            (3, 2, 404, "rejected", 2),
            (4, 4, None, "exhausted", 14),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, condition, columns, expected = EXAMPLES[name]
    result_df = QUERIES[name](spark, write_input_tables(tmp_path, tables))
    assert_same_rows(
        result_df.filter(condition).select(columns.split()).collect(), expected
    )
