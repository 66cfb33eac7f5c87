"""Tests that each quality gate accepts valid data and detects injected errors. All errors are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_df,
    line,
    make_raw_lines,
    record,
    table,
    collect_sorted_rows,
)
from yearbook.operators import checks
from yearbook.operators.dimensions import fk_orphans
from yearbook.plans import gates, gold
from yearbook.plans.silver import clean_observations, write_silver
from yearbook.queries import rules
from yearbook.sources.raw import scan_raw_json, scan_raw_text, write_raw_snapshot


def failures(report):
    return {
        row.check_name: row.failed_count for row in report.collect() if not row.success
    }


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([line(), "", line(value=None)], {}),
        ([line(footnote="new")], {"columns": 1}),
        ([line("unit")], {"columns": 1}),
        ([line(), line("unit")], {}),
        ([line(country={"code": "AA", "value": "Alpha"})], {"columns": 2}),
        ([line(), line(_ingested_at=None)], {"stamp_not_null": 1}),
        ([line(), line()[:50]], {"columns": 1, "stamp_not_null": 1}),
        ([" "], {"not_empty": 1, "columns": 13}),
    ],
)
def test_bronze_gate_on_raw_text_and_inferred_json(spark, lake, texts, expected):
    write_raw_snapshot(table(spark, "bronze_lines", make_raw_lines(texts)), lake.bronze)
    assert failures(gates.raw_suite(scan_raw_text(spark, lake.bronze))) == expected
    assert failures(gates.bronze_suite(scan_raw_json(spark, lake.bronze))) == expected


@pytest.mark.parametrize(
    ("records", "reshape", "expected"),
    [
        ([record(), record("")], lambda df: df.select(df.columns[::-1]), {}),
        ([record("AA", "LIFE", "junk")], None, {}),
        (
            [
                record("AA", "LIFE", year)
                for year in ("1959", "1960", "2030", "2031", None)
            ],
            None,
            {"year_range": 2},
        ),
        (
            [record(None), record(indicator=None)],
            None,
            {"country_not_null": 1, "indicator_not_null": 1},
        ),
        (
            [record()],
            lambda df: df.withColumnRenamed("country_id", "code"),
            {"columns": 2, "country_not_null": 1},
        ),
        ([], None, {"not_empty": 1}),
    ],
)
def test_silver_gate(spark, lake, records, reshape, expected):
    cleaned_df = clean_observations(table(spark, "bronze_records", records))
    write_silver(reshape(cleaned_df) if reshape else cleaned_df, lake.silver)
    assert failures(gates.validate_stored_silver(spark, lake.silver)) == expected


@pytest.fixture
def star(spark):
    return gold.StarSchema(
        make_df(
            spark,
            "country_id int, indicator_id int, year_id int",
            [(1, 1, 1), (2, 1, None)],
        ),
        make_df(spark, "country_id int", [(1,), (2,)]),
        make_df(spark, "indicator_id int", [(1,)]),
        make_df(spark, "year_id int", [(1,)]),
    )


def test_null_foreign_keys_pass_unless_disallowed(star):
    assert failures(gates.gold_suite(star)) == {}
    assert failures(gates.gold_suite(star, allow_null=False)) == {"year_exists": 1}
    assert fk_orphans(star.fact, star.dimensions).isEmpty()
    assert collect_sorted_rows(
        fk_orphans(star.fact, star.dimensions, allow_null=False)
    ) == [(2, 1, None, "year_id", None, "null")]


def test_gold_gate_reports_all_failed_checks_in_one_error(spark, lake, star):
    gold.write_star(star, lake.gold)
    assert len(gates.validate_gold(spark, lake.gold)) == 10
    duplicate_key_df = make_df(spark, "country_id int", [(1,), (1,)])
    gold.write_star(
        star._replace(countries=duplicate_key_df, years=star.years.limit(0)), lake.gold
    )
    with pytest.raises(checks.QualityError) as exc_info:
        gates.validate_gold(spark, lake.gold)
    assert len(exc_info.value.results) == 10
    assert sorted(str(exc_info.value).removeprefix("failed checks: ").split(", ")) == [
        "dim_country.key_unique (2)",
        "dim_year.not_empty (1)",
        "fact_observation.country_exists (1)",
        "fact_observation.year_exists (1)",
    ]


def test_newly_built_star_schema_fails_only_on_null_foreign_keys(spark, awkward_dir):
    report = rules.gold_suite(spark, awkward_dir).collect()
    assert len(report) == 10
    assert all(row.failed_count == row.null_count for row in report)
    failed_checks = {row.check_name for row in report if not row.success}
    assert failed_checks == {"country_exists", "indicator_exists", "year_exists"}


def test_custom_suite_reports_failures_per_group(spark):
    rows = [(1, "a", 1), (1, "a", None), (1, None, 9), (1, None, 2), (2, "b", 2)]
    df = make_df(spark, "run int, code string, size int", rows)
    suite = [
        checks.check_row_count(2, 3, "plausible_size"),
        checks.check_in_set("code", ["a"], "known", allow_null=False),
        checks.check_rows("even", F.col("size") % 2 == 0),
        checks.check_unique("code"),
    ]
    report = checks.run_suite(df, "things", suite, by=["run"]).filter("NOT success")
    assert collect_sorted_rows(
        report.select("run", "check_name", "row_count", "failed_count")
    ) == [
        (1, "even", 4, 2),
        (1, "key_unique", 4, 2),
        (1, "known", 4, 2),
        (1, "plausible_size", 4, 1),
        (2, "known", 1, 1),
        (2, "plausible_size", 1, 1),
    ]


def test_gate_rejects_report_too_large_to_collect(spark, monkeypatch):
    monkeypatch.setattr(checks, "MAX_GATE_LINES", 5)
    report = checks.run_suite(
        spark.range(6), "ids", [checks.check_between("id", 0, 4)], by=["id"]
    )
    with pytest.raises(ValueError, match="more than 5 report lines"):
        checks.run_quality_gate(report)
    with pytest.raises(checks.QualityError):
        checks.run_quality_gate(report.filter("NOT success"))
