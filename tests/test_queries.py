"""Tests every named query against its reference SQL on sample, edge-case and empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import (
    line,
    make_raw_lines,
    page,
    record,
    make_response,
    make_source_record,
    write_input_tables,
)
from tests.compare import assert_matches_sql
from yearbook.queries import named_queries, refreshes, star, steps

QUERIES = named_queries()

# These queries assign a random fact_id, so their reference SQL omits that column.
WITHOUT_FACT_ID = {
    "gold_model": star.FACT_ROWS_SQL,
    "build_fact": steps.REKEYED_ROWS_SQL,
    "incremental_star_load": star.LOADED_FACTS_SQL,
}


def check(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    result_df = query(spark, data_dir)
    reference_sql = getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    if name in WITHOUT_FACT_ID:
        fact_ids = [row.fact_id for row in result_df.select("fact_id").collect()]
        assert len(set(fact_ids)) == len(fact_ids)
        assert_matches_sql(result_df.drop("fact_id"), WITHOUT_FACT_ID[name], data_dir)
    elif reference_sql:
        assert_matches_sql(result_df, reference_sql, data_dir)
    else:
        # Queries without reference SQL have dedicated tests for their results.
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, awkward_dir, empty_dir):
    """Run all selected cases concurrently, since a single case leaves most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_query.__name__
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["inputs"]): pool.submit(
            check, spark, case["name"], data_dirs[case["inputs"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, inputs):
    outcomes[name, inputs].result()


def test_gated_refresh_passes_with_valid_records(spark, tmp_path):
    periods = ("2019", "2020", " 2020", "2020Q1", "2020Q1")
    records = [
        record(country, "LIFE", period)
        for country in ("AA", "aa")
        for period in periods
    ]
    data_dir = write_input_tables(tmp_path, {"bronze_records": records})
    status_df = QUERIES["gated_refresh"](spark, data_dir)
    assert {row.status for row in status_df.collect()} == {"passed"}
    assert_matches_sql(status_df, refreshes.GATED_REFRESH_SQL, data_dir)


def test_gated_refresh_fails_at_gold_without_valid_years(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, {"bronze_records": [record("AA", "LIFE", "2020Q1")] * 2}
    )
    status_df = QUERIES["gated_refresh"](spark, data_dir)
    assert ("gold", "failed", 2, 0) in map(tuple, status_df.collect())
    assert_matches_sql(status_df, refreshes.GATED_REFRESH_SQL, data_dir)


@pytest.mark.parametrize("name", ["check_columns", "bronze_suite"])
@pytest.mark.parametrize(
    ("texts", "mismatches"),
    [
        ([line(), line(unit=None)], 0),
        ([line(), line(note="new", Date="2020")], 2),
        ([line("country")], 3),
        ([], 13),
    ],
    ids=["sound", "added", "lost", "empty"],
)
def test_column_checks_detect_schema_drift_in_raw_files(
    spark, tmp_path, name, texts, mismatches
):
    report = QUERIES[name](
        spark, write_input_tables(tmp_path, {"bronze_lines": make_raw_lines(texts)})
    ).collect()
    check_results = {
        row.check_name: (row.row_count, row.failed_count, row.success) for row in report
    }
    assert check_results.pop("columns") == (len(texts), mismatches, mismatches == 0)
    assert check_results.pop("not_empty", (0, 0, bool(texts)))[2] == bool(texts)
    assert all(success for _, _, success in check_results.values())


def test_full_refresh_returns_no_facts_when_gate_fails(spark, tmp_path):
    response = make_response("LIFE", 1, page(1, [make_source_record(footnote="new")]))
    assert QUERIES["full_refresh"](
        spark, write_input_tables(tmp_path, {"api_responses": [response]})
    ).isEmpty()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


@pytest.mark.parametrize("name", ["indicator_series", "order_series"])
def test_series_are_sorted_by_year(spark, awkward_dir, name):
    years = [row.year for row in QUERIES[name](spark, awkward_dir).collect()]
    assert len(set(years)) > 1 and years == sorted(years)
