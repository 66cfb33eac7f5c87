"""Tests for end-to-end refreshes, failure recovery and incremental merges."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    FEBRUARY,
    JANUARY,
    RUN_STARTED_AT,
    get_file_mtimes,
    make_df,
    line,
    page,
    record,
    make_response,
    make_source_record,
    table,
    collect_sorted_rows,
)
from yearbook.operators.checks import QualityError
from yearbook.operators.dimensions import enrich_dimension
from yearbook.operators.versions import latest_observation
from yearbook.plans import gates, gold, history, merges, refresh, silver
from yearbook.schemas import CELL_FIELDS, to_ddl
from yearbook.sources.parquet import write_table

FIRST_RUN = [
    record("AA", "LIFE", "2019", 60.5),
    record("AA", "LIFE", "2020", 61.0),
    record("AA", "LIFE", "2021", None),
    record("AA", "POP", "2020", 1000.0),
    record("BB", "LIFE", "2020", 70.0),
    record("BB", "LIFE", "2020Q1", 70.1),
    record("BB", "POP", "", None),
]
SECOND_RUN = [
    record("AA", "LIFE", "2020", 61.2, FEBRUARY),
    record("BB", "LIFE", "2020", 70.0, FEBRUARY, name="A New Name"),
]


def records(spark, *runs):
    return table(spark, "bronze_records", [row for run in runs for row in run])


def series(spark, lake, country="AA"):
    return collect_sorted_rows(
        gold.indicator_series(spark, lake.database, country, "LIFE").select(
            "year", "value"
        )
    )


def status(spark, lake):
    return {row.layer: row[1:] for row in refresh.read_status(spark, lake).collect()}


def test_refresh_keeps_latest_value_and_name_by_default(spark, lake):
    for _ in range(2):
        refresh.gated_refresh(records(spark, FIRST_RUN, SECOND_RUN), lake)
    assert status(spark, lake) == {
        "bronze": ("passed", 9, 0),
        "silver": ("passed", 8, 0),
        "gold": ("passed", 6, 0),
    }
    assert series(spark, lake) == [(2019, 60.5), (2020, 61.2), (2021, None)]
    assert collect_sorted_rows(spark.table(lake.table("dim_country"))) == [
        (1, "AA", "Land AA"),
        (2, "BB", "A New Name"),
    ]
    assert collect_sorted_rows(spark.table(lake.table("dim_year"))) == [
        (1, 2019, 2010),
        (2, 2020, 2020),
        (3, 2021, 2020),
    ]
    assert spark.table(lake.table("silver")).count() == 8
    check_counts_df = (
        refresh.read_check_history(spark, lake).groupBy("refresh_id").count()
    )
    assert collect_sorted_rows(check_counts_df.select("count")) == [(19,), (19,)]


def test_refresh_can_keep_all_snapshots_and_conflicting_names(spark, lake):
    refresh.gated_refresh(
        records(spark, FIRST_RUN, SECOND_RUN),
        lake,
        snapshots="all",
        on_conflict="keep_all",
    )
    assert status(spark, lake)["gold"] == ("passed", 11, 0)
    assert series(spark, lake) == [
        (2019, 60.5),
        (2020, 61.0),
        (2020, 61.2),
        (2021, None),
    ]
    assert series(spark, lake, "AA' OR '1'='1") == []


def test_gold_validation_fails_when_no_row_has_a_year(spark, lake):
    with pytest.raises(QualityError, match="dim_year.not_empty"):
        refresh.gated_refresh(
            records(spark, [record("AA", "LIFE", "2020Q1")] * 2), lake
        )
    assert status(spark, lake)["gold"] == ("failed", 2, 0) and not get_file_mtimes(
        lake.gold
    )


def test_failed_quality_gate_leaves_stored_tables_unchanged(spark, lake):
    invalid_records = [record(None, None, "1899"), record("CC", "LIFE", "2031")]
    with pytest.raises(QualityError):
        refresh.gated_refresh(records(spark, FIRST_RUN, invalid_records), lake)
    assert not spark.catalog.databaseExists(lake.database) and not list(
        Path(lake.silver).glob("*/*")
    )

    refresh.gated_refresh(records(spark, FIRST_RUN), lake)
    mtimes_before = get_file_mtimes(lake.silver) | get_file_mtimes(lake.gold)
    with pytest.raises(QualityError, match="silver.year_range"):
        refresh.gated_refresh(records(spark, FIRST_RUN, invalid_records), lake)
    assert status(spark, lake) == {
        "bronze": ("passed", 9, 0),
        "silver": ("failed", 8, 2),
        "gold": ("skipped", None, None),
    }
    assert get_file_mtimes(lake.silver) | get_file_mtimes(lake.gold) == mtimes_before
    assert not refresh.is_published(spark, lake)


def test_invalid_records_are_quarantined_with_reason(spark, lake):
    invalid_records = [
        record(None),
        record(indicator=None),
        record("CC", "LIFE", "2031"),
    ]
    refresh.refresh_with_quarantine(
        records(spark, FIRST_RUN, SECOND_RUN, SECOND_RUN, invalid_records), lake
    )
    reasons_df = spark.read.parquet(f"{lake.audit}/quarantine").select("reason")
    assert collect_sorted_rows(reasons_df) == [
        ("impossible_year",),
        ("no_country",),
        ("no_indicator",),
        ("no_year",),
        ("no_year",),
    ]
    assert series(spark, lake) == [(2019, 60.5), (2020, 61.2), (2021, None)]
    assert collect_sorted_rows(spark.table(lake.table("dim_country"))) == [
        (1, "AA", "Land AA"),
        (2, "BB", "A New Name"),
    ]
    assert spark.table(lake.table("silver")).count() == 5
    assert refresh.is_published(spark, lake)


def test_rebuild_reads_non_hive_directories_and_detects_schema_drift(spark, lake):
    snapshot_path = Path(lake.bronze, "2025-01-06", "LIFE", "data.json")
    snapshot_path.parent.mkdir(parents=True)
    # The last line is intentionally truncated.
    snapshot_path.write_text(
        "\n".join(
            [line(value="61.5"), "", line(date="2019", footnote="new"), line()[:40]]
        )
    )
    with pytest.raises(QualityError, match=r"bronze.columns \(2\)"):
        refresh.rebuild(spark, lake)
    refresh.rebuild(spark, lake, quarantine=True)
    assert series(spark, lake) == [(2019, 1.5), (2020, 61.5)]
    assert spark.read.parquet(f"{lake.audit}/quarantine").count() == 1


def test_rerun_recovers_from_crash_between_table_writes(spark, lake):
    def fail_on_fact_write(df, path):
        if path.endswith(gold.GOLD_NAMES.fact):
            raise OSError("made-up crash")
        return write_table(df, path)

    def read_published_rows():
        facts_df = gold.flatten_star(gold.read_star(spark, lake.gold))
        return collect_sorted_rows(
            facts_df.select("country_code", "indicator_code", "year", "value")
        )

    refresh.refresh_star(records(spark, FIRST_RUN), lake)
    rows_before = read_published_rows()
    all_records_df = records(
        spark, FIRST_RUN, [record("A", "LIFE", "2019", 5.0, FEBRUARY)]
    )
    with pytest.raises(OSError):
        refresh.refresh_star(all_records_df, lake, write=fail_on_fact_write)
    assert status(spark, lake) == {"gold": ("unfinished", None, None)}
    refresh.reload_silver(silver.clean_observations(all_records_df), lake)
    refresh.register_lake(spark, lake)
    for read in (
        read_published_rows,
        lambda: gold.indicator_series(spark, lake.database, "A", "LIFE"),
    ):
        with pytest.raises(gold.IncompleteStarError):
            read()

    refresh.refresh_star(all_records_df, lake)
    assert refresh.is_published(spark, lake) and gates.validate_gold(spark, lake.gold)
    assert read_published_rows() == [("A", "LIFE", 2019, 5.0), *rows_before]


def answers(spark, *source_records):
    stale_response = make_response(
        "LIFE", 1, "<html>", 404, run=RUN_STARTED_AT - timedelta(days=1)
    )
    return table(
        spark,
        "api_responses",
        [stale_response, make_response("LIFE", 1, page(1, source_records))],
    )


def test_full_refresh_is_idempotent(spark, lake):
    assert not refresh.is_published(spark, lake)
    for _ in range(2):
        refresh.full_refresh(
            answers(
                spark,
                make_source_record(),
                make_source_record(period="2019", value=None),
            ),
            lake,
            RUN_STARTED_AT,
        )
        assert series(spark, lake) == [(2019, None), (2020, 1.5)]
        assert refresh.is_published(spark, lake)


@pytest.mark.parametrize(
    ("changes", "run", "stage"),
    [
        ({}, RUN_STARTED_AT - timedelta(days=1), "bronze_ingest"),
        ({}, RUN_STARTED_AT + timedelta(days=1), "bronze_ingest"),
        ({"footnote": "new"}, RUN_STARTED_AT, "validate_bronze"),
        ({"period": "1899"}, RUN_STARTED_AT, "validate_silver"),
        ({"period": "2020Q1"}, RUN_STARTED_AT, "validate_gold"),
    ],
)
def test_full_refresh_stops_at_first_failed_stage(spark, lake, changes, run, stage):
    with pytest.raises(refresh.StageError, match=f"refresh failed at {stage}"):
        refresh.full_refresh(
            answers(spark, make_source_record(**changes)), lake, run, sleep=pytest.fail
        )
    assert not spark.catalog.databaseExists(lake.database)
    assert (
        any(Path(lake.gold).glob("star-*")) == (stage == "validate_gold")
        and not lake.published(spark).exists()
    )
    failed_layers = [
        layer
        for layer, (layer_status, *_) in status(spark, lake).items()
        if layer_status == "failed"
    ]
    assert failed_layers == (
        [] if stage == "bronze_ingest" else [stage.removeprefix("validate_")]
    )
    assert not refresh.is_published(spark, lake)


def test_stage_is_retried_twice_on_io_error(spark, lake, monkeypatch):
    def raise_io_error(*_, **__):
        raise OSError("made-up outage")

    retry_delays = []
    monkeypatch.setattr(refresh, "bronze_ingest", raise_io_error)
    with pytest.raises(refresh.StageError, match="bronze_ingest: made-up outage"):
        refresh.full_refresh(
            answers(spark), lake, RUN_STARTED_AT, sleep=retry_delays.append
        )
    assert retry_delays == [30, 60]


def test_deduplication_is_idempotent(spark):
    deduplicated_df = silver.deduplicate_observations(
        silver.clean_observations(records(spark, FIRST_RUN, FIRST_RUN, SECOND_RUN))
    )
    assert deduplicated_df.count() == 7
    assert collect_sorted_rows(
        silver.deduplicate_observations(deduplicated_df.repartition(3))
    ) == collect_sorted_rows(deduplicated_df)


def test_deduplication_keeps_all_null_key_rows_under_skew(spark):
    duplicates_df = spark.range(0, 150_000, 1, 2).selectExpr(
        "nullif(id % 1000 = 0, false) grain", "id = 7 _ingested_at"
    )
    counts_df = (
        latest_observation(duplicates_df, ["grain"])
        .groupBy("grain", "_ingested_at")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (None, False, 149_849),
        (None, True, 1),
        (True, False, 1),
    ]


def test_upsert_writes_only_affected_partitions_and_is_idempotent(spark, lake):
    def make_cells_df(*rows):
        return make_df(
            spark,
            to_ddl(CELL_FIELDS).replace("`", ""),
            [("AA", "LIFE", *row) for row in rows],
        )

    merges.store_cells(
        make_cells_df(
            (1990, 1.0, JANUARY), (1991, 2.0, JANUARY), (1992, 3.0, FEBRUARY)
        ),
        lake.silver,
    )
    unaffected_mtimes = get_file_mtimes(f"{lake.silver}/year=1990")
    updates_df = make_cells_df(
        (1991, None, FEBRUARY), (1992, 9.0, JANUARY), (1993, 4.0, JANUARY)
    )
    first_run_changes = [(1991, 2.0, "updated"), (1993, None, "inserted")]
    second_run_changes = [(1991, None, "confirmed"), (1993, 4.0, "confirmed")]
    for expected_changes in (first_run_changes, second_run_changes):
        assert [
            row[2:]
            for row in collect_sorted_rows(merges.upsert_cells(updates_df, lake.silver))
        ] == expected_changes
        stored_rows = [
            row[2:]
            for row in collect_sorted_rows(merges.read_cells(spark, lake.silver))
        ]
        assert stored_rows == [
            (1990, 1.0, JANUARY),
            (1991, None, FEBRUARY),
            (1992, 3.0, FEBRUARY),
            (1993, 4.0, JANUARY),
        ]
    assert get_file_mtimes(f"{lake.silver}/year=1990") == unaffected_mtimes


def test_upsert_appends_only_changed_rows_and_recovers_from_partial_commit(spark, lake):
    def make_cells_df(countries, value, ingested_at):
        rows = [
            (country, "LIFE", year, value, ingested_at)
            for country in countries
            for year in range(1990, 1994)
        ]
        return make_df(spark, to_ddl(CELL_FIELDS).replace("`", ""), rows)

    merges.store_cells(make_cells_df("ABCDEFGH", 1.0, JANUARY), lake.silver)
    mtimes_before = get_file_mtimes(lake.silver)
    updates_df = make_cells_df("C", 2.0, FEBRUARY)
    merges.upsert_cells(updates_df, lake.silver)
    added_files = sorted(get_file_mtimes(lake.silver).keys() - mtimes_before.keys())
    assert (
        mtimes_before.items() <= get_file_mtimes(lake.silver).items()
        and spark.read.parquet(*map(str, added_files)).count() == 4
    )

    # Simulate a job that crashed after committing only some of its files.
    for file in added_files[::2]:
        file.unlink()
    assert merges.read_cells(spark, lake.silver).count() == 32
    merges.upsert_cells(updates_df, lake.silver)
    expected = collect_sorted_rows(
        make_cells_df("ABDEFGH", 1.0, JANUARY).union(updates_df)
    )
    recovered_mtimes = get_file_mtimes(lake.silver)
    merges.upsert_cells(updates_df, lake.silver)
    assert (
        collect_sorted_rows(merges.read_cells(spark, lake.silver)) == expected
        and get_file_mtimes(lake.silver) == recovered_mtimes
    )
    compacted_path = merges.cell_table(lake.silver).compact(spark)
    assert (
        collect_sorted_rows(merges.read_cells(spark, lake.silver))
        == collect_sorted_rows(spark.read.parquet(compacted_path))
        == expected
    )


def test_reload_silver_drops_stale_partitions_from_storage_and_catalog(spark, lake):
    cleaned_df = silver.clean_observations(records(spark, FIRST_RUN))
    for predicate in ("year IS NULL OR year <= 2020", "year >= 2020"):
        refresh.reload_silver(cleaned_df.filter(predicate), lake)
    assert sorted(folder.name for folder in Path(lake.silver).glob("year=*")) == [
        "year=2020",
        "year=2021",
    ]
    assert collect_sorted_rows(
        spark.table(lake.table("silver")).groupBy("year").count()
    ) == [(2020, 3), (2021, 1)]


def test_cumulative_coverage_is_computed_from_daily_summaries(spark, lake):
    for daily_records in (FIRST_RUN, SECOND_RUN, SECOND_RUN):
        history.write_coverage_summary(records(spark, daily_records), lake.audit)
    coverage_df = history.read_cumulative_coverage(spark, lake.audit).filter(
        "folder_code = 'LIFE'"
    )
    assert [row[2:] for row in collect_sorted_rows(coverage_df)] == [
        (5, 2, 5),
        (7, 2, 5),
    ]


def test_facts_with_unresolved_dimension_keys_are_quarantined(spark, lake):
    country_keys = {"kept": 1, "null": None, "orphan": 9, "no code": 2}
    fact_rows = [
        (fact_id, key, 1, 1, 1.0, JANUARY) for fact_id, key in country_keys.items()
    ]
    star = gold.StarSchema(
        table(spark, "published_facts", fact_rows),
        table(
            spark, "published_countries", [(1, "AA", "Alpha"), (2, None, "Nameless")]
        ),
        table(spark, "published_indicators", [(1, "LIFE", "Life")]),
        table(spark, "published_years", [(1, 2020, 2020)]),
    )
    merges.store_star_as_cells(star, lake.gold, lake.audit)
    assert collect_sorted_rows(merges.read_cells(spark, lake.gold)) == [
        ("AA", "LIFE", 2020, 1.0, JANUARY)
    ]
    assert collect_sorted_rows(spark.read.parquet(lake.audit).select("fact_id")) == [
        ("no code",),
        ("null",),
        ("orphan",),
    ]


def test_upsert_countries_preserves_surrogate_keys(spark, lake):
    existing_rows = [(7, "BB", "Old"), (7, "ZZ", "Gone"), (3, "YY", "Gone")]
    write_table(table(spark, "published_countries", existing_rows), lake.gold)
    source_df = silver.flatten_and_cast_records(records(spark, FIRST_RUN, SECOND_RUN))
    expected_members = [
        (3, "YY", "Gone"),
        (7, "BB", "A New Name"),
        (8, "AA", "Land AA"),
        (9, "ZZ", "Gone"),
    ]
    for actions in (["kept", "kept", "assigned", "assigned"], ["kept"] * 4):
        merged_rows = collect_sorted_rows(
            merges.upsert_countries(spark, source_df, lake.gold).drop("in_source")
        )
        assert merged_rows == [
            (*member, action) for member, action in zip(expected_members, actions)
        ]


def test_enrich_dimension_rejects_duplicate_lookup_keys(spark):
    lookup_df = table(
        spark, "country_lookup", [("AA", "North", None), ("AA", "South", None)]
    )
    with pytest.raises(ValueError, match="repeats country_code.*AA"):
        enrich_dimension(
            make_df(spark, "country_code string", [("BB",)]), lookup_df, "country_code"
        )
