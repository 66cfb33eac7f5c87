"""Tests for what catalog queries return while refreshes run, fail or crash. Crashes are simulated."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    JANUARY,
    get_file_mtimes,
    make_df,
    line,
    with_read_logging,
    record,
    count_scanned_rows,
    table,
    collect_sorted_rows,
)
from yearbook.operators import checks
from yearbook.plans import gold, publication, refresh, silver
from yearbook.plans.star_load import load_star
from yearbook.sources import catalog, releases
from yearbook.sources.parquet import write_table

# The second country code sorts first, so loading it changes the first country's surrogate key.
FIRST = record("BB", value=1.0)
SECOND = record("AA", value=2.0)


def records(spark, *rows):
    return table(spark, "bronze_records", rows)


def read_facts_with_country_code(spark, lake):
    return gold.facts_with_source_counts(spark, lake.database).select(
        "country_id", "country_code", "value", "deliveries"
    )


def test_catalog_serves_previous_release_until_new_release_is_complete(
    spark, lake, monkeypatch, capsys
):
    def crash(*_):
        raise OSError("made-up crash")

    def fail_on_fact_write(df, path):
        return crash() if path.endswith(gold.GOLD_NAMES.fact) else write_table(df, path)

    all_records_df = records(spark, FIRST, FIRST, SECOND)
    old_rows = [(1, "BB", 1.0, 1)]
    new_rows = [(1, "AA", 2.0, 1), (2, "BB", 1.0, 2)]
    refresh.gated_refresh(records(spark, FIRST), lake)
    old_release_df = read_facts_with_country_code(spark, lake)
    with pytest.raises(OSError):
        refresh.gated_refresh(all_records_df, lake, write=fail_on_fact_write)
    assert collect_sorted_rows(
        read_facts_with_country_code(spark, lake)
    ) == old_rows and not refresh.is_published(spark, lake)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(publication, "switch_release", crash)
        refresh.gated_refresh(all_records_df, lake)
    assert collect_sorted_rows(
        read_facts_with_country_code(spark, lake)
    ) == old_rows and not refresh.is_published(spark, lake)
    assert collect_sorted_rows(
        gold.indicator_series(spark, lake.database, "BB", "LIFE").select("value")
    ) == [(1.0,)]

    refresh.register_lake(spark, lake)
    assert (
        collect_sorted_rows(read_facts_with_country_code(spark, lake)) == new_rows
        and collect_sorted_rows(old_release_df) == old_rows
    )
    spark.table(lake.table("silver")).filter("year = 2020").explain("formatted")
    assert re.search(
        r"PartitionFilters: .*_release#\d+ = star-.*year#\d+ = 2020",
        capsys.readouterr().out,
    )
    assert [len(lake.superseded_folders(spark, keep)) for keep in (1, 2)] == [4, 2]
    assert not any(
        folder in file
        for folder in lake.superseded_folders(spark)
        for file in old_release_df.inputFiles()
    )
    lake.published(spark).restore_previous()
    assert collect_sorted_rows(read_facts_with_country_code(spark, lake)) == old_rows
    spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    refresh.register_lake(spark, lake)
    assert collect_sorted_rows(read_facts_with_country_code(spark, lake)) == old_rows
    with pytest.raises(ValueError, match="holds published tables"):
        silver.write_silver(silver.clean_observations(all_records_df), lake.silver)


def test_incremental_loads_are_visible_in_catalog_and_quarantine_is_append_only(
    spark, lake
):
    published = lake.published(spark)
    invalid_records = [record(None), record(None), record("CC", "LIFE", "1899")]
    published.publish(records(spark, FIRST))
    assert load_star(
        published,
        records(spark, record("AA", "LIFE", "2021"), *invalid_records[:2]),
        lake.quarantine,
    )
    assert collect_sorted_rows(
        gold.indicator_series(spark, lake.database, "AA", "LIFE").select("year")
    ) == [(2021,)]
    assert spark.table(lake.table(gold.GOLD_NAMES.fact)).count() == 2
    first_load_folder = published.current().folder
    assert load_star(
        published, records(spark, record("AA", "LIFE", "2022")), lake.quarantine
    )
    (superseded_folder,) = lake.superseded_folders(spark, keep=1)
    assert not superseded_folder.endswith(
        (first_load_folder, published.current().folder)
    )
    assert not load_star(
        published, records(spark, *invalid_records[1:]), lake.quarantine
    )
    quarantine_mtimes = get_file_mtimes(lake.quarantine)
    assert not load_star(
        published, records(spark, FIRST, invalid_records[0]), lake.quarantine
    )
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            spark.read.parquet(lake.quarantine).select("reason")
        )
    ]
    assert (
        reasons == ["impossible_year", "no_country", "no_country"]
        and get_file_mtimes(lake.quarantine) == quarantine_mtimes
    )


def test_release_allows_new_columns_but_rejects_table_name_conflicts(spark, lake):
    lake.create_database(spark)
    for release, df in (
        ("one", make_df(spark, "id int", [(1,)])),
        ("it's", make_df(spark, "id int, n int", [(2, 3)])),
    ):
        write_table(df, f"{lake.gold}/{release}")
        released_table = releases.ReleasedTable(
            dict(df.dtypes), lake.gold, {0: release}
        )
        releases.register_release(
            spark, lake.database, release, {"things": released_table}
        )
        releases.switch_release(
            spark, lake.database, release, {"things": released_table}
        )
        assert collect_sorted_rows(
            spark.table(lake.table("things"))
        ) == collect_sorted_rows(df)
    catalog.register_table(spark, lake.table("plain"), f"{lake.gold}/one")
    with pytest.raises(ValueError, match="is a plain table"):
        releases.register_release(
            spark, lake.database, "three", {"plain": released_table}
        )
    with pytest.raises(ValueError, match="already registered for a view"):
        catalog.register_table(spark, lake.table("things"), f"{lake.gold}/one")


@pytest.mark.parametrize("as_text", [False, True])
def test_gated_refresh_reads_input_once(spark, lake, tmp_path, as_text):
    lines_df = make_df(
        spark,
        "line string",
        [(line(),), (line(date="2020Q1", value=None),), (line(date="x", value="7"),)],
    )
    typed_df = records(
        spark,
        record(),
        record("AA", "LIFE", "2020Q1", None),
        record("AA", "LIFE", "x", 7.0),
    )
    refresh.gated_refresh(
        with_read_logging(lines_df if as_text else typed_df, tmp_path / "reads"), lake
    )
    assert (tmp_path / "reads").read_text() == "read\n"
    assert [row.row_count for row in refresh.read_status(spark, lake).collect()] == [
        3,
        2,
        2,
    ]
    assert collect_sorted_rows(
        spark.table(lake.table("silver")).select("year", "value")
    ) == [(None, 7.0), (2020, 1.5)]


def test_missing_column_fails_bronze_validation(spark, lake):
    with pytest.raises(checks.QualityError, match=r"bronze.columns \(1\)"):
        refresh.gated_refresh(records(spark, FIRST).drop("date"), lake)


@pytest.mark.parametrize("rows", [[], [(1, "a"), (None, "b"), (9, None)]])
def test_observed_checks_match_full_scan_results(spark, lake, rows):
    df = make_df(spark, "n int, code string", rows)
    rules = [
        checks.check_row_count(),
        checks.check_columns(["n"]),
        checks.check_between("n", 0, 5),
    ]
    rules += [checks.check_not_null("code"), checks.check_in_set("code", ["a"])]
    suite = checks.ObservedSuite("things", rules)
    write_table(suite.watch(df), lake.gold)
    expected = checks.run_suite(df, "things", rules).collect()
    assert [row.asDict() for row in suite.results()] == [
        row.asDict() for row in expected
    ]
    with pytest.raises(ValueError, match="key_unique"):
        checks.ObservedSuite("things", [checks.check_unique("n")])


@pytest.mark.parametrize("way", ["fixed folders", "publication"])
def test_series_lookup_uses_data_skipping_on_facts_from_unsorted_input(
    spark, lake, configure, way
):
    observations_df = (
        spark.range(200_000)
        .repartition(4, F.xxhash64("id"))
        .sortWithinPartitions(F.hash("id"))
        .selectExpr(
            "string(id % 100) country_id",
            "string(id div 100 % 100) indicator_id",
            "double(id) value",
        )
        .selectExpr(
            "*",
            "int(2000 + value / 10000) year",
            "'' country_name",
            "'' indicator_name",
        )
        .withColumn("_ingested_at", F.lit(JANUARY))
    )
    star = gold.build_star(observations_df)
    if way == "publication":
        lake.published(spark).adopt(
            star._replace(fact=star.fact.repartition(5, "fact_id"))
        )
    else:
        gold.write_star(star, lake.gold)
        lake.create_database(spark)
        for name in gold.GOLD_NAMES:
            catalog.register_table(spark, lake.table(name), f"{lake.gold}/{name}")
    configure("spark.sql.adaptive.enabled", "false")
    series_df = gold.indicator_series(spark, lake.database, "42", "17")
    assert [row.value for row in series_df.collect()] == [
        1742.0 + 10_000 * year for year in range(20)
    ]
    assert 20 <= count_scanned_rows(series_df, gold.GOLD_NAMES.fact) <= 200_000 // 8

    fact_files = [
        str(file)
        for file in get_file_mtimes(lake.gold)
        if file.parent.name == gold.GOLD_NAMES.fact
    ]
    bloom_exclusions = duckdb.sql(
        f"SELECT bloom_filter_excludes FROM parquet_bloom_probe({fact_files}, 'country_id', 42)"
    ).fetchall()
    assert 1 <= bloom_exclusions.count((False,)) <= 3 and (True,) in bloom_exclusions
