"""Tests for the live and archive tiers of raw history. Files are deleted to simulate a storage lifecycle policy."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    FEBRUARY,
    get_file_mtimes,
    make_raw_lines,
    record,
    table,
    collect_sorted_rows,
)
from yearbook.plans import archive, gates, gold, refresh
from yearbook.plans.bronze import write_raw_records
from yearbook.sources.raw import write_raw_snapshot

OLD = date(2025, 1, 6)
YOUNG = date(2025, 2, 3)
TODAY = date(2025, 2, 10)


@pytest.fixture
def tiers(spark, lake):
    class Tiers:
        def land(self, run_date, **lines_by_code):
            rows = [
                row
                for code, lines in lines_by_code.items()
                for row in make_raw_lines(lines, code, run_date)
            ]
            write_raw_snapshot(table(spark, "bronze_lines", rows), lake.bronze)

        def archive(self):
            return archive.archive_snapshots(spark, lake.bronze, lake.archive, TODAY)

        def expirable(self):
            file_rows = archive.list_expirable_files(
                spark, lake.bronze, lake.archive
            ).collect()
            return sorted(Path(row.path.removeprefix("file:")) for row in file_rows)

        def read(self, since=None):
            return collect_sorted_rows(
                archive.read_history_lines(
                    spark, lake.bronze, lake.archive, since
                ).drop("run_date")
            )

    return Tiers()


def test_reingested_partition_replaces_archived_copy(tiers):
    tiers.land(OLD, A=["first"], B=["stays"], C=["withdrawn"])
    assert tiers.archive() == 3
    tiers.land(OLD, A=["second", "second"], C=[""])
    assert len(tiers.expirable()) == 1
    lines = [("A", "second"), ("A", "second"), ("B", "stays"), ("C", "")]
    assert tiers.read() == [
        (code, text, "archive" if code == "B" else "live") for code, text in lines
    ]
    assert tiers.archive() == 2
    for file in tiers.expirable():
        file.unlink()
    assert tiers.read() == [(*row, "archive") for row in lines]


def test_externally_written_partitions_are_archived_and_can_expire_per_file(
    tiers, lake
):
    code = "a b+[c]%41"
    files = {
        f"{OLD}/{code}/one.json": "1",
        f"{OLD}/{code}/two.json": "2",
        f"{YOUNG}/{code}/x.json": "3",
        "stray": "4",
    }
    for name, text in files.items():
        Path(lake.bronze, name).parent.mkdir(parents=True, exist_ok=True)
        Path(lake.bronze, name).write_text(text)
    assert tiers.read(since=YOUNG) == [(code, "3", "live")]
    assert tiers.archive() == 1
    tiers.expirable()[0].unlink()
    assert tiers.archive() == 0
    assert [row[1:] for row in tiers.read()] == [
        ("1", "archive"),
        ("2", "archive"),
        ("3", "live"),
        ("4", "live"),
    ]
    assert tiers.read(since=YOUNG) == [(code, "3", "live")]


def test_refresh_builds_same_star_schema_without_reading_expirable_files(
    spark, tiers, lake
):
    def collect_facts():
        return collect_sorted_rows(
            gold.facts_with_source_counts(spark, lake.database).select(
                "country_code", "value", "deliveries"
            )
        )

    records = [
        record("AA", value=1.0),
        record("BB", value=2.0),
        record("BB", "LIFE", "2020", 3.0, FEBRUARY),
    ]
    write_raw_records(table(spark, "bronze_records", records), lake.bronze)
    expected = [("AA", 1.0, 1), ("BB", 3.0, 2)]
    tiers.archive()
    # Corrupt the expirable file while preserving its size and modification time.
    (expirable_file,) = tiers.expirable()
    original_stat = expirable_file.stat()
    expirable_file.write_text("!" * original_stat.st_size)
    os.utime(expirable_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert not any(
        str(OLD) in file for file in refresh.read_raw_lines(spark, lake).inputFiles()
    )
    refresh.rebuild(spark, lake)
    assert collect_facts() == expected

    expirable_file.unlink()
    assert (
        len(get_file_mtimes(lake.bronze)) == 1
        and refresh.read_raw_lines(spark, replace(lake, archive=None)).count() == 1
    )
    assert gates.validate_bronze(spark, lake.bronze, lake.archive)[0].row_count == 3
    assert refresh.build_silver_draft(spark, lake) == 3
    lake.published(spark).publish(refresh.read_raw_records(spark, lake))
    assert collect_facts() == expected
