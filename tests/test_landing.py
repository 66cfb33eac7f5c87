"""Tests for writing and reading many small raw snapshots. All input lines are synthetic."""

import gzip
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    make_df,
    inject_concurrent_job,
    count_scanned_rows,
    collect_sorted_rows,
)
from yearbook.sources import raw

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
LINES_SCHEMA = "run_date date, indicator_code string, number int, line string"


def land(spark, root, rows) -> None:
    raw.write_raw_snapshot(
        make_df(spark, LINES_SCHEMA, rows), str(root), ["number"], block_rows=1
    )


def contents(root: Path) -> dict[tuple[str, str], bytes]:
    return {
        (str(file.parent.relative_to(root)), file.name[:10]): file.read_bytes()
        for file in root.rglob("*.txt")
    }


@pytest.fixture
def through_hadoop(spark, monkeypatch) -> list[set[date]]:
    """Record the run dates written by each call to Spark's text writer."""
    dates_per_write = []
    writer_cls = type(spark.range(0).write)
    original_text = writer_cls.text

    def spy_text(self, path):
        dates_per_write.append({row.run_date for row in self._df.collect()})
        original_text(self, path)

    monkeypatch.setattr(writer_cls, "text", spy_text)
    return dates_per_write


def test_direct_write_of_new_dates_matches_spark_writer_output(
    spark, tmp_path, monkeypatch, small_files, through_hadoop
):
    codes = ["LIFE", "", "a b+c", "../x", "50%*", "k=v", "_é"]
    texts = ["é" * 400, None, "two\nlines", "x" * 900, ""]
    rows = [
        (run_date, code, *numbered_line)
        for run_date in (MONDAY, TUESDAY)
        for code in codes
        for numbered_line in enumerate(texts)
    ]
    rows += [(None, "LIFE", 0, "no day"), (date(2025, 1, 8), None, 0, "no code")]
    direct_dir = tmp_path / "a 100%"
    spark_writer_dir = tmp_path / "usual"
    land(spark, direct_dir, rows[::-1])
    assert through_hadoop == []
    assert sorted(os.listdir(direct_dir)) == [
        "_manifest",
        f"run_date={MONDAY}",
        f"run_date={TUESDAY}",
    ]
    monkeypatch.setattr(raw, "mounted_path", lambda *_: None)
    land(spark, spark_writer_dir, rows)
    assert contents(direct_dir) == contents(spark_writer_dir) and len(
        contents(direct_dir)
    ) == 2 * 2 * len(codes)


def test_only_existing_date_partitions_use_spark_writer(
    spark, tmp_path, through_hadoop
):
    land(spark, tmp_path, [(MONDAY, "LIFE", 1, "old"), (MONDAY, "POP", 1, "kept")])
    land(spark, tmp_path, [(MONDAY, "LIFE", 1, "new"), (TUESDAY, "LIFE", 1, "next")])
    assert through_hadoop == [{MONDAY}]
    expected = [
        (MONDAY, "LIFE", 1, "new"),
        (MONDAY, "POP", 1, "kept"),
        (TUESDAY, "LIFE", 1, "next"),
    ]
    assert collect_sorted_rows(raw.scan_raw_lines(spark, str(tmp_path))) == expected


def test_concurrently_created_date_keeps_other_indicator_partitions(
    spark, tmp_path, monkeypatch
):
    def write_concurrently() -> None:
        for code in ("LIFE", "POP"):
            partition_dir = tmp_path / f"run_date={MONDAY}" / f"indicator_code={code}"
            partition_dir.mkdir(parents=True)
            (partition_dir / "data.json").write_text("rival\n")

    inject_concurrent_job(monkeypatch, raw, "_move_if_free", write_concurrently)
    land(spark, tmp_path, [(MONDAY, "LIFE", 1, "own")])
    assert collect_sorted_rows(raw.scan_raw_lines(spark, str(tmp_path))) == [
        (MONDAY, "LIFE", 1, "own"),
        (MONDAY, "POP", 1, "rival"),
    ]


def test_failed_write_exposes_no_partial_output(spark, tmp_path):
    # The second indicator code exceeds the file system's name length limit.
    with pytest.raises(PySparkException, match="too long"):
        land(spark, tmp_path, [(MONDAY, "LIFE", 1, "a"), (MONDAY, "X" * 300, 1, "b")])
    assert raw.list_raw_files(spark, str(tmp_path)).isEmpty()


def test_many_uncompressed_files_are_scanned_once_without_shuffle(
    spark, tmp_path, configure, monkeypatch, small_files
):
    monkeypatch.setattr(raw, "_MANY_FILES", 10)
    rows = [(MONDAY, f"I{code:03}", 1, "é\r") for code in range(400)]
    rows += [(MONDAY, "LONG", number, str(number) * 1023) for number in (1, 2, 3)]
    land(spark, tmp_path, rows)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "6k")
    lines_df = raw.scan_raw_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df) == rows
    assert (
        count_scanned_rows(lines_df, "binaryFile"),
        count_scanned_rows(lines_df, "text"),
    ) == (len(rows), 0)
    assert (
        "BroadcastHashJoin" in lines_df._jdf.queryExecution().executedPlan().toString()
    )

    (tmp_path / str(TUESDAY) / "LIFE").mkdir(parents=True)
    (tmp_path / str(TUESDAY) / "LIFE" / "data.json.gz").write_bytes(
        gzip.compress(b"zipped\n")
    )
    tuesday_df = raw.scan_raw_lines(spark, str(tmp_path)).filter(
        F.col("run_date") == TUESDAY
    )
    assert collect_sorted_rows(tuesday_df) == [(TUESDAY, "LIFE", 1, "zipped")]
