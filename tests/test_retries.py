"""Check that jobs neither lose nor duplicate rows when Spark retries a partially completed task."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import JANUARY, get_file_mtimes, collect_sorted_rows
from yearbook.operators.ranking import add_surrogate_key
from yearbook.plans import merges
from yearbook.sources import parquet, raw

NUM_ROWS = 600


@pytest.fixture
def unreliable(spark, many_tasks, tmp_path):
    """Yield a DataFrame of IDs from 0 whose second task fails halfway through every first attempt."""
    failure_marker = tmp_path / "deaths"

    def fail_mid_batch(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if task_context.partitionId() == 1 and task_context.attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("made-up loss of an executor")
            yield batch.slice(len(batch) // 2)

    yield spark.range(0, NUM_ROWS, 1, 4).mapInArrow(fail_mid_batch, "id bigint")
    assert failure_marker.exists()


def test_surrogate_keys_are_consecutive_after_retry(unreliable):
    assert collect_sorted_rows(add_surrogate_key(unreliable, ["id"], "key")) == [
        (number + 1, number) for number in range(NUM_ROWS)
    ]


def test_written_rows_and_counts_are_correct_after_retry(spark, lake, unreliable):
    assert parquet.write_table(unreliable, lake.gold) == NUM_ROWS
    assert (
        parquet.write_partitioned(
            unreliable.withColumn("year", F.col("id") % 3), lake.silver, "year"
        )
        == NUM_ROWS
    )
    for path in (lake.gold, lake.silver):
        assert collect_sorted_rows(spark.read.parquet(path).select("id")) == [
            (number,) for number in range(NUM_ROWS)
        ]


def test_skewed_write_preserves_duplicate_counts_after_retry(
    spark, lake, unreliable, monkeypatch
):
    monkeypatch.setattr(parquet, "STINT_ROWS", 700)
    skewed_df = unreliable.selectExpr(
        "2020 year", "explode(array_repeat(id % 3, 30)) kind"
    )
    assert (
        parquet.write_partitioned(skewed_df, lake.silver, "year") == 30 * NUM_ROWS
        and len(get_file_mtimes(lake.silver)) > 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(lake.silver).groupBy("kind").count()
    ) == [(kind, 10 * NUM_ROWS) for kind in range(3)]


def test_raw_snapshot_preserves_line_order_after_retry(
    spark, lake, small_files, unreliable
):
    lines_df = unreliable.selectExpr(
        "id", "DATE'2025-01-06' run_date", "'LIFE' indicator_code", "string(id) line"
    )
    raw.write_raw_snapshot(lines_df, lake.bronze, ["id"])
    stored_df = raw.scan_raw_lines(spark, lake.bronze).select("line_number", "line")
    assert collect_sorted_rows(stored_df) == [
        (number + 1, str(number)) for number in range(NUM_ROWS)
    ]


def test_upsert_applies_each_row_exactly_once_after_retry(spark, lake, unreliable):
    updates_df = unreliable.selectExpr(
        "string(id) country_code",
        "'LIFE' indicator_code",
        "2020 year",
        "double(id) value",
        f"'{JANUARY}' _ingested_at",
    )
    merges.upsert_cells(updates_df, lake.silver)
    assert collect_sorted_rows(
        merges.read_cells(spark, lake.silver).select("value")
    ) == [(float(number),) for number in range(NUM_ROWS)]
