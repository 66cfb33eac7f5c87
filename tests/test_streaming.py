"""Tests for the streaming jobs with out-of-order rows, restarts between batches and batch replay."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from tests import awkward
from tests.builders import (
    FEBRUARY,
    JANUARY,
    RUN_STARTED_AT,
    page,
    record,
    make_response,
    table,
    collect_sorted_rows,
)
from tests.compare import assert_matches_sql
from yearbook.plans.merges import read_cells
from yearbook.queries import streams
from yearbook.schemas import to_ddl
from yearbook.sources.inputs import INPUT_TABLES
from yearbook.streaming import records, responses
from yearbook.streaming.runner import read_landing_stream

JOBS = {
    "silver_load": (
        "bronze_lines",
        records.start_silver_load,
        records.read_silver_load,
    ),
    "latest_upsert": ("bronze_records", records.start_latest_upsert, read_cells),
    "run_quality": (
        "bronze_records",
        records.start_run_quality,
        records.read_run_quality,
    ),
    "revision_alerts": (
        "bronze_records",
        records.start_revision_alerts,
        records.read_revision_alerts,
    ),
    "fetch_monitor": (
        "api_responses",
        responses.start_fetch_monitor,
        responses.read_fetch_monitor,
    ),
    "fetch_completion": (
        "api_responses",
        responses.start_fetch_completion,
        responses.read_fetch_completion,
    ),
}


class StreamHarness:
    """Runs a streaming job, restarting it from its checkpoint for each batch of input rows."""

    def __init__(self, spark, base_dir: Path, name: str, **options):
        self.spark = spark
        self.folder = base_dir
        self.options = options
        self.layout, self.start, self.read = JOBS[name]

    def deliver(self, *rows):
        table(self.spark, self.layout, rows).write.mode("append").parquet(
            str(self.folder / "landing")
        )
        stream_df = read_landing_stream(
            self.spark, str(self.folder / "landing"), to_ddl(INPUT_TABLES[self.layout])
        )
        query = self.start(
            stream_df,
            str(self.folder / "table"),
            str(self.folder / "progress"),
            **self.options,
        )
        query.awaitTermination()
        return self.read(self.spark, str(self.folder / "table"))

    def forget_last_commit(self):
        """Simulate a crash after the table write but before the checkpoint commit."""
        commits_dir = self.folder / "progress" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_order_batching_and_replays(
    spark, tmp_path, awkward_dir, name
):
    harness = StreamHarness(spark, tmp_path, name)
    rows = awkward.tables()[harness.layout]
    random.Random(9).shuffle(rows)
    harness.deliver(*rows[: len(rows) // 2])
    harness.forget_last_commit()
    result_df = harness.deliver(*rows[len(rows) // 2 :])
    assert_matches_sql(
        result_df, getattr(streams, f"STREAM_{name.upper()}_SQL"), awkward_dir
    )


def test_revision_alert_is_retracted_when_value_returns_within_threshold(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "revision_alerts")
    alerts_df = harness.deliver(
        record("AA", "LIFE", "2020", 100.0),
        record("AA", "LIFE", "2020", 102.0, FEBRUARY),
    )
    assert collect_sorted_rows(alerts_df) == [
        ("AA", "LIFE", 2020, JANUARY, FEBRUARY, 100.0, 102.0)
    ]
    assert harness.deliver(
        record("AA", "LIFE", "2020", 101.0, "2025-03-01T00:00:00+00:00")
    ).isEmpty()


def test_fetch_completes_when_first_page_arrives_last(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "fetch_completion")
    pages = [
        make_response("A", page_number, page("2", [])) for page_number in (1, 2, 3)
    ]
    assert [row[2:] for row in harness.deliver(*pages[1:]).collect()] == [
        (None, 0, None)
    ]
    (fetch,) = harness.deliver(pages[0]).toArrow().to_pylist()
    assert (fetch["declared_pages"], fetch["pages_arrived"], fetch["completed_at"]) == (
        2,
        2,
        pages[1]["received_at"],
    )


def test_fetch_monitor_drops_responses_older_than_watermark(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "fetch_monitor", horizon="1 day")
    harness.deliver(make_response("A", 1, None))
    late_responses = [
        make_response("A", 1, None, run=RUN_STARTED_AT - timedelta(hours=hours))
        for hours in (5, 50)
    ]
    assert [row.responses for row in harness.deliver(*late_responses).collect()] == [
        1,
        1,
    ]
