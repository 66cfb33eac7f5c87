"""Tests for concurrent writes to the same table. Races and crashes are simulated."""

import pytest

from tests.builders import (
    FEBRUARY,
    cells,
    inject_concurrent_job,
    record,
    table,
    collect_sorted_rows,
)
from yearbook import cli
from yearbook.plans import gold, merges, publication
from yearbook.plans.star_load import load_star
from yearbook.sources.journal import MAX_COMMIT_ATTEMPTS, ConflictError, CommitLog


def test_commit_based_on_stale_version_is_rejected(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.append({"by": "first"}, 0)
    with pytest.raises(ConflictError):
        commit_log.append({"by": "second"}, 0)
    assert commit_log.update(dict) == {"by": "first"} and commit_log.length() == 1


def test_update_fails_after_max_commit_attempts(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))

    def update_with_conflict(_):
        commit_log.append({"by": "rival"})
        return {"by": "me"}

    with pytest.raises(ConflictError):
        commit_log.update(update_with_conflict)
    assert (commit_log.length(), commit_log.last()) == (
        MAX_COMMIT_ATTEMPTS,
        {"by": "rival"},
    )


def test_cli_fails_and_logs_error_on_persistent_conflict(
    spark, tmp_path, monkeypatch, caplog
):
    def raise_conflict(*_):
        raise ConflictError("made-up conflict")

    path = str(tmp_path / "cells")
    merges.store_cells(cells(spark, range(1)), path)
    monkeypatch.setattr(CommitLog, "append", raise_conflict)
    assert (
        cli.main(["compact", "--table", path]) == 1
        and "made-up conflict" in caplog.text
    )


@pytest.mark.parametrize("start", [merges.store_cells, merges.merge_cells])
def test_retried_upsert_and_its_report_account_for_concurrent_rows(
    spark, tmp_path, monkeypatch, start
):
    path = str(tmp_path / "cells")
    newer_df = cells(spark, range(1, 3), 5.0, FEBRUARY)
    start(cells(spark, range(1)), path)
    inject_concurrent_job(
        monkeypatch, CommitLog, "append", lambda: merges.merge_cells(newer_df, path)
    )
    report = merges.upsert_cells(cells(spark, range(2, 4)), path)
    assert collect_sorted_rows(report.select("country_code", "action").distinct()) == [
        ("3", "inserted")
    ]
    expected_df = (
        cells(spark, range(1)).union(newer_df).union(cells(spark, range(3, 4)))
    )
    assert collect_sorted_rows(merges.read_cells(spark, path)) == collect_sorted_rows(
        expected_df
    )


def test_concurrent_compaction_and_merge_lose_no_rows_in_either_order(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "cells")
    target_table = merges.cell_table(path)
    merges.store_cells(cells(spark, range(1)), path)
    inject_concurrent_job(
        monkeypatch, CommitLog, "append", lambda: target_table.compact(spark)
    )
    merges.merge_cells(cells(spark, range(1, 2)), path)
    inject_concurrent_job(
        monkeypatch,
        CommitLog,
        "append",
        lambda: merges.merge_cells(cells(spark, range(2, 3)), path),
    )
    assert collect_sorted_rows(
        spark.read.parquet(target_table.compact(spark))
    ) == collect_sorted_rows(cells(spark, range(3)))


def test_failed_or_noop_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "cells")
    merges.merge_cells(cells(spark, range(2)), path)
    base_path = merges.cell_table(path).compact(spark)
    inject_concurrent_job(monkeypatch, CommitLog, "append", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merges.merge_cells(cells(spark, range(3), 2.0, FEBRUARY), path)
    merges.merge_cells(cells(spark, range(2)), path)
    assert collect_sorted_rows(merges.read_cells(spark, path)) == collect_sorted_rows(
        cells(spark, range(2))
    )
    assert merges.cell_table(path).compact(spark) == base_path


def test_concurrent_loads_both_commit_with_unique_surrogate_keys(
    spark, lake, monkeypatch
):
    def load(code: str) -> bool:
        return load_star(
            published, table(spark, "bronze_records", [record(code)]), lake.quarantine
        )

    published = lake.published(spark)
    published.publish(table(spark, "bronze_records", [record("CC")]))
    inject_concurrent_job(monkeypatch, CommitLog, "append", lambda: load("BB"))
    assert load("AA")
    fact_df, countries_df, *_ = (
        spark.table(lake.table(name)) for name in gold.GOLD_NAMES
    )
    joined_df = fact_df.join(countries_df, "country_id")
    assert collect_sorted_rows(joined_df.select("country_id", "country_code")) == [
        (1, "CC"),
        (2, "BB"),
        (3, "AA"),
    ]


def test_catalog_points_to_latest_release_despite_out_of_order_updates(
    spark, lake, monkeypatch
):
    def publish(code: str) -> None:
        lake.published(spark).publish(table(spark, "bronze_records", [record(code)]))

    inject_concurrent_job(
        monkeypatch, publication, "switch_release", lambda: publish("BB")
    )
    publish("AA")
    assert collect_sorted_rows(
        spark.table(lake.table(gold.GOLD_NAMES[1])).select("country_code")
    ) == [("BB",)]
