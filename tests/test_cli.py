"""End-to-end CLI tests, from ingesting a mock source to querying a series."""

import json
from functools import partial

import pytest

from tests.builders import page, record, make_source_record, table, collect_sorted_rows
from yearbook import cli
from yearbook.plans.merges import read_cells


@pytest.fixture
def run(spark, lake, tmp_path):
    return lambda *args: cli.main(
        [*args, "--lake", str(tmp_path), "--database", lake.database]
    )


@pytest.fixture
def serve(monkeypatch, tmp_path):
    """Return a function that stubs every API request with the given records and returns the settings file path."""

    def stub_source(*source_records):
        body = page(1, source_records)
        monkeypatch.setattr(
            cli,
            "paged_source",
            partial(cli.paged_source, transport=lambda url, timeout: (200, body)),
        )
        settings = {
            "api_base_url": "https://source.invalid",
            "per_page": 1000,
            "indicators": ["LIFE"],
            "date_range_start": "1990",
            "date_range_end": "2024",
        }
        (tmp_path / "settings.json").write_text(json.dumps(settings, indent=2))
        return str(tmp_path / "settings.json")

    return stub_source


def test_runs_pipeline_jobs_in_sequence(run, serve, capsys):
    settings_path = serve(make_source_record(value=61.25))
    jobs = [
        ["ingest", "--settings", settings_path],
        ["validate", "bronze"],
        ["transform"],
        ["validate", "silver"],
    ]
    jobs += [["model"], ["validate", "gold"], ["register"], ["series", "AA", "LIFE"]]
    assert [run(*job) for job in jobs] == [0] * len(jobs)
    assert "61.25" in capsys.readouterr().out


def test_invalid_data_fails_commands_until_quarantined(
    spark, lake, run, serve, caplog, tmp_path
):
    assert (
        run(
            "refresh",
            "--settings",
            serve(make_source_record(), make_source_record(period="1899")),
        )
        == 1
    )
    assert (
        "refresh failed at validate_silver: failed checks: silver.year_range (1)"
        in caplog.text
    )
    assert run("ingest", "--responses", f"{lake.audit}/responses") == 0
    assert (
        run("validate", "silver")
        == run("validate", "gold")
        == run("register")
        == run("rebuild")
        == 1
    )
    assert (
        run("rebuild", "--quarantine")
        == run("series", "AA", "LIFE", "--output", str(tmp_path / "out"))
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("Land AA", "Name of LIFE", 2020, 1.5)
    ]


def test_stream_processes_available_files(spark, tmp_path):
    table(spark, "bronze_records", [record()]).write.parquet(str(tmp_path / "landing"))
    path_args = [
        arg
        for name in ("landing", "table", "progress")
        for arg in (f"--{name}", str(tmp_path / name))
    ]
    assert cli.main(["stream", "latest-upsert", *path_args]) == 0
    assert read_cells(spark, str(tmp_path / "table")).count() == 1


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "year_over_year\n    Every value with its change" in capsys.readouterr().out
    assert cli.main(["query", "row_counts", "--data", awkward_dir]) == 0
    assert "published_years" in capsys.readouterr().out


def test_publish_load_restore_and_archive(spark, run, serve, tmp_path, capsys):
    star_args = ["--star", str(tmp_path / "star")]
    assert [
        run("ingest", "--settings", serve(make_source_record(value=61.25))),
        run("publish", *star_args),
    ] == [0, 0]
    assert [
        run("ingest", "--settings", serve(make_source_record(value=62.75))),
        run("load", *star_args),
    ] == [0, 0]
    assert (
        run("series", "AA", "LIFE", *star_args) == 0
        and "62.75" in capsys.readouterr().out
    )
    assert cli.main(["restore", *star_args]) == 0
    assert (
        run("series", "AA", "LIFE", *star_args) == 0
        and "61.25" in capsys.readouterr().out
    )
    assert (
        run("superseded", *star_args) == 0
        and capsys.readouterr().out.count("/star-") == 1
    )
    assert (
        run("archive", "--archive", str(tmp_path / "archive"), "--age-days", "0") == 0
    )
    assert spark.read.parquet(str(tmp_path / "archive" / "lines")).count() == 1


def test_upsert_query_and_compact_current_values(
    spark, run, serve, tmp_path, empty_dir, capsys
):
    table_args = ["--table", str(tmp_path / "cells")]
    for value in (1.0, 4.25):
        settings_path = serve(
            make_source_record(period="2019", value=1.0),
            make_source_record(value=value),
        )
        assert [
            run("ingest", "--settings", settings_path),
            run("cells", *table_args),
        ] == [0, 0]
    assert (
        cli.main(
            ["query", "year_over_year", "--data", empty_dir, "--cells", table_args[1]]
        )
        == 0
    )
    assert "3.25" in capsys.readouterr().out
    assert cli.main(["compact", *table_args]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(capsys.readouterr().out.strip()).select("value")
    ) == [(1.0,), (4.25,)]
