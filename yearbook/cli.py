"""Command-line interface with one subcommand per job. Exits with status 1 if a fetch, quality gate or stage fails."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.checks import run_quality_gate
from yearbook.operators.rows import union_by_name
from yearbook.plans import gates, gold, merges, refresh, silver
from yearbook.plans.archive import ArchiveError, archive_snapshots, list_expirable_files
from yearbook.plans.ingest import bronze_ingest, get_latest_run_start
from yearbook.plans.lake import LakeConfig
from yearbook.plans.publication import PublishedStar
from yearbook.plans.star_load import load_star
from yearbook.queries import named_queries
from yearbook.queries.tables import CELLS_PATH_CONF
from yearbook.schemas import RESPONSE_FIELDS, to_ddl
from yearbook.session import build_session, setting
from yearbook.sources.api import paged_source
from yearbook.sources.inputs import INPUT_TABLES
from yearbook.sources.journal import ConflictError
from yearbook.sources.parquet import write_table
from yearbook.sources.settings import SETTINGS_FIELDS, read_settings
from yearbook.streaming import records, responses
from yearbook.streaming.runner import read_landing_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Lake locations that can be overridden with a path outside the lake root.
_LOCATIONS = (*refresh.LAYERS, "archive")

# Streaming job name -> (start function, input table that defines the landing directory's schema).
_STREAMS = {
    "silver-load": (records.start_silver_load, "bronze_lines"),
    "latest-upsert": (records.start_latest_upsert, "bronze_records"),
    "run-quality": (records.start_run_quality, "bronze_records"),
    "revision-alerts": (records.start_revision_alerts, "bronze_records"),
    "fetch-monitor": (responses.start_fetch_monitor, "api_responses"),
    "fetch-completion": (responses.start_fetch_completion, "api_responses"),
}

# Upsert job name -> factory for its target table.
_UPSERTED = {
    "latest-upsert": merges.cell_table,
    "run-quality": records.quality_table,
    "revision-alerts": records.alert_table,
    "fetch-monitor": responses.health_table,
    "fetch-completion": responses.completion_table,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("yearbook").setLevel(logging.INFO)
    try:
        args.job(build_session(master=args.master), args)
    except (
        *refresh.DATA_ERRORS,
        refresh.StageError,
        gold.IncompleteStarError,
        ArchiveError,
        ConflictError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Fetch or replay one run, then build and validate every layer and register the tables in the catalog."""
    responses_df = _load_or_fetch_responses(spark, args)
    refresh.full_refresh(
        responses_df,
        _lake(args),
        args.run or get_latest_run_start(responses_df),
        args.on_conflict,
    )


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild silver and a deduplicated star schema from all raw snapshots, and publish them if validation passes."""
    refresh.rebuild(spark, _lake(args), args.quarantine, args.keep_repeats)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest API responses into bronze as dated raw snapshots."""
    lake = _lake(args)
    bronze_ingest(
        _load_or_fetch_responses(spark, args), lake.bronze, failures=lake.failed_fetches
    )


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Build a draft silver table from all raw snapshots."""
    refresh.build_silver_draft(spark, _lake(args))


def _model(spark: SparkSession, args: Arguments) -> None:
    """Build a draft star schema from the latest silver table."""
    refresh.build_star_draft(spark, _lake(args), args.on_conflict)


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Run a layer's quality gate on its draft, or on the published version if there is no draft."""
    lake = _lake(args)
    published_star = lake.published(spark)
    if args.layer == "bronze":
        results = gates.validate_bronze(spark, lake.bronze, lake.archive)
    elif args.layer == "silver":
        results = gates.validate_silver(spark, lake.newest(spark).silver)
    elif published_star.exists() and not published_star.draft():
        results = run_quality_gate(gates.gold_suite(published_star.read()))
    else:
        results = gates.validate_gold(spark, lake.newest(spark).gold)
    log.info("%s has passed its %d checks", args.layer, len(results))


def _register(spark: SparkSession, args: Arguments) -> None:
    """Register the silver and gold tables in the catalog, publishing their drafts if they pass validation."""
    lake = _lake(args)
    if draft := lake.published(spark).draft():
        gates.validate_silver(spark, draft.silver)
        gates.validate_gold(spark, lake.at(draft).gold)
    refresh.publish_draft(spark, lake)


def _series(spark: SparkSession, args: Arguments) -> None:
    """Show the time series for one country and indicator."""
    lake = _lake(args)
    if not spark.catalog.tableExists(lake.table(gold.GOLD_NAMES.fact)):
        refresh.register_lake(spark, lake)
    _write_or_show(
        gold.indicator_series(spark, lake.database, args.country, args.indicator), args
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Build only the star schema from all raw snapshots and publish it atomically."""
    lake = _lake(args)
    lake.published(spark).publish(refresh.read_raw_records(spark, lake))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Merge recent raw snapshots into the published star schema, preserving its surrogate keys."""
    lake = _lake(args)
    load_star(
        lake.published(spark),
        refresh.read_raw_records(spark, lake, args.since),
        lake.quarantine,
    )


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Roll back to the previous published version."""
    PublishedStar(spark, args.star).restore_previous()


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the directories of superseded versions and failed refreshes that are eligible for deletion."""
    for path in _lake(args).superseded_folders(spark, args.keep):
        print(path)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Compact old raw snapshots into the archive and list the bronze files that are eligible for deletion."""
    lake = _lake(args)
    folder_count = archive_snapshots(
        spark, lake.bronze, lake.archive, args.today, args.age_days
    )
    file_count = write_table(
        list_expirable_files(spark, lake.bronze, lake.archive),
        f"{lake.audit}/expirable",
    )
    log.info(
        "archived %d folders; the %d files listed in %s/expirable may expire",
        folder_count,
        file_count,
        lake.audit,
    )


def _cells(spark: SparkSession, args: Arguments) -> None:
    """Upsert recent raw snapshots into a table of current values, bucketed by series."""
    typed_df = silver.flatten_and_cast_records(
        refresh.read_raw_records(spark, _lake(args), args.since)
    )
    merges.merge_cells(silver.get_cell_versions(typed_df), args.table)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact an upsert table into plain Parquet with one row per key and print the output path."""
    table = _UPSERTED[args.name](args.table)
    print(table.compact(spark))
    log.info("these folders may expire: %s", table.superseded_folders(spark))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table from Parquet files in a landing directory."""
    start_query, input_table = _STREAMS[args.name]
    stream_df = read_landing_stream(
        spark, args.landing, to_ddl(INPUT_TABLES[input_table])
    )
    start_query(stream_df, args.table, args.progress, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of input tables."""
    with setting(spark, CELLS_PATH_CONF, args.cells):
        _write_or_show(named_queries()[args.name](spark, args.data), args)


def _load_or_fetch_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a stored response log, or fetch new responses and append them to the audit directory."""
    if args.responses:
        return spark.read.schema(to_ddl(RESPONSE_FIELDS)).parquet(args.responses)
    started_at = vars(args).get("run") or datetime.now(timezone.utc)
    sources = read_settings(
        spark.read.json(
            args.settings, to_ddl(SETTINGS_FIELDS), multiLine=True, mode="FAILFAST"
        )
    )
    responses_df = union_by_name(
        paged_source(spark, source, started_at, connections=args.connections)
        for source in sources
    )
    responses_df.write.mode("append").parquet(f"{_lake(args).audit}/responses")
    return responses_df


def _lake(args: Arguments) -> LakeConfig:
    path_overrides = {
        layer: getattr(args, layer) for layer in _LOCATIONS if getattr(args, layer)
    }
    return dataclasses.replace(
        LakeConfig.under(args.lake, args.database), **path_overrides
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    lake_opts, source_opts, conflict_opts, output_opts, since_opts, table_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    lake_opts.add_argument(
        "--lake",
        required=True,
        help="folder that holds bronze, silver, gold, archive and audit",
    )
    lake_opts.add_argument(
        "--database", default="yearbook", help="database in which tables are registered"
    )
    for layer in _LOCATIONS:
        lake_opts.add_argument(
            f"--{layer}",
            *["--star"] * (layer == "gold"),
            help=f"location of {layer}, if it lies elsewhere",
        )
    since_opts.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first run date to read; by default all",
    )
    table_opts.add_argument(
        "--table", required=True, help="folder of a table that upserts keep current"
    )
    source_group = source_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--settings", help="JSON file that says what to fetch, and from where"
    )
    source_group.add_argument(
        "--responses", help="Parquet log of earlier answers, to use instead of fetching"
    )
    source_opts.add_argument(
        "--connections", type=int, default=8, help="most requests open at a time"
    )
    conflict_opts.add_argument(
        "--on-conflict",
        choices=["keep_all", "latest"],
        default="keep_all",
        help="make a member of every name that a code has had, or only of its latest",
    )
    output_opts.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    output_opts.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="yearbook", description=__doc__.replace("``", "")
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command(
        "refresh", _refresh, lake_opts, source_opts, conflict_opts
    ).add_argument(
        "--run",
        type=_parse_timestamp,
        help="start of the run, ISO 8601; by default now, or the log's newest",
    )
    rebuild_parser = add_command("rebuild", _rebuild, lake_opts)
    rebuild_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set unusable records aside instead of failing",
    )
    rebuild_parser.add_argument(
        "--keep-repeats",
        action="store_true",
        help="with --quarantine, keep every delivery in silver",
    )
    add_command("ingest", _ingest, lake_opts, source_opts)
    add_command("transform", _transform, lake_opts)
    add_command("model", _model, lake_opts, conflict_opts)
    add_command("validate", _validate, lake_opts).add_argument(
        "layer", choices=refresh.LAYERS
    )
    add_command("register", _register, lake_opts)

    add_command("publish", _publish, lake_opts)
    add_command("load", _load, lake_opts, since_opts)
    restore_parser = add_command("restore", _restore)
    restore_parser.add_argument(
        "--star",
        required=True,
        help="folder that holds the publications, such as a lake's gold",
    )
    add_command("superseded", _superseded, lake_opts).add_argument(
        "--keep", type=int, default=2, help="publications to keep"
    )

    archive_parser = add_command("archive", _archive, lake_opts)
    archive_parser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    archive_parser.add_argument(
        "--age-days", type=int, default=30, help="age from which a snapshot is archived"
    )

    series_parser = add_command("series", _series, lake_opts, output_opts)
    series_parser.add_argument("country")
    series_parser.add_argument("indicator")

    add_command("cells", _cells, lake_opts, since_opts, table_opts)
    add_command("compact", _compact, table_opts).add_argument(
        "name",
        nargs="?",
        choices=list(_UPSERTED),
        default="latest-upsert",
        help="the job that keeps the table",
    )

    stream_parser = add_command("stream", _stream, table_opts)
    stream_parser.add_argument("name", choices=list(_STREAMS))
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which files arrive"
    )
    stream_parser.add_argument(
        "--progress", required=True, help="folder in which the job saves how far it is"
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; by default take what has arrived and stop",
    )

    queries = dict(sorted(named_queries().items()))
    query_parser = add_command("query", _query, output_opts)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    query_parser.add_argument(
        "name",
        choices=list(queries),
        metavar="name",
        help="one of the queries listed below",
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--cells",
        default="",
        help="table of current values to analyse instead of the raw records",
    )
    return parser
