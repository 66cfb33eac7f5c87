"""Full refreshes: build and validate each layer in turn, then publish all of them atomically.

Silver and gold are written to new directories that are not yet visible to readers. A refresh that fails
or crashes therefore leaves the published data unchanged, and can be recovered by rerunning it.
``read_status`` reports whether the last refresh succeeded.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.checks import (
    REPORT_FIELDS,
    ObservedSuite,
    QualityError,
    check_rows,
    enforce_results,
)
from yearbook.operators.dimensions import OnConflict
from yearbook.plans import gates
from yearbook.plans.archive import read_history_lines
from yearbook.plans.gold import (
    GOLD_NAMES,
    StarTableNames,
    Writer,
    build_star,
    gold_model,
    read_star,
    with_surrogate_keys,
    write_compactly,
    write_for_lookups,
    write_star,
)
from yearbook.plans.ingest import FetchError, bronze_ingest
from yearbook.plans.lake import LakeConfig
from yearbook.plans.publication import Publication
from yearbook.plans.silver import (
    SILVER_TABLE,
    rejection_reason,
    parse_landed_records,
    deduplicate_observations,
    read_silver,
    silver_rows,
    silver_transform,
    flatten_and_cast_records,
    get_rejected_records,
    get_valid_observations,
    write_silver,
)
from yearbook.schemas import SILVER_FIELDS
from yearbook.session import run_concurrently
from yearbook.sources.catalog import register_table
from yearbook.sources.journal import CommitLog
from yearbook.sources.parquet import write_table
from yearbook.sources.paths import qualify_path, delete_path
from yearbook.sources.scratch import create_local_df, workspace

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
SILVER_PARTITIONS = {"year": SILVER_FIELDS["year"]}
STATUS_FIELDS = {
    "layer": "string",
    "status": "string",
    "row_count": "bigint",
    "bad_rows": "bigint",
}

# A failed stage is retried twice, after 30 and then 60 seconds.
STAGE_RETRY_WAITS = (30, 60)

# Non-retryable errors: they are caused by the data, so a retry would fail the same way.
DATA_ERRORS = (FetchError, QualityError)

_SOUND_ROWS = "rows_sound"


class StageError(Exception):
    """Raised when a refresh fails at ``stage``; the underlying error is chained as the cause."""

    def __init__(self, stage: str, cause: Exception):
        self.stage = stage
        super().__init__(f"refresh failed at {stage}: {cause}")


def full_refresh(
    responses: DataFrame,
    lake: LakeConfig,
    run_started_at: datetime,
    on_conflict: OnConflict = "keep_all",
    sleep: Callable[[float], None] = time.sleep,
) -> None:
    """Ingest, clean, model and register one run of the response log.

    Each layer is written, then read back and validated. Raises ``StageError`` at the first failed stage, so
    nothing downstream of a bad layer is built or registered. That layer is kept as a draft for debugging.
    """
    spark = responses.sparkSession
    get_latest = partial(lake.newest, spark)
    with _audit_refresh(spark, lake, LAYERS) as audit:
        stages = {
            "bronze_ingest": lambda: _ingest_run(responses, run_started_at, lake),
            "validate_bronze": lambda: audit.gate(
                "bronze", gates.raw_suite(read_raw_lines(spark, lake))
            ),
            "silver_transform": lambda: build_silver_draft(spark, lake),
            "validate_silver": lambda: audit.gate(
                "silver", gates.validate_stored_silver(spark, get_latest().silver)
            ),
            "gold_model": lambda: build_star_draft(spark, lake, on_conflict),
            "validate_gold": lambda: audit.gate(
                "gold", gates.gold_suite(read_star(spark, get_latest().gold))
            ),
            "register_catalog": lambda: publish_draft(spark, lake),
        }
        for stage, action in stages.items():
            _run_stage(stage, action, sleep)


def build_silver_draft(spark: SparkSession, lake: LakeConfig) -> int:
    """Clean all raw snapshots into a new, unpublished silver table and return its row count."""
    draft = lake.new_publication(spark)
    row_count = silver_transform(spark, lake.bronze, draft.silver, lake.archive)
    lake.published(spark).note_draft(draft)
    return row_count


def build_star_draft(
    spark: SparkSession, lake: LakeConfig, on_conflict: OnConflict = "keep_all"
) -> dict[str, int]:
    """Build a new, unpublished star schema from the latest silver table and return its row counts."""
    draft = Publication(silver=qualify_path(spark, lake.newest(spark).silver))
    row_counts = gold_model(spark, draft.silver, lake.at(draft).gold, on_conflict)
    lake.published(spark).note_draft(draft)
    return row_counts


def publish_draft(spark: SparkSession, lake: LakeConfig) -> None:
    """Point the catalog at the draft silver table and star schema, if there is a draft. Idempotent."""
    published = lake.published(spark)
    if draft := published.draft():
        published.switch_to(draft)
    else:
        register_lake(spark, lake)


def gated_refresh(
    raw_df: DataFrame,
    lake: LakeConfig,
    snapshots: Literal["latest", "all"] = "latest",
    on_conflict: OnConflict = "latest",
    write: Writer = write_for_lookups,
) -> None:
    """Rebuild silver and gold from raw records, or from the JSON in ``line``, and publish them if all gates pass.

    A failed quality gate raises ``QualityError`` and leaves the stored tables unchanged. By default the star
    schema holds the latest row per observation and the latest name per dimension member; 'all' and 'keep_all'
    keep every version and every name instead.

    ``raw_df`` is scanned once: the bronze and silver checks are collected as observed metrics while the new
    silver table is written. A second scan runs only on schema drift, to identify the mismatched fields.
    """
    if snapshots not in ("latest", "all"):
        raise ValueError(f"snapshots must be 'latest' or 'all', not {snapshots!r}")
    spark = raw_df.sparkSession
    validity_check = check_rows(
        _SOUND_ROWS, rejection_reason(require_year=False).isNull()
    )
    bronze_suite = ObservedSuite(
        "bronze", gates.bronze_checks(check_rows("columns", F.col(gates.AS_DECLARED)))
    )
    silver_suite = ObservedSuite("silver", [*gates.silver_checks(), validity_check])
    with _audit_refresh(spark, lake, LAYERS) as audit, _publish_on_success(
        spark, lake
    ) as draft, workspace(spark) as stage:
        if "line" in raw_df.columns:
            records = parse_landed_records(
                gates.flag_schema_match(raw_df), keep=[gates.AS_DECLARED]
            )
        else:
            records = raw_df.drop("run_date", "folder_code")
            if not gates.has_declared_columns(records):
                audit.gate("bronze", gates.bronze_suite(records))
            records = records.withColumn(gates.AS_DECLARED, F.lit(True))
        typed_df = flatten_and_cast_records(records).select(
            *SILVER_FIELDS, gates.AS_DECLARED
        )
        write_silver(
            typed_df,
            draft.silver,
            "spread",
            lambda df: silver_suite.watch(silver_rows(bronze_suite.watch(df))),
        )
        has_schema_drift = any(
            row.check_name == "columns" and not row.success
            for row in bronze_suite.results()
        )
        audit.gate(
            "bronze",
            gates.raw_suite(raw_df) if has_schema_drift else bronze_suite.results(),
        )
        audit.gate("silver", silver_suite.results())

        observations = read_silver(spark, draft.silver)
        if snapshots == "latest":
            observations = stage(deduplicate_observations(observations))
        write_star(build_star(observations, on_conflict), draft.gold, write=write)
        audit.gate("gold", gates.gold_suite(read_star(spark, draft.gold)))


def refresh_with_quarantine(
    records: DataFrame,
    lake: LakeConfig,
    keep_repeats: bool = False,
    write: Writer = write_for_lookups,
) -> None:
    """Publish the latest row of every valid observation, and quarantine invalid records.

    Records missing a code or a plausible year are written to ``quarantine`` in the audit directory with a
    ``reason``, so they do not block the refresh. With ``keep_repeats``, silver keeps every valid version
    instead of being deduplicated. Nothing is published until both layers pass their quality gates.
    """
    spark = records.sparkSession
    silver_suite = ObservedSuite("silver", gates.silver_checks())
    with _audit_refresh(spark, lake, LAYERS[1:]) as audit, _publish_on_success(
        spark, lake
    ) as draft, workspace(spark) as stage:
        _, observations = run_concurrently(
            spark,
            lambda: write_table(get_rejected_records(records), lake.quarantine),
            lambda: stage(silver_suite.watch(get_valid_observations(records))),
        )
        audit.gate("silver", silver_suite.results())
        silver_df = (
            silver_rows(
                flatten_and_cast_records(records).filter(rejection_reason().isNull())
            )
            if keep_repeats
            else observations
        )
        run_concurrently(
            spark,
            lambda: write_silver(silver_df, draft.silver, "stay"),
            lambda: write_star(
                build_star(observations, "latest"), draft.gold, write=write
            ),
        )
        audit.gate(
            "gold", gates.gold_suite(read_star(spark, draft.gold), allow_null=False)
        )


def rebuild(
    spark: SparkSession,
    lake: LakeConfig,
    quarantine: bool = False,
    keep_repeats: bool = False,
    write: Writer = write_for_lookups,
) -> None:
    """Run ``gated_refresh`` or ``refresh_with_quarantine`` on all of a lake's raw snapshots, archived and live."""
    if quarantine:
        # Stage the records so they are parsed only once for all downstream steps.
        with workspace(spark) as stage:
            refresh_with_quarantine(
                stage(read_raw_records(spark, lake)), lake, keep_repeats, write
            )
    else:
        gated_refresh(read_raw_lines(spark, lake), lake, write=write)


def read_raw_lines(
    spark: SparkSession, lake: LakeConfig, since: date | None = None
) -> DataFrame:
    """Read every ``line`` of a lake's archived and live snapshots, optionally only those ``since`` a date."""
    return read_history_lines(spark, lake.bronze, lake.archive, since).select("line")


def read_raw_records(
    spark: SparkSession, lake: LakeConfig, since: date | None = None
) -> DataFrame:
    """Parse the output of ``read_raw_lines`` into records."""
    return parse_landed_records(read_raw_lines(spark, lake, since))


def refresh_star(
    records: DataFrame, lake: LakeConfig, write: Writer = write_compactly
) -> None:
    """Replace a star that lies in four fixed folders with the newest row of every usable observation.

    This is for readers that can follow neither a journal nor the catalog. Parquet cannot replace four
    tables at once, so a refresh that dies between its writes leaves facts that point at renumbered members.
    Its status then stays 'unfinished', and ``read_star`` refuses the star. Nothing of it is read here, so
    running this again repairs it without loading anything twice.
    """
    spark = records.sparkSession
    with _audit_refresh(spark, lake, ["gold"]) as audit, workspace(spark) as stage:
        observations = stage(get_valid_observations(records))
        star = build_star(observations, "latest")
        unclustered = star._replace(
            fact=with_surrogate_keys(observations, *star.dimensions.values())
        )
        audit.gate("gold", gates.gold_suite(unclustered, allow_null=False))
        write_star(star, lake.gold, write=write)


def reload_silver(observations: DataFrame, lake: LakeConfig) -> None:
    """Overwrite and re-register a silver table at a fixed path, dropping stale years from storage and the catalog."""
    spark = observations.sparkSession
    write_silver(observations, lake.silver)
    lake.create_database(spark)
    register_table(spark, lake.table(SILVER_TABLE), lake.silver, SILVER_PARTITIONS)


def register_lake(
    spark: SparkSession, lake: LakeConfig, names: StarTableNames = GOLD_NAMES
) -> None:
    """Make silver and the four gold tables queryable by name: the current publication, or else fixed folders."""
    if (published := lake.published(spark)).exists():
        return published.register()
    lake.create_database(spark)
    run_concurrently(
        spark,
        partial(
            register_table,
            spark,
            lake.table(SILVER_TABLE),
            lake.silver,
            SILVER_PARTITIONS,
        ),
        *(
            partial(register_table, spark, lake.table(name), f"{lake.gold}/{name}")
            for name in names
        ),
    )


def read_status(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """Return each layer's status in the last refresh, if any: 'passed', 'failed', 'skipped' or 'unfinished'."""
    layers = CommitLog(spark, f"{lake.audit}/status").last() or {}
    return create_local_df(
        spark, [(layer, *summary) for layer, summary in layers.items()], STATUS_FIELDS
    )


def is_published(spark: SparkSession, lake: LakeConfig) -> bool:
    """Return whether a refresh has run and the last one completed successfully."""
    return {row.status for row in read_status(spark, lake).collect()} == {"passed"}


def read_check_history(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """Read the check results of all past refreshes, each with its ``refresh_id``."""
    return spark.read.parquet(f"{lake.audit}/checks")


class _RefreshAudit:
    """Runs the quality gates of one refresh and records their results."""

    def __init__(self, spark: SparkSession, lake: LakeConfig, layers: Sequence[str]):
        self._spark = spark
        self._lake = lake
        self._layers = layers
        self._status = CommitLog(spark, f"{lake.audit}/status")
        self._verdicts: dict[str, list[Row]] = {}

    @property
    def has_failed(self) -> bool:
        return not all(
            row.success for results in self._verdicts.values() for row in results
        )

    def gate(self, layer: str, report: DataFrame | list[Row]) -> None:
        self._verdicts[layer] = (
            report.collect() if isinstance(report, DataFrame) else report
        )
        enforce_results(self._verdicts[layer])

    def begin(self) -> None:
        self._status.append(dict.fromkeys(self._layers, ("unfinished", None, None)))

    def finish(self) -> None:
        refresh_id = uuid.uuid4().hex
        results = [
            (refresh_id, *row) for rows in self._verdicts.values() for row in rows
        ]
        history = create_local_df(
            self._spark, results, {"refresh_id": "string", **REPORT_FIELDS}
        )
        history.coalesce(1).write.mode("append").parquet(f"{self._lake.audit}/checks")
        self._status.append({layer: self._summary(layer) for layer in self._layers})

    def _summary(self, layer: str) -> tuple:
        results = self._verdicts.get(layer)
        if results is None:
            return "skipped", None, None
        main_table = GOLD_NAMES.fact if layer == "gold" else layer
        row_count = next(
            row.row_count for row in results if row.table_name == main_table
        )
        bad_row_count = sum(
            row.failed_count for row in results if row.check_name == _SOUND_ROWS
        )
        return (
            "passed" if all(row.success for row in results) else "failed",
            row_count,
            bad_row_count,
        )


@contextmanager
def _audit_refresh(
    spark: SparkSession, lake: LakeConfig, layers: Sequence[str]
) -> Iterator[_RefreshAudit]:
    """Mark the layers unfinished, and record the outcome only if the block succeeds or a quality gate fails."""
    audit = _RefreshAudit(spark, lake, layers)
    audit.begin()
    try:
        yield audit
    except Exception:
        if audit.has_failed:
            audit.finish()
        raise
    audit.finish()


@contextmanager
def _publish_on_success(spark: SparkSession, lake: LakeConfig) -> Iterator[LakeConfig]:
    """Yield a config with new silver and gold paths. Publish them on success, or delete them if a gate fails."""
    publication = lake.new_publication(spark)
    draft = lake.at(publication)
    try:
        yield draft
    except QualityError:
        for path in (draft.silver, draft.gold):
            delete_path(spark, path)
        raise
    lake.published(spark).switch_to(publication)


def _ingest_run(responses: DataFrame, started_at: datetime, lake: LakeConfig) -> None:
    run_responses = responses.filter(F.col("run_started_at") == started_at)
    if run_responses.isEmpty():
        # Continuing would republish the earlier snapshots as if this run had succeeded.
        raise FetchError(
            f"no answers are logged for the run of {started_at.isoformat()}"
        )
    bronze_ingest(run_responses, lake.bronze, failures=lake.failed_fetches)


def _run_stage(
    stage: str, action: Callable[[], object], sleep: Callable[[float], None]
) -> None:
    for delay in (*STAGE_RETRY_WAITS, None):
        try:
            action()
            return
        except Exception as error:
            if delay is None or isinstance(error, DATA_ERRORS):
                raise StageError(stage, error) from error
            log.warning("%s failed, trying again in %d s: %s", stage, delay, error)
            sleep(delay)
