"""Atomic publishing of the star schema, for both path-based readers and SQL queries by table name.

Each publication is written to its own immutable directories. A commit log records which one is current,
so a reader that has resolved it keeps a consistent snapshot indefinitely. The catalog is updated after
the commit, in a separate atomic step. Superseded publications remain in storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.checks import run_quality_gate
from yearbook.plans.gates import gold_suite
from yearbook.plans.gold import (
    GOLD_NAMES,
    NATURAL_KEYS,
    StarSchema,
    Writer,
    build_star,
    cluster_facts,
    write_compactly,
    write_star,
)
from yearbook.plans.silver import SILVER_TABLE, get_valid_observations
from yearbook.schemas import SILVER_FIELDS, INGESTED_AT_COL
from yearbook.session import run_concurrently
from yearbook.sources.catalog import NULL_PARTITION, create_database
from yearbook.sources.journal import ConflictError, CommitLog, retry_on_conflict
from yearbook.sources.paths import list_subdirs
from yearbook.sources.releases import ReleasedTable, register_release, switch_release
from yearbook.sources.scratch import workspace

FACT_COLUMNS = ("fact_id", *NATURAL_KEYS, "value", INGESTED_AT_COL)
STAR_PREFIX = "star-"


@dataclass(frozen=True)
class Publication:
    """The location of one star schema version, relative to the root, and its matching ``silver`` table.

    For an incremental load, ``years`` maps each year key to a fact directory; unchanged directories are
    shared with earlier publications. ``replaces`` is the commit log version that was current before, and
    ``database`` is the database its tables were registered in.
    """

    folder: str = field(default_factory=lambda: f"{STAR_PREFIX}{uuid.uuid4().hex}")
    years: Mapping[str, str] = field(default_factory=dict)
    silver: str | None = None
    replaces: int | None = None
    database: str | None = None

    @property
    def folders(self) -> dict[str, list[str]]:
        """The directories of each of the four tables, keyed by table name."""
        table_dirs = {name: [f"{self.folder}/{name}"] for name in GOLD_NAMES}
        return (
            table_dirs | {GOLD_NAMES.fact: list(self.years.values())}
            if self.years
            else table_dirs
        )


@dataclass(frozen=True)
class PublishedStar:
    """Manages the publications under one root and exposes the current one as tables in ``database``.

    ``database`` defaults to that of the last publication, if any. In SQL the three keys are always ``bigint``,
    since full builds and incremental loads generate them differently. With concurrent jobs, the last writer wins.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    def read(self, publication: Publication | None = None) -> StarSchema:
        """Read the star schema of the given or current publication. Later commits do not affect the result."""
        table_dirs = (publication or self.current()).folders.values()
        reads = (
            partial(self.spark.read.parquet, *(f"{self.root}/{path}" for path in dirs))
            for dirs in table_dirs
        )
        fact, *dimensions = run_concurrently(self.spark, *reads)
        return StarSchema(fact.select(*FACT_COLUMNS), *dimensions)

    def current(self) -> Publication:
        """Return the current publication. Raises ``LookupError`` if nothing has been published."""
        return self._entry(self._journal.length())

    def exists(self) -> bool:
        """Return whether anything has been published."""
        return self._journal.length() > 0

    def recent(self, count: int) -> list[Publication]:
        """Return up to ``count`` publications: the current one, then its predecessors in rollback order."""
        publications, version = [], self._journal.length()
        while version and len(publications) < count:
            publications.append(self._entry(version))
            version = publications[-1].replaces
        return publications

    def adopt(self, star: StarSchema) -> None:
        """Publish an existing star schema as is, without running quality checks."""
        publication = Publication()
        clustered = star._replace(fact=cluster_facts(star.fact))
        write_star(
            clustered, f"{self.root}/{publication.folder}", write=write_compactly
        )
        self.switch_to(publication)

    def publish(self, records: DataFrame, write: Writer = write_compactly) -> None:
        """Build a star schema from the latest valid raw records, validate the written tables, then commit it.

        If this fails or crashes, readers still see the previous version, and a rerun starts from scratch.
        """
        publication = Publication()
        with workspace(self.spark) as stage:
            star = build_star(stage(get_valid_observations(records)), "latest")
            write_star(star, f"{self.root}/{publication.folder}", write=write)
        run_quality_gate(gold_suite(self.read(publication), allow_null=False))
        self.switch_to(publication)

    @retry_on_conflict
    def switch_to(
        self, publication: Publication, builds_on: Publication | None = None
    ) -> None:
        """Commit a fully written publication as current. If it has no silver table, it inherits the previous one.

        Raises ``ConflictError`` if ``builds_on`` is no longer current, as committing would undo another job's update.
        """
        base_version = self._journal.length()
        previous = self._entry(base_version) if base_version else None
        if builds_on not in (None, previous):
            raise ConflictError(
                f"another job has published under {self.root} since {builds_on.folder}"
            )
        silver = publication.silver or previous and previous.silver
        self._show(
            replace(publication, silver=silver, replaces=base_version or None),
            after=base_version,
        )

    def restore_previous(self) -> None:
        """Roll back to the previous publication without rebuilding. Raises ``LookupError`` if there is none."""
        base_version = self._journal.length()
        self._show(self._entry(self._entry(base_version).replaces), after=base_version)

    def register(self) -> None:
        """Sync a new catalog, or one left stale by a crash, with the current publication."""
        self._show(self.current())

    def draft(self) -> Publication | None:
        """Return the latest draft recorded since the current publication, if any."""
        entry = self._drafts.last()
        return entry and Publication(**entry)

    def note_draft(self, publication: Publication) -> None:
        """Record a draft publication for separate jobs to build, validate and commit."""
        self._drafts.append(asdict(publication))

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/journal")

    @property
    def _drafts(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/drafts/{self._journal.length()}")

    def _entry(self, number: int | None) -> Publication:
        entry = self._journal.entry(number)
        if entry is None:
            raise LookupError(f"there is no such publication under {self.root}")
        return Publication(**entry)

    def _show(self, publication: Publication, after: int | None = None) -> None:
        """Point the catalog at a publication. If ``after`` is given, first commit it directly after that version."""
        database = self.database or (self.current().database if self.exists() else None)
        if database:
            tables = self._tables(publication)
            create_database(self.spark, database, f"{self.root}/database")
            register_release(self.spark, database, publication.folder, tables)
        if after is not None:
            self._journal.append(asdict(replace(publication, database=database)), after)
        if database:
            switch_release(self.spark, database, publication.folder, tables)
            # A concurrent job may have committed after this one but updated the catalog before it.
            if self.current().folder != publication.folder:
                self.register()

    def _tables(self, publication: Publication) -> dict[str, ReleasedTable]:
        tables = {}
        for (name, dirs), df in zip(
            publication.folders.items(), self.read(publication)
        ):
            fields = {
                column: "bigint" if column in NATURAL_KEYS else dtype
                for column, dtype in df.dtypes
            }
            tables[name] = ReleasedTable(fields, self.root, dict(enumerate(dirs)))
        if publication.silver:
            year_dirs = {
                subdir.removeprefix("year="): subdir
                for subdir in list_subdirs(self.spark, publication.silver)
            }
            partitions = {
                None if year == NULL_PARTITION else int(year): subdir
                for year, subdir in year_dirs.items()
            }
            tables[SILVER_TABLE] = ReleasedTable(
                SILVER_FIELDS, publication.silver, partitions, "year"
            )
        return tables
