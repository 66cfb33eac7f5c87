"""Storage locations of the data lake layers."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from yearbook.plans.publication import STAR_PREFIX, Publication, PublishedStar
from yearbook.plans.silver import SILVER_RELEASES
from yearbook.sources.catalog import create_database
from yearbook.sources.paths import qualify_path, list_subdirs
from yearbook.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class LakeConfig:
    """Paths of the three layers, audit output (reports and rejected rows) and raw archive, plus the catalog database."""

    bronze: str
    silver: str
    gold: str
    audit: str
    database: str = "yearbook"
    archive: str | None = None

    @classmethod
    def under(cls, root: str, database: str = "yearbook") -> LakeConfig:
        """Return a config with the default layout of five directories under ``root``."""
        return cls(
            f"{root}/bronze",
            f"{root}/silver",
            f"{root}/gold",
            f"{root}/audit",
            database,
            f"{root}/archive",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> LakeConfig:
        """Return a config for an empty lake in the shared scratch directory, with a unique database name."""
        return cls.under(
            new_scratch_path(spark, "lake"), f"yearbook_{uuid.uuid4().hex}"
        )

    @property
    def failed_fetches(self) -> str:
        """Path of the table listing failed fetches from the most recent ingest that had failures."""
        return f"{self.audit}/failed_fetches"

    @property
    def quarantine(self) -> str:
        """Path where refreshes and loads quarantine invalid records."""
        return f"{self.audit}/quarantine"

    def published(self, spark: SparkSession) -> PublishedStar:
        """Return a handle to the publications of this lake's star schema."""
        return PublishedStar(spark, self.gold, self.database)

    def new_publication(self, spark: SparkSession) -> Publication:
        """Return a publication with new, unique directories for the silver table and star schema."""
        return Publication(
            silver=qualify_path(
                spark, f"{self.silver}/{SILVER_RELEASES}/{uuid.uuid4().hex}"
            )
        )

    def at(self, publication: Publication) -> LakeConfig:
        """Return a copy whose silver and gold paths point to the given publication."""
        return replace(
            self,
            silver=publication.silver or self.silver,
            gold=f"{self.gold}/{publication.folder}",
        )

    def newest(self, spark: SparkSession) -> LakeConfig:
        """Return the config for the draft, falling back to the current publication and then to this config."""
        published = self.published(spark)
        publication = published.draft() or published.exists() and published.current()
        return self.at(publication) if publication else self

    def superseded_folders(self, spark: SparkSession, keep: int = 2) -> list[str]:
        """List the silver and gold directories not referenced by the draft or the last ``keep`` publications.

        They can be deleted once their readers have finished. Do not call this while a refresh is running.
        """
        if keep < 1:
            raise ValueError("the current publication must be kept")
        published = self.published(spark)
        releases_root = f"{self.silver}/{SILVER_RELEASES}"
        referenced_dirs = set()
        for publication in filter(None, [published.draft(), *published.recent(keep)]):
            referenced_dirs.add((publication.silver or "").rpartition("/")[2])
            referenced_dirs.update(
                folder.partition("/")[0]
                for table_folders in publication.folders.values()
                for folder in table_folders
            )
        gold_dirs = [
            (self.gold, name)
            for name in list_subdirs(spark, self.gold)
            if name.startswith(STAR_PREFIX)
        ]
        silver_dirs = [
            (releases_root, name) for name in list_subdirs(spark, releases_root)
        ]
        return sorted(
            f"{root}/{name}"
            for root, name in gold_dirs + silver_dirs
            if name not in referenced_dirs
        )

    def table(self, name: str) -> str:
        """Return the table name qualified with the database."""
        return f"{self.database}.{name}"

    def create_database(self, spark: SparkSession) -> None:
        """Create the database in a dedicated directory, so that dropping it cannot delete the lake's data."""
        create_database(spark, self.database, f"{self.audit}/database")
