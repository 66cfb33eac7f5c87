"""Bucketed, sorted Parquet directories that avoid shuffles in joins, aggregations and window functions.

The files are plain Snappy Parquet. Spark only gets bucketing metadata from a catalog, so each read and
write temporarily registers the directory as an external table in the session's current database.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.schemas import to_ddl
from yearbook.sources.paths import qualify_path

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on ``by``. Each write adds one file per bucket, sorted by ``order``."""

    by: Sequence[str]
    order: Sequence[str]
    count: int

    def append(self, df: DataFrame, path: str, fields: Mapping[str, str]) -> None:
        """Append the ``fields`` columns of ``df`` to ``path``, creating the directory if needed."""
        with self._table(df.sparkSession, path, fields) as table:
            df.select(*fields).repartition(self.count, *self.by).write.insertInto(table)

    def scan(
        self,
        spark: SparkSession,
        root: str,
        subdirs: Sequence[str],
        fields: Mapping[str, str],
        bucket_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the files currently in ``subdirs`` under ``root``, optionally pruned to ``bucket_ids``."""
        file_glob = (
            f"*_{_build_brace_glob(f'{bucket_id:05d}' for bucket_id in bucket_ids)}.c*"
            if bucket_ids
            else "*"
        )
        with self._table(
            spark, f"{root}/{_build_brace_glob(subdirs)}", fields, file_glob
        ) as table:
            return spark.table(table)

    def number(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return F.pmod(F.hash(*self.by), F.lit(self.count))

    @contextmanager
    def _table(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str],
        file_glob: str = "*",
    ) -> Iterator[str]:
        table = f"buckets_{uuid.uuid4().hex}"
        bucket_cols, sort_cols = (
            ", ".join(f"`{name}`" for name in names) for names in (self.by, self.order)
        )
        spark.sql(
            f"CREATE TABLE {table} ({to_ddl(fields)}) USING parquet "
            f"OPTIONS (path :path, pathGlobFilter '{file_glob}', compression 'snappy') "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {self.count} BUCKETS",
            {"path": qualify_path(spark, path)},
        )
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE {table}")


def _build_brace_glob(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"
