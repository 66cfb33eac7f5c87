"""Materialize intermediate results in shared storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from yearbook.schemas import to_ddl
from yearbook.session import is_local
from yearbook.sources.paths import delete_on_exit, delete_path


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="yearbook-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage so that every later use sees the same rows."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which gives the optimizer accurate size statistics.

    Use it for the smaller side of a join: Spark then broadcasts that side if it fits under
    ``spark.sql.autoBroadcastJoinThreshold``, without first shuffling the other, and otherwise
    plans a shuffle join in which adaptive execution handles skew. The files are deleted when
    the application exits.
    """
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession, "staged"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``staged``, for large tables that are deleted when the context exits.

    Any result needed afterwards must be ``staged`` or collected inside the context.
    """
    staged_paths = []

    def stage(df: DataFrame) -> DataFrame:
        staged_paths.append(new_scratch_path(spark, "work"))
        return _materialize_to_parquet(df, staged_paths[-1])

    try:
        yield stage
    finally:
        for path in staged_paths:
            delete_path(spark, path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it when the context exits."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        delete_path(spark, path)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect settings or model parameters, raising ``ValueError`` if there are more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], fields: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(fields)}
    return spark.createDataFrame(pa.table(columns), to_ddl(fields))
