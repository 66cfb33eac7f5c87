"""Read, overwrite and append to Parquet tables and their partitions, using Snappy compression by default."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearbook.operators.skew import find_heavy_hitters, row_fingerprint
from yearbook.sources.paths import exists

# How a write handles skew from heavily duplicated rows; see ``repartition_for_write``.
RepartitionStrategy = Literal["sketch", "spread", "none", "stay"]

WRITERS_PER_PARTITION = 3
# Number of duplicates of a hot row that a task sends to one writer before rotating to the next.
STINT_ROWS = 500_000
# Maximum open files per task in an unsorted write. With more partitions, the task falls back to sorting the rest.
_OPEN_FILES = 128
# Scans are split by bytes and files, so cap the rows per file: duplicates compress too well for size to bound them.
_FILE_OPTIONS = {"compression": "snappy", "maxRecordsPerFile": 10_000_000}
# Point lookups read whole Parquet pages, so lookup-optimized tables use small pages.
_LOOKUP_OPTIONS = {
    "parquet.page.row.count.limit": 4096,
    "parquet.bloom.filter.adaptive.enabled": True,
}


def write_table(
    df: DataFrame, path: str, lookup: Sequence[str] = (), compression: str = "snappy"
) -> int:
    """Overwrite an unpartitioned table and return the row count observed during the write.

    The ``lookup`` columns get Bloom filters, so point lookups can skip row groups that lack the value.
    """
    return _write(df, path, compression=compression, **_lookup_options(lookup))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str,
    copies: RepartitionStrategy = "sketch",
    transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    lookup: Sequence[str] = (),
    compression: str = "snappy",
) -> int:
    """Overwrite an entire partitioned table, dropping partitions absent from ``df``, and return its row count.

    ``transform_fn`` is applied after repartitioning, in the write tasks.
    """
    df = transform_fn(repartition_for_write(df, [by], copies))
    row_count = _write(
        df,
        path,
        by,
        partitionOverwriteMode="static",
        compression=compression,
        **_lookup_options(lookup),
    )
    if row_count == 0:
        # An empty partitioned write produces no files, so write an empty one to preserve the schema.
        write_table(df.limit(0), path)
    return row_count


def overwrite_partitions(
    df: DataFrame, path: str, by: str, copies: RepartitionStrategy = "sketch"
) -> int:
    """Overwrite only the partitions present in ``df`` and return the number of rows written."""
    return _write(
        repartition_for_write(df, [by], copies),
        path,
        by,
        partitionOverwriteMode="dynamic",
    )


def append_partitions(
    df: DataFrame, path: str, by: str, copies: RepartitionStrategy = "sketch"
) -> None:
    """Append new files to a partitioned table without modifying existing ones."""
    repartition_for_write(df, [by], copies).write.options(**_FILE_OPTIONS).parquet(
        path, mode="append", partitionBy=by
    )


def append_new_rows(df: DataFrame, path: str) -> None:
    """Append the rows not already in an unpartitioned table. Idempotent: a rerun writes no files."""
    if exists(df.sparkSession, path):
        existing_df = (
            scan_partitioned(df.sparkSession, path, df.schema)
            .select(F.struct("*").alias("_seen"))
            .distinct()
        )
        df = df.join(
            existing_df.hint("rebalance"),
            F.struct(*df.columns) == F.col("_seen"),
            "left_anti",
        )
        if df.isEmpty():
            return
    df.write.options(**_FILE_OPTIONS).parquet(path, mode="append")


def repartition_for_write(
    df: DataFrame, by: Sequence[str], copies: RepartitionStrategy = "sketch"
) -> DataFrame:
    """Repartition by the partition columns so that each partition is written as a few full-size files.

    Spark splits a skewed partition across tasks by its shuffle size, but duplicate rows compress
    to almost nothing and need salting. ``copies`` selects the strategy:

    - 'sketch' first runs ``find_heavy_hitters``, which costs an extra pass over ``df``. Only those rows are
      salted, by source task and block of ``STINT_ROWS`` rows, across as many writers as the cluster has cores.
    - 'spread' reads ``df`` once and salts by source task, giving every partition a few writers.
      This is enough for text and streaming sources, where the number of rows per task is limited.
    - 'none' skips salting, for rows that are known to be distinct.
    - 'stay' skips the shuffle, so every task writes a file per partition. Suitable for a few dozen partitions.
    """
    if copies == "stay":
        return df
    salt = (
        F.spark_partition_id() % WRITERS_PER_PARTITION
        if copies == "spread"
        else F.lit(0)
    )
    if copies == "sketch" and (heavy_hitters := find_heavy_hitters(df)):
        # Sorting by heavy hitter index keeps the salt assignment deterministic across task retries.
        df = df.withColumn(
            "_salt", F.array_position(F.lit(heavy_hitters), row_fingerprint(df))
        ).sortWithinPartitions("_salt")
        block_index = F.floor(
            F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) / STINT_ROWS
        )
        writer_id = (
            F.spark_partition_id() + block_index
        ) % df.sparkSession.sparkContext.defaultParallelism
        salt = F.when(F.col("_salt") > 0, writer_id)
    return df.withColumn("_salt", salt).hint("rebalance", *by, "_salt").drop("_salt")


@contextmanager
def without_sort(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` with concurrent output writers enabled, so a partitioned write avoids sorting and spilling.

    Spark only offers this as a session setting, and changing it between planning and execution fails writes
    in other threads. The DataFrame is therefore passed to a copy of the session.
    """
    spark = df.sparkSession
    view = f"unsorted_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES)
    df.createGlobalTempView(view)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def scan_partitioned(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a partitioned table with an explicit schema, preserving the schema's column order."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct_type).parquet(path).select(struct_type.names)


def scan_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Like ``scan_partitioned``, but return an empty DataFrame if the table does not exist yet."""
    if exists(spark, path):
        return scan_partitioned(spark, path, schema)
    return spark.createDataFrame([], schema).limit(0)


def scan_tables(
    spark: SparkSession, root: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables under ``root``, inferring each schema from its files."""
    return {name: spark.read.parquet(f"{root}/{name}") for name in names}


def _lookup_options(columns: Sequence[str]) -> dict[str, object]:
    options = dict(_LOOKUP_OPTIONS) if columns else {}
    for name in columns:
        # Parquet omits the Bloom filter for dictionary-encoded columns.
        options |= {
            f"parquet.bloom.filter.enabled#{name}": True,
            f"parquet.enable.dictionary#{name}": False,
        }
    return options


def _write(df: DataFrame, path: str, by: str | None = None, **options: object) -> int:
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write
    writer.options(**_FILE_OPTIONS | options).parquet(
        path, mode="overwrite", partitionBy=by
    )
    return observation.get["rows"]
