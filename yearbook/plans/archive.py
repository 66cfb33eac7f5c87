"""Compact old raw snapshots into an archive, and read the full history from the archive and live tiers.

The archive stores lines verbatim, so fields outside the schema are preserved. A ledger lists each file
whose archived copy has been verified. A partition whose files are all in the ledger is retired: readers
load it from the archive and never open its live files, which storage may expire at any time. A partition
with a file missing from the ledger has been re-ingested. Its current contents supersede the archived
copy and are archived in turn. Nothing is deleted here, so a run can fail at any point and be safely retried.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.scalars import is_blank
from yearbook.operators.rows import union_by_name
from yearbook.schemas import RECORD_FIELDS, SNAPSHOT_KEY, to_ddl
from yearbook.sources.parquet import scan_or_empty
from yearbook.sources.paths import exists
from yearbook.sources.raw import (
    FOLDER_FIELDS,
    list_raw_files,
    scan_files,
    scan_snapshots,
)
from yearbook.sources.scratch import staged, workspace

_FILE_FIELDS = {
    **FOLDER_FIELDS,
    "file": "string",
    "bytes": "bigint",
    "modified": "timestamp",
}
_LEDGER_FIELDS = {
    **_FILE_FIELDS,
    "lines": "bigint",
    "checksum": "decimal(38,0)",
    "batch": "string",
}
_LINE_FIELDS = {**FOLDER_FIELDS, "file": "string", "line": "string", "batch": "string"}

# Target uncompressed size of an archive file, and the typical gzip compression ratio of the text.
_TEXT_BYTES_PER_FILE = 64 << 20
_USUAL_GZIP_RATIO = 30


class ArchiveError(Exception):
    """Raised when an archived copy differs from its live partition. The failed run retires no partitions."""


def archive_snapshots(
    spark: SparkSession,
    raw_root: str,
    archive_root: str,
    today: date,
    age_days: int = 30,
) -> int:
    """Archive and retire live partitions whose run date is at least ``age_days`` old, and return their count."""
    is_eligible = ~F.col("retired") & (
        F.col("run_date") <= today - timedelta(days=age_days)
    )
    with workspace(spark) as stage:
        files = stage(
            _list_live_files(spark, raw_root, archive_root).filter(is_eligible)
        )
        if partition_count := files.select(*SNAPSHOT_KEY).distinct().count():
            # Batch IDs sort in creation order.
            batch_id = f"n{_read_ledger(spark, archive_root).select('batch').distinct().count():08d}-{uuid.uuid4().hex}"
            lines = scan_files(files)
            batch_path = f"{archive_root}/lines/batch={batch_id}"
            checksums = stage(_compute_file_checksums(lines))
            # The scan keeps each file's lines contiguous and in order, which compresses best.
            lines.coalesce(_target_file_count(files)).write.parquet(
                batch_path, compression="zstd"
            )
            if not checksums.exceptAll(
                _compute_file_checksums(
                    spark.read.schema(lines.schema).parquet(batch_path)
                )
            ).isEmpty():
                raise ArchiveError(
                    f"{batch_path} differs from the folders under {raw_root}"
                )
            entries = files.join(checksums, [*SNAPSHOT_KEY, "file"], "left").withColumn(
                "batch", F.lit(batch_id)
            )
            # Write each partition's ledger entries to a single file so that it is retired atomically.
            entries.select(*_LEDGER_FIELDS).repartition(*SNAPSHOT_KEY).write.parquet(
                f"{archive_root}/ledger", mode="append"
            )
    return partition_count


def list_expirable_files(
    spark: SparkSession, raw_root: str, archive_root: str
) -> DataFrame:
    """Return the snapshot key, ``path`` and ``bytes`` of every live file that readers no longer need."""
    return (
        _list_live_files(spark, raw_root, archive_root)
        .filter("retired")
        .select(*SNAPSHOT_KEY, "path", "bytes")
    )


def read_history_lines(
    spark: SparkSession,
    raw_root: str,
    archive_root: str | None,
    since: date | None = None,
) -> DataFrame:
    """Read every snapshot ``line`` with its snapshot key and ``tier``, optionally from the date ``since`` onward.

    The tier is 'archive' or 'live'. It is resolved from the ledger before any lines are read, so the scan
    skips retired files as well as failed and fully superseded archive batches.
    """
    date_filter = F.lit(True) if since is None else F.col("run_date") >= since
    has_ledger = archive_root is not None and exists(spark, f"{archive_root}/ledger")
    if has_ledger:
        live_files = staged(
            _list_live_files(spark, raw_root, archive_root).filter(
                date_filter & ~F.col("retired")
            )
        )
        latest_batches = (
            _read_ledger(spark, archive_root)
            .filter(date_filter)
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.max("batch").alias("batch"))
        )
        retired = staged(
            latest_batches.join(live_files, list(SNAPSHOT_KEY), "left_anti")
        )
        batch_ids = retired.agg(F.collect_set("batch")).first()[0]
        archived_lines = scan_or_empty(
            spark, f"{archive_root}/lines", to_ddl(_LINE_FIELDS)
        ).filter(date_filter & F.col("batch").isin(batch_ids))
        tiers = {
            "archive": archived_lines.join(
                retired, [*SNAPSHOT_KEY, "batch"], "left_semi"
            ),
            "live": scan_files(live_files),
        }
    elif since:
        tiers = {
            "live": scan_files(list_raw_files(spark, raw_root).filter(date_filter))
        }
    else:
        tiers = {"live": scan_snapshots(spark, raw_root)}
    return union_by_name(
        lines.select(*SNAPSHOT_KEY, "line", F.lit(tier).alias("tier"))
        for tier, lines in tiers.items()
    )


def read_history_records(
    spark: SparkSession, raw_root: str, archive_root: str
) -> DataFrame:
    """Parse the non-blank lines from ``read_history_lines`` into records with the declared schema."""
    lines = read_history_lines(spark, raw_root, archive_root).filter(~is_blank("line"))
    record = F.inline(F.array(F.from_json("line", to_ddl(RECORD_FIELDS))))
    return lines.select(
        "tier", "run_date", F.col("indicator_code").alias("folder_code"), record
    )


def _read_ledger(spark: SparkSession, archive_root: str) -> DataFrame:
    return scan_or_empty(spark, f"{archive_root}/ledger", to_ddl(_LEDGER_FIELDS))


def _list_live_files(
    spark: SparkSession, raw_root: str, archive_root: str
) -> DataFrame:
    """List the files under ``raw_root``, flagging those whose partition is ``retired``."""
    files = list_raw_files(spark, raw_root)
    unarchived_counts = (
        files.join(_read_ledger(spark, archive_root), list(_FILE_FIELDS), "left_anti")
        .groupBy(*SNAPSHOT_KEY)
        .count()
    )
    is_retired = F.col("run_date").isNotNull() & F.col("count").isNull()
    return (
        files.join(unarchived_counts, list(SNAPSHOT_KEY), "left")
        .withColumn("retired", is_retired)
        .drop("count")
    )


def _target_file_count(files: DataFrame) -> int:
    """Return the number of archive files to compact the given live files into."""
    uncompressed_bytes = F.col("bytes") * F.when(
        F.col("file").endswith(".gz"), _USUAL_GZIP_RATIO
    ).otherwise(1)
    return files.agg(F.sum(uncompressed_bytes)).first()[0] // _TEXT_BYTES_PER_FILE + 1


def _compute_file_checksums(lines: DataFrame) -> DataFrame:
    checksum = F.sum(F.xxhash64("line").cast(_LEDGER_FIELDS["checksum"]))
    return lines.groupBy(*SNAPSHOT_KEY, "file").agg(
        F.count("*").alias("lines"), checksum.alias("checksum")
    )
