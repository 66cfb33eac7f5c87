"""Read and write raw snapshots: JSON Lines files partitioned by run date and indicator.

Partitions are written as ``run_date=<day>/indicator_code=<code>``. The ``<day>/<code>`` layout
produced by other tools is also readable, and files may be uncompressed or gzipped.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.schemas import RECORD_FIELDS, SNAPSHOT_KEY, to_ddl
from yearbook.session import run_concurrently, get_shuffle_partitions
from yearbook.sources.catalog import NULL_PARTITION
from yearbook.sources.parquet import repartition_for_write, scan_or_empty, without_sort
from yearbook.sources.paths import exists, mounted_path, delete_path, list_subdirs
from yearbook.sources.scratch import staged, workspace

FOLDER_FIELDS = {"run_date": "date", "indicator_code": "string"}

# Target file size, small enough for a single task to read a whole file.
FILE_BYTES = 32 << 20
_USUAL_LINE_BYTES = 256
# Files with any other extension may be compressed.
_PLAIN_FILE = r"\.(txt|jsonl?)$"
# File count at which the overhead of listing and opening each file becomes significant.
_MANY_FILES = 1000

# On a mounted file system, stop Hadoop from writing a hidden checksum file next to each of the many small files.
# Other file systems ignore these options.
_NO_SIDE_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_MANIFEST = "_manifest/files"
_MANIFEST_FIELDS = {
    **FOLDER_FIELDS,
    "part": "int",
    "bytes": "bigint",
    "lines": "bigint",
}


def write_raw_snapshot(
    lines: DataFrame, root: str, order_by: Sequence[str] = (), block_rows: int = 100
) -> None:
    """Write the ``line`` column as text, partitioned by ``run_date`` and ``indicator_code``.

    Only partitions present in the input are overwritten, so a same-day rerun replaces only its own
    output. A value may contain multiple lines. A null is written as a blank line, which is how a
    snapshot is emptied. Large snapshots are split across files and tasks. Files are gzipped,
    since each line repeats the keys and most of the values of the previous one.

    With ``order_by``, whose first column must be an integer, files are uncompressed and hold contiguous ranges.
    File boundaries are computed from the sizes of blocks of ``block_rows`` consecutive values, so no sampling is
    needed. File sizes and line counts are recorded in the manifest that ``scan_raw_lines`` uses to number lines.
    Supplying ``bytes`` and ``lines`` columns avoids reading the text during planning. On a mounted file system,
    each date partition that is new to ``root`` is committed atomically.
    """
    if not order_by:
        # Avoid the sort: tasks are sized by shuffle bytes, and lines are about 20x larger when buffered for sorting.
        with without_sort(
            repartition_for_write(lines.select(*SNAPSHOT_KEY, "line"), SNAPSHOT_KEY)
        ) as repartitioned_df:
            return _write_text(
                repartitioned_df,
                root,
                compression="gzip",
                maxRecordsPerFile=FILE_BYTES // _USUAL_LINE_BYTES,
            )
    spark = lines.sparkSession
    plan_stats = Observation()
    lines = lines.withColumn(
        "block", F.coalesce(F.floor(F.col(order_by[0]) / block_rows), F.lit(-(2**63)))
    )
    with workspace(spark) as stage:
        date_dir = F.when(
            F.isnotnull("run_date") & F.isnotnull("indicator_code"), _run_date_dir()
        )
        plan_metrics = F.max("part").alias("last"), F.collect_set(date_dir).alias(
            "days"
        )
        blocks = stage(_plan_files(lines).observe(plan_stats, *plan_metrics))
        manifest = blocks.groupBy(*SNAPSHOT_KEY, "part").agg(
            F.sum("bytes").alias("bytes"), F.sum("lines").alias("lines")
        )
        num_partitions = (plan_stats.get["last"] or 0) + 1
        assigned_df = lines.join(
            blocks.select(*SNAPSHOT_KEY, "block", "part"), [*SNAPSHOT_KEY, "block"]
        )
        run_concurrently(
            spark,
            lambda: manifest.write.parquet(f"{root}/{_MANIFEST}", mode="append"),
            lambda: _write_parts(
                assigned_df.repartitionById(num_partitions, "part"),
                root,
                order_by,
                set(plan_stats.get["days"]),
            ),
        )


def scan_raw_text(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``line`` of every file under ``root``, regardless of directory layout."""
    return scan_snapshots(spark, root).select("line")


def scan_raw_json(
    spark: SparkSession, root: str, schema: str | None = None
) -> DataFrame:
    """Read all JSON records under ``root``. Without ``schema``, inference takes an extra pass over all files."""
    if schema is None and not scan_raw_text(spark, root).inputFiles():
        return spark.range(0).select()
    return spark.read.json(root, schema=schema, recursiveFileLookup=True)


def scan_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """Read records with the declared schema, plus the ``run_date`` and ``folder_code`` of their partition."""
    records = spark.read.json(
        root, schema=to_ddl({**RECORD_FIELDS, **FOLDER_FIELDS}), lineSep="\n"
    )
    # Spark writes empty and null codes to the same partition. Codes are never null, so null means empty.
    code = F.coalesce(F.url_decode("indicator_code"), F.lit(""))
    return records.select("run_date", code.alias("folder_code"), *RECORD_FIELDS)


def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``line`` under ``root`` with its ``run_date``, ``indicator_code`` and ``file`` name."""
    return _scan_text(spark, [root])


def list_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """List the snapshot key, ``file`` name, ``path``, ``bytes`` and ``modified`` time of each non-empty file.

    No files are opened. Files outside the snapshot directories have a null ``run_date``.
    """
    files = _scan_binary_files(spark, [root] if exists(spark, root) else [])
    return files.select(
        *_place(),
        "path",
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"),
    )


def scan_files(files: DataFrame) -> DataFrame:
    """Like ``scan_snapshots``, for a subset of ``list_raw_files``. As in any scan, the driver holds the paths."""
    paths = files.select("path").toArrow()["path"].to_pylist()
    return _scan_text(
        files.sparkSession,
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths],
    )


def scan_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return ``run_date``, ``indicator_code``, ``line_number`` and ``line``, numbered from 1 per snapshot.

    Each file is read once, in full, and its line offset comes from the manifest, so no task holds a whole
    snapshot and no lines are sorted. A file needs an extra counting pass only if it is not the last in its
    snapshot and the manifest has no line count for its current size. Large sets of uncompressed files are listed
    once and read as binary, since Spark's text reader would list them again and is slow to open each one.
    """
    manifest_key = [*SNAPSHOT_KEY, "part", "bytes"]
    manifest = scan_or_empty(spark, f"{root}/{_MANIFEST}", to_ddl(_MANIFEST_FIELDS))
    manifest_counts = manifest.groupBy(*manifest_key).agg(
        F.when(F.min("lines") == F.max("lines"), F.min("lines")).alias("lines")
    )
    part = F.regexp_extract("file", r"^part-(\d+)-", 1).try_cast("int")
    file_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.length("file"), "file")
    binary_files = _scan_binary_files(spark, [root])
    file_key = [*SNAPSHOT_KEY, "file"]
    listing_stats = Observation()
    files = binary_files.select(*_place(), "path", F.col("length").alias("bytes"))
    files = files.withColumn("part", part).join(manifest_counts, manifest_key, "left")
    has_next, has_previous = (
        offset_fn("file").over(file_window).isNotNull() for offset_fn in (F.lead, F.lag)
    )
    files = files.withColumns(
        {
            "uncounted": has_next & F.isnull("lines"),
            "one_of_several": has_next | has_previous,
        }
    )
    read_as_binary = (F.count("*") >= _MANY_FILES) & F.every(
        F.col("file").rlike(_PLAIN_FILE)
    )
    files = files.observe(
        listing_stats,
        F.count_if("uncounted").alias("uncounted"),
        read_as_binary.alias("as_bytes"),
    )
    # Few snapshots span multiple files, so the staged result can be broadcast and file contents are not shuffled.
    files = staged(files.filter("one_of_several"))
    if listing_stats.get["uncounted"]:
        line_counts = scan_files(files.filter("uncounted")).groupBy(*file_key).count()
        files = files.join(line_counts, file_key, "left").withColumn(
            "lines", F.coalesce("lines", "count")
        )

    line_offset = F.sum("lines").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = files.select(*file_key, line_offset.alias("before")).filter("before > 0")
    if listing_stats.get["as_bytes"]:
        contents = binary_files.select(
            *_place(), F.col("content").cast("string").alias("line")
        )
    else:
        contents = _scan_text(spark, [root], whole=True)
    contents = contents.join(offsets, file_key, "left").withColumn(
        "lines", F.split("line", "\n")
    )
    lines = F.slice(
        "lines", 1, F.size("lines") - F.col("line").endswith("\n").cast("int")
    )
    exploded_df = contents.select(
        *SNAPSHOT_KEY, "before", F.posexplode(lines).alias("index", "line")
    )
    line_number = F.zeroifnull("before") + F.col("index") + 1
    return exploded_df.select(
        *SNAPSHOT_KEY, line_number.cast("int").alias("line_number"), "line"
    )


def _plan_files(lines: DataFrame) -> DataFrame:
    """Compute each block's ``bytes`` and ``lines``, and assign it to a ``part`` (write task)."""
    if "lines" not in lines.columns:
        newline_count = F.octet_length("line") - F.octet_length(
            F.replace("line", F.lit("\n"))
        )
        lines = lines.withColumns(
            {"bytes": F.octet_length("line"), "lines": newline_count + 1}
        )
    blocks = lines.groupBy(*SNAPSHOT_KEY, "block").agg(
        F.sum(F.zeroifnull("bytes") + 1).alias("bytes"),
        F.sum(F.greatest("lines", F.lit(1))).alias("lines"),
    )
    byte_offset = F.sum("bytes").over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy("block")
    ) - F.col("bytes")
    first_part = F.pmod(
        F.hash(*SNAPSHOT_KEY), F.lit(get_shuffle_partitions(lines.sparkSession))
    )
    return blocks.withColumn(
        "part", (first_part + F.floor(byte_offset / FILE_BYTES)).cast("int")
    )


def _write_parts(
    lines: DataFrame, root: str, order_by: Sequence[str], days: set[str]
) -> None:
    """Write the planned files for ``days``, using Spark's writer wherever data may need to be overwritten."""
    spark = lines.sparkSession
    if (local_root := mounted_path(spark, root)) and (
        new_days := days - set(list_subdirs(spark, root))
    ):
        days = days - _write_new_date_partitions(
            lines.filter(_run_date_dir().isin(*new_days)),
            local_root,
            order_by,
            new_days,
        )
    if days:
        _write_text(lines.filter(_run_date_dir().isin(*days)), root, order_by)


def _write_new_date_partitions(
    lines: DataFrame, root: str, order_by: Sequence[str], days: set[str]
) -> set[str]:
    """Write new date partitions to a mounted file system, and return those that no concurrent job created first.

    Without its native library, Hadoop forks a process for every file and directory it creates there, and the
    Spark driver then moves each directory twice. Instead, tasks write directly to a hidden staging directory,
    and each date partition is committed with one atomic rename. Files get their final name only once complete,
    so task retries are safe.
    """
    write_id = uuid.uuid4()
    staging_dir = f"{root}/_landing-{write_id}"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{staging_dir}/{uuid.uuid4()}"
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (partition_dir, part), file_rows in groupby(rows, itemgetter(0, 1)):
            os.makedirs(f"{staging_dir}/{partition_dir}", exist_ok=True)
            with open(temp_path, "wb") as file:
                file.writelines((line or b"") + b"\n" for _, _, line in file_rows)
            os.replace(
                temp_path,
                f"{staging_dir}/{partition_dir}/part-{part:05d}-{write_id}.c000.txt",
            )
        yield from ()

    partition_dir = F.concat_ws(
        "/", _run_date_dir(), _folder("indicator_code", F.url_encode("indicator_code"))
    )
    sorted_df = lines.withColumn("_folder", partition_dir).sortWithinPartitions(
        "_folder", *order_by
    )
    output_df = sorted_df.select("_folder", "part", F.col("line").cast("binary"))
    try:
        output_df.mapInArrow(write_batches, "folder string").write.save(
            format="noop", mode="append"
        )
        return {
            day
            for day in days
            if _move_if_free(f"{staging_dir}/{day}", f"{root}/{day}")
        }
    finally:
        delete_path(lines.sparkSession, f"file:{staging_dir}")


def _move_if_free(source_dir: str, target_dir: str) -> bool:
    try:
        os.rename(source_dir, target_dir)
    except OSError:
        if not os.path.isdir(target_dir):
            raise
        return False
    return True


def _run_date_dir() -> Column:
    return _folder("run_date", F.col("run_date").cast("string"))


def _folder(partition_col: str, value: Column) -> Column:
    """Return the partition directory name that Spark's writer uses for a URL-encoded value."""
    escaped = F.replace(
        F.replace(value, F.lit("%"), F.lit("%25")), F.lit("*"), F.lit("%2A")
    )
    return F.concat(
        F.lit(f"{partition_col}="),
        F.when(value != "", escaped).otherwise(NULL_PARTITION),
    )


def _write_text(
    lines: DataFrame, root: str, order_by: Sequence[str] = (), **options: object
) -> None:
    # URL-encode the codes so that they are valid directory names on any file system.
    encoded_df = lines.withColumn("indicator_code", F.url_encode("indicator_code"))
    output_df = (
        encoded_df.sortWithinPartitions(*SNAPSHOT_KEY, *order_by)
        if order_by
        else encoded_df
    )
    writer = output_df.select(*SNAPSHOT_KEY, "line").write.partitionBy(*SNAPSHOT_KEY)
    writer.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **_NO_SIDE_FILES, **options
    ).text(root)


def _scan_binary_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True)


def _scan_text(spark: SparkSession, paths: list[str], whole: bool = False) -> DataFrame:
    text_df = spark.read.text(
        paths, wholetext=whole, lineSep="\n", recursiveFileLookup=True
    )
    return text_df.select(*_place(), F.col("value").alias("line"))


def _place() -> tuple[Column, Column, Column]:
    """Parse ``run_date``, ``indicator_code`` and the ``file`` name from the input file's path."""

    def percent_decode(text: Column) -> Column:
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    date_dir, code_dir = (
        F.substring_index(F.substring_index("_metadata.file_path", "/", -depth), "/", 1)
        for depth in (3, 2)
    )
    partition_value = F.replace(
        F.substring_index(percent_decode(code_dir), "=", -1), F.lit(NULL_PARTITION)
    )
    code = F.when(
        code_dir.startswith("indicator_code="),
        F.try_url_decode(percent_decode(partition_value)),
    )
    return (
        F.try_to_date(F.substring_index(date_dir, "=", -1), "yyyy-MM-dd").alias(
            "run_date"
        ),
        F.coalesce(code, percent_decode(code_dir)).alias("indicator_code"),
        F.col("_metadata.file_name").alias("file"),
    )
