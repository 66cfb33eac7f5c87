"""Merge-on-read tables with one current row per key, updated only by adding files."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.rows import all_of, any_of, union_by_name
from yearbook.operators.versions import greatest_per_key
from yearbook.schemas import to_ddl
from yearbook.session import setting
from yearbook.sources.buckets import MAX_BUCKETS, BucketSpec
from yearbook.sources.journal import CommitLog
from yearbook.sources.parquet import append_partitions, scan_or_empty
from yearbook.sources.paths import get_size_bytes, list_subdirs
from yearbook.sources.scratch import scratch_folder

MergeFunction = Callable[[DataFrame], DataFrame]

# Deltas are compacted once this many accumulate, which bounds the files and superseded rows that a read scans.
MAX_PENDING_DELTAS = 8
# If the deltas reach this fraction of the base size, the whole table is compacted instead of just the deltas.
_COMPACTION_RATIO = 0.25
# Between these rows-per-bucket bounds, bucket count and size grow together; beyond them, only the count grows.
_SMALLEST_BUCKET = 4_000
_LARGEST_BUCKET = 8_000_000

_VERSION_COL = "_version"
# Readers of the table's root directory skip this subdirectory.
_VERSIONS_DIR = "_versions"
_COMMIT_LOG_DIR = f"{_VERSIONS_DIR}/journal"
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def _new_version_dir() -> str:
    return f"{_VERSIONS_DIR}/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class _TableState:
    """A table's ``base`` directory (one row per key) and its later delta directories (``changes``), oldest first."""

    base: str = "."
    buckets: int | None = None
    changes: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class KeyedTable:
    """A plain Parquet base with one row per key, plus deltas containing the rows changed by later merges.

    A merge reads only the buckets or partitions of its keys and writes only changed rows. Merges and
    compactions each write a new directory and then commit it to a ``CommitLog``, so changes are atomic and a
    failed write leaves the table unchanged. They may run concurrently: on a conflict, the losing writer
    retries against the latest state. The ``superseded_folders`` are not deleted.

    If ``bucket_by`` (a subset of ``key``) is set, rows are bucketed by those columns and sorted by the key, so
    reads need no shuffle. Otherwise they are partitioned by ``partition``, which must be determined by the key.
    An existing directory with that partition layout serves as the initial base until the table is
    compacted. Key, bucket and partition columns must not be null.
    """

    path: str
    fields: Mapping[str, str]
    key: Sequence[str]
    partition: str
    bucket_by: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has not been written yet."""
        return self._read(spark, self._state(spark))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which must include the partition or bucket columns.

        Other partitions and buckets are pruned, and unmatched rows are filtered out before versions are resolved.
        """
        return self._lookup(keys_df, self._state(keys_df.sparkSession))

    def merge(
        self, incoming_df: DataFrame, merge_fn: MergeFunction = lambda df: df
    ) -> None:
        """Upsert the result of applying ``merge_fn`` to ``incoming_df``, which has one row per key and is read once.

        ``merge_fn`` receives the incoming rows with the existing row for each key in a ``stored`` struct column
        (null for new keys). It must return the rows to upsert, including that column.
        """
        spark = incoming_df.sparkSession
        with scratch_folder(spark, "batch") as staging_dir, setting(
            spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"
        ):
            incoming_df.write.parquet(staging_dir)
            incoming_df = spark.read.schema(incoming_df.schema).parquet(staging_dir)
            self._update(spark, partial(self._merged, incoming_df, merge_fn))
        self._update(spark, partial(self._tidied, spark))

    def compact(self, spark: SparkSession) -> str:
        """Rewrite the current rows as a new base and return its directory.

        The base is plain Parquet with one row per key, and its file count scales with the data size. Later
        merges do not modify it. A table that has not changed since its last compaction is not rewritten.
        """
        return (
            f"{self.path}/{self._update(spark, partial(self._compacted, spark)).base}"
        )

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List the directories that can be deleted once their readers finish. Call only when no writer is active."""
        state = self._state(spark)
        versions_dir = f"{self.path}/{_VERSIONS_DIR}"
        subdirs = {
            f"{_VERSIONS_DIR}/{name}" for name in list_subdirs(spark, versions_dir)
        } - {state.base, *state.changes, _COMMIT_LOG_DIR}
        return [f"{self.path}/{subdir}" for subdir in sorted(subdirs)]

    @property
    def _identity(self) -> list[str]:
        return list(dict.fromkeys([*self.key, self.partition]))

    def _state(self, spark: SparkSession) -> _TableState:
        return _TableState(
            **CommitLog(spark, f"{self.path}/{_COMMIT_LOG_DIR}").last() or {}
        )

    def _update(
        self, spark: SparkSession, update_fn: Callable[[_TableState], _TableState]
    ) -> _TableState:
        commit_log = CommitLog(spark, f"{self.path}/{_COMMIT_LOG_DIR}")
        return _TableState(
            **commit_log.update(lambda entry: asdict(update_fn(_TableState(**entry))))
        )

    def _read(self, spark: SparkSession, state: _TableState) -> DataFrame:
        return self._current(self._versions(spark, state), state)

    def _lookup(self, keys_df: DataFrame, state: _TableState) -> DataFrame:
        return self._current(
            self._near(keys_df, state).join(keys_df, keys_df.columns, "left_semi"),
            state,
        )

    def _near(self, keys_df: DataFrame, state: _TableState) -> DataFrame:
        """Return row versions pruned to the buckets or partitions of ``keys_df`` and to its min/max ranges."""
        prune_col = (
            self._buckets(state).number() if state.buckets else F.col(self.partition)
        )
        min_max_exprs = (F.array(F.min(name), F.max(name)) for name in keys_df.columns)
        scan_values, *ranges = (
            column[0].as_py()
            for column in keys_df.agg(
                F.collect_set(prune_col), *min_max_exprs
            ).toArrow()
        )
        versions_df = self._versions(keys_df.sparkSession, state, scan_values)
        return versions_df.filter(
            all_of(
                F.col(name).between(*bounds)
                for name, bounds in zip(keys_df.columns, ranges)
            )
        )

    def _with_stored(self, df: DataFrame, state: _TableState) -> DataFrame:
        """Add the ``stored`` column. Bucketed tables use a sort-merge join, so the join and write share a partitioning."""

        def with_merge_hint(side_df: DataFrame) -> DataFrame:
            return side_df.hint("merge") if state.buckets else side_df

        keys_df = df.select(*self._identity)
        existing_df = (
            self._lookup(with_merge_hint(keys_df), state)
            if state.changes
            else self._near(keys_df, state)
        )
        stored_df = existing_df.select(
            *self._identity, F.struct(*self.fields).alias("stored")
        )
        return df.join(with_merge_hint(stored_df), self._identity, "left")

    def _merged(
        self, incoming_df: DataFrame, merge_fn: MergeFunction, state: _TableState
    ) -> _TableState:
        spark = incoming_df.sparkSession
        row_count = incoming_df.count()
        if (
            not state.buckets
            and not state.changes
            and self._versions(spark, state).isEmpty()
        ):
            inserts_df = incoming_df.withColumn(
                "stored", F.lit(None).cast(f"struct<{to_ddl(self.fields)}>")
            )
            return self._rebased(merge_fn(inserts_df), row_count)
        if state.buckets and self._bucket_count(row_count) > 2 * state.buckets:
            state = self._rebased(self._read(spark, state), row_count)
        merged_df = merge_fn(self._with_stored(incoming_df, state))
        return self._extended(
            state, merged_df.filter(any_of(map(self._differs, self.fields)))
        )

    def _compacted(self, spark: SparkSession, state: _TableState) -> _TableState:
        if not state.changes and state.base != ".":
            return state
        current_df = self._read(spark, state)
        return self._rebased(current_df, current_df.count())

    def _tidied(self, spark: SparkSession, state: _TableState) -> _TableState:
        if len(state.changes) < MAX_PENDING_DELTAS:
            return state
        base_size, *delta_sizes = (
            get_size_bytes(spark, f"{self.path}/{subdir}")
            for subdir in (state.base, *state.changes)
        )
        if sum(delta_sizes) >= _COMPACTION_RATIO * base_size:
            return self._compacted(spark, state)
        return self._extended(
            replace(state, changes=[]),
            self._current(self._scan(spark, state, state.changes), state),
        )

    def _rebased(self, df: DataFrame, row_count: int) -> _TableState:
        spark = df.sparkSession
        state = _TableState(
            _new_version_dir(),
            self._bucket_count(row_count) if self.bucket_by else None,
        )
        self._append(df, state, state.base)
        if not self._versions(spark, state).inputFiles():
            # Write an empty file so that plain Parquet readers can still infer the schema.
            df.select(*self.fields).limit(0).write.parquet(
                f"{self.path}/{state.base}", mode="append"
            )
            state = replace(state, buckets=None)
        return state

    def _extended(self, state: _TableState, delta_df: DataFrame) -> _TableState:
        delta_dir = _new_version_dir()
        self._append(
            delta_df.withColumn(_VERSION_COL, F.lit(len(state.changes) + 1)),
            state,
            delta_dir,
        )
        is_empty = not get_size_bytes(delta_df.sparkSession, f"{self.path}/{delta_dir}")
        return (
            state if is_empty else replace(state, changes=[*state.changes, delta_dir])
        )

    def _append(self, df: DataFrame, state: _TableState, subdir: str) -> None:
        fields = (
            self.fields
            if subdir == state.base
            else {**self.fields, _VERSION_COL: "int"}
        )
        if state.buckets:
            self._buckets(state).append(df, f"{self.path}/{subdir}", fields)
        else:
            append_partitions(
                df.select(*fields),
                f"{self.path}/{subdir}",
                self.partition,
                copies="none",
            )

    def _versions(
        self, spark: SparkSession, state: _TableState, scan_values: list | None = None
    ) -> DataFrame:
        return self._scan(spark, state, [state.base, *state.changes], scan_values)

    def _scan(
        self,
        spark: SparkSession,
        state: _TableState,
        subdirs: list[str],
        scan_values: list | None = None,
    ) -> DataFrame:
        fields = {**self.fields, _VERSION_COL: "int"}
        if state.buckets:
            return self._buckets(state).scan(
                spark, self.path, subdirs, fields, scan_values
            )
        df = union_by_name(
            scan_or_empty(spark, f"{self.path}/{subdir}", to_ddl(fields))
            for subdir in subdirs
        )
        return (
            df
            if scan_values is None
            else df.filter(F.col(self.partition).isin(scan_values))
        )

    def _current(self, versions_df: DataFrame, state: _TableState) -> DataFrame:
        if state.changes:
            value_cols = [name for name in self.fields if name not in self._identity]
            versions_df = greatest_per_key(
                versions_df, self._identity, [_VERSION_COL, *value_cols]
            )
        return versions_df.select(*self.fields)

    def _buckets(self, state: _TableState) -> BucketSpec:
        return BucketSpec(self.bucket_by, self._identity, state.buckets)

    @staticmethod
    def _bucket_count(row_count: int) -> int:
        return min(
            max(
                math.isqrt(row_count // _SMALLEST_BUCKET),
                row_count // _LARGEST_BUCKET,
                1,
            ),
            MAX_BUCKETS,
        )

    @staticmethod
    def _differs(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.col("stored")[name])
