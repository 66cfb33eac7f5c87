"""SparkSession creation and the default configuration the jobs are tuned for."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Lets Spark rely on the table's sort order for single-file buckets, avoiding a redundant sort.
SORTED_BUCKETS = "spark.sql.legacy.bucketedTableScan.outputOrdering"

DEFAULTS = {
    SORTED_BUCKETS: "true",
    # Spark 4.1 treats a union of bucketed scans as bucketed too, and then aggregates each side separately.
    "spark.sql.unionOutputPartitioning": "false",
    # Split skewed join partitions even when the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate keys, so they must not cause a record to be treated as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

LOCAL_DEFAULTS = {
    # Indicator tables compress about 50x, so Spark's default minimum partition sizes would
    # leave most cores idle at single-machine data volumes.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Locally, listing a few thousand directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# In local mode, there is no benefit in having more shuffle, state store or file listing tasks than cores.
_ONE_PER_LOCAL_CORE = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# On a cluster, scan and list files in a few task waves. By default, Spark scans in one wave and lists each directory
# in its own task. Executors may not have registered yet, so assume a minimum core count.
_WAVES, _LEAST_CORES = 4, 8
_IN_WAVES = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

CLUSTER_DEFAULTS = {
    # Most raw files are small. With Spark's default 4 MB open cost, each would get its own task.
    "spark.sql.files.openCostInBytes": "64k",
    # Streaming state grows with the number of cells, so it is kept on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Startup configuration for sessions that the library creates itself.
_AT_START = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With per-session class loaders, tasks recompile generated code and query the driver for every candidate class.
    "spark.sql.artifact.isolation.enabled": "false",
    # A refresh has more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let Spark remove a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Options for a local-mode JVM started by the library, which acts as both driver and executor.
_LOCAL_JVM_OPTIONS = [
    # Batch jobs need throughput rather than short GC pauses.
    "-XX:+UseParallelGC",
    # Reserve space for Spark's own and generated classes, which would otherwise trigger full GCs as they load.
    "-XX:MetaspaceSize=256m -XX:ReservedCodeCacheSize=512m",
    # JIT profiling code (tier 3) is slow on many cores, so skip it while the C2 compiler has a backlog.
    "-XX:Tier3DelayOn=1 -XX:Tier3DelayOff=0",
    # Without Hadoop's native library, a subprocess is spawned to set permissions on every new file and directory.
    *(["-Djdk.lang.Process.launchMechanism=vfork"] if sys.platform == "linux" else []),
]


def build_session(
    name: str = "yearbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession that uses UTC. If ``master`` is omitted, ``spark-submit`` determines it.

    A local ``master`` also gets the library's ``spark.driver.extraJavaOptions``, unless ``settings`` overrides them.
    """
    builder = SparkSession.builder.appName(name).config(map=_AT_START)
    if master:
        builder = builder.master(master)
        if _is_local_master(master):
            builder = builder.config(
                "spark.driver.extraJavaOptions", " ".join(_LOCAL_JVM_OPTIONS)
            )
    return apply_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration without overriding values already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        defaults = (
            DEFAULTS | LOCAL_DEFAULTS | dict.fromkeys(_ONE_PER_LOCAL_CORE, str(cores))
        )
    else:
        defaults = (
            DEFAULTS
            | CLUSTER_DEFAULTS
            | dict.fromkeys(_IN_WAVES, str(_WAVES * max(cores, _LEAST_CORES)))
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode (a single JVM)."""
    return _is_local_master(spark.sparkContext.master)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions in a thread pool so that small jobs do not block each other."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_master(master: str) -> bool:
    return master == "local" or master.startswith("local[")
