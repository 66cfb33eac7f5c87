"""Word shingles as 64-bit hashes, and their document frequencies across a corpus.

Most shingles occur once, so counting them is the expensive part of a similarity join. Documents are
hashed into partitions of a few megabytes, identified by the ``home`` column. Each partition shuffles
its distinct shingles, as a four-byte key and a count, to buckets that sum the counts and return only
the totals above one. This pre-aggregation limits skew: a bucket receives one entry per partition for
a shingle, however many documents contain it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import (
    flat,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_run_starts,
    split_words,
    segment_sums,
)
from yearbook.session import get_shuffle_partitions

DOC_PARTITION_BYTES = 4 << 20
# Per-document overhead, in addition to the text, used when sizing partitions.
_ROW_BYTES = 64
_COUNTS_SCHEMA = "home bigint, bucket bigint, keys binary, counts binary"
_HALF = np.uint64(32)
_ODD_CONSTANT = np.uint64(0x9E3779B97F4A7C15)

# Takes a partition's document ids, its flattened shingles and their frequencies, and the document offsets.
ProfileFunction = Callable[
    [pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray], pa.Table
]


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, as a flat array and per-text offsets.

    Texts are split on ASCII whitespace, with A-Z lowercased. A non-empty sequence of fewer than ``width``
    words produces a single shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    vocab = words.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes[
        words.indices.to_numpy()
    ]

    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        window_hashes ^= padded[step : step + len(window_hashes)]
        window_hashes *= _ODD_CONSTANT
        window_hashes ^= window_hashes >> _HALF
    n_windows = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], n_windows)]
    offsets = lengths_to_offsets(n_windows)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.zeros(len(shingles), bool)
    is_first[find_run_starts(shingles)] = is_first[offsets[:-1][n_windows > 0]] = True
    return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def map_with_document_frequencies(
    docs: DataFrame, width: int, profile_fn: ProfileFunction, schema: str
) -> DataFrame:
    """Apply ``profile_fn`` to the distinct (doc_id, text) rows, passing their shingles' document frequencies.

    A shingle has the same frequency wherever it occurs. Key collisions overestimate it for about one
    shingle in ten thousand, but it is never underestimated. Partitioning depends only on the rows, so
    task retries are deterministic.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_partitions = max(
        total_bytes // DOC_PARTITION_BYTES + 1,
        get_shuffle_partitions(docs.sparkSession),
    )
    partitioned_df = (
        docs.withColumn(
            "home", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_partitions))
        )
        .repartition("home")
        .distinct()
    )

    def compute_keys(shingles: np.ndarray) -> np.ndarray:
        """Pack the bucket id (monotonic in the shingle hash) above the low 32 bits of each shingle."""
        return (
            (shingles >> _HALF) * np.uint64(n_partitions) >> _HALF << _HALF
            | shingles.astype(np.uint32)
        ).view(np.int64)

    def count_shingles(partition: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            build_shingle_sets(partition["text"].combine_chunks(), width)[0],
            return_counts=True,
        )
        keys = compute_keys(shingles)
        bucket_starts = find_run_starts(keys >> 32)
        partition_ids = np.full(len(bucket_starts), partition["home"][0].as_py())
        return _pack_counts(
            partition_ids,
            keys[bucket_starts] >> 32,
            keys,
            counts,
            np.append(bucket_starts, len(keys)),
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        keys, counts, offsets = _unpack_counts(bucket)
        codes = pd.factorize(keys)[0]
        totals = np.bincount(codes, counts)[codes]
        is_shared = totals > 1
        partition_ids = bucket["home"].to_numpy()
        bucket_ids = bucket["bucket"].to_numpy()
        return _pack_counts(
            partition_ids,
            bucket_ids,
            keys[is_shared],
            totals[is_shared],
            lengths_to_offsets(segment_sums(is_shared, offsets)),
        )

    def profile_partition(partition: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shingles, offsets = build_shingle_sets(
            partition["text"].combine_chunks(), width
        )
        keys, totals, bucket_offsets = _unpack_counts(shared_counts)
        keys = (
            np.repeat(shared_counts["bucket"].to_numpy(), np.diff(bucket_offsets)) << 32
            | keys
        )
        keys, first_indices = np.unique(keys, return_index=True)
        frequencies = np.append(totals[first_indices], 1)[
            pd.Index(keys).get_indexer(compute_keys(shingles))
        ]
        return profile_fn(partition["doc_id"], shingles, frequencies, offsets)

    shared_counts_df = (
        partitioned_df.groupBy("home")
        .applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_counts, _COUNTS_SCHEMA)
    )
    return (
        partitioned_df.groupBy("home")
        .cogroup(shared_counts_df.groupBy("home"))
        .applyInArrow(profile_partition, schema)
    )


def _pack_counts(
    partition_ids: np.ndarray,
    bucket_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
):
    counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
    columns = [
        partition_ids,
        bucket_ids,
        pack_binary(keys.astype(np.uint32), offsets),
        pack_binary(counts, offsets),
    ]
    return pa.table(columns, ["home", "bucket", "keys", "counts"]).filter(
        pa.array(np.diff(offsets) > 0)
    )


def _unpack_counts(
    packed_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, offsets = flat(packed_counts["keys"])
    return (
        keys.view(np.uint32),
        flat(packed_counts["counts"])[0].view(np.uint32),
        offsets // 4,
    )
