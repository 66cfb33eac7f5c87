"""Counting quotient filters for finding duplicate fingerprints in a table.

Filters are built in bulk, using the layout of Pandey et al., "A General-Purpose Counting Filter" (2017).
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

_MAX_LOAD_FACTOR = 0.9
_MIN_REMAINDER_BITS = 2
_HEADER_FORMAT = "<BBQ"
_SHARD_SCHEMA = "shard bigint, origin bigint, filter binary"


@dataclass(frozen=True)
class QuotientFilter:
    """An exact multiset of ``bits``-bit fingerprints.

    A fingerprint's high bits (the quotient) select a slot, and only the remainder is stored. Remainders
    with the same quotient form a sorted run starting at that slot or the next free one; the n-th
    ``occupied`` quotient corresponds to the n-th flag in ``run_ends``. A repeated remainder is followed
    by slots flagged in ``counters``, which encode the number of additional occurrences, so even a hot
    fingerprint takes only a few slots.
    """

    bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build a minimally sized filter from distinct, ascending fingerprints and their counts."""
        extra_counts = counts.astype(np.uint64) - np.uint64(1)
        quotient_bits = math.ceil(
            math.log2(
                (len(extra_counts) + np.count_nonzero(extra_counts) + 1)
                / _MAX_LOAD_FACTOR
            )
        )
        remainder_bits = max(bits - quotient_bits, _MIN_REMAINDER_BITS)
        shift = np.uint64(remainder_bits)
        mask = np.uint64((1 << remainder_bits) - 1)
        shifted_counts = []
        while extra_counts.any():
            shifted_counts.append(extra_counts)
            extra_counts = extra_counts >> shift
        widths = sum(
            (shifted > 0 for shifted in shifted_counts), np.ones(len(counts), np.int64)
        )
        quotients = (fingerprints >> shift).astype(np.int64)
        offsets = lengths_to_offsets(widths)[:-1]
        positions = np.maximum.accumulate(quotients - offsets) + offsets

        occupied = np.zeros(1 << bits - remainder_bits, bool)
        n_slots = max(len(occupied), int((positions + widths).max(initial=0)))
        run_ends = np.zeros(n_slots, bool)
        counters = np.zeros(n_slots, bool)
        slots = np.zeros(n_slots, np.uint64)
        occupied[quotients] = True
        run_ends[(positions + widths - 1)[np.diff(quotients, append=-1) != 0]] = True
        slots[positions] = fingerprints & mask
        for digit_offset, shifted in enumerate(shifted_counts, 1):
            counter_indices = positions[shifted > 0] + digit_offset
            slots[counter_indices], counters[counter_indices] = (
                shifted[shifted > 0] & mask,
                True,
            )
        return cls(bits, remainder_bits, occupied, run_ends, counters, slots)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, which is also slot order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        stops = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, stops)[:-1])
        used_slots = concat_ranges(starts, stops - starts)
        values = self.slots[used_slots]
        is_counter = self.counters[used_slots]
        remainder_indices = np.flatnonzero(~is_counter)
        counter_indices = np.flatnonzero(is_counter)
        high_bits = np.repeat(quotients, stops - starts)[remainder_indices].astype(
            np.uint64
        ) << np.uint64(self.remainder_bits)
        counts = np.ones(len(remainder_indices), np.uint64)
        entry_indices = np.searchsorted(remainder_indices, counter_indices) - 1
        shifts = (
            counter_indices - remainder_indices[entry_indices] - 1
        ) * self.remainder_bits
        np.add.at(
            counts, entry_indices, values[counter_indices] << shifts.astype(np.uint64)
        )
        return high_bits | values[remainder_indices], counts

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge one or more filters of any size, summing counts. Entries are sorted, so this is a k-way merge."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        run_starts = find_run_starts(fingerprints[order])
        return cls.of(
            fingerprints[order[run_starts]],
            np.add.reduceat(counts[order], run_starts),
            filters[0].bits,
        )

    def split(self, prefix_bits: int) -> Iterator[tuple[int, QuotientFilter]]:
        """Partition by the leading ``prefix_bits`` bits, yielding each distinct prefix and a filter of its suffixes."""
        fingerprints, counts = self.entries()
        suffix_bits = self.bits - prefix_bits
        prefixes = fingerprints >> np.uint64(suffix_bits)
        boundaries = np.append(find_run_starts(prefixes), len(prefixes))
        for start, stop in zip(boundaries, boundaries[1:]):
            suffixes = fingerprints[start:stop] & np.uint64((1 << suffix_bits) - 1)
            yield int(prefixes[start]), self.of(
                suffixes, counts[start:stop], suffix_bits
            )

    def to_bytes(self) -> bytes:
        remainders = np.unpackbits(self.slots.astype(">u8").view(np.uint8)).reshape(
            -1, 64
        )[:, -self.remainder_bits :]
        fields = np.concatenate(
            [self.occupied, self.run_ends, self.counters, remainders.ravel()]
        )
        return (
            struct.pack(_HEADER_FORMAT, self.bits, self.remainder_bits, len(self.slots))
            + np.packbits(fields).tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        bits, remainder_bits, n_slots = struct.unpack_from(_HEADER_FORMAT, data)
        fields = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        ).view(bool)
        lengths = [
            1 << bits - remainder_bits,
            n_slots,
            n_slots,
            n_slots * remainder_bits,
        ]
        *flags, remainders, _ = np.split(fields, np.cumsum(lengths))
        padded = np.pad(
            remainders.reshape(n_slots, -1), ((0, 0), (64 - remainder_bits, 0))
        )
        return cls(
            bits,
            remainder_bits,
            *flags,
            np.packbits(padded).view(">u8").astype(np.uint64),
        )


def find_duplicate_fingerprints(
    df: DataFrame, bits: int = 64, fan_bits: int = 6
) -> DataFrame:
    """Return the values that occur more than once in the materialised, non-null ``fingerprint`` column.

    Each partition builds a filter. Every round shards the filters ``2 ** fan_bits`` ways on their next
    bits and merges that many origins (source partitions) into one, until a single origin remains. A task
    therefore holds at most about one partition of data, and a hot fingerprint is one entry per filter.
    """
    n_rounds = max(
        1, math.ceil(math.log2(max(df.rdd.getNumPartitions(), 1)) / fan_bits)
    )

    def split_into_shards(shard: int, origin: int, qf: QuotientFilter) -> pa.Table:
        prefix_bits = min(fan_bits, qf.bits - _MIN_REMAINDER_BITS)
        prefixes, subfilters = zip(*qf.split(prefix_bits))
        return pa.table(
            {
                "shard": [shard << prefix_bits | prefix for prefix in prefixes],
                "origin": [origin >> fan_bits] * len(subfilters),
                "filter": [subfilter.to_bytes() for subfilter in subfilters],
            }
        )

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = []
        for batch in filter(len, batches):
            origin = batch["origin"][0].as_py()
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            filters.append(
                QuotientFilter.of(*np.unique(values, return_counts=True), bits)
            )
        if filters:
            yield from split_into_shards(
                0, origin, QuotientFilter.merged(filters)
            ).to_batches()

    def merge_filters(group: pa.Table) -> QuotientFilter:
        return QuotientFilter.merged(
            map(QuotientFilter.from_bytes, group["filter"].to_pylist())
        )

    def merge_and_reshard(key: tuple, group: pa.Table) -> pa.Table:
        return split_into_shards(key[0].as_py(), key[1].as_py(), merge_filters(group))

    def merge_and_emit_duplicates(key: tuple, group: pa.Table) -> pa.Table:
        qf = merge_filters(group)
        suffixes, counts = qf.entries()
        return pa.table(
            {
                "fingerprint": (
                    suffixes[counts > 1] | np.uint64(key[0].as_py() << qf.bits)
                ).view(np.int64)
            }
        )

    shards_df = df.select(
        "fingerprint", F.spark_partition_id().alias("origin")
    ).mapInArrow(build_partition_filters, _SHARD_SCHEMA)
    for _ in range(n_rounds - 1):
        shards_df = shards_df.groupBy("shard", "origin").applyInArrow(
            merge_and_reshard, _SHARD_SCHEMA
        )
    return shards_df.groupBy("shard").applyInArrow(
        merge_and_emit_duplicates, "fingerprint bigint"
    )
