"""Helpers for passing untruncated texts to NumPy code in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.scalars import as_column

# Vectorized code allocates dozens of bytes per byte of text, so the slice size bounds worker memory.
SLICE_BYTES = 2 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices, unless the session already configures a limit.

    Spark's default 64 MB batches are buffered off-heap in both the JVM and Python, with no benefit here.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def sanitize_text(column: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(as_column(column)), F.lit(""))


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to non-null strings or binaries, batched by ``iter_slices``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return F.arrow_udf(apply, result_type)


def iter_slices(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` bytes. An oversized value is never split."""
    sizes = pc.binary_length(values).to_numpy()
    boundaries = np.append(
        find_run_starts(lengths_to_offsets(sizes)[:-1] // target_bytes), len(values)
    )
    for start, stop in zip(boundaries, boundaries[1:]):
        yield values[start:stop]


def flat(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings or binaries into a contiguous byte array and its value offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one value per segment of ``items``, as delimited by ``offsets``."""
    byte_offsets = (offsets * items.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(items)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. The offsets must cover the whole array; empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    counts = segment_sums(
        non_empty.to_numpy(zero_copy_only=False),
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
    )
    return words.dictionary_encode().filter(non_empty), lengths_to_offsets(counts)


def stack_features(features: list[np.ndarray]) -> pa.Array:
    """Stack per-feature arrays into one list of doubles per text."""
    matrix = np.column_stack(features).astype(np.float64)
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(features), dtype=np.int32), matrix.ravel()
    )


def count_bytes(data: np.ndarray, offsets: np.ndarray, chars: str) -> np.ndarray:
    """Count the bytes in each text that match any of the ASCII characters in ``chars``."""
    is_match = np.zeros(256, bool)
    is_match[list(chars.encode("ascii"))] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_match[data]), offsets))
