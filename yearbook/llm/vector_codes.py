"""Product quantization in exact integer arithmetic, compressing vectors to one byte per subvector (part).

Components are scaled and floored, after which a dimension has only a few hundred distinct values
regardless of the number of vectors. Each dimension of a batch is therefore dictionary-encoded, and the squared
difference between every distinct value and every centroid is precomputed in a lookup table. Subvector
distances then cost one table lookup and one addition per dimension.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.scalars import is_finite
from yearbook.llm.batches import pack_binary
from yearbook.llm.columns import with_struct_fields
from yearbook.sources.paths import read_text_file, create_file_atomically

# Process vectors in slices of about this many components or distances to bound worker memory.
SLICE_NUMBERS = 1 << 18


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.forall(vector, is_finite).eqNullSafe(True)


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids: ``entries`` has shape (subvectors, centroids, width), in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Hash the comma-separated decimal entries, to identify which codebooks produced a set of codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame, vector: str = "embedding") -> DataFrame:
        """Add ``code`` (one byte per subvector, the index of its nearest centroid) and the total squared ``error``.

        Ties go to the lower index. Both columns are null if the vector is invalid or exceeds the fitted dimension,
        or if the codebooks are empty. Duplicate rows are preserved, and empty input returns no rows. Other columns
        pass through; existing columns with an output column's name are overwritten. Requires no shuffle.
        """

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for subvectors in self._slices(batch):
                    codes, errors = self._nearest(subvectors)
                    offsets = np.arange(len(codes) + 1) * codes.shape[1]
                    yield pa.StructArray.from_arrays(
                        [pack_binary(codes.ravel(), offsets), errors], ["code", "error"]
                    )

        parts, n_centroids, width = self.entries.shape
        result_schema = "struct<code: binary, error: bigint>"
        is_encodable = is_valid_vector(vector) & (F.size(vector) <= parts * width)
        encoded = (
            F.arrow_udf(encode_batches, result_schema)(
                F.when(is_encodable, F.col(vector))
            )
            if n_centroids
            else F.lit(None).cast(result_schema)
        )
        return with_struct_fields(
            vectors, F.when(is_encodable, encoded), "code", "error"
        )

    def decode(self, encoded_df: DataFrame, code: str = "code") -> DataFrame:
        """Add ``decoded``, the vector reconstructed from each code, or null if the code is null."""
        parts, _, width = self.entries.shape

        def decode_batch(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            ).reshape(-1, parts)
            end_offsets = (
                np.cumsum(codes.is_valid().to_numpy(zero_copy_only=False))
                * parts
                * width
            )
            components = self.entries[np.arange(parts), indices].ravel() / self.scale
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets).astype(np.int32),
                components,
                mask=codes.is_null(),
            )

        return encoded_df.withColumn(
            "decoded", F.arrow_udf(decode_batch, "array<double>")(code)
        )

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Run one k-means iteration, moving each centroid to the floored mean of its assigned subvectors.

        Centroids of empty clusters are unchanged. ``vectors`` must have a single column of valid vectors.
        Each task emits one partial sum per centroid component, so large clusters cause no skew and the
        data collected to the driver is bounded by the codebook size.
        """
        parts, n_centroids, width = self.entries.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.entries.size, np.int64)
            cluster_sizes = np.zeros(parts * n_centroids, np.int64)
            for batch in batches:
                for subvectors in self._slices(batch.column(0)):
                    assignments = (
                        np.arange(parts) * n_centroids + self._nearest(subvectors)[0]
                    ).ravel()
                    cluster_sizes += np.bincount(
                        assignments, minlength=len(cluster_sizes)
                    )
                    np.add.at(
                        totals,
                        (assignments[:, None] * width + np.arange(width)).ravel(),
                        subvectors.ravel(),
                    )
            used_slots = np.flatnonzero(np.repeat(cluster_sizes, width))
            yield pa.record_batch(
                [used_slots, totals[used_slots], cluster_sizes[used_slots // width]],
                ["slot", "total", "members"],
            )

        partial_sums_df = vectors.mapInArrow(
            compute_partial_sums, "slot bigint, total bigint, members bigint"
        )
        slots, totals, cluster_sizes = (
            column.to_numpy()
            for column in partial_sums_df.groupBy("slot")
            .sum("total", "members")
            .toArrow()
        )
        entries = self.entries.copy()
        entries.flat[slots] = totals // cluster_sizes
        return replace(self, entries=entries)

    def _slices(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        parts, n_centroids, width = self.entries.shape
        rows_per_slice = SLICE_NUMBERS // max(parts * width, n_centroids) + 1
        for start in range(0, len(vectors), rows_per_slice):
            yield _to_fixed_point(
                vectors[start : start + rows_per_slice], parts, width, self.scale
            )

    def _nearest(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index for each subvector and the total squared error for each vector."""
        parts, n_centroids, width = self.entries.shape
        codes = np.empty((len(subvectors), parts), np.uint8)
        errors = np.zeros(len(subvectors), np.int64)
        for part in range(parts):
            distances = np.zeros((len(subvectors), n_centroids), np.int64)
            for dim in range(width):
                value_indices, unique_values = pd.factorize(subvectors[:, part, dim])
                squared_diffs = (
                    unique_values[:, None] - self.entries[part, :, dim]
                ) ** 2
                distances += squared_diffs[value_indices]
            codes[:, part] = distances.argmin(axis=1)
            errors += distances[np.arange(len(subvectors)), codes[:, part]]
        return codes, errors


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Fit one codebook per subvector with k-means over all vectors, initialized from those with the smallest ids.

    Each component x is quantized to floor(scale * x). Components are clipped so that errors cannot overflow
    64 bits; the limit is about 740,000 for 64 dimensions at the default scale.

    Vectors that are null or contain a null or non-finite component are excluded. Shorter vectors, including empty
    ones, are zero-padded to the maximum length, rounded up to a multiple of ``parts``. Null ids sort last,
    ties on id are broken by vector, and duplicate rows are all counted. With fewer vectors than ``entries`` the
    codebooks have fewer centroids, and empty input yields empty codebooks. Other columns are ignored.
    """
    if min(parts, scale) < 1 or rounds < 0 or not 1 <= entries <= 256:
        raise ValueError(
            "parts and scale must be positive, rounds not negative, and entries from 1 to 256"
        )
    valid_df = vectors.select(
        F.col(vec_id).alias("id"), F.col(vector).alias("vector")
    ).where(is_valid_vector("vector"))
    width = math.ceil((valid_df.agg(F.max(F.size("vector"))).first()[0] or 0) / parts)
    initial_centroids = (
        valid_df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = Codebooks(
        _to_fixed_point(initial_centroids, parts, width, scale).swapaxes(0, 1), scale
    )
    for _ in range(rounds if width else 0):
        codebooks = codebooks.refined(valid_df.select("vector"))
    return codebooks


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write codebooks to a JSON file. Raises ``FileExistsError`` if it exists, as overwriting would invalidate existing codes."""
    entries = codebooks.entries
    payload = {
        "scale": codebooks.scale,
        "shape": entries.shape,
        "entries": entries.ravel().tolist(),
    }
    create_file_atomically(spark, path, json.dumps(payload))


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by ``save_codebooks``, so a later job can decode existing codes or encode new vectors."""
    payload = json.loads(read_text_file(spark, path))
    return Codebooks(
        np.array(payload["entries"], np.int64).reshape(payload["shape"]),
        payload["scale"],
    )


def _to_fixed_point(
    vectors: pa.Array, parts: int, width: int, scale: int
) -> np.ndarray:
    """Convert vectors to a zero-padded fixed-point array of shape (vectors, parts, width)."""
    limit = math.isqrt(np.iinfo(np.int64).max // max(parts * width, 1)) // 2
    components = np.clip(vectors.flatten().to_numpy().astype(np.float64), -limit, limit)
    is_present = (
        np.arange(parts * width)
        < pc.list_value_length(vectors).fill_null(0).to_numpy()[:, None]
    )
    fixed_point = np.zeros(is_present.shape, np.int64)
    fixed_point[is_present] = np.clip(np.floor(scale * components), -limit, limit)
    return fixed_point.reshape(len(vectors), parts, width)
