"""Mixes sources to target weights by drawing each document's number of copies from a Poisson distribution."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import sanitize_text
from yearbook.llm.columns import unpack_row, pack_row
from yearbook.session import get_shuffle_partitions
from yearbook.sources.scratch import create_local_df, staged

# Upper bound on the expected number of copies of a document generated by one task.
_COPIES_PER_SALT = 64
# Counts more than this many standard deviations from the mean have negligible probability at double precision.
_POISSON_TAIL_CUTOFF = 12


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Upsample and downsample documents so that each source's expected share of characters matches its target.

    See ``compute_repetition_rates`` for the targets. A document's copy count is the inverse Poisson CDF, at its
    source's rate, of a hash of its id, its text and the seed, so it is deterministic across reruns and task
    retries. Copies are numbered from 0 in ``copy_index``. The result is globally sorted by ``shuffle_key``,
    a per-copy hash that spreads a skewed source and its copies evenly across partitions.

    A null source is treated as a separate source, and a null or empty text counts as one character. Rows with
    the same id and text get the same count. Other columns pass through; any with the name of an output column
    is overwritten. Empty input returns no rows.
    """
    spark = docs.sparkSession
    rates = compute_repetition_rates(
        docs, weights, exponent=exponent, epochs=epochs, source=source, text=text
    )
    cdf_tables = staged(
        rates.select("source", "rate", *_build_poisson_cdf(F.col("rate")))
    )
    doc_hash = F.xxhash64(F.lit(seed), doc_id, text)
    rows = docs.select(
        pack_row(), F.col(source).alias("of"), doc_hash.alias("identity")
    )

    def sample_copy_counts(source_cdfs: DataFrame) -> DataFrame:
        uniform_draw = _hash_to_uniform(F.col("identity"))
        count = F.col("least") + F.size(
            F.filter("cumulative", lambda probability: probability <= uniform_draw)
        )
        return rows.join(source_cdfs, F.col("of").eqNullSafe(F.col("source"))).select(
            "row", "identity", count.alias("n")
        )

    # Salt high-rate sources: otherwise the few tasks that read a small, heavily weighted source generate all its copies.
    # Adaptive query execution prunes this branch when there is no such source.
    salted = sample_copy_counts(cdf_tables.filter(F.col("rate") > _COPIES_PER_SALT))
    salted = salted.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("n"), F.lit(_COPIES_PER_SALT)))
    )
    salted = salted.repartition(get_shuffle_partitions(spark), "identity", "first")
    salted = salted.withColumn(
        "n", F.least(F.col("n"), F.col("first") + _COPIES_PER_SALT)
    )
    unsalted = sample_copy_counts(
        cdf_tables.filter(F.col("rate") <= _COPIES_PER_SALT)
    ).withColumn("first", F.lit(0))

    copy_indices = F.when(
        F.col("first") < F.col("n"), F.sequence("first", F.col("n") - 1)
    )
    copies = unsalted.unionByName(salted).select(
        "row", "identity", F.explode(copy_indices).alias("copy_index")
    )
    keyed = copies.select(
        "row",
        "copy_index",
        _hash_to_uniform(F.xxhash64("identity", "copy_index")).alias("shuffle_key"),
    )
    # The keys are uniform, so equal-width range partitions are balanced without a sampling pass.
    num_partitions = get_shuffle_partitions(spark)
    shuffled = keyed.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    )
    return unpack_row(
        shuffled.sortWithinPartitions("shuffle_key"), "copy_index", "shuffle_key"
    )


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each ``source`` with its ``characters``, target ``share`` and the mean repetition ``rate`` to reach it.

    Shares are ``weights`` normalized over the sources present; unlisted sources get a share of zero. Without
    weights, shares are proportional to each source's character count raised to ``exponent``, so values below 1
    favour small sources. The expected size of the mix is ``epochs`` times the character count of the input.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    doc_length = F.greatest(F.length(sanitize_text(text)), F.lit(1))
    source_sizes = staged(
        docs.groupBy(F.col(source).alias("source")).agg(
            F.sum(doc_length).alias("characters")
        )
    )
    if weights is None:
        weighted = source_sizes.withColumn(
            "weight", F.pow("characters", F.lit(exponent))
        )
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        target_weights = create_local_df(
            docs.sparkSession, weight_rows, {"name": "string", "weight": "double"}
        )
        weighted = source_sizes.join(
            target_weights,
            F.col("source").cast("string").eqNullSafe(F.col("name")),
            "left",
        )
    total_weight, total_characters = weighted.agg(
        F.sum("weight"), F.sum("characters")
    ).first()
    share = F.coalesce(
        F.try_divide("weight", F.lit(total_weight).cast("double")), F.lit(0.0)
    )
    rate = share * (epochs * (total_characters or 0)) / F.col("characters")
    return weighted.select(
        "source", "characters", share.alias("share"), rate.alias("rate")
    )


def _build_poisson_cdf(rate: Column) -> tuple[Column, Column]:
    """Build a truncated Poisson CDF: the minimum count (``least``) and the ``cumulative`` probabilities from it."""
    half_width = _POISSON_TAIL_CUTOFF * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0)).cast("int")

    def accumulate_mass(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * rate / count
        totals = F.array_append(acc["totals"], F.element_at(acc["totals"], -1) + mass)
        return F.struct(mass.alias("mass"), totals.alias("totals"))

    # Probability masses are relative to that of the minimum count, which avoids overflow and underflow at any rate.
    cdf = F.aggregate(
        F.sequence(min_count + 1, F.ceil(rate + half_width).cast("int")),
        F.struct(F.lit(1.0).alias("mass"), F.array(F.lit(1.0)).alias("totals")).cast(
            "struct<mass: double, totals: array<double>>"
        ),
        accumulate_mass,
        lambda acc: F.transform(
            acc["totals"], lambda total: total / F.element_at(acc["totals"], -1)
        ),
    )
    return min_count.alias("least"), cdf.alias("cumulative")


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)
