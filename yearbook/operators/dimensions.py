"""Build, join, enrich and maintain dimension tables.

No join in this module uses a broadcast hint. Dimensions grow with the data, so Spark chooses the join
strategy from their stored size; above the broadcast threshold it shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.operators.ranking import add_surrogate_key
from yearbook.operators.rows import (
    any_of,
    distinct_keys,
    distinct_combinations,
    filter_not_null,
    deduplicate_before_aggregate,
)
from yearbook.operators.skew import join_summary
from yearbook.operators.versions import greatest_per_key
from yearbook.schemas import INGESTED_AT_COL
from yearbook.sources.scratch import checkpoint

OnConflict = Literal["keep_all", "latest"]


def newest_members(df: DataFrame, natural: str, attributes: Sequence[str]) -> DataFrame:
    """Return the latest attributes for each non-null natural key, breaking ties by the greatest values."""
    # Deduplicating with a hash aggregate first leaves very few rows to sort when selecting the latest.
    deduplicated_df = deduplicate_before_aggregate(
        filter_not_null(df, natural), [natural, INGESTED_AT_COL, *attributes]
    )
    return greatest_per_key(
        deduplicated_df, [natural], [INGESTED_AT_COL, *attributes]
    ).drop(INGESTED_AT_COL)


def build_dimension(
    df: DataFrame,
    natural: str,
    attributes: Sequence[str],
    key: str,
    on_conflict: OnConflict = "keep_all",
) -> DataFrame:
    """Build a dimension from ``df``, with surrogate keys from 1 ordered by natural key and attributes.

    'keep_all' keeps every distinct combination, including nulls, so a renamed member appears twice
    and duplicates its fact rows in joins. 'latest' keeps one member per non-null natural key.
    """
    if on_conflict == "keep_all":
        members = distinct_combinations(df, [natural, *attributes])
    elif on_conflict == "latest":
        members = newest_members(df, natural, attributes)
    else:
        raise ValueError(
            f"on_conflict must be 'keep_all' or 'latest', not {on_conflict!r}"
        )
    return add_surrogate_key(members, [natural, *attributes], key)


def lookup_surrogate_key(
    df: DataFrame, dimension: DataFrame, natural: str, key: str
) -> DataFrame:
    """Replace a natural key with its surrogate key. Null or unmatched natural keys map to null."""
    return df.join(dimension.select(natural, key), natural, "left").drop(natural)


def lookup_surrogate_key_clustered(
    df: DataFrame, dimension: DataFrame, natural: str, key: str, num_salts: int
) -> DataFrame:
    """Like ``lookup_surrogate_key``, but also cluster rows by member, in one shuffle for any dimension size.

    Each member's rows are salted across ``num_salts`` tasks by source partition ID, so duplicate rows are spread too.
    """
    salted_dimension = dimension.select(
        natural,
        key,
        F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("_lane"),
    )
    salted_df = df.withColumn("_lane", F.spark_partition_id() % num_salts)
    return salted_df.join(
        salted_dimension.hint("shuffle_hash"), [natural, "_lane"], "left"
    ).drop(natural, "_lane")


def star_join(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join the fact table to each of ``dimensions``, a mapping of join key to dimension table.

    The default inner join drops fact rows with a null or unmatched key; 'left' keeps them.
    """
    for key, dimension in dimensions.items():
        fact = fact.join(dimension, key, how)
    return fact


def flag_key_exists(
    df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in ``parent``. Duplicate parent keys do not fan out rows."""
    parent_keys = distinct_keys(parent, parent_key).select(
        F.col(parent_key).alias(flag_col)
    )
    return join_summary(
        df, parent_keys, F.col(key) == F.col(flag_col), "left"
    ).withColumn(flag_col, F.col(flag_col).isNotNull())


def find_orphans(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows with a null or unmatched foreign key, adding a ``has_<key>`` flag for each key."""
    for key, parent in parents.items():
        child = flag_key_exists(child, key, parent, key, f"has_{key}")
    return child.filter(any_of(~F.col(f"has_{key}") for key in parents))


def fk_orphans(
    child: DataFrame, parents: Mapping[str, DataFrame], allow_null: bool = True
) -> DataFrame:
    """Return one row per child row and violated foreign key, using a single scan.

    Adds ``key_name``, ``key_value`` and ``problem``, which is 'orphan' for an unmatched key or 'null'
    for a null key. Null keys are only reported when ``allow_null`` is false.
    """

    def validate_key(key: str) -> Column:
        problem = F.when(F.col(key).isNull(), None if allow_null else "null").when(
            ~F.col(f"has_{key}"), "orphan"
        )
        return F.struct(
            F.lit(key).alias("key_name"),
            F.col(key).alias("key_value"),
            problem.alias("problem"),
        )

    checked_df = find_orphans(child, parents).select(
        *child.columns, F.inline(F.array(*map(validate_key, parents)))
    )
    return filter_not_null(checked_df, "problem")


def enrich_dimension(dimension: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Add the lookup table's columns and an ``is_listed`` flag without adding or dropping members.

    Raises ``ValueError`` if the lookup has duplicate join keys, since they would fan out members.
    """
    duplicate_keys = (
        filter_not_null(lookup, on)
        .groupBy(on)
        .count()
        .filter(F.col("count") > 1)
        .take(5)
    )
    if duplicate_keys:
        raise ValueError(
            f"the lookup repeats {on}: {[row[on] for row in duplicate_keys]}"
        )
    enriched_df = dimension.join(
        lookup.withColumn("is_listed", F.lit(True)), on, "left"
    )
    lookup_cols = [name for name in lookup.columns if name != on]
    return enriched_df.select(
        *dimension.columns,
        *lookup_cols,
        F.col("is_listed").isNotNull().alias("is_listed"),
    )


def dimension_drift(
    old: DataFrame, new: DataFrame, natural: str, key: str, name: str
) -> DataFrame:
    """Compare two versions of a dimension by natural key.

    ``change`` is 'added', 'removed', 'renamed' or 'same'; a surrogate key change alone counts as 'same'.
    Duplicate natural keys within a version resolve to the row with the greatest surrogate key and name.
    """

    def select_members(dimension: DataFrame, side: str) -> DataFrame:
        return greatest_per_key(
            filter_not_null(dimension, natural), [natural], [key, name]
        ).select(
            natural,
            F.col(key).cast("bigint").alias(f"{side}_id"),
            F.col(name).alias(f"{side}_name"),
        )

    change_type = (
        F.when(F.col("old_id").isNull(), "added")
        .when(F.col("new_id").isNull(), "removed")
        .when(F.col("old_name").eqNullSafe(F.col("new_name")), "same")
        .otherwise("renamed")
    )
    joined_df = select_members(old, "old").join(
        select_members(new, "new"), natural, "full"
    )
    return joined_df.select(
        natural, change_type.alias("change"), "old_id", "new_id", "old_name", "new_name"
    )


def merge_dimension(
    target: DataFrame, source: DataFrame, natural: str, key: str, name: str
) -> DataFrame:
    """Upsert ``source``, which has one row per natural key, into ``target``, preserving surrogate keys.

    An existing member keeps its lowest surrogate key; on a collision, the lowest natural key keeps it.
    The other colliding members and all new members get keys above the current maximum. Nothing is
    deleted. Adds ``in_source`` and an ``action`` of 'kept' or 'assigned'. The result has no lineage
    to ``target``, so it can safely overwrite it.
    """
    existing_members = (
        filter_not_null(target, natural)
        .groupBy(natural)
        .agg(F.min(key).alias(key), F.max(name).alias("_stored_name"))
    )
    retained_keys = existing_members.groupBy(key).agg(F.min(natural).alias(natural))
    in_source = F.col("in_source").isNotNull()
    merged_df = checkpoint(
        existing_members.drop(key)
        .join(retained_keys, natural, "left")
        .join(
            source.select(natural, name, F.lit(True).alias("in_source")),
            natural,
            "full",
        )
        .select(
            key,
            natural,
            F.when(in_source, F.col(name)).otherwise(F.col("_stored_name")).alias(name),
            in_source.alias("in_source"),
        )
    )
    max_key = target.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    unassigned_df = merged_df.filter(F.col(key).isNull()).drop(key)
    assigned_df = add_surrogate_key(
        unassigned_df, [natural], key, start=max_key + 1, data_type="bigint"
    )
    retained_df = filter_not_null(merged_df, key).withColumn("action", F.lit("kept"))
    return retained_df.unionByName(assigned_df.withColumn("action", F.lit("assigned")))
