"""Incrementally load records into the published star schema, preserving existing surrogate keys and fact ids."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.scalars import decade, row_uuid
from yearbook.operators.checks import check_unique, run_quality_gate, run_suite
from yearbook.operators.dimensions import (
    lookup_surrogate_key,
    newest_members,
    find_orphans,
)
from yearbook.operators.ranking import add_surrogate_key
from yearbook.operators.rows import any_of, filter_not_null
from yearbook.operators.skew import reduce_by_group
from yearbook.operators.versions import greatest_per_key
from yearbook.plans.gates import gold_suite
from yearbook.plans.gold import (
    FACT_ORDER,
    GOLD_NAMES,
    NATURAL_KEYS,
    SERIES_KEYS,
    StarSchema,
    Writer,
    write_star,
)
from yearbook.plans.publication import FACT_COLUMNS, Publication, PublishedStar
from yearbook.plans.silver import (
    get_rejected_records,
    get_valid_observations,
    with_natural_key_names,
)
from yearbook.schemas import INGESTED_AT_COL
from yearbook.session import run_concurrently
from yearbook.sources.journal import retry_on_conflict
from yearbook.sources.parquet import append_new_rows, write_partitioned, write_table
from yearbook.sources.scratch import workspace

Stage = Callable[[DataFrame], DataFrame]


class _ExtendedDimension(NamedTuple):
    """A dimension deduplicated by natural key, with a mapping from existing to canonical (``kept``) surrogate keys."""

    members: DataFrame
    aliases: DataFrame


@retry_on_conflict
def load_star(
    published: PublishedStar,
    records: DataFrame,
    quarantine: str,
    write: Writer = write_table,
) -> bool:
    """Upsert raw records into the current publication and return whether a new one was published.

    Each surrogate key maps to its smallest natural key, and each natural key keeps its smallest surrogate
    key. New natural keys are numbered after the current maximum. Facts are deduplicated to one row per
    observation, with the smallest existing ``fact_id`` and the latest value. Invalid records are appended
    to the ``quarantine`` table unless already present, and orphaned facts are written to the new
    publication's ``unresolved`` table.

    After the first load, facts are partitioned by year. Later loads read only the partitions referenced
    by the records and rewrite only those that change, so reloading the same records writes nothing.
    A load becomes visible only after it passes validation, and a failed load leaves the published star
    unchanged. If another job publishes concurrently, the load is retried against that job's publication.
    """
    spark = records.sparkSession
    current = published.current()
    star = published.read(current)
    with workspace(spark) as stage:
        _, incoming = run_concurrently(
            spark,
            lambda: append_new_rows(stage(get_rejected_records(records)), quarantine),
            lambda: stage(
                with_natural_key_names(get_valid_observations(records)).withColumn(
                    "decade", decade("year")
                )
            ),
        )
        dim_tasks = (
            partial(_extend_dimension, table, key, incoming, stage)
            for key, table in star.dimensions.items()
        )
        extended_dims = dict(zip(NATURAL_KEYS, run_concurrently(spark, *dim_tasks)))
        for key, natural_key in NATURAL_KEYS.items():
            incoming = lookup_surrogate_key(
                incoming, extended_dims[key].members, natural_key, key
            )

        existing_facts = (
            star.fact.filter(F.col("year_id").isin(_distinct_year_keys(incoming)))
            if current.years
            else star.fact
        )
        merged = stage(
            _merge_fact_rows(
                existing_facts, incoming, extended_dims, has_new_member(star)
            )
        )
        year_keys_to_write = _distinct_year_keys(
            merged.filter("changed") if current.years else merged
        )
        if current.years and not year_keys_to_write:
            return False

        publication = Publication()
        output_dir = f"{published.root}/{publication.folder}"
        facts = merged.filter(F.col("year_id").isin(year_keys_to_write))
        new_star = StarSchema(
            facts.drop("changed"),
            *(dimension.members for dimension in extended_dims.values()),
        )
        write_star(
            new_star,
            output_dir,
            write=lambda table, path: (
                _write_facts_by_year if table is new_star.fact else write
            )(table, path),
        )
        key_mappings = {
            key: dimension.aliases for key, dimension in extended_dims.items()
        }
        write(
            find_orphans(existing_facts, key_mappings).select(*FACT_COLUMNS),
            f"{output_dir}/unresolved",
        )

    new_partitions = {
        str(key): f"{publication.folder}/{GOLD_NAMES.fact}/year_key={key}"
        for key in year_keys_to_write
    }
    _validate_star(published.read(replace(publication, years=new_partitions)))
    published.switch_to(
        replace(publication, years={**current.years, **new_partitions}),
        builds_on=current,
    )
    return True


def has_new_member(star: StarSchema) -> Column:
    """Return a predicate for facts with a key above its pre-load maximum in ``star``, which cannot match an existing fact."""
    max_key_tasks = (
        partial(_get_max_key, table, key) for key, table in star.dimensions.items()
    )
    max_keys = run_concurrently(star.fact.sparkSession, *max_key_tasks)
    return any_of(F.col(key) > max_key for key, max_key in zip(NATURAL_KEYS, max_keys))


def _get_max_key(dimension: DataFrame, key: str) -> int:
    return dimension.agg(
        F.coalesce(F.max(F.col(key).cast("bigint")), F.lit(0))
    ).first()[0]


def _extend_dimension(
    dimension: DataFrame, key: str, incoming: DataFrame, stage: Stage
) -> _ExtendedDimension:
    natural_key = NATURAL_KEYS[key]
    attributes = [name for name in dimension.columns if name not in (key, natural_key)]
    dimension = dimension.withColumn(key, F.col(key).cast("bigint"))
    key_pairs = (
        filter_not_null(dimension, key, natural_key)
        .groupBy(key)
        .agg(F.min(natural_key).alias(natural_key))
    )
    key_mapping = stage(
        key_pairs.join(
            key_pairs.groupBy(natural_key).agg(F.min(key).alias("kept")), natural_key
        )
    )
    canonical_rows = dimension.join(
        key_mapping.filter(F.col(key) == F.col("kept")), [key, natural_key], "left_semi"
    )
    unmatched = newest_members(incoming, natural_key, attributes).join(
        key_mapping, natural_key, "left_anti"
    )
    new_members = add_surrogate_key(
        unmatched,
        [natural_key],
        key,
        start=_get_max_key(dimension, key) + 1,
        data_type="bigint",
    )
    members = greatest_per_key(
        canonical_rows, [key, natural_key], attributes
    ).unionByName(new_members)
    return _ExtendedDimension(stage(members), key_mapping.select(key, "kept"))


def _merge_fact_rows(
    existing: DataFrame,
    incoming: DataFrame,
    extended_dims: dict[str, _ExtendedDimension],
    is_new: Column,
) -> DataFrame:
    """Merge facts into one row per observation, with its existing ``fact_id`` (if any) and a ``changed`` flag.

    ``incoming`` is already deduplicated by observation, so rows matching ``is_new`` skip the shuffle.
    """
    for key, dimension in extended_dims.items():
        existing = (
            existing.join(dimension.aliases, key)
            .withColumn(key, F.col("kept"))
            .drop("kept")
        )
    version = F.struct(INGESTED_AT_COL, "value")
    incoming = incoming.select(*NATURAL_KEYS, version.alias("version"))
    combined = existing.select(
        *NATURAL_KEYS, "fact_id", version.alias("version"), version.alias("stored")
    ).unionByName(incoming.filter(~is_new), allowMissingColumns=True)
    agg_exprs = (
        F.min("fact_id").alias("fact_id"),
        F.max("version").alias("version"),
        F.max("stored").alias("stored"),
    )
    deduplicated = reduce_by_group(
        combined, SERIES_KEYS, lambda df: df.groupBy(*NATURAL_KEYS).agg(*agg_exprs)
    )
    merged = deduplicated.unionByName(incoming.filter(is_new), allowMissingColumns=True)
    is_changed = ~F.col("version").eqNullSafe(F.col("stored"))
    return merged.select(
        *NATURAL_KEYS,
        "version.value",
        f"version.{INGESTED_AT_COL}",
        "fact_id",
        is_changed.alias("changed"),
    )


def _distinct_year_keys(facts: DataFrame) -> list[int]:
    """Collect the distinct year keys. There is only one per year, so the result fits on the driver."""
    return [row.year_id for row in facts.select("year_id").distinct().collect()]


def _write_facts_by_year(facts: DataFrame, path: str) -> int:
    def sort_and_fill_ids(df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions("year_key", *FACT_ORDER)
        return sorted_df.withColumn("fact_id", F.coalesce("fact_id", row_uuid()))

    keyed_facts = facts.withColumn("year_key", F.col("year_id"))
    return write_partitioned(
        keyed_facts,
        path,
        "year_key",
        "none",
        sort_and_fill_ids,
        lookup=SERIES_KEYS,
        compression="zstd",
    )


def _validate_star(star: StarSchema) -> None:
    """Run the gold checks except ``not_empty``, plus uniqueness checks on natural keys, observations and fact ids."""
    unique_checks = [check_unique(*NATURAL_KEYS, name="observation_unique")]
    # Distinct hashes imply distinct ids, so only shuffle the long ids if a duplicate hash is found.
    if (
        not star.fact.groupBy(F.xxhash64("fact_id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        unique_checks.insert(0, check_unique("fact_id"))
    dimension_reports = (
        run_suite(dimension, name, [check_unique(natural_key, name="code_unique")])
        for name, dimension, natural_key in zip(
            GOLD_NAMES[1:], star[1:], NATURAL_KEYS.values()
        )
    )
    key_report = gold_suite(star, allow_null=False).filter(
        F.col("check_name") != "not_empty"
    )
    run_quality_gate(
        key_report,
        run_suite(star.fact, GOLD_NAMES.fact, unique_checks),
        *dimension_reports,
    )
