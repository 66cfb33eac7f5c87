"""Atomically switch a set of tables to a new release.

The catalog has no multi-table transactions, so each public name is a view over a backing table partitioned
by release. A pointer view, ``current_release``, selects the release that those views expose, and updating
it switches them all at once. Spark resolves the pointer once per statement and folds it into a partition
filter, so a query reads one consistent release and prunes the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from yearbook.schemas import to_ddl
from yearbook.session import run_concurrently
from yearbook.sources.catalog import (
    describe_table,
    merge_new_columns,
    quote_sql_literal,
)
from yearbook.sources.paths import qualify_path

RELEASE_POINTER = "current_release"


class ReleasedTable(NamedTuple):
    """A table in a release: its schema, and its ``folders`` under ``root`` keyed by integer partition value.

    The ``partition`` column is exposed to readers only if it is listed in ``fields``.
    """

    fields: Mapping[str, str]
    root: str
    folders: Mapping[int | None, str]
    partition: str = "_part"


def register_release(
    spark: SparkSession,
    database: str,
    release: str,
    tables: Mapping[str, ReleasedTable],
) -> None:
    """Register a release's partitions in the catalog without exposing them to readers. Idempotent.

    Raises ``ValueError`` if one of the names already belongs to a table rather than a view.
    """

    def register_table(name: str, table: ReleasedTable) -> None:
        if (
            spark.catalog.tableExists(name)
            and describe_table(spark, name)["type"] != "VIEW"
        ):
            raise ValueError(
                f"{name} is a plain table; drop it, or publish into another database"
            )
        if spark.catalog.tableExists(f"{name}_releases"):
            merge_new_columns(
                spark, f"{name}_releases", StructType.fromDDL(to_ddl(table.fields))
            )
        else:
            columns = to_ddl(
                {**table.fields, "_release": "string", table.partition: "int"}
            )
            spark.sql(
                f"CREATE TABLE {name}_releases ({columns}) USING parquet PARTITIONED BY (_release, {table.partition}) "
                f"LOCATION {quote_sql_literal(f'{database_location}/{name}')}"
            )
        root = qualify_path(spark, table.root)
        partition_specs = " ".join(
            f"PARTITION (_release = {quote_sql_literal(release)}, {table.partition} = {'null' if value is None else value}) "
            f"LOCATION {quote_sql_literal(f'{root}/{partition_dir}')}"
            for value, partition_dir in table.folders.items()
        )
        if partition_specs:
            spark.sql(
                f"ALTER TABLE {name}_releases ADD IF NOT EXISTS {partition_specs}"
            )

    database_location = spark.catalog.getDatabase(database).locationUri
    run_concurrently(
        spark,
        *(
            partial(register_table, f"{database}.{name}", table)
            for name, table in tables.items()
        ),
    )


def switch_release(
    spark: SparkSession,
    database: str,
    release: str,
    tables: Mapping[str, ReleasedTable],
) -> None:
    """Point the views at a registered release. Queries that are already planned keep their original release."""

    def publish_view(name: str, table: ReleasedTable) -> None:
        columns = ", ".join(f"`{column}`" for column in table.fields)
        release_query = f"SELECT release FROM {database}.{RELEASE_POINTER}"
        _create_or_alter_view(
            spark,
            name,
            f"SELECT {columns} FROM {name}_releases WHERE _release = ({release_query})",
        )

    _create_or_alter_view(
        spark,
        f"{database}.{RELEASE_POINTER}",
        f"SELECT {quote_sql_literal(release)} AS release",
    )
    # Only needed for the first release or after a schema change.
    run_concurrently(
        spark,
        *(
            partial(publish_view, f"{database}.{name}", table)
            for name, table in tables.items()
        ),
    )


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    # CREATE OR REPLACE is not atomic: the view would briefly be missing.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )
