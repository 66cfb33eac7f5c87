"""Input tables and the derived views shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.jsontext import encode_json
from yearbook.operators.rows import filter_not_null
from yearbook.plans import archive, merges, silver
from yearbook.plans.gold import StarSchema, StarTableNames
from yearbook.schemas import RECORD_FIELDS, INGESTED_AT_COL
from yearbook.session import apply_defaults
from yearbook.sources.inputs import read_input
from yearbook.sources.raw import write_raw_snapshot
from yearbook.sources.scratch import new_scratch_path
from yearbook.sources.settings import (
    SourceSettings,
    get_configured_indicators,
    read_settings,
)

PUBLISHED_NAMES = StarTableNames(
    "published_facts", "published_countries", "published_indicators", "published_years"
)

# Session config key for the path of a table maintained by ``merges.merge_cells``. When it is set, analyses
# read that bucketed table instead of each sorting and shuffling the bronze records again.
CELLS_PATH_CONF = "spark.yearbook.cells"

FILE_GROUPS_PER_DAY = 32


class Tables:
    """Accessor for a directory of input tables. ``tables[name]`` reads a table unmodified.

    This is the entry point of every named query, so it also applies the library's session defaults.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = apply_defaults(spark)
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self._spark, self._data_dir, name)

    def typed(self) -> DataFrame:
        """Return all bronze records, flattened and with the year parsed."""
        return silver.flatten_and_cast_records(self["bronze_records"])

    def cleaned(self, *extra_cols: str) -> DataFrame:
        """Return the bronze records cleaned to the silver schema, retaining any ``extra_cols``."""
        return silver.clean_observations(self["bronze_records"], extra_cols)

    def cells(self) -> DataFrame:
        """Return the latest value, possibly null, for each country, indicator and year."""
        if cells_path := self._spark.conf.get(CELLS_PATH_CONF, None):
            return merges.read_cells(self._spark, cells_path).drop(INGESTED_AT_COL)
        return silver.get_latest_cells(self.typed())

    def values(self) -> DataFrame:
        """Return the cells with a non-null value."""
        return filter_not_null(self.cells(), "value")

    def published(self) -> StarSchema:
        """Return the currently published star schema."""
        return StarSchema(*(self[name] for name in PUBLISHED_NAMES))

    def sources(self) -> list[SourceSettings]:
        """Read the source settings."""
        return read_settings(self["source_settings"])

    def configured(self) -> tuple[str, ...]:
        """Return the indicators listed in the source settings."""
        return get_configured_indicators(self.sources())

    def raw_folders(self) -> str:
        """Write the raw lines in their original file layout, and return the root path."""
        root = new_scratch_path(self._spark, "bronze")
        write_raw_snapshot(self["bronze_lines"], root)
        return root

    def raw_bundles(self) -> str:
        """Like ``raw_folders``, but hash the lines into a few partitions per day, for readers that ignore file paths.

        Creating, listing and opening a directory per small snapshot takes far longer than reading its lines.
        """
        root = new_scratch_path(self._spark, "bronze")
        file_group = F.pmod(F.hash("indicator_code"), F.lit(FILE_GROUPS_PER_DAY))
        write_raw_snapshot(
            self["bronze_lines"].withColumn(
                "indicator_code", file_group.cast("string")
            ),
            root,
        )
        return root

    def tiered_history(self) -> DataFrame:
        """Write the records as raw snapshots, archive those 30 days older than the latest, and read both tiers."""
        records = self["bronze_records"]
        root = new_scratch_path(self._spark, "history")
        indicator_col = F.col("folder_code").alias("indicator_code")
        line_col = encode_json(*RECORD_FIELDS).alias("line")
        write_raw_snapshot(
            records.select("run_date", indicator_col, line_col), f"{root}/bronze"
        )
        as_of_date = records.agg(F.max("run_date")).first()[0] or date.today()
        archive.archive_snapshots(
            self._spark, f"{root}/bronze", f"{root}/archive", as_of_date, age_days=30
        )
        return archive.read_history_records(
            self._spark, f"{root}/bronze", f"{root}/archive"
        )

    def stored_silver(self) -> str:
        """Write the silver layer to a scratch directory, and return its path."""
        path = new_scratch_path(self._spark, "silver")
        silver.write_silver(self.cleaned(), path)
        return path


def split_latest_day(
    df: DataFrame, date_col: str = "run_date"
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into the rows before its latest date and the rows on that date."""
    latest_date = F.lit(df.agg(F.max(date_col)).first()[0]).cast("date")
    return df.filter(F.col(date_col) < latest_date), df.filter(
        F.col(date_col) == latest_date
    )
