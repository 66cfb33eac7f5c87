"""Star schema invariants that hold for any input rows."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import FEBRUARY, JANUARY, record, table, collect_sorted_rows
from tests.compare import assert_same_rows
from yearbook.plans import gold, silver

codes = st.sampled_from([None, "", "A", "a", "É"])
records = st.builds(
    record,
    codes,
    codes,
    st.sampled_from([None, "2019", "2020", "+2020", "-5", "2020Q1"]),
    st.none() | st.floats(),
    st.sampled_from([JANUARY, FEBRUARY]),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(records, min_size=20, max_size=40), st.integers(1, 5))
def test_flattened_star_matches_source_rows(spark, rows, num_partitions):
    silver_df = silver.clean_observations(
        table(spark, "bronze_records", rows).repartition(num_partitions)
    )
    star = gold.build_star(silver_df)
    for key_col, dim_df in star.dimensions.items():
        keys = collect_sorted_rows(dim_df.select(key_col))
        assert keys == [(i,) for i in range(1, len(keys) + 1)]
    columns = ["country_code", "indicator_code", "year", "value", "_ingested_at"]
    flattened_df = gold.flatten_star(star, "left").select(columns)
    assert_same_rows(
        flattened_df.collect(),
        silver.with_natural_key_names(silver_df).select(columns).collect(),
    )


def test_renamed_dimension_member_duplicates_facts_unless_on_conflict_is_latest(spark):
    rows = [
        record("AA", "LIFE", "2020"),
        record("AA", "LIFE", "2021", 2.0, FEBRUARY, name="Renamed"),
    ]
    silver_df = silver.clean_observations(table(spark, "bronze_records", rows))
    for on_conflict, facts_per_row in (("keep_all", 2), ("latest", 1)):
        reconciliation_df = gold.reconcile_star(
            silver_df, gold.build_star(silver_df, on_conflict)
        )
        assert collect_sorted_rows(
            reconciliation_df.select("year", "silver_rows", "fact_rows")
        ) == [(year, 1, facts_per_row) for year in (2020, 2021)]


def test_series_summary_counts_facts_per_country_and_indicator(spark):
    rows = [
        record("BB", "LIFE", "1999"),
        record("BB", "LIFE", "2004", None, FEBRUARY),
        record("AA", "POP"),
    ]
    star = gold.build_star(
        silver.clean_observations(table(spark, "bronze_records", rows))
    )
    assert collect_sorted_rows(gold.summarise_series(star)) == [
        (1, "AA", 2, "POP", 1, 2020, 2020, JANUARY),
        (2, "BB", 1, "LIFE", 2, 1999, 2004, FEBRUARY),
    ]
