"""Tests for quotient filters and exact deduplication, checked against naive counting and grouping."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    prose,
    with_conflicting_columns,
)
from yearbook.llm import queries
from yearbook.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from yearbook.llm.quotient_filter import QuotientFilter, find_duplicate_fingerprints

LONG = prose(2, 200_000)
# Each case is (input row, (canonical doc id, duplicate group size, whether the row is kept)).
CASES = [
    ((5, "a b"), (7, 4, False)),
    ((7, " a\t\vb\r\n"), (7, 4, True)),
    ((8, "a\f\f\f\f\fb"), (7, 4, False)),
    ((None, "a     b"), (7, 4, False)),
    ((9, "a\xa0b"), (9, 1, True)),
    ((10, "A b"), (10, 1, True)),
    ((11, None), (13, 3, False)),
    ((12, ""), (13, 3, False)),
    ((13, " "), (13, 3, True)),
    ((14, "twice"), (14, 2, True)),
    ((14, "twice"), (14, 2, False)),
    ((14, "same id"), (14, 1, True)),
    ((None, "no id"), (None, 1, True)),
    ((21, LONG + "."), (20, 2, False)),
    ((20, LONG + "."), (20, 2, True)),
    ((22, LONG + "!"), (22, 1, True)),
]


def make_quotient_filter(counts: dict[int, int], bits: int) -> QuotientFilter:
    keys = sorted(counts)
    return QuotientFilter.of(
        np.array(keys, np.uint64),
        np.array([counts[key] for key in keys], np.uint64),
        bits,
    )


def get_filter_counts(quotient_filter: QuotientFilter) -> dict[int, int]:
    return dict(zip(*(array.tolist() for array in quotient_filter.entries())))


@settings(deadline=None, max_examples=200)
@given(data=st.data(), bits=st.sampled_from([4, 9, 33, 64]))
def test_filters_serialize_merge_and_split_losslessly(data, bits):
    multiset = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 2**40),
        min_size=1,
    )
    partial_counts = data.draw(st.lists(multiset, min_size=1, max_size=4))
    merged = QuotientFilter.merged(
        QuotientFilter.from_bytes(make_quotient_filter(counts, bits).to_bytes())
        for counts in partial_counts
    )
    expected = sum(map(Counter, partial_counts), Counter())
    assert get_filter_counts(merged) == expected and list(
        get_filter_counts(merged)
    ) == sorted(expected)
    recombined = {
        prefix << bits - 2 | suffix: n
        for prefix, shard in merged.split(2)
        for suffix, n in get_filter_counts(shard).items()
    }
    assert recombined == expected


def test_high_count_fingerprint_uses_two_slots():
    assert np.count_nonzero(make_quotient_filter({12345: 10**12}, 64).slots) == 2


def test_filters_merge_over_multiple_rounds(spark):
    values = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 700)
    fingerprints_df = spark.range(0, 1000, numPartitions=9).select(
        F.xxhash64(values).alias("fingerprint")
    )
    expected = (
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    assert_same_rows(
        find_duplicate_fingerprints(fingerprints_df, fan_bits=1).collect(),
        expected.collect(),
    )


@pytest.mark.parametrize("bits", [64, 3])
def test_deduplicates_edge_cases_with_and_without_fingerprint_collisions(
    spark, many_tasks, bits
):
    docs = with_conflicting_columns(
        documents(spark, [row for row, _ in CASES])
    ).repartition(3)
    digests = (
        hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        for (_, text), _ in CASES
    )
    expected = [
        (row[0], *expected_fields, digest)
        for (row, expected_fields), digest in zip(CASES, digests)
    ]
    assert_same_rows(exact_duplicates(docs, fingerprint_bits=bits).collect(), expected)
    deduplicated_df = drop_exact_duplicates(docs, fingerprint_bits=bits)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [row for row, expected_fields in CASES if expected_fields[2]],
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table_has_no_duplicates(spark):
    empty_df = documents(spark, [])
    assert (
        exact_duplicates(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copies(spark, sample_dir), queries.EXACT_COPIES_SQL, sample_dir
    )
