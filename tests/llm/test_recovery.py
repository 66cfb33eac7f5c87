"""Test that operators that shuffle return the same rows after task retries and with reordered input."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpora import documents, replace_random_words, prose
from yearbook.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from yearbook.llm.jaccard import jaccard_join
from yearbook.llm.line_dedup import dedup_lines
from yearbook.llm.mixing import mix_sources
from yearbook.llm.vector_codes import fit_codebooks


def with_task_failure(docs):
    """Repartition and reverse-sort the rows, and make one task fail its first attempt after emitting all its batches."""

    def fail_once(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() == 1 and context.attemptNumber() == 0:
            raise OSError("a failure planted by the test")

    repartitioned_df = docs.repartition(3, "doc_id").sortWithinPartitions(
        F.desc("doc_id")
    )
    return repartitioned_df.mapInArrow(fail_once, docs.schema)


def vector_codes(docs):
    vectors = docs.selectExpr(
        "doc_id vec_id", "array(sin(doc_id), cos(doc_id)) embedding"
    )
    return fit_codebooks(vectors, parts=2, entries=4).encode(vectors)


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        drop_exact_duplicates,
        jaccard_join,
        mix_sources,
        dedup_lines,
        vector_codes,
    ],
)
def test_task_retry_does_not_change_result(spark, operator):
    texts = [
        *map(prose, range(40)),
        *[prose(0)] * 30,
        *(replace_random_words(prose(1), 1, seed) for seed in range(20)),
        None,
    ]
    docs = documents(
        spark, [(i, text, f"s{i % 7 // 5}") for i, text in enumerate(texts)], "source"
    )
    expected = operator(docs).collect()
    assert expected and sorted(
        operator(with_task_failure(docs)).collect(), key=repr
    ) == sorted(expected, key=repr)
