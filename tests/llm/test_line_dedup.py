"""Test line deduplication against an in-memory reference implementation, on synthetic text."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import inject_concurrent_job
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    with_conflicting_columns,
)
from yearbook.llm import line_dedup, queries
from yearbook.llm.line_dedup import LineIndex, dedup_lines
from yearbook.sources.journal import CommitLog
from yearbook.sources.scratch import staged

RESULT_COLUMNS = ("doc_id", "kept_text", "n_lines", "n_dropped")


def brute_force_line_dedup(
    rows: list[tuple], min_documents: int, indexed_rows: list[tuple] | None = None
) -> list[tuple]:
    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    distinct_rows = set(rows if indexed_rows is None else indexed_rows)
    doc_counts = Counter(
        key
        for _, text in distinct_rows
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def corpus(size: int) -> list[tuple]:
    """Generate documents with heavy-tailed line frequencies, from a line found in most documents to unique lines."""
    rng = random.Random(size)

    def random_line() -> str:
        return rng.choice(["line {}", " Line {}\r", "\tLINE {}"]).format(
            int(rng.paretovariate(0.5))
        )

    return [
        (doc_id, "\n".join(random_line() for _ in range(rng.randrange(9))))
        for doc_id in range(size)
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_result_is_independent_of_batch_count(spark, many_tasks, batches):
    rows = corpus(150)
    result = dedup_lines(documents(spark, rows), 5, batches=batches)
    assert_same_rows(
        result.select(*RESULT_COLUMNS).collect(), brute_force_line_dedup(rows, 5)
    )


def test_edge_case_rows(spark):
    many_lines = [f"entry {i}" for i in range(200_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "\n \n"),
        (5, "Menu\n\vmenu\f\nÉ\n"),
        (6, "é\nMENU\n\xa0menu"),
        (7, "twice\ntwice"),
        (7, "twice\ntwice"),
        (7, "menu"),
        (None, "nameless\nmenu"),
        (None, "nameless"),
        (8, "\n".join(many_lines)),
        (9, "\n".join(many_lines[::2])),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = dedup_lines(
        docs.withColumns(dict.fromkeys(["n_lines", "lines", "dropped"], docs["row"])),
        2,
        batches=2,
    )
    expected = brute_force_line_dedup(rows, 2)
    assert [row[1] for row in expected[3:11]] == [
        "\n \n",
        "É\n",
        "é\n\xa0menu",
        *["twice\ntwice"] * 2,
        "",
        "",
        "",
    ]
    assert_same_rows(result.select(*RESULT_COLUMNS).collect(), expected)
    assert_conflicting_columns_preserved(result)
    assert dedup_lines(docs.limit(0)).collect() == []


def test_downstream_filter_does_not_reevaluate_split_per_line(spark, capsys):
    long_text = "\n".join(f"entry {i}" for i in range(100_000))
    docs = staged(documents(spark, [(1, f"menu\n{long_text}"), (2, "menu")]))
    non_empty_df = (
        dedup_lines(docs, 2, batches=1)
        .filter("kept_text != ''")
        .select("doc_id", "kept_text")
    )
    non_empty_df.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert non_empty_df.collect() == [(1, long_text)]


def test_index_compacts_runs_by_level_and_resumes_when_reopened(spark, tmp_path):
    rows, levels = corpus(100), []
    for start in range(0, 100, 20):
        index = LineIndex(spark, str(tmp_path), 4, fanout=2, buckets=3 + start)
        index.add(documents(spark, rows[start : start + 20]))
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert_same_rows(
        index.clean(documents(spark, rows)).select(*RESULT_COLUMNS).collect(),
        brute_force_line_dedup(rows, 4),
    )

    below_threshold = {
        line.strip().lower()
        for row in brute_force_line_dedup(rows[80:], 4, rows[:80])
        for line in row[1].split("\n")
    }
    assert spark.read.parquet(str(tmp_path / index.runs[-1].folder)).count() == len(
        below_threshold - {""}
    )
    superseded = index.superseded_folders()
    assert len(superseded) == 6 and not any(
        run.folder in folder for run in index.runs for folder in superseded
    )
    with pytest.raises(ValueError, match="counts up to 4"):
        LineIndex(spark, str(tmp_path), 5)


def test_failed_or_replayed_batch_is_counted_once(spark, tmp_path, monkeypatch):
    batches = [documents(spark, [(doc_id, "shared")]) for doc_id in range(3)]
    LineIndex(spark, str(tmp_path), 3, fanout=2).add(batches[0], 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LineIndex, "_merged", lambda *_: 1 / 0)
        LineIndex(spark, str(tmp_path), 3, fanout=2).add(batches[1], 1)
    index = LineIndex(spark, str(tmp_path), 3, fanout=2)
    for _ in range(2):
        index.add(batches[1], 1)
    assert index.clean(batches[0]).first().kept_text == "shared"
    index.add(batches[2], 2)
    assert index.clean(batches[0]).first().kept_text == ""


def test_stream_deduplicates_lines_across_batches(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "index"), min_documents=1)
    kept_texts = []

    def process_batch(batch_df, batch_id):
        kept_texts.extend(row.kept_text for row in index.clean(batch_df).collect())
        index.add(batch_df, batch_id)

    for row in [(1, "a\nb"), (2, "B\nc")]:
        documents(spark, [row]).write.parquet(str(tmp_path / "landing"), mode="append")
        writer = (
            spark.readStream.schema("doc_id bigint, text string")
            .parquet(str(tmp_path / "landing"))
            .writeStream
        )
        writer = writer.foreachBatch(process_batch).trigger(availableNow=True)
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert kept_texts == ["a\nb", "c"]


def test_stream_replay_after_backfill_loses_no_lines(spark, tmp_path):
    index = LineIndex(
        spark, str(tmp_path / "index"), min_documents=1, fanout=2, buckets=2
    )
    kept_texts = []

    def process_batch(batch_df, batch_id):
        kept_texts.extend(
            row.kept_text for row in index.clean(batch_df, batch_id).collect()
        )
        index.add(batch_df, batch_id)
        if len(kept_texts) == 1:
            raise OSError("made-up crash")

    def run_stream():
        writer = (
            spark.readStream.schema("doc_id bigint, text string")
            .parquet(str(tmp_path / "landing"))
            .writeStream
        )
        writer = writer.foreachBatch(process_batch).trigger(availableNow=True)
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()

    index.add(documents(spark, [(1, "old")]), 7)
    documents(spark, [(2, "old\nnew")]).write.parquet(str(tmp_path / "landing"))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_stream()
    run_stream()
    assert kept_texts == ["new", "new"] and len(index.superseded_folders()) == 1
    later_docs = documents(spark, [(3, "old\nnew\nnewer")])
    assert index.clean(later_docs, 8).first().kept_text == "newer"
    with pytest.raises(ValueError, match="before batch 7"):
        index.clean(later_docs, 6)


def test_concurrent_writes_are_all_counted(spark, tmp_path, monkeypatch):
    index, concurrent_index = (
        LineIndex(spark, str(tmp_path), 2, buckets=n_buckets) for n_buckets in (2, 3)
    )
    inject_concurrent_job(
        monkeypatch,
        CommitLog,
        "append",
        lambda: concurrent_index.add(documents(spark, [(1, "shared\ntheirs")])),
    )
    index.add(documents(spark, [(2, "shared\nmine")]))
    assert (
        concurrent_index.clean(documents(spark, [(3, "mine\nshared\ntheirs")]))
        .first()
        .kept_text
        == "mine\ntheirs"
    )


def test_runs_are_joined_and_merged_without_shuffle(spark, tmp_path, capsys):
    index = LineIndex(spark, str(tmp_path), 2)
    docs = staged(documents(spark, corpus(30)))
    index.add(docs)
    index.add(docs)
    index._unsettled(line_dedup._explode_line_hashes(docs, "doc_id", "text")).explain()
    plan = capsys.readouterr().out
    # Both shuffles and the sort come from aggregating the incoming batch, not from the stored runs.
    assert (
        plan.count("SortMergeJoin"),
        plan.count("LeftAnti"),
        plan.count("Exchange"),
    ) == (2, 2, 2)
    assert plan.count("Sort [") == 1
    index._merged(index.runs).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.common_lines_removed(spark, sample_dir),
        queries.COMMON_LINES_REMOVED_SQL,
        sample_dir,
    )
