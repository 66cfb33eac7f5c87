"""Removes lines shared by many documents, such as menus and licence notices, using only built-in Spark functions.

The index stores sorted runs of line hashes with their document counts. Each new batch is sort-merge
anti-joined with the runs to drop lines already known to be common, and the rest is written as a
level 0 run. Once a level has ``fanout`` runs, they are compacted into one run of the next level.
So n batches leave about log n runs, and each hash is rewritten about log n times. All runs share the
same bucketing, so only the batch is ever shuffled.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are compared
by a 128-bit hash.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.llm.batches import sanitize_text
from yearbook.llm.columns import evaluate_once, unpack_row, pack_row
from yearbook.session import SORTED_BUCKETS, setting, get_shuffle_partitions
from yearbook.sources.buckets import BucketSpec
from yearbook.sources.journal import CommitLog
from yearbook.sources.paths import list_subdirs
from yearbook.sources.scratch import create_local_df, scratch_folder, staged, workspace

_HASH_COLUMNS = ["high", "low"]
_RUN_FIELDS = {"high": "bigint", "low": "bigint", "documents": "bigint"}
_DOCUMENT_KEY = ["id", "text_hash"]
_JOURNAL_DIR = "journal"
# Spark sets this property while processing a micro-batch. It is stable across restarts from the same checkpoint.
_STREAM_ID_KEY = "sql.streaming.queryId"


class IndexRun(NamedTuple):
    """Per-line document counts for ``fanout ** level`` consecutive batches, stored in a folder under the index root."""

    level: int
    folder: str


class LineIndex:
    """A persistent index of the lines in all batches so far. Reopening an existing ``root`` resumes from its state.

    A line is common once it has appeared in ``min_documents`` documents. It is not counted further, so that
    threshold is fixed for the life of the index, as is the number of ``buckets``: choose it for the index's
    eventual size. A batch takes effect only when its run is recorded in the commit log, so a failed batch
    changes nothing. Concurrent writers are supported; a writer retries on a commit conflict. The
    ``superseded_folders`` are not deleted automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_documents: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if min_documents < 1 or fanout < 2:
            raise ValueError(
                "min_documents must be at least 1, and the fanout at least 2"
            )
        self._spark = spark
        self._root = root
        self._fanout = fanout
        self._journal = CommitLog(spark, f"{root}/{_JOURNAL_DIR}")
        self._buckets = BucketSpec(
            _HASH_COLUMNS, _HASH_COLUMNS, buckets or get_shuffle_partitions(spark)
        )
        self.min_documents = min_documents
        self._adopt(self._journal.last())

    def add(
        self,
        docs: DataFrame,
        batch: int | None = None,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> None:
        """Add the line counts for a batch of documents, none of which appeared in an earlier batch.

        A ``batch`` ID at or below the last committed one is ignored, so ``foreachBatch(index.add)`` has
        exactly-once semantics. IDs are tracked per streaming query, and all non-streaming callers share
        one sequence. A batch without an ID is always counted.
        """
        self._add(_explode_line_hashes(docs, doc_id, text), batch)

    def clean(
        self,
        docs: DataFrame,
        batch: int | None = None,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Remove the currently common lines from any documents, returning the same columns as ``dedup_lines``.

        With ``min_documents`` of 1, cleaning each batch before adding it drops the lines seen in earlier batches.
        In that case, pass the ``batch`` ID: a replay of the last batch then uses the index as it was before that
        batch was added, so the batch is not deduplicated against itself. Older IDs raise ``ValueError``.
        """
        self._adopt(self._journal.last())
        runs = self.runs
        last_commit = self._feeds.get(self._feed())
        if last_commit and batch is not None and batch <= last_commit["batch"]:
            if batch < last_commit["batch"]:
                raise ValueError(
                    f"the index under {self._root} cannot go back before batch {last_commit['batch']}"
                )
            runs = [IndexRun(*run) for run in last_commit["runs_before"]]
        return self._clean(
            docs, _explode_line_hashes(docs, doc_id, text), runs, doc_id, text
        )

    def superseded_folders(self) -> list[str]:
        """List the run folders that can be deleted once their readers finish. Call only while no job is writing."""
        self._adopt(self._journal.last())
        referenced_runs = [
            *self.runs,
            *(
                run
                for last_commit in self._feeds.values()
                for run in last_commit["runs_before"]
            ),
        ]
        folders = set(list_subdirs(self._spark, self._root)) - {
            _JOURNAL_DIR,
            *(folder for _, folder in referenced_runs),
        }
        return [f"{self._root}/{folder}" for folder in sorted(folders)]

    def _adopt(self, state: dict | None) -> None:
        """Load a commit log entry. Its ``feeds`` hold each stream's last batch ID and the runs before that batch."""
        if state:
            if state["min_documents"] != self.min_documents:
                raise ValueError(
                    f"the index under {self._root} counts up to {state['min_documents']} documents"
                )
            self._buckets = BucketSpec(_HASH_COLUMNS, _HASH_COLUMNS, state["buckets"])
        self.runs = [IndexRun(*run) for run in state["runs"]] if state else []
        self._feeds: dict[str, dict] = state["feeds"] if state else {}

    def _feed(self) -> str:
        return self._spark.sparkContext.getLocalProperty(_STREAM_ID_KEY) or ""

    def _add(self, line_hashes: DataFrame, batch: int | None = None) -> None:
        self._adopt(self._journal.update(partial(self._with_batch, line_hashes, batch)))

    def _with_batch(
        self, line_hashes: DataFrame, batch: int | None, state: dict
    ) -> dict:
        self._adopt(state)
        stream_id = self._feed()
        stream_commits = self._feeds
        if batch is not None:
            if (
                stream_id in stream_commits
                and batch <= stream_commits[stream_id]["batch"]
            ):
                return state
            stream_commits = {
                **stream_commits,
                stream_id: {"batch": batch, "runs_before": self.runs},
            }
        runs = [*self.runs, self._write(0, self._unsettled(line_hashes))]
        while len(runs) >= self._fanout and runs[-self._fanout].level == runs[-1].level:
            runs[-self._fanout :] = [
                self._write(runs[-1].level + 1, self._merged(runs[-self._fanout :]))
            ]
        return {
            "min_documents": self.min_documents,
            "buckets": self._buckets.count,
            "runs": runs,
            "feeds": stream_commits,
        }

    def _unsettled(self, line_hashes: DataFrame) -> DataFrame:
        """Count a batch's documents per line, excluding lines that are already common in any run."""
        doc_counts = (
            line_hashes.select(*_HASH_COLUMNS, *_DOCUMENT_KEY)
            .distinct()
            .groupBy(*_HASH_COLUMNS)
            .agg(F.count("*").alias("documents"))
        )
        # Referencing the count stops Spark from pushing the join below the aggregation, which would send a hot key to one task.
        join_condition = F.expr(
            "high = common_high AND low = common_low AND documents > 0"
        )
        for run in self.runs:
            common_hashes = self._common(self._scan(run)).toDF(
                "common_high", "common_low"
            )
            doc_counts = doc_counts.join(
                common_hashes.hint("merge"), join_condition, "left_anti"
            )
        return doc_counts

    def _clean(
        self,
        docs: DataFrame,
        line_hashes: DataFrame,
        runs: Sequence[IndexRun],
        doc_id: str,
        text: str,
    ) -> DataFrame:
        with workspace(self._spark) as stage:
            common_lines = line_hashes.join(
                stage(self._common(self._merged(runs))), _HASH_COLUMNS, "left_semi"
            )
            drop_positions = staged(
                common_lines.groupBy(*_DOCUMENT_KEY).agg(
                    F.collect_set("position").alias("dropped")
                )
            )
        rows = docs.select(pack_row(), *_document_key_columns(doc_id, text))
        rows = rows.join(
            drop_positions,
            [rows[name].eqNullSafe(drop_positions[name]) for name in _DOCUMENT_KEY],
            "left",
        ).select(
            "row",
            evaluate_once(_lines(F.col("row")[text])).alias("lines"),
            F.coalesce("dropped", F.array()).alias("dropped"),
        )
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        output_cols = {
            "kept_text": F.array_join(
                F.transform(keep_positions, lambda position: F.col("lines")[position]),
                "\n",
            ),
            "n_lines": F.size("lines").cast("bigint"),
            "n_dropped": F.size("dropped").cast("bigint"),
        }
        return unpack_row(rows.withColumns(output_cols), *output_cols)

    def _common(self, doc_counts: DataFrame) -> DataFrame:
        return doc_counts.filter(F.col("documents") >= self.min_documents).select(
            *_HASH_COLUMNS
        )

    def _merged(self, runs: Sequence[IndexRun]) -> DataFrame:
        doc_counts = (
            self._scan(*runs) if runs else create_local_df(self._spark, [], _RUN_FIELDS)
        )
        return doc_counts.groupBy(*_HASH_COLUMNS).agg(
            F.sum("documents").alias("documents")
        )

    def _scan(self, *runs: IndexRun) -> DataFrame:
        return self._buckets.scan(
            self._spark, self._root, [run.folder for run in runs], _RUN_FIELDS
        )

    def _write(self, level: int, doc_counts: DataFrame) -> IndexRun:
        run = IndexRun(level, f"level{level}-{uuid.uuid4().hex}")
        with setting(doc_counts.sparkSession, SORTED_BUCKETS, "true"):
            self._buckets.append(doc_counts, f"{self._root}/{run.folder}", _RUN_FIELDS)
        return run


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 10,
    *,
    batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Adds ``kept_text``, ``n_lines`` and ``n_dropped``. One pass hashes the lines and adds them to a ``LineIndex``
    in ``batches``, whose number does not affect the result. A second pass removes the lines. Line text is never
    shuffled, and whole documents are shuffled only if the positions to drop are too large to broadcast.

    Texts are split on line feeds and never truncated. A null or empty text is one empty line, and blank lines
    are always kept. A key counts once per document. Rows with the same id and text count as one document,
    even if the id is null, and each row is returned. Empty input returns no rows. Other columns pass
    through; any with the name of an output column is overwritten.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    spark = docs.sparkSession
    with scratch_folder(spark, "lines") as root:
        index = LineIndex(spark, f"{root}/index", min_documents)
        line_hashes = _explode_line_hashes(docs, doc_id, text).withColumn(
            "batch", F.pmod(F.hash(*_DOCUMENT_KEY), F.lit(batches))
        )
        line_hashes.write.parquet(f"{root}/sightings", partitionBy="batch")
        line_hashes = spark.read.schema(line_hashes.schema).parquet(f"{root}/sightings")
        for batch in range(batches):
            index._add(line_hashes.filter(F.col("batch") == batch))
        return index._clean(docs, line_hashes, index.runs, doc_id, text)


def _explode_line_hashes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Return one row per non-blank line, with its document key, ``position`` and hash."""
    lines = docs.select(
        *_document_key_columns(doc_id, text), _lines(F.col(text)).alias("lines")
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length("line") == F.length("line")
    key = F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        lines.select(*_DOCUMENT_KEY, F.posexplode("lines").alias("position", "line"))
        .filter(trimmed != "")
        .select(*_DOCUMENT_KEY, "position", key.alias("key"))
        .select(
            *_DOCUMENT_KEY,
            "position",
            *(
                F.xxhash64(F.lit(hash_col), "key").alias(hash_col)
                for hash_col in _HASH_COLUMNS
            ),
        )
    )


def _document_key_columns(doc_id: str, text: str) -> tuple[Column, Column]:
    return F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash")


def _lines(text: Column) -> Column:
    return F.split(sanitize_text(text), "\n")
