"""Detects and collapses consecutively repeated word sequences, as found in spam and degenerate generated text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import (
    lengths_to_offsets,
    sliced_udf,
    split_words,
    segment_sums,
    sanitize_text,
)
from yearbook.llm.columns import with_struct_fields
from yearbook.llm.squares import SquareDetector

RUN_FIELDS = ("start", "length", "period")
_RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"

# Number of words appended per chunk, chosen to keep the working set in the CPU cache.
APPEND_WORDS = 1 << 15


def find_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6, text: str = "text"
) -> DataFrame:
    """Add each text's periodic ``runs``, sorted by start and then period, and the ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span whose length is
    at least ``min_words`` words and at least ``min_repeats`` times its smallest period. Runs may overlap and
    nest, and periods of any length are detected; see ``yearbook.llm.squares``. Collapsing drops every word
    that falls after the first period of any run, and joins the remaining words with single spaces.

    A null, empty or blank text has no runs and collapses to an empty string. A text of n words is processed in
    full, in about n log n time and memory. Duplicate rows are preserved, and empty input returns no rows. Other
    columns pass through; any with the name of an output column is overwritten. No shuffle is required.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    result_col = sliced_udf(
        partial(runs_of_texts, min_repeats=min_repeats, min_words=min_words), _RESULT
    )(sanitize_text(text))
    return with_struct_fields(docs, result_col, "runs", "collapsed")


def get_most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio, compared exactly, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def runs_of_texts(texts: pa.Array, min_repeats: int, min_words: int) -> pa.Array:
    """Compute the ``find_runs`` result for a batch of non-null texts."""
    words, offsets = split_words(texts)
    # All texts share one detector. Each ends in a unique sentinel, so no run can cross a text boundary.
    word_ids = np.insert(
        words.indices.to_numpy(),
        offsets[1:],
        len(words.dictionary) + np.arange(len(texts)),
    )
    detector = SquareDetector(len(word_ids), int(np.diff(offsets).max()) // min_repeats)
    chunks = np.split(word_ids, range(APPEND_WORDS, len(word_ids), APPEND_WORDS))
    runs = np.concatenate([detector.append(chunk) for chunk in chunks])
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    positions, lengths, periods = runs[np.lexsort([runs[:, 2], runs[:, 0]])].T
    text_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), positions, side="right") - 1
    )
    starts = positions - text_indices

    boundary_counts = [
        np.bincount(starts + shift, minlength=len(words) + 1)
        for shift in (periods, lengths)
    ]
    keep_mask = np.cumsum(boundary_counts[0] - boundary_counts[1])[:-1] == 0
    kept_words = _to_list_array(
        segment_sums(keep_mask, offsets), words.filter(keep_mask).dictionary_decode()
    )
    run_structs = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], lengths, periods], RUN_FIELDS
    )
    runs_per_text = _to_list_array(
        np.bincount(text_indices, minlength=len(texts)), run_structs
    )
    return pa.StructArray.from_arrays(
        [runs_per_text, pc.binary_join(kept_words, pa.scalar(" ", texts.type))],
        ["runs", "collapsed"],
    )


def _to_list_array(lengths: np.ndarray, items: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), items)
