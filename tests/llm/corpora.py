"""Small test corpora. All text is synthetic, including the insults."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from yearbook.llm.queries import TABLE_SCHEMAS
from yearbook.sources.inputs import get_input_path
from yearbook.sources.scratch import create_local_df

INSULTS = ("blockhead", "nitwit", "dolt", "oaf", "numbskull")
_WORDS = [
    "".join(random.Random(number).choices("bcdfglmprstvaeiou", k=2 + number % 7))
    for number in range(3000)
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "features",
    "fingerprint",
    "home",
    "label",
    "score",
    "n_tokens",
    "first",
    "a.b c",
)

_FRAGMENTS = [
    "a",
    "a",
    "b",
    "the",
    "'",
    "s",
    "re",
    "ll",
    " ",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "é",
    "中",
    "😀",
    "1",
    "!",
]
edge_case_texts = (
    st.lists(st.sampled_from([*_FRAGMENTS, "<|endoftext|>"]), max_size=40).map("".join)
    | st.text()
)


def prose(seed: int, words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_toxic_text(seed: int) -> str:
    words = prose(seed).split()
    rng = random.Random(-seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of (doc_id, text), plus a string column for each name in ``extra_columns``."""
    return create_local_df(
        spark,
        rows,
        {
            "doc_id": "bigint",
            "text": "string",
            **dict.fromkeys(extra_columns, "string"),
        },
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    assert len(set(result.columns)) == len(result.columns)
    row = result.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten_columns
    )


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_input_path(data_dir, table_name)).to_pylist()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(get_input_path(data_dir, name)).create_view(name)
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
