"""From raw documents to shuffled token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns.
Every stage treats null text as empty, never truncates text, and accepts an empty table. Extra columns are
passed through unchanged, even if their names collide with an operator's internal columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.llm import bpe
from yearbook.llm.batches import limit_arrow_batch_size
from yearbook.llm.columns import unpack_row, write_order_id, pack_row
from yearbook.llm.exact_dedup import drop_exact_duplicates
from yearbook.llm.jaccard import drop_near_duplicates
from yearbook.llm.mixing import mix_sources
from yearbook.llm.queries import RANK_FILE, read_table, read_training_labels
from yearbook.llm.toxicity import fit_toxicity
from yearbook.llm.vocabulary import Vocabulary
from yearbook.session import build_session
from yearbook.sources.scratch import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and drop the rows it predicts as toxic.

    If there are no labels, all rows are kept. Rows with a null id are scored normally, and duplicate rows get
    the same prediction.
    """
    limit_arrow_batch_size(spark)
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return unpack_row(
        model.score(docs.select(pack_row(), "text")).filter(F.col("predicted") == 0)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id (nulls last).

    All blank texts count as duplicates of each other, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (75% Jaccard similarity on five-word shingles).

    Blank texts and rows with a null id never match other rows. If several rows share an id, only the one with
    the maximum text value is kept, regardless of similarity.
    """
    return drop_near_duplicates(docs, width=5, percent=75)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled rows keep their original id, even if it is null. A null source is treated as a separate source.
    """
    return unpack_row(
        mix_sources(
            docs.select(pack_row(), "doc_id", "source", "text"),
            exponent=0.5,
            epochs=1.0,
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its id, source, token count, packed token ids and ``position``.

    Sorting by ``position`` restores the mix order, which depends only on the documents. Empty text yields no
    tokens, duplicate rows are each encoded, null ids and sources are preserved, and other columns are dropped.
    """
    limit_arrow_batch_size(spark)
    positioned_df = docs.select(
        "doc_id", "source", "text", write_order_id(docs).alias("position")
    )
    encoded_df = bpe.encode(positioned_df, Vocabulary.load(RANK_FILE))
    return encoded_df.select("doc_id", "source", "n_tokens", "token_ids", "position")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder to write the token ids to; it must not exist"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
