"""Queries that run the corpus operators over full input tables with production parameters.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains the tables below as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.llm import bpe, chat
from yearbook.llm.exact_dedup import exact_duplicates
from yearbook.llm.jaccard import jaccard_join
from yearbook.llm.labelled import held_out
from yearbook.llm.line_dedup import dedup_lines
from yearbook.llm.main_text import extract_main_text
from yearbook.llm.mixing import mix_sources
from yearbook.llm.periodic_runs import RUN_FIELDS, find_runs, get_most_repeated_run
from yearbook.llm.quality import score_quality
from yearbook.llm.token_counts import count_tokens
from yearbook.llm.toxicity import fit_toxicity
from yearbook.llm.vector_codes import fit_codebooks, is_valid_vector
from yearbook.llm.vector_search import find_nearest_neighbours
from yearbook.llm.vocabulary import Vocabulary
from yearbook.operators.skew import join_summary
from yearbook.sources.inputs import get_input_path
from yearbook.sources.scratch import staged

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% ``held_out`` split."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and connected component at 75% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"), width=5, percent=75)


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(greatest(len(words) - 4, 1)),
                                 lambda skip: array_to_string(words[skip + 1 : skip + 5], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
overlap AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) WHERE a <> b GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.size + y.size - shared)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
SELECT doc_id, first(doc_id) OVER equal AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents)
WINDOW equal AS (PARTITION BY bare ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = fit_toxicity(docs, read_training_labels(spark, data_dir)).score(docs)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so source and language stand in for host and path."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, read_training_labels(spark, data_dir), ["source", "lang"]
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "text_score",
        "site_score",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary.load(RANK_FILE)
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(TOKENIZER_FILE),
        limit=1024,
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), exponent=0.5, epochs=1.0
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, returning line counts and a digest of the remaining text."""
    cleaned_df = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_documents=10,
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


COMMON_LINES_REMOVED_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents)
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS common FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT common), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to 16 bytes, reporting its quantization error and the total for its label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors, parts=16, entries=64, rounds=2, scale=256)
    encoded_df = staged(
        codebooks.encode(vectors.filter(is_valid_vector("embedding"))).drop("embedding")
    )
    label_errors_df = encoded_df.groupBy(F.col("label").alias("of")).agg(
        F.try_sum("error").alias("label_error")
    )
    return join_summary(
        encoded_df, label_errors_df, F.col("label").eqNullSafe(F.col("of"))
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run of four or more periods, with digests of all runs and the collapsed text."""
    runs = F.col("runs")
    run_lines = F.transform(
        runs,
        lambda run: F.concat(
            F.concat_ws(",", *(run[name] for name in RUN_FIELDS)), F.lit("\n")
        ),
    )
    runs_df = find_runs(docs, min_repeats=4, min_words=6).withColumn(
        "top", get_most_repeated_run(runs)
    )
    return runs_df.select(
        "doc_id",
        F.size(runs).cast("bigint").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning sizes and digests of the turns and the text selected by the loss mask."""
    formatted = F.col("formatted")
    parsed_df = chat.format_conversations(turns).select(
        "conv_id",
        chat.parse_conversation(formatted).alias("turns"),
        F.array_join(
            chat.extract_masked_texts(formatted, F.col("loss_mask")), ""
        ).alias("trained"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
