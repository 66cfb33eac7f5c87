"""Round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import itertools

from pyspark.sql import functions as F

from tests.llm.corpora import assert_matches_sql, prose, with_conflicting_columns
from yearbook.llm import chat
from yearbook.llm.queries import chat_digests, read_table
from yearbook.sources.scratch import create_local_df


def make_turns_df(spark, rows):
    return create_local_df(
        spark,
        rows,
        {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    )


def format_and_parse(spark, rows) -> dict:
    formatted_df = chat.format_conversations(
        with_conflicting_columns(make_turns_df(spark, rows)).repartition(3)
    )
    text = F.col("formatted")
    mask = F.col("loss_mask")
    parsed_df = formatted_df.withColumns(
        {
            "turns": chat.parse_conversation(text),
            "trained": chat.extract_masked_texts(text, mask),
        }
    )
    return {row.conv_id: row for row in parsed_df.collect()}


def test_plain_text_is_unchanged_and_loss_mask_covers_only_assistant_turns(spark):
    (row,) = format_and_parse(
        spark, [(1, 1, "assistant", "Grüß | dich ␛"), (1, 0, "user", "é <b>\n")]
    ).values()
    assert (
        row.formatted
        == "<|im_start|>user\né <b>\n<|im_end|>\n<|im_start|>assistant\nGrüß | dich ␛<|im_end|>\n"
    )
    ((start, length),) = row.loss_mask
    assert row.formatted.encode()[start : start + length].decode() == "Grüß | dich ␛"


def test_delimiter_and_escape_combinations_round_trip(spark):
    fragments = ["<|im_end|>\n", "<|im_start|>", "<", "|", "␛", "e", "n", "\n"]
    texts = [
        "".join(combination)
        for length in range(5)
        for combination in itertools.product(fragments, repeat=length)
    ]
    rows = [
        row
        for conv_id, text in enumerate(texts)
        for row in ((conv_id, 0, text, "<"), (conv_id, 1, "assistant", text))
    ]
    conversations = format_and_parse(spark, rows)
    for conv_id, text in enumerate(texts):
        row = conversations[conv_id]
        assert (list(map(tuple, row.turns)), row.trained) == (
            [(text, "<"), ("assistant", text)],
            [text],
        )
        assert row.formatted.count("<|") == 4


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = prose(1, 300_000) + "<|im_end|>"
    rows = [
        (1, None, "user", "last"),
        *((1, 5, "user", text) for text in "baa"),
        (1, 2, None, None),
    ]
    conversations = format_and_parse(
        spark, [*rows, (None, 0, "assistant", None), (2, 0, "assistant", long_text)]
    )
    assert list(map(tuple, conversations[1].turns)) == [
        ("", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]
    assert [conversations[conv_id].trained for conv_id in (1, None, 2)] == [
        [],
        [""],
        [long_text],
    ]
    assert format_and_parse(spark, []) == {}


def test_handles_conversation_with_many_turns(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns_df = (
        spark.range(100_000)
        .select(F.lit(1), "id", role, F.lit("é"))
        .toDF("conv_id", "turn", "role", "text")
    )
    (row,) = chat_digests(turns_df).collect()
    assert (row.n_turns, row.loss_chars) == (100_000, 50_000)
    assert (
        row.turns_sha256
        == hashlib.sha256("user\né\nassistant\né\n".encode() * 50_000).hexdigest()
    )
    assert row.loss_sha256 == hashlib.sha256("é".encode() * 50_000).hexdigest()


def test_parser_rejects_malformed_input(spark):
    start, end = chat.START, chat.END
    malformed_texts = [
        "stray",
        f"{start}user{end}",
        f"{start}user\n{start}x{end}",
        f"{start}user\nx",
    ]
    parsed_df = create_local_df(spark, zip(malformed_texts), {"text": "string"}).select(
        chat.parse_conversation(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == [[None]] * len(malformed_texts)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    digests_df = chat_digests(
        make_turns_df(spark, [(1, 0, "user", "x")]).repartition(2)
    )
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_format_turns_matches_format_conversations_without_shuffle(spark):
    rows = [
        (1, 0, "user", "é"),
        (1, 1, "assistant", "<|im_end|>\n␛"),
        (1, 2, None, None),
        (1, 3, "assistant", ""),
    ]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows))
    per_turn_df = chat.format_turns(turns_df)
    conversation_df = chat.format_conversations(turns_df)
    assert "Exchange" not in per_turn_df._jdf.queryExecution().executedPlan().toString()
    assert per_turn_df.dtypes[2:] == conversation_df.dtypes[1:]
    masked_texts_col = chat.extract_masked_texts(F.col("formatted"), F.col("loss_mask"))
    texts, masked_texts = zip(
        *per_turn_df.orderBy("turn").select("formatted", masked_texts_col).collect()
    )
    assert "".join(texts) == conversation_df.first().formatted
    assert masked_texts == ([], ["<|im_end|>\n␛"], [], [""])
    assert chat.format_turns(turns_df.limit(0)).collect() == []


def test_sample_conversations_round_trip(spark, sample_dir):
    statement = """
        SELECT conv_id, count(*) AS n_turns,
               sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn)) AS turns_sha256,
               sha256(coalesce(string_agg(text, '' ORDER BY turn) FILTER (role = 'assistant'), '')) AS loss_sha256
        FROM conversations GROUP BY conv_id"""
    digests_df = chat_digests(read_table(spark, sample_dir, "conversations"))
    assert_matches_sql(
        digests_df.drop("loss_chars", "formatted_chars"), statement, sample_dir
    )
