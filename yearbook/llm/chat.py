r"""Render conversations in a chat template with round-trip validation, using only built-in Spark functions.

The template grammar is::

    conversation = { "<|im_start|>" role "\n" content "<|im_end|>\n" }

Neither role nor content may contain ``<|``, the prefix of every control token, and a role may not contain a newline.
In both, ``␛|`` is the escape sequence for ``|``, ``␛n`` for a newline and ``␛e`` for ``␛`` itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.llm.batches import sanitize_text

START, END = "<|im_start|>", "<|im_end|>\n"
_OPENER, _ESCAPE = "<|", "␛"

# Escape rules for a turn's (role, content), ordered from no escaping to escaping every possible conflict.
_CONTROL = (_OPENER, f"<{_ESCAPE}|")
_ITSELF = (_ESCAPE, f"{_ESCAPE}e")
_BREAK = ("\n", f"{_ESCAPE}n")
_ESCAPE_LEVELS = (
    ((), ()),
    ((_CONTROL,), (_CONTROL,)),
    ((_ITSELF, _CONTROL, _BREAK), (_ITSELF, _CONTROL)),
)


def format_conversations(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into one ``formatted`` text and ``loss_mask`` per ``conv_id``.

    The mask lists the zero-based ``start`` and the ``length``, in UTF-8 bytes, of the content of each turn
    whose role is in ``trained_roles``.

    Each turn is rendered, parsed back and compared with its source, at increasing escape levels until the
    two match, so text without conflicts is left unchanged. This happens before the only shuffle, and turns
    are self-delimiting, so a long conversation costs its task only a sort and a concatenation. The result
    is a single value, which limits a conversation to 2 GB; ``format_turns`` has no such limit.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are
    ordered by ``turn`` with nulls last, with ties broken by role and then text. Duplicate rows are kept as
    repeated turns. Empty input returns no rows. Other columns are ignored.
    """
    turn_bytes = F.octet_length("text").cast("bigint")
    window = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", _extract_content(F.col("text"))
    )
    cumulative_bytes = F.sum(turn_bytes).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_df = _render_turns(turns).withColumn(
        "start", cumulative_bytes - turn_bytes
    )
    return rendered_df.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "text"))).text, ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(_get_loss_span(F.col("start"), trained_roles))
        ).alias("loss_mask"),
    )


def format_turns(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format each turn separately, returning its ``conv_id``, ``turn``, ``formatted`` text and ``loss_mask``.

    Concatenating a conversation's texts in order gives the output of ``format_conversations``, and edge cases
    are handled the same way. There is no shuffle or aggregation, so conversation length is unlimited.
    """
    mask = F.array_compact(
        F.array(_get_loss_span(F.lit(0).cast("bigint"), trained_roles))
    )
    return _render_turns(turns).select(
        "conv_id", "turn", F.col("text").alias("formatted"), mask.alias("loss_mask")
    )


def parse_conversation(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs. Malformed turns become null."""
    segments = F.split(formatted, rf"(?<=\Q{END}\E)(?!\z)")
    return F.transform(F.filter(segments, lambda segment: segment != ""), _parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask, in order."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            loss_mask,
            lambda span: _unescape(_slice_bytes(encoded, span).cast("string")),
        )

    # The outer transform binds the binary cast to a variable; otherwise the bytes would be copied for every span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _render_turns(turns: DataFrame) -> DataFrame:
    sanitized_df = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    return sanitized_df.select(
        "conv_id",
        "turn",
        "role",
        _render_lossless_turn(F.col("role"), F.col("text")).alias("text"),
    )


def _get_loss_span(start: Column, trained_roles: Sequence[str]) -> Column:
    """Return the content span of the rendered turn at offset ``start``, or null if its role is not in ``trained_roles``."""
    header_bytes = F.octet_length(F.substring_index("text", "\n", 1)) + 1
    length = F.octet_length("text").cast("bigint") - header_bytes - len(END)
    span = F.struct((start + header_bytes).alias("start"), length.alias("length"))
    return F.when(F.col("role").isin(list(trained_roles)), span)


def _render_lossless_turn(role: Column, text: Column) -> Column:
    """Render a turn at the lowest escape level that round-trips exactly."""
    expected = F.struct(role.alias("role"), text.alias("text"))
    candidates = []
    for role_escapes, text_escapes in _ESCAPE_LEVELS:
        parts = (
            F.lit(START),
            _escape(role, role_escapes),
            F.lit("\n"),
            _escape(text, text_escapes),
            F.lit(END),
        )
        candidates.append(
            F.get(
                F.filter(
                    F.array(F.concat(*parts)),
                    lambda turn: _parse_turn(turn) == expected,
                ),
                0,
            )
        )
    return F.coalesce(
        *candidates, F.raise_error("a turn does not survive the round trip")
    )


def _parse_turn(turn: Column) -> Column:
    body = _extract_body(turn)
    well_formed = (
        turn.startswith(START)
        & turn.endswith(END)
        & body.contains("\n")
        & ~body.contains(_OPENER)
    )
    role = _unescape(F.substring_index(body, "\n", 1))
    return F.when(
        well_formed, F.struct(role.alias("role"), _extract_content(turn).alias("text"))
    )


def _extract_body(turn: Column) -> Column:
    encoded = turn.cast("binary")
    return F.substring(
        encoded, len(START) + 1, F.octet_length(turn) - len(START) - len(END)
    ).cast("string")


def _extract_content(turn: Column) -> Column:
    return _unescape(F.get(F.split(_extract_body(turn), "\n", 2), 1))


def _slice_bytes(encoded: Column, span: Column) -> Column:
    return F.substring(
        encoded, (span["start"] + 1).cast("int"), span["length"].cast("int")
    )


def _escape(value: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for raw, escaped in escapes:
        value = F.replace(value, F.lit(raw), F.lit(escaped))
    return value


def _unescape(value: Column) -> Column:
    return _escape(
        value, [(escaped, raw) for raw, escaped in (_CONTROL, _BREAK, _ITSELF)]
    )
