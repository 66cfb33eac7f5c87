"""Byte-level BPE vocabularies, and pre-tokenization of text into pieces that are merged independently."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

# The pre-tokenization regex these vocabularies were trained with. ``piece_starts`` is its vectorized equivalent.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their merges in rank order, stored as arrays that are serialized to the executors."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    character_kinds: np.ndarray
    special: tuple[str, ...]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a ``.tiktoken`` rank file or a ``.json`` tokenizer from ``folder``, which defaults to TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix == ".json":
            return cls.from_description(json.loads(path.read_text(encoding="utf-8")))
        lines = (line.split(b" ") for line in path.read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from token ranks, where adjacent tokens merge if their concatenation is a token.

        A token is always formed from the same pair as when it is encoded in isolation, so
        those pairs are the only merges that can occur.
        """
        merges = [
            _find_last_merge(token, ranks)
            for token in sorted(ranks, key=ranks.get)
            if len(token) > 1
        ]
        return cls.from_merges(ranks, merges)

    @classmethod
    def from_description(cls, config: dict) -> Vocabulary:
        """Build a vocabulary from a ``tokenizers`` JSON config. Raises ``ValueError`` unless it is plain byte-level BPE."""
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        byte_decoder = _byte_decoder()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special = [token["content"] for token in added_tokens]
        token_to_id = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls.from_merges(
            token_to_id,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special,
        )

    @classmethod
    def from_merges(
        cls,
        token_to_id: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special: Sequence[str] = (),
    ) -> Vocabulary:
        """Build a vocabulary from token ids and ordered merges.

        Raises ``ValueError`` if a merge ranks before one of its parts, which never happens in a trained vocabulary.
        """
        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            merge_ranks.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise ValueError("a merge ranks before one of its parts")
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        return cls(
            token_bytes=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array(
                [token_to_id[bytes([value])] for value in range(256)], np.int32
            ),
            pairs=pd.Index(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                dtype=np.int64,
            ),
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
            character_kinds=_codepoint_categories(),
            special=tuple(special),
        )

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE`` if the pair does not merge."""
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, NO_MERGE, ranks).astype(np.int32)

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that delimit ``SPLIT_PATTERN`` matches in a buffer of concatenated UTF-8 texts.

        Whether a match starts at a character depends only on a few adjacent characters, so the check
        is vectorized over the whole buffer and long runs cause no backtracking.
        """
        codepoints = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        n_chars = len(codepoints)
        is_text_start = np.zeros(n_chars + 1, bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True
        categories = self.character_kinds[codepoints]
        is_whitespace = categories == _SPACE

        is_piece_start = is_text_start.copy()
        # A category change starts a new piece, except that a plain space attaches to the piece after it.
        is_piece_start[1:n_chars] |= (categories[1:] != categories[:-1]) & (
            codepoints[:-1] != ord(" ")
        )
        # The last character of a whitespace run starts a new piece, unless the run ends the text.
        is_piece_start[:n_chars][:-1] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:n_chars]
        )
        apostrophes = np.flatnonzero(
            is_piece_start[:n_chars] & (codepoints == ord("'"))
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + step]]
                matches = matches[codepoints[matches + step] == ord(letter)]
            is_piece_start[matches + 1] = False
            is_piece_start[matches + 1 + len(suffix)] = True
        return np.append(char_offsets[is_piece_start[:n_chars]], len(data))


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(parts[pos] + parts[pos + 1], NO_MERGE), pos)
            for pos in range(len(parts) - 1)
        )
        if rank == NO_MERGE:
            raise ValueError(f"no series of merges reaches the token {token!r}")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts[0], parts[1]


def _byte_decoder() -> dict[int, int]:
    """Map code points from 256 upwards back to the non-printable and space bytes they represent in tokenizer files."""
    escaped_bytes = [
        value
        for value in range(256)
        if not chr(value).isprintable() or value == ord(" ")
    ]
    return {256 + index: value for index, value in enumerate(escaped_bytes)}


def _codepoint_categories() -> np.ndarray:
    """Return the category of every code point, using tiktoken's regex engine so that the Unicode versions match."""
    categories = np.full(0x110000, _OTHER, np.uint8)
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    for category, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "kinds", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matches = bytes(matcher.encode_ordinary(all_chars)).decode()
        categories[np.frombuffer(matches.encode("utf-32-le"), np.uint32)] = category
    return categories
