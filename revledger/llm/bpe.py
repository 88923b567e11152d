"""Backtracking byte-pair encoding (BPE) and offset-table decoding. Neither requires a shuffle.

A token sequence matches standard BPE output if and only if every adjacent pair is *compatible*: encoding the pair's
concatenated text yields the same two tokens. The encoder therefore never applies merges. It takes the longest
Aho-Corasick match at the current position, tries shorter matches until one is compatible with the previous token,
and backtracks if none is. Failed positions are never revisited, so the running time is linear in the text length.

Tokenizers are loaded from ``tokenizers`` library files. Only the library's normalizer and pre-tokenizer are run.

Each input row produces one output row regardless of its ID, and text is never truncated. Extra columns are passed
through unless they share a name with the output column. Empty input produces empty output.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revledger.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from revledger.llm.pretokens import TOKEN_ID_DTYPE, CachingEncoder, read_tokenizer
from revledger.llm.runtime import make_arrow_udf, text_or_empty

_NONE = -1

# End-of-word symbols are distinguished by shifting their code points past the byte-level alphabet.
_WORD_END_SHIFT = 0x400

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)


def encode(docs_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add an ``ids`` column with the text's token IDs, packed into one binary value as little-endian uint32.

    Special tokens are not added, but any that appear in the text map to their IDs. Null or empty text yields no IDs.
    """
    definition = read_tokenizer(tokenizer_path)
    _validate_byte_level_bpe(json.loads(definition))
    encode_udf = make_arrow_udf(
        docs_df.sparkSession, lambda texts: _get_encoder(definition)(texts), "binary"
    )
    return docs_df.withColumn("ids", encode_udf(text_or_empty()))


def decode(encoded_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    If the tokenizer has no decoder, the raw token strings are joined with spaces. Null ``ids`` decode to an empty
    string, out-of-vocabulary IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if (decoder := json.loads(definition)["decoder"]) and decoder[
        "type"
    ] != "ByteLevel":
        raise ValueError(f"the decoder {decoder['type']} is not supported")
    decode_udf = make_arrow_udf(
        encoded_df.sparkSession, lambda ids: _get_decoder(definition)(ids), "binary"
    )
    return encoded_df.withColumn(
        "decoded",
        F.make_valid_utf8(decode_udf(F.coalesce("ids", F.lit(b""))).cast("string")),
    )


class MergeTable:
    """Index of the tokens reachable from a list of BPE merges, used to tokenize individual words."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self._word_end = end_of_word_suffix
        vocab_size = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._rank = [_NONE] * vocab_size
        self._parts = [(_NONE, _NONE)] * vocab_size

        symbols_by_token = {
            token: symbol for symbol, token in vocabulary.items() if len(symbol) == 1
        }
        for symbol, token in vocabulary.items():
            if end_of_word_suffix and symbol[1:] == end_of_word_suffix:
                symbols_by_token[token] = self._as_word(symbol[0])
        defined_tokens = set(symbols_by_token)
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if not {left, right} <= defined_tokens:
                raise ValueError(
                    f"the merge of {first!r} and {second!r} comes before that of one of its parts"
                )
            defined_tokens.add(token)
            # A merge whose parts can never be adjacent is unreachable, so its token must not be matched.
            if (
                left in symbols_by_token
                and right in symbols_by_token
                and self._compatible(left, right)
            ):
                self._rank_of_pair[left, right] = self._rank[token] = rank
                self._parts[token] = left, right
                symbols_by_token[token] = (
                    symbols_by_token[left] + symbols_by_token[right]
                )

        self._length = [0] * vocab_size
        self._next_shorter = [_NONE] * vocab_size
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, symbols in symbols_by_token.items():
            self._automaton.add_word(symbols, token)
        for token, symbols in symbols_by_token.items():
            prefixes = (
                self._automaton.get(symbols[:end], _NONE)
                for end in range(len(symbols) - 1, 0, -1)
            )
            self._length[token] = len(symbols)
            self._next_shorter[token] = next(
                (prefix for prefix in prefixes if prefix != _NONE), _NONE
            )
        self._automaton.make_automaton()

    def tokens_of(self, word: str) -> list[int]:
        """Return the BPE token IDs for a non-empty word."""
        token_lengths = self._length
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        longest_match = [_NONE] * (len(word) + 1)
        for last_index, token in self._automaton.iter(self._as_word(word)):
            longest_match[last_index + 1 - token_lengths[token]] = token

        tokens: list[int] = []
        failed_positions = set()
        position = 0
        token = longest_match[0]
        while position < len(word):
            if token == _NONE:
                failed_positions.add(position)
                position -= token_lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
            elif (end := position + token_lengths[token]) not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = next_shorter[token]
        return tokens

    def _as_word(self, symbols: str) -> str:
        return (
            symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)
            if self._word_end
            else symbols
        )

    def _compatible(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, checking that no cross-boundary merge takes priority."""
        ranks = self._rank
        parts = self._parts
        pair_ranks = self._rank_of_pair
        rank_limit = no_merge_rank = float("inf")
        while pair_ranks.get((left, right), no_merge_rank) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], parts[left][1]
            elif ranks[right] != _NONE:
                # Equal-rank merges apply left to right, so the cross-boundary merge also wins a tie.
                rank_limit = ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False


class _TextEncoder:
    """Encoding pipeline that handles added tokens, normalization and pre-tokenization before applying BPE."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._table = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def ids_of(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids += self._table.tokens_of(word)
        return ids


class _OffsetDecoder:
    """Decoder that gathers each token's bytes from a contiguous buffer, using an offset table indexed by token ID."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._separator = b"" if config["decoder"] else b" "
        to_bytes = _symbols_to_bytes if config["decoder"] else str.encode
        bytes_by_token = {
            token: to_bytes(symbols)
            for symbols, token in config["model"]["vocab"].items()
        }
        bytes_by_token |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # The last entry is an empty sentinel for all IDs beyond the vocabulary.
        entries = [
            bytes_by_token[token] + self._separator if token in bytes_by_token else b""
            for token in range(max(bytes_by_token) + 2)
        ]
        offsets = lengths_to_offsets(np.array([len(entry) for entry in entries]))
        self._table = to_binary_array(
            np.frombuffer(b"".join(entries), np.uint8), offsets
        )

    def __call__(self, ids: pa.Array) -> pa.Array:
        packed_ids, row_offsets = flatten_bytes(ids)
        data, token_offsets = flatten_bytes(
            self._table.take(
                np.minimum(packed_ids.view(TOKEN_ID_DTYPE), len(self._table) - 1)
            )
        )
        texts = to_binary_array(
            data, token_offsets[row_offsets // TOKEN_ID_DTYPE.itemsize]
        )
        return pc.binary_slice(texts, 0, -1) if self._separator else texts


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    encode_text = _TextEncoder(definition).ids_of
    return CachingEncoder(lambda texts: [encode_text(text) for text in texts])


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> _OffsetDecoder:
    return _OffsetDecoder(definition)


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_UNICODE_TO_BYTE).encode("latin-1", "replace")


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    step_types = {
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    }
    if model["type"] != "BPE" or "ByteLevel" not in step_types:
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported_options = {
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    }
    for token in config["added_tokens"]:
        unsupported_options |= {
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        }
        if token["normalized"] and config["normalizer"]:
            unsupported_options.add("normalized")
    if unsupported_options:
        raise ValueError(
            f"the tokenizer options {sorted(unsupported_options)} are not supported"
        )
