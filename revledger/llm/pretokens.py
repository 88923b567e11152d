"""Split text into pre-tokens (spans that no token crosses), so that each distinct one is encoded only once.

The split points are valid for tokenizers that split on spaces and between letters and punctuation. Skipping a split
is always safe, so scripts written without spaces simply produce long pre-tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from revledger.llm.arrays import to_binary_array, flatten_bytes

# Layout of token ids in binary columns, matching the token files used for training.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Whitespace, punctuation and scripts that a tokenizer must encode identically with and without pre-tokenization.
PROBE_TEXT = "  It's 2024: we'll   see,\tno?\n\nÉté  à l'ΟΔΟΣ\u00a0 e\u0301 中文。\nA1. b2;c!\r\nend \n x \n"

_ALPHANUMERIC, _STOP, _SPACE, _OTHER_BLANK, _VISIBLE, _CONTINUATION = range(6)
_BYTE_CLASSES = np.full(256, _CONTINUATION, np.uint8)
_BYTE_CLASSES[:128] = [
    _ALPHANUMERIC if chr(byte).isalnum() else _VISIBLE for byte in range(128)
]
_BYTE_CLASSES[:32] = _OTHER_BLANK
_BYTE_CLASSES[list(b".,;:!?")] = _STOP
_BYTE_CLASSES[list(b" \n")] = _SPACE

# Second-to-last UTF-8 byte of every non-ASCII whitespace character and of the SentencePiece space marker.
_UNICODE_SPACE_PREFIX_BYTES = [0xC2, 0x80, 0x81, 0x96, 0x9A]

_CACHED_PRE_TOKENS, _LONGEST_CACHED = 600_000, 64


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def pre_tokenize_batch(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pre-tokens of all texts in order, and the offsets that delimit each text."""
    data, text_offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] == _STOP) & (
        byte_classes[:-1] == _ALPHANUMERIC
    )

    space_indices = np.flatnonzero(byte_classes[1:] == _SPACE) + 1
    prev_classes = byte_classes[space_indices - 1]
    after_unicode_space = (prev_classes == _CONTINUATION) & np.isin(
        data[space_indices - 2], _UNICODE_SPACE_PREFIX_BYTES
    )
    space_indices = space_indices[
        (prev_classes != _SPACE) & (prev_classes != _OTHER_BLANK) & ~after_unicode_space
    ]
    is_boundary[space_indices] = True

    line_starts = (
        space_indices[
            (data[space_indices] == ord("\n")) & (space_indices + 1 < len(data))
        ]
        + 1
    )
    is_boundary[line_starts[byte_classes[line_starts] == _ALPHANUMERIC]] = True
    is_boundary[text_offsets] = True
    pre_token_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(
        data, pre_token_offsets
    ).dictionary_encode(), np.searchsorted(pre_token_offsets, text_offsets)


def pre_tokenize(text: str) -> list[str]:
    """Split a single text into pre-tokens."""
    return [
        pre_token.decode()
        for pre_token in pre_tokenize_batch(pa.array([text]))[0].to_pylist()
    ]


def read_tokenizer(path: str | Path) -> str:
    """Read a ``tokenizers`` definition file. Raises ``ValueError`` if pre-tokenization would change its token ids."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = PROBE_TEXT + "".join(
        f"a  {token} b{token}.\n{token}" for token in added_tokens
    )
    expected_ids, *pre_token_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *pre_tokenize(probe)]
    )
    if expected_ids != [token_id for ids in pre_token_ids for token_id in ids]:
        raise ValueError(f"{path} does not split text at spaces and punctuation")
    return definition


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. It is single-threaded by default, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingEncoder:
    """Encodes text columns with a pre-token cache, calling ``encode`` only on cache misses."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        size: int = _CACHED_PRE_TOKENS,
    ) -> None:
        self._encode, self._size = encode, size
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a single binary value."""
        pre_tokens, text_offsets = pre_tokenize_batch(texts)
        ids = pa.array(
            self._ids_of(pre_tokens.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        data, byte_offsets = flatten_bytes(ids.take(pre_tokens.indices))
        return to_binary_array(data, byte_offsets[text_offsets])

    def _ids_of(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        ids = list(map(self._known.get, pre_tokens))
        miss_indices = [index for index, cached in enumerate(ids) if cached is None]
        # Evict the newest entries first, since frequent pre-tokens tend to be cached early.
        for _ in range(
            min(len(self._known), len(self._known) + len(miss_indices) - self._size)
        ):
            self._known.popitem()
        for start in range(0, len(miss_indices), 1024):
            batch_indices = miss_indices[start : start + 1024]
            for index, token_ids in zip(
                batch_indices,
                self._encode(
                    [pre_tokens[i].decode(errors="replace") for i in batch_indices]
                ),
            ):
                ids[index] = np.array(token_ids, TOKEN_ID_DTYPE).tobytes()
                if len(pre_tokens[index]) <= _LONGEST_CACHED:
                    self._known[pre_tokens[index]] = ids[index]
        return ids
