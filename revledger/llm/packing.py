"""Pack documents into training sequences with sum-of-squares online bin packing, without a shuffle.

Each task streams through its own partition. A document first fills as many complete sequences as it can. The
remainder is placed at the fill level that minimises the sum, over all levels, of the squared number of open windows.
This keeps gaps of every size available, so most remainders complete a window and few documents are split.

Documents are never truncated, and those with a null id are packed too. Extra columns are ignored, and empty input
produces empty output.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.pretokens import (
    TOKEN_ID_DTYPE,
    CachingEncoder,
    load_tokenizer,
    read_tokenizer,
)
from revledger.llm.runtime import Batches, map_batches, text_or_empty

_SEQUENCES_PER_TASK = 2**33
_TOKENS_PER_BATCH = 2**20
_MOST_WAITING_TOKENS = 2**24
_INTEGER_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")

# Number of pre-tokens cached per worker. The cache stays in worker memory during later jobs.
_CACHE_SIZE = 250_000


class DocumentChunk(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: Any
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split the chunk into its first ``length`` token ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    capacity: int = 1024,
    end_id: int = 0,
    top_up: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text encodes to
    just ``end_id``, and rows are not deduplicated. Sequence ids are unique but not consecutive.

    With ``top_up``, a task's remaining open windows are filled with tokens from the emptiest ones, so only one needs
    padding. Without it, only documents longer than ``capacity`` are split. Each partition is sorted by id and text
    so that task retries produce the same sequences.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    definition = read_tokenizer(tokenizer)

    def pack_partition(batches: Batches) -> Batches:
        if (first_batch := next(filter(len, batches), None)) is None:
            return
        documents = _encode_documents(
            itertools.chain([first_batch], batches), _get_encoder(definition), end_id
        )
        sequences = enumerate(
            pack_windows(documents, capacity, top_up),
            first_batch["task"][0].as_py() * _SEQUENCES_PER_TASK,
        )
        for sequence_batch in itertools.batched(
            sequences, max(1, _TOKENS_PER_BATCH // max(capacity, 256))
        ):
            yield _to_record_batch(sequence_batch, first_batch["doc_id"].type)

    texts = docs.select("doc_id", text_or_empty().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    schema_fields = [
        f"doc_id {texts.dtypes[0][1]}",
        *(f"{name} long" for name in _INTEGER_COLUMNS),
        "ids binary",
    ]
    return map_batches(
        texts.withColumn("task", F.spark_partition_id()),
        pack_partition,
        ", ".join(schema_fields),
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks by ``sequence_id``, returning ``ids``, unpadded ``n_tokens`` and chunk start ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = F.rpad(
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def pack_windows(
    documents: Iterable[DocumentChunk], capacity: int, top_up: bool = True
) -> Iterator[list[DocumentChunk]]:
    """Pack a stream of whole documents into windows, yielding each window as soon as it is complete."""
    open_windows = _OpenWindows(capacity)
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_chunk, remainder = remainder.cut(capacity)
            yield [full_chunk]
        # Copy the slice so that a buffered chunk does not keep a long document's entire array in memory.
        if len(remainder.ids) and (
            full_window := open_windows.place(
                remainder._replace(ids=remainder.ids.copy())
            )
        ):
            yield full_window
        if open_windows.tokens > _MOST_WAITING_TOKENS:
            yield from open_windows.closed(top_up)
            open_windows = _OpenWindows(capacity)
    yield from open_windows.closed(top_up)


class _OpenWindows:
    """A task's partially filled windows, indexed by fill level."""

    def __init__(self, capacity: int) -> None:
        self.tokens = 0
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._at_level: dict[int, list[list[DocumentChunk]]] = defaultdict(list)

    def place(self, chunk: DocumentChunk) -> list[DocumentChunk] | None:
        """Add a chunk shorter than the capacity to a window, and return that window if it is now full."""
        level = self._best_level(len(chunk.ids))
        window = []
        if level:
            window = self._at_level[level].pop()
            self._counts[level] -= 1
        window.append(chunk)
        level += len(chunk.ids)
        self.tokens += len(chunk.ids)
        if level == self._capacity:
            self.tokens -= level
            return window
        self._at_level[level].append(window)
        self._counts[level] += 1
        return None

    def closed(self, top_up: bool) -> Iterator[list[DocumentChunk]]:
        """Flush all open windows, fullest first. With ``top_up``, fill each one from the emptiest windows."""
        pending = [
            window
            for level in sorted(self._at_level)
            for window in self._at_level[level]
        ]
        while pending:
            window = pending.pop()
            free_capacity = self._capacity - sum(len(chunk.ids) for chunk in window)
            while top_up and free_capacity and pending:
                moved_chunk, remainder = pending[0].pop().cut(free_capacity)
                window.append(moved_chunk)
                free_capacity -= len(moved_chunk.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    del pending[0]
            yield window

    def _best_level(self, length: int) -> int:
        """Return the fill level (0 for a new window) that minimises the sum of squares. Ties go to the fullest."""
        source_counts = self._counts[: self._capacity - length + 1]
        target_counts = self._counts[length:]
        cost_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
        # Empty and full windows do not contribute to the sum of squares.
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    encode = load_tokenizer(definition).encode_batch_fast
    return CachingEncoder(
        lambda texts: [
            encoding.ids for encoding in encode(texts, add_special_tokens=False)
        ],
        _CACHE_SIZE,
    )


def _encode_documents(
    batches: Batches, encoder: CachingEncoder, end_id: int
) -> Iterator[DocumentChunk]:
    end_id_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in batches:
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), encoder(batch["text"]).to_pylist()
        ):
            ids = np.frombuffer(encoded + end_id_bytes, TOKEN_ID_DTYPE)
            yield DocumentChunk(doc_id, 0, len(ids), ids)


def _to_record_batch(
    sequences: Iterable[tuple[int, list[DocumentChunk]]], id_type: pa.DataType
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in sequences:
        offset = 0
        for doc_id, start, doc_tokens, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    schema = pa.schema(
        [
            ("doc_id", id_type),
            *((name, pa.int64()) for name in _INTEGER_COLUMNS),
            ("ids", pa.binary()),
        ]
    )
    return pa.record_batch(list(zip(*rows)), schema=schema)
