"""Tests for sequence packing: bin packing against a brute-force reference, and token IDs against the tokenizer."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revledger.llm import packing, queries
from revledger.llm.packing import (
    DocumentChunk,
    pack_documents,
    assemble_sequences,
    pack_windows,
)
from revledger.llm.pretokens import TOKEN_ID_DTYPE, get_tokenizer_path
from tests.compare import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, read_documents

TOKENIZER = get_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER))


def ids_of(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def get_window_token_counts(sizes: list[int], capacity: int, top_up: bool) -> list[int]:
    documents = (
        DocumentChunk(doc_id, 0, size, np.zeros(size, TOKEN_ID_DTYPE))
        for doc_id, size in enumerate(sizes)
    )
    return sorted(
        sum(len(chunk.ids) for chunk in window)
        for window in pack_windows(documents, capacity, top_up)
    )


def get_sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are non-empty and contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_document_placement_minimizes_sum_of_squares(seed):
    rng = random.Random(seed)
    capacity = 12
    fill_levels = []
    sizes = [rng.randrange(1, capacity) for _ in range(60)]
    for size in sizes:
        candidates = []
        for level in {0, *fill_levels}:
            new_levels = list(
                (Counter([*fill_levels, level + size]) - Counter([level])).elements()
            )
            sum_of_squares = sum(
                count**2
                for new_level, count in Counter(new_levels).items()
                if new_level < capacity
            )
            candidates += (
                [(sum_of_squares, -level, new_levels)]
                if level + size <= capacity
                else []
            )
        fill_levels = min(candidates)[2]
    assert get_window_token_counts(sizes, capacity, top_up=False) == sorted(fill_levels)


def test_partial_window_buffer_is_bounded(monkeypatch):
    monkeypatch.setattr(packing, "_MOST_WAITING_TOKENS", 100)
    infinite_chunks = (
        DocumentChunk(doc_id, 0, 7, np.zeros(7, TOKEN_ID_DTYPE))
        for doc_id in itertools.count()
    )
    assert len(list(itertools.islice(pack_windows(infinite_chunks, 10), 50))) == 50
    assert get_window_token_counts([7] * 11, 10, top_up=True) == [7] + [10] * 7


@pytest.mark.parametrize("top_up", [True, False])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, top_up):
    chunks = pack_documents(
        make_corpus(spark, EDGE_CASE_ROWS), TOKENIZER, capacity=64, top_up=top_up
    ).collect()
    packed_tokens = Counter(
        (chunk.doc_id, chunk.doc_tokens, pos, token_id)
        for chunk in chunks
        for pos, token_id in enumerate(
            np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist(), chunk.start
        )
    )
    encoded_docs = [(doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert packed_tokens == Counter(
        (doc_id, len(token_ids), *entry)
        for doc_id, token_ids in encoded_docs
        for entry in enumerate(token_ids)
    )
    assert max(get_sequence_lengths(chunks)) == 64
    assert top_up or all(chunk.start % 64 == 0 for chunk in chunks)


@pytest.mark.parametrize(("text", "padding"), [("one two three", 0), ("one two", 13)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    (sequence,) = assemble_sequences(
        pack_documents(make_corpus(spark, [(1, text)]), TOKENIZER, capacity=16),
        16,
        pad_id=9,
    ).collect()
    assert np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist() == ids_of(text) + [
        9
    ] * padding and sequence.offsets == [0]


def test_query_pads_at_most_one_sequence_and_avoids_shuffle(spark, sample_tables):
    result_df = queries.packed_pieces(spark, sample_tables)
    assert "Exchange" not in get_physical_plan(result_df)
    chunks = result_df.collect()
    token_ids = {
        doc_id: np.array(ids_of(text), TOKEN_ID_DTYPE)
        for doc_id, text in read_documents(sample_tables)
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    num_full, remainder = divmod(sum(map(len, token_ids.values())), 1024)
    assert (
        sorted(get_sequence_lengths(chunks))
        == [remainder] * bool(remainder) + [1024] * num_full
    )


def test_empty_corpus(spark):
    assert (
        assemble_sequences(pack_documents(make_corpus(spark, []), TOKENIZER)).collect()
        == []
    )
