"""Tests for encoding, decoding and token counting against the reference tokenizer libraries."""

from __future__ import annotations

import json
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revledger.llm import bpe, queries
from revledger.llm.pretokens import TOKEN_ID_DTYPE, pre_tokenize, get_tokenizer_path
from revledger.llm.token_counts import count_tokens
from tests.compare import collect_multiset, collect_tuples, get_physical_plan
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    read_documents,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(str(get_tokenizer_path(name))) for name in (WORDS, BYTES)
}
SENTENCEPIECE = SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECES)))

EDGE_CASE_FRAGMENTS = [*" \n\t\r.,!'sa1éΣ́    　\x85\x1c▁中", "<|endoftext|>", "'ll"]


def encode_with_reference(name: str, text: str | None) -> list[int]:
    if name == PIECES:
        return SENTENCEPIECE.encode(text or "")
    return REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)
def test_pre_tokenization_preserves_token_ids(name, text):
    assert [
        token
        for part in pre_tokenize(text)
        for token in encode_with_reference(name, part)
    ] == encode_with_reference(name, text)


@settings(max_examples=300, deadline=None, database=None)
@given(st.randoms(use_true_random=False), st.text("abc", min_size=1, max_size=40))
def test_backtracking_matches_naive_bpe(rng, word):
    tokens, merges = list("abc"), []
    for _ in range(20):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))

    merged = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(merged, merged[1:]))
        if pair in merges
    ]:
        _, pos = min(candidates)
        merged[pos : pos + 2] = [merged[pos] + merged[pos + 1]]
    table = bpe.MergeTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    assert [tokens[token_id] for token_id in table.tokens_of(word)] == merged


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    path = get_tokenizer_path(name)
    result = bpe.decode(bpe.encode(make_corpus(spark, EDGE_CASE_ROWS), path), path)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = encode_with_reference(name, text)
        decoded = REFERENCE_TOKENIZERS[name].decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                text,
                *COLLIDING_COLUMNS,
                np.array(ids, TOKEN_ID_DTYPE).tobytes(),
                decoded,
            )
        )
        assert name != BYTES or decoded == (text or "")
    assert collect_multiset(result) == Counter(expected)


def test_decode_handles_null_and_invalid_ids(spark):
    invalid_ids = [
        *encode_with_reference(BYTES, "😀")[:1],
        99_999,
        *encode_with_reference(BYTES, "a"),
    ]
    df = spark.createDataFrame(
        [(None,), (np.array(invalid_ids, TOKEN_ID_DTYPE).tobytes(),)], "ids binary"
    )
    assert collect_tuples(
        bpe.decode(df, get_tokenizer_path(BYTES)).select("decoded")
    ) == [("",), ("�a",)]


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    config = json.loads(get_tokenizer_path(BYTES).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="does not split"):
        bpe.encode(make_corpus(spark, []), tmp_path / "other.json")


def test_encoding_query(spark, sample_tables):
    expected = []
    for doc_id, text in read_documents(sample_tables):
        ids = encode_with_reference(WORDS, text)
        decoded = REFERENCE_TOKENIZERS[WORDS].decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(np.array(ids, TOKEN_ID_DTYPE).tobytes()),
                sha256(decoded),
            )
        )
    result = queries.encoded_documents(spark, sample_tables)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("<lambda>(") == 2
    )
    assert collect_multiset(result) == Counter(expected)


@pytest.mark.parametrize(
    ("name", "broadcast"), [(PIECES, 0), (PIECES, 3000), (WORDS, 250_000)]
)
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, name, broadcast
):
    expected = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(name, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_multiset(
        count_tokens(
            make_corpus(spark, EDGE_CASE_ROWS), get_tokenizer_path(name), broadcast
        )
    ) == Counter(expected)


def test_encode_decode_and_count_match_reference_on_fuzzed_text(spark):
    rng = random.Random(5)
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        "<|ENDOFTEXT|>",
        "<s>",
        "</w>",
        "the",
        "İ",
        "ﬁ",
        "😀",
        "\0",
        "    ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(5000)
    ]
    docs = make_corpus(spark, rows)
    tokenizer_path = get_tokenizer_path(WORDS)
    for row in bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path).collect():
        ids = encode_with_reference(WORDS, row.text)
        assert np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() == ids
        assert row.decoded == REFERENCE_TOKENIZERS[WORDS].decode(
            ids, skip_special_tokens=False
        )
    counts = count_tokens(docs, get_tokenizer_path(PIECES)).select("doc_id", "n_tokens")
    assert dict(collect_tuples(counts)) == {
        doc_id: len(encode_with_reference(PIECES, text)) for doc_id, text in rows
    }


def test_token_counts_query(spark, sample_tables):
    rows = read_documents(sample_tables)
    counts = [
        (doc_id, len(text.encode()), len(encode_with_reference(PIECES, text)))
        for doc_id, text in rows
    ]
    assert collect_multiset(queries.token_counts(spark, sample_tables)) == Counter(
        (*row, row[2] > 4096) for row in counts
    )


def test_empty_corpus(spark):
    assert (
        bpe.decode(
            bpe.encode(make_corpus(spark, []), get_tokenizer_path(WORDS)),
            get_tokenizer_path(WORDS),
        ).collect()
        == []
    )
    assert (
        count_tokens(make_corpus(spark, []), get_tokenizer_path(PIECES)).collect() == []
    )


def test_corpus_with_only_null_text(spark):
    docs = make_corpus(spark, [(1, None)])
    assert bpe.decode(
        bpe.encode(docs, get_tokenizer_path(WORDS)), get_tokenizer_path(WORDS)
    ).first()[-2:] == (b"", "")
    assert collect_tuples(count_tokens(docs, get_tokenizer_path(PIECES))) == [(1, 0, 0)]
