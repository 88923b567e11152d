"""Tests for suffix-array deduplication against brute-force n-gram counting."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revledger.llm import bwt, queries
from revledger.llm.suffix_dedup import drop_repeats, find_repeats
from tests.compare import collect_multiset
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_documents,
    generate_text,
    with_colliding_columns,
)


def run_suffix_dedup(spark, rows, *args) -> Counter:
    result = find_repeats(make_corpus(spark, rows), *args).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 12))
def test_lcp_array_matches_brute_force_up_to_threshold(symbols, threshold):
    symbols = [*symbols, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert bwt.build_inverse_suffix_array(np.array(symbols, np.uint16))[
        suffix_array
    ].tolist() == list(range(len(symbols)))
    lcp_lengths = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    bwt_symbols = np.array([symbols[start - 1] for start in suffix_array], np.uint16)
    assert bwt.build_lcp_array(bwt_symbols, threshold).tolist() == [
        0,
        *(min(lcp, threshold) for lcp in lcp_lengths),
        0,
    ]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(60, 2**19), (60, 1500), (7, 4000), (1, 100)]
)
def test_byte_spans_match_brute_force_with_hot_anchor(spark, length, shard_bytes):
    rng = random.Random(2)
    shared_text = generate_text(0, 40)
    excerpts = [
        shared_text[rng.randrange(30) :][: rng.randrange(45, 80)] for _ in range(150)
    ]
    texts = [
        generate_text(seed, 20) + excerpt + generate_text(1000 + seed, 9)
        for seed, excerpt in enumerate(excerpts, start=1)
    ]
    texts += [
        "x" * length,
        "y" * (length + 1),
        "ab" * length,
        2 * generate_text(200, 30),
        shared_text[100:130],
        shared_text[130:160],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, start=100),
        (10, shared_text[100:160]),
        (11, generate_text(8, 30_000)[64_000:67_000]),
    ]
    assert run_suffix_dedup(spark, rows, length, shard_bytes) == Counter(
        brute_force.find_repeated_spans(rows, length)
    )


def test_detects_repeats_within_single_segment(spark):
    assert run_suffix_dedup(spark, [(1, "z" * 401)]) == Counter([(1, ((0, 401),), b"")])


def test_drop_repeats_preserves_utf8_boundaries_and_clean_documents(spark):
    passage = "a passage that is long enough to count"
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "nothing here is said twice at such a length"),
    ]
    rows = [
        *clean_rows,
        (3, f"1{passage}é."),
        (4, f"2{passage}è!"),
        (5, f"\n{passage}\n"),
    ]
    assert collect_multiset(drop_repeats(make_corpus(spark, rows), 30)) == Counter(
        with_colliding_columns([*clean_rows, (3, "1."), (4, "2!")])
    )


def test_query_matches_brute_force(spark, sample_tables):
    rows = read_documents(sample_tables)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force.find_repeated_spans(rows, 400)
        )
    ]
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for _, spans in brute_force.find_repeated_word_spans(rows, 51)
    ]
    expected = [(*row, count) for row, count in zip(expected, repeated_word_counts)]
    assert collect_multiset(queries.repeated_passages(spark, sample_tables)) == Counter(
        expected
    )


def test_query_reports_repeats_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    words = [f"w{i}" for i in range(51)]
    passages = [
        " ".join(words),
        "\r\n".join(words),
        " ".join(words[:50]),
        " ".join(words[1:]),
    ]
    texts = [
        f"{generate_text(seed, 60)} {passage} {generate_text(10 + seed, 60)}"
        for seed, passage in enumerate(passages)
    ]
    make_corpus(spark, list(enumerate([*texts, None]))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    assert collect_multiset(result_df) == Counter(
        [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    )


@pytest.mark.parametrize(("words", "shard_bytes"), [(12, 2**19), (12, 1500), (1, 4000)])
def test_word_spans_match_brute_force_with_hot_anchor(spark, words, shard_bytes):
    rng = random.Random(3)
    shared_words = generate_text(0, 30).split()
    excerpts = [
        rng.choice(" \t\n").join(
            shared_words[rng.randrange(8) :][: rng.randrange(9, 18)]
        )
        for _ in range(150)
    ]
    texts = [
        f" {generate_text(seed, 20)} {excerpt}  {generate_text(1000 + seed, 9)}\n"
        for seed, excerpt in enumerate(excerpts, start=1)
    ]
    texts += [
        "x " * words,
        "y " * (words + 1),
        "a b " * words,
        " ".join("z" * words),
        " ".join("z" * words),
        " " * 99,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, start=100),
        (10, generate_text(9, 70_000)),
        (11, generate_text(9, 66_000)[-9000:]),
    ]
    result = find_repeats(
        make_corpus(spark, rows), 400, shard_bytes, min_words=words
    ).collect()
    actual = Counter((row.doc_id, tuple(map(tuple, row.word_spans))) for row in result)
    assert actual == Counter(brute_force.find_repeated_word_spans(rows, words))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " " * 500)]])
def test_corpus_without_words_has_no_word_spans(spark, rows):
    assert [
        row.word_spans
        for row in find_repeats(make_corpus(spark, rows), min_words=3).collect()
    ] == [[]] * len(rows)


@pytest.mark.parametrize("largest", [511, 512, 2**14 - 1, 2**16, bwt.MAX_SYMBOLS - 1])
def test_inverse_suffix_array_supports_large_alphabets(largest):
    symbols = [*random.Random(largest).choices([1, largest - 1, largest], k=300), 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert bwt.build_inverse_suffix_array(np.array(symbols, np.uint32))[
        suffix_array
    ].tolist() == list(range(len(symbols)))


def test_empty_corpus(spark):
    assert not run_suffix_dedup(spark, [])
