"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from revledger.llm import jaccard
from revledger.llm.components import connected_components
from revledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from revledger.llm.runtime import intermediate_tables
from tests.compare import collect_multiset, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_colliding_columns,
)


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [f"w{rng.randrange(50)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def make_similarity_clusters() -> list[tuple[int, str]]:
    """Generate texts above and below any similarity threshold: star and chain graphs, a large cluster, boilerplate and a tiny vocabulary."""
    rng = random.Random(7)
    texts = [
        apply_random_edits(generate_text(size, size), rng, rng.randrange(5))
        for size in range(1, 120, 4)
        for _ in range(6)
    ]
    texts += [
        apply_random_edits(generate_text(0, 150), rng, rng.randrange(4))
        for _ in range(120)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [
        f"{generate_text(1, 60)} {generate_text(seed, seed % 20)}" for seed in range(40)
    ]
    texts += [
        generate_text(seed, seed % 30, vocabulary=3).upper() for seed in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize(
    ("words", "percent", "block_entries"), [(3, 90, 1000), (5, 80, 2**18), (1, 50, 300)]
)
def test_degrees_and_components_match_brute_force(spark, words, percent, block_entries):
    rows = [
        *EDGE_CASE_ROWS,
        (10, generate_text(8, 29_000)),
        *make_similarity_clusters(),
    ]
    result_df = jaccard_join(
        make_corpus(spark, rows), SimilarityConfig(words, percent), block_entries
    )
    assert collect_multiset(result_df) == Counter(
        brute_force.find_near_duplicates(rows, words, percent)
    )


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (1, 60)])
def test_skew_handling_preserves_components(spark, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard, "_CROWD", 2)
    result_df = find_near_duplicate_groups(
        make_corpus(spark, make_similarity_clusters()),
        SimilarityConfig(words, percent),
        block_entries=300,
    )
    assert collect_multiset(result_df) == Counter(
        row[:3]
        for row in brute_force.find_near_duplicates(
            make_similarity_clusters(), words, percent
        )
    )


@pytest.fixture
def products(monkeypatch) -> list[tuple[int, int]]:
    """Record the tile and block counts of each block matrix multiplication."""
    original_multiply = jaccard._BlockSimilarityJoin._multiplied
    counts = []

    def multiply_spy(similarity_join, tiles, blocks):
        counts.append((tiles.count(), blocks.count()))
        return original_multiply(similarity_join, tiles, blocks)

    monkeypatch.setattr(jaccard._BlockSimilarityJoin, "_multiplied", multiply_spy)
    return counts


def test_large_near_duplicate_group_needs_few_tiles_per_block(spark, products):
    rows = [(doc_id, f"{generate_text(0, 100)} {doc_id}") for doc_id in range(3000)]
    result_df = find_near_duplicate_groups(make_corpus(spark, rows), block_entries=1000)
    assert collect_tuples(result_df.select("component_id").distinct()) == [(0,)]
    assert sum(num_tiles / num_blocks for num_tiles, num_blocks in products) < 4


def test_dissimilar_texts_with_shared_template_are_pruned_before_multiplication(
    spark, products
):
    rows = [
        (doc_id, f"{generate_text(0, 172)} {doc_id} {generate_text(doc_id + 1, 31)}")
        for doc_id in range(500)
    ]
    assert (
        find_near_duplicate_groups(make_corpus(spark, rows))
        .filter("component_id != doc_id")
        .isEmpty()
    )
    assert [num_tiles for num_tiles, _ in products] == [0]


def test_keeps_one_document_per_group(spark):
    text = generate_text(1, 200)
    duplicates = [
        (None, text),
        (21, text.upper().replace("Ü", "ü").replace("ÇÃ", "çã")),
        (22, f"{text} and more"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, [*EDGE_CASE_ROWS, *duplicates, (20, text)])
    )
    assert collect_multiset(deduplicated_df) == Counter(
        with_colliding_columns([*set(EDGE_CASE_ROWS), (20, text)])
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words(spark, rows):
    assert sorted(collect_tuples(jaccard_join(make_corpus(spark, rows)))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(3).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    with intermediate_tables(spark) as store:
        actual = dict(
            collect_tuples(
                connected_components(
                    spark.createDataFrame(edges, "high long, low long"), store
                )
            )
        )
    assert actual == dict.fromkeys(path, 0) | dict.fromkeys(
        [999, *range(500, 600)], 500
    )
