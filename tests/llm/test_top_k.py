"""Tests for histogram-based top-k search against a brute-force sort of all scores."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revledger.llm.top_k import quantized, top_k_search
from tests.compare import collect_multiset

VECTOR_SCHEMA = "vec_id long, vector array<long>"
EDGE_CASE_VECTORS = [
    (None, [1, 1, 1]),
    (900, None),
    (901, [1, None, 1]),
    (902, []),
    (903, [2]),
    (903, [2]),
    (903, [-1, 2, 0, 7]),
]


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    results = Counter()
    for query_id, query in drop_nulls(queries):
        others = [row for row in drop_nulls(candidates) if row[0] != query_id]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )[:k]
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        )
    return results


def run_top_k_search(spark, queries, candidates, k, **search_options):
    colliding_columns = {
        name: F.lit(name) for name in ("row", "low", "wanted", "score")
    }
    dfs = (
        spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(colliding_columns)
        for rows in (queries, candidates)
    )
    return collect_multiset(top_k_search(*dfs, k, **search_options))


@pytest.mark.parametrize(("largest", "bins"), [(2, 4), (2**29, 2**16)])
def test_multiple_blocks_with_ties_and_edge_cases(spark, largest, bins):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(3)])
        for vec_id in range(120)
    ]
    rows += [(vec_id, [largest] * 3) for vec_id in range(200, 260)] + EDGE_CASE_VECTORS
    queries = rows[::7] + EDGE_CASE_VECTORS
    assert run_top_k_search(
        spark, queries, rows, 5, bins=bins, block_rows=16
    ) == brute_force_top_k(queries, rows, 5)


@pytest.mark.parametrize(
    "rows", [[], [(1, [3])], [(1, [0]), (2, [0])], [(1, [3]), (2, [-4]), (3, [5])]]
)
def test_fewer_than_k_candidates(spark, rows):
    assert run_top_k_search(spark, rows, rows, 5, block_rows=1) == brute_force_top_k(
        rows, rows, 5
    )


def test_raises_if_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        run_top_k_search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantization(spark):
    embedding = F.array(
        *map(F.lit, [0.5, -0.001, None, float("nan"), float("-inf"), 1e30])
    )
    assert spark.range(1).select(quantized(embedding, 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
