"""Tests for exact deduplication against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from revledger.llm import exact_dedup
from revledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import collect_multiset, collect_tuples, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_colliding_columns

HOT_KEY_ROWS = [(100 + i, "hot" + " " * (i % 3) + "text") for i in range(60)] + [
    (102, "hot  text")
] * 2
COLD_KEY_ROWS = [(200 + i, f"cold {i // 2}") for i in range(100)]
ROWS = [
    *EDGE_CASE_ROWS,
    *HOT_KEY_ROWS,
    *COLD_KEY_ROWS,
    (None, "hot\t\ntext"),
    (300, "hot text"),
    (301, "HOT text"),
]


@pytest.mark.parametrize("support", [1e-4, 0.2, 1.0])
def test_result_is_independent_of_hot_key_threshold(spark, support):
    expected = brute_force.exact_copies(ROWS)
    assert collect_multiset(
        find_exact_duplicates(make_corpus(spark, ROWS), support)
    ) == Counter(expected)
    survivors = [row for row, expected_row in zip(ROWS, expected) if expected_row[3]]
    assert collect_multiset(
        drop_exact_duplicates(make_corpus(spark, ROWS), support)
    ) == Counter(with_colliding_columns(survivors))


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = exact_dedup._materialize_digests(
        make_corpus(spark, ROWS), exact_dedup._dedup_priority()
    )
    survivors_df = exact_dedup._find_hot_digest_survivors(digests_df, support=0.2)
    assert collect_tuples(survivors_df.select("winner.doc_id", "group_size")) == [
        (102, 63)
    ]


def test_duplicates_of_survivor_are_not_shuffled_to_one_partition(spark):
    docs_df = spark.range(0, 4000, numPartitions=4).select(
        F.lit(7).alias("doc_id"), F.lit("same").alias("text")
    )
    partition_counts = (
        find_exact_duplicates(docs_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if("kept"))
        .collect()
    )
    assert (
        max(num_rows for _, num_rows, _ in partition_counts) < 4000
        and sum(num_kept for _, _, num_kept in partition_counts) == 1
    )


def test_plan_uses_broadcast_join_and_no_python_udfs(spark):
    plan = get_physical_plan(drop_exact_duplicates(make_corpus(spark, ROWS)))
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_empty_corpus(spark):
    assert (
        find_exact_duplicates(make_corpus(spark, [])).collect()
        == drop_exact_duplicates(make_corpus(spark, [])).collect()
        == []
    )
