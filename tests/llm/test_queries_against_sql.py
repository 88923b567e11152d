"""Tests for the built-in corpus queries against their reference SQL."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from revledger.llm import queries, queries_sql
from tests.compare import collect_multiset


def digests_of_conversations(spark, data_dir):
    return queries.conversation_digests(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )


REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.near_copies: queries_sql.NEAR_DUPLICATES,
    digests_of_conversations: queries_sql.CONVERSATION_DIGESTS.format(
        turns="conversations"
    ),
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, larger_tables, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "conversations"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{larger_tables}/{table}.parquet'"
        )
    expected = connection.sql(REFERENCE_SQL[query])
    result_df = query(spark, larger_tables)
    assert result_df.columns == expected.columns
    assert collect_multiset(result_df) == Counter(expected.fetchall())
