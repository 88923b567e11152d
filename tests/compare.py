"""Helpers for comparing Spark results with each other and with reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from revledger.queries.index import Query
from revledger.session import checkpointed
from tests.made_up import TABLES

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_tuples(df))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order. Doubles are compared approximately."""
    columns = [column[:2] for column in fetch_sql_rows(data_dir, f"DESCRIBE {sql}")]
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in actual_df.dtypes
    ] == columns

    def sort_key(row: tuple) -> list[str]:
        return [
            repr(value) for value, (_, dtype) in zip(row, columns) if dtype != "DOUBLE"
        ]

    expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(fetch_sql_rows(data_dir, sql), key=sort_key)
    ]
    assert sorted(collect_tuples(actual_df), key=sort_key) == expected


def compare_concurrently(
    spark: SparkSession, data_dir: str, sql_by_query: Mapping[Query, str]
) -> dict[Query, Future]:
    """Run ``assert_matches_sql`` for each query concurrently, since queries on small tables mostly wait."""

    def check_query(query: Query) -> None:
        assert_matches_sql(query(spark, data_dir), sql_by_query[query], data_dir)

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(check_query, query) for query in sql_by_query}


def get_parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def capture_checkpointed_plans(
    monkeypatch: pytest.MonkeyPatch, module: object
) -> list[str]:
    """Patch the module's ``checkpointed`` to append each DataFrame's physical plan to the returned list."""
    plans = []
    monkeypatch.setattr(
        module,
        "checkpointed",
        lambda df: plans.append(get_physical_plan(df)) or checkpointed(df),
    )
    return plans


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
