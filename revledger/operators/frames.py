"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revledger.session import estimate_size_bytes

# At or above this size per core, the scan already uses all cores without repartitioning.
_SMALL_INPUT_BYTES_PER_CORE = 32 * 2**20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def filter_date_range(
    df: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Return the rows where ``column`` is between ``start_date`` and ``end_date``, inclusive."""
    return df.filter(F.col(column).between(start_date, end_date))


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the distinct non-null dates in ascending order. Dates have low cardinality, so collecting is safe."""
    return sorted(
        day for (day,) in df.select(date_col).distinct().collect() if day is not None
    )


def get_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct rows not in ``existing``. Like ``subtract``, but in one shuffle with map-side deduplication."""
    combined = df.withColumn("_new", F.lit(True)).unionByName(
        existing.withColumn("_new", F.lit(False))
    )
    return (
        combined.groupBy(*df.columns)
        .agg(F.bool_and("_new").alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition an input that is too small on disk to be scanned by every core. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, unique_key)
        if estimate_size_bytes(df) < cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )
