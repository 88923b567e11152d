"""Retry-safe helpers for reading and writing plain Parquet directories."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from revledger.session import tuned
from revledger.sources import files

# Receives the written data and raises if it is invalid.
Validator = Callable[[DataFrame], None]

# Opening a file has a fixed cost regardless of row count, so even a small write should use every core.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# High enough that output partitions rarely share a bucket. AQE coalesces small buckets and splits large ones.
_SHUFFLE_BUCKETS = 1024


def read_parquet(
    spark: SparkSession, schema: StructType | None, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema, in its column order. Columns missing from a file are read as null.

    If ``schema`` is None, the schemas of all files are merged, at the cost of reading every footer.
    """
    reader = spark.read.options(**options)
    with limit_listing_parallelism(spark):
        if schema is None:
            return reader.parquet(*paths, mergeSchema=True)
        return reader.schema(schema).parquet(*paths).selectExpr(*schema.fieldNames())


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return tuned(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)},
    )


@contextmanager
def shared_by_threads(spark: SparkSession) -> Iterator[None]:
    """Apply the read and write settings up front so that concurrent threads don't modify the session config."""
    with limit_listing_parallelism(spark), tuned(spark, WRITE_SETTINGS):
        yield


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort for a partitioned write: small partitions get one file, large ones are split across tasks."""
    return df.hint("rebalance", _SHUFFLE_BUCKETS, *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )


def write_atomically(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    validator: Validator | None = None,
) -> None:
    """Stage ``df``, optionally validate it, and atomically move it to ``path``, which must not exist yet."""
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    with files.staging_for(spark, path) as staging_dir:
        write_staged(df, staging_dir, partition_by)
        if validator:
            validator(
                read_parquet(spark, df.schema, f"{staging_dir}/*", basePath=staging_dir)
            )
        files.move_into_place(spark, staging_dir, path)


def write_staged(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write to a new staging directory. Readers cannot see it yet, so the write need not be atomic."""
    with tuned(df.sparkSession, WRITE_SETTINGS if partition_by else {}):
        _build_writer(df, partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others untouched."""
    with tuned(df.sparkSession, WRITE_SETTINGS):
        _build_writer(df, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(path, mode="overwrite")


def _build_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    return df.write.option("compression", "snappy").partitionBy(*partition_by)
