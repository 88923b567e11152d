"""Spark utilities for the corpus operators: materialization, skew-tolerant joins and Arrow UDFs."""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.session import estimate_size_bytes, new_scratch_path, tuned
from revledger.sources import files

Batches = Iterator[pa.RecordBatch]
Store = Callable[[DataFrame], DataFrame]

# A Python worker's memory use is a few dozen times the size of its input batch of texts.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

_prepared_applications: set[str] = set()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and reload it, so it is computed once and survives executor loss."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with files.staging_for(spark, new_scratch_path(spark, "steps")) as staging_dir:
        yield lambda df: _write_and_reload(df, f"{staging_dir}/{next(table_ids)}")


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup while writing a step, since those files are not needed after the write."""
    return tuned(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if no adjacent aggregate shares the join's partitioning.
    A null-safe comparison gives the join its own shuffles, so skewed partitions can always be split.
    """
    right_key = unique_column_name(join_key, df, lookup_df)
    return df.join(
        lookup_df.withColumnRenamed(join_key, right_key),
        F.col(join_key).eqNullSafe(F.col(right_key)),
        how,
    ).drop(right_key)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a non-null surrogate key, shared only by rows that match on both."""
    return F.unhex(
        F.md5(
            F.concat(
                F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                F.lit("\0"),
                text_or_empty(),
            )
        )
    )


def repartition_small_corpus(docs_df: DataFrame) -> DataFrame:
    """Repartition a corpus of a few megabytes across the cores, since it would otherwise run as a single task."""
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    size_mb = estimate_size_bytes(docs_df) >> 20
    return (
        docs_df.repartition(min(parallelism, size_mb), "doc_id")
        if 1 < size_mb < 3 * parallelism
        else docs_df
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""

    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused, and both allocators would otherwise retain the peak memory of earlier tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(run_task, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that runs ``func`` on Arrow arrays."""
    prepare_workers(spark)
    # Mark it nondeterministic so the optimizer cannot duplicate the call in each filter or expression that uses it.
    return F.arrow_udf(
        lambda *columns: func(*columns), return_type
    ).asNondeterministic()


def smaller_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Arrow batch size for functions that need extra memory per byte of text."""
    return tuned(spark, {_BATCH_SETTING: str(_BATCH_BYTES // 3)})


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to the executors."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext.applicationId in _prepared_applications:
        return
    package_path = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it was submitted as an archive and the executors already have it.
    if package_path.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_path.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_path.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, package_path.name)}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _prepared_applications.add(spark.sparkContext.applicationId)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with shuffle_file_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
