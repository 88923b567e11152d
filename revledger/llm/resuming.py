"""Checkpoint helpers for resuming an interrupted job without recomputing completed steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.llm.runtime import shuffle_file_cleanup
from revledger.sources import files
from revledger.sources.parquet import write_atomically


def fingerprint_inputs(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    (digest,) = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(digest or 0) % 2**64:016x}"


def load_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table at ``path``, first computing it and writing it atomically if it does not exist."""
    if not files.exists(spark, path):
        df = compute()
        with shuffle_file_cleanup(spark):
            write_atomically(df, path)
    return spark.read.parquet(path)
