"""Compaction and clustering jobs. Sources are never modified, and targets are written atomically."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.operators.clustering import z_order
from revledger.operators.latest import compact_log
from revledger.schemas import INGESTED_ON, HISTORY, SERIES, ChangeLog
from revledger.session import tuned
from revledger.sources.history import write_history
from revledger.sources.parquet import read_parquet, write_atomically
from revledger.sources.snapshots import PARTITION_COLUMN

MEGABYTE = 2**20


def compact_change_log(
    log_df: DataFrame, table: ChangeLog, cutoff_date: date, target: str
) -> DataFrame:
    """Write a change log without duplicate deliveries and without superseded rows ingested before ``cutoff_date``.

    Every state from the day before the cutoff onward can still be reconstructed. Returns the log read from ``target``.
    """
    write_atomically(
        compact_log(log_df, [table.key], F.col(INGESTED_ON) < cutoff_date), target
    )
    return read_parquet(log_df.sparkSession, table.schema, target)


def compact_files(
    history: DataFrame, target: str, file_bytes: int = 128 * MEGABYTE
) -> DataFrame:
    """Compact the small files in each history partition, and return the result read from ``target``.

    ``file_bytes`` is the approximate shuffle size per file, so the resulting Parquet files are smaller.
    """
    size_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes),
        # Shuffle partitions split only at map task boundaries, so cap each task's input at one output file's size.
        "spark.sql.files.maxPartitionBytes": str(min(file_bytes, 128 * MEGABYTE)),
        "spark.sql.files.openCostInBytes": str(file_bytes // 128),
    }
    with tuned(history.sparkSession, size_conf):
        return write_history(history, target)


def cluster_history(
    history: DataFrame,
    target: str,
    rows_per_file: int = 2_000_000,
    min_files: int = 64,
    keep_partitions: bool = False,
) -> DataFrame:
    """Z-order a history table by date and subsidiary for data skipping, and return the result read from ``target``.

    A filter on either column reads about sqrt(n) of n files. With ``keep_partitions`` this applies within each
    ``snapshot_date``, so as-of queries also get partition pruning; this pays off once partitions span several files.
    """
    row_count = history.count()
    partition_by = [PARTITION_COLUMN] if keep_partitions else []
    file_count = max(math.ceil(row_count / rows_per_file), min_files)
    write_atomically(
        z_order(history, SERIES.keys, file_count, row_count, partition_by),
        target,
        partition_by,
    )
    return read_parquet(history.sparkSession, HISTORY.schema, target)


def get_file_stats(history: DataFrame) -> DataFrame:
    """Return each history file's row count and the min/max date and subsidiary used for data skipping."""
    return history.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("row_count"),
        F.min("reference_date").alias("first_date"),
        F.max("reference_date").alias("last_date"),
        F.min("subsidiary").alias("first_subsidiary"),
        F.max("subsidiary").alias("last_subsidiary"),
    )
