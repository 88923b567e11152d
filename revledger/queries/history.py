"""SCD2 merges and maintenance for the history table."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revledger.jobs.maintenance import cluster_history, get_file_stats
from revledger.jobs.recovery import catch_up
from revledger.operators import scd2
from revledger.operators.frames import collect_distinct_dates
from revledger.operators.scd2 import Versioning
from revledger.plans.reports import preview_merge, summarize_partitions
from revledger.queries.periods import FIRST_QUARTER_CLOSE
from revledger.schemas import HISTORY, SERIES, SNAPSHOT
from revledger.session import new_scratch_path, run_concurrently
from revledger.sources.catalog import create_history_table, load_history_table
from revledger.sources.history import LiveHistory, write_history
from revledger.sources.parquet import shared_by_threads
from revledger.sources.snapshots import get_snapshot_at_version
from revledger.sources.tables import table_in


def scd2_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the additions, removals and restatements to current history rows from merging all pending snapshots."""
    snapshots = table_in(spark, data_dir, SNAPSHOT)
    dates = collect_distinct_dates(snapshots, "snapshot_date")
    return preview_merge(
        table_in(spark, data_dir, HISTORY),
        get_snapshot_at_version(snapshots, dates, len(dates) - 1),
    )


def scd2_merge_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next pending snapshot into the history, creating new versions only where values changed."""
    return _merge_next_snapshot(spark, data_dir, Versioning.CHANGED)


def scd2_merge_always(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next pending snapshot into the history, creating a new version for every key."""
    return _merge_next_snapshot(spark, data_dir, Versioning.ALWAYS)


def scd2_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending snapshots into the history."""
    history = _create_seeded_history(spark, data_dir)
    snapshots = table_in(spark, data_dir, SNAPSHOT)
    catch_up(history, snapshots, collect_distinct_dates(snapshots, "snapshot_date"))
    return history.read()


def history_concurrent_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a merge of the next snapshot concurrently with a full catch-up, and return the resulting history.

    The second writer to commit detects the conflict and retries its remaining work on top of the first commit,
    so the result is the same as running the catch-up alone.
    """
    history = _create_seeded_history(spark, data_dir)
    snapshots = table_in(spark, data_dir, SNAPSHOT)
    dates = collect_distinct_dates(snapshots, "snapshot_date")
    with shared_by_threads(spark):
        run_concurrently(
            spark,
            *(
                partial(catch_up, history, snapshots, batch)
                for batch in (dates[:1], dates)
            ),
        )
    return history.read()


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the history without duplicate, zero-length, overlapping or multiple current versions."""
    repaired = scd2.repair_history(table_in(spark, data_dir, HISTORY), SERIES)
    return write_history(repaired, new_scratch_path(spark, "repaired"))


def history_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history rolled back to the first-quarter close."""
    restored = scd2.roll_back(table_in(spark, data_dir, HISTORY), FIRST_QUARTER_CLOSE)
    return write_history(restored, new_scratch_path(spark, "restored"))


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history without the versions that had expired by the first-quarter close."""
    retained = scd2.apply_retention(
        table_in(spark, data_dir, HISTORY), FIRST_QUARTER_CLOSE
    )
    return write_history(retained, new_scratch_path(spark, "retained"))


def history_zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order a copy of the history by date and subsidiary, and return per-file min/max statistics."""
    return get_file_stats(
        cluster_history(
            table_in(spark, data_dir, HISTORY), new_scratch_path(spark, "clustered")
        )
    )


def history_clustered_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history partitioned by snapshot date, clustering each partition by date and subsidiary."""
    history = table_in(spark, data_dir, HISTORY)
    return cluster_history(
        history, new_scratch_path(spark, "clustered"), keep_partitions=True
    )


def history_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a catalog table twice to simulate a retried deployment, then summarize its partitions."""
    table_name = f"gmv_history_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "table")
    history = table_in(spark, data_dir, HISTORY)
    for _ in range(2):
        create_history_table(spark, table_name, location)
        load_history_table(history, table_name)
    return summarize_partitions(spark.table(table_name))


def _create_seeded_history(spark: SparkSession, data_dir: str) -> LiveHistory:
    return LiveHistory(
        spark,
        new_scratch_path(spark, "history"),
        seed=table_in(spark, data_dir, HISTORY),
    )


def _merge_next_snapshot(
    spark: SparkSession, data_dir: str, versioning: Versioning
) -> DataFrame:
    history = _create_seeded_history(spark, data_dir)
    snapshots = table_in(spark, data_dir, SNAPSHOT)
    catch_up(
        history,
        snapshots,
        collect_distinct_dates(snapshots, "snapshot_date")[:1],
        versioning,
    )
    return history.read()
