"""Snapshot writes, comparisons and time travel queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.functions.dates import run_time_for
from revledger.operators.frames import collect_distinct_dates, union_by_name
from revledger.operators.scd2 import (
    build_change_feed,
    snapshots_to_intervals,
    snapshot_to_history,
)
from revledger.schemas import SERIES, SNAPSHOT
from revledger.session import new_scratch_path
from revledger.sources.snapshots import (
    SnapshotTable,
    get_snapshot_at_version,
    get_version_as_of,
)
from revledger.sources.tables import table_in

RETRY_DELAY = timedelta(minutes=5)


def scd2_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive SCD Type 2 validity intervals from snapshots alone, without an existing history table."""
    return snapshots_to_intervals(*_load_snapshots(spark, data_dir), SERIES)


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    measure_columns = [
        F.col(image)[measure].alias(f"{prefix}_{image}")
        for prefix, measure in zip(("daily", "accumulated", "count"), SERIES.tracked)
        for image in ("before", "after")
    ]
    changes_df = build_change_feed(*_load_snapshots(spark, data_dir), SERIES)
    return changes_df.select(
        "snapshot_date", *SERIES.keys, "change_type", *measure_columns
    )


def snapshot_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GMV series as of 9 July 2023 and at version 10."""
    snapshots_df, snapshot_dates = _load_snapshots(spark, data_dir)
    requested_versions = {
        "as_of": get_version_as_of(snapshot_dates, date(2023, 7, 9)),
        "version": 10,
    }
    return union_by_name(
        get_snapshot_at_version(snapshots_df, snapshot_dates, version).select(
            F.lit(request).alias("request"), F.lit(version).alias("version"), "*"
        )
        for request, version in requested_versions.items()
    )


def snapshot_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots with audit columns and return them after a retry overwrites the latest partition."""
    snapshots_df, snapshot_dates = _load_snapshots(spark, data_dir)
    table = SnapshotTable(spark, new_scratch_path(spark, "snapshots"))
    table.write(snapshot_to_history(snapshots_df, SERIES))
    if snapshot_dates:
        latest_df = get_snapshot_at_version(
            snapshots_df, snapshot_dates, len(snapshot_dates) - 1
        )
        table.write_one(
            snapshot_to_history(
                latest_df, SERIES, run_time_for(snapshot_dates[-1]) + RETRY_DELAY
            )
        )
    return table.read()


def _load_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[date]]:
    snapshots_df = table_in(spark, data_dir, SNAPSHOT)
    return snapshots_df, collect_distinct_dates(snapshots_df, "snapshot_date")
