"""Queries that compute the GMV series from the change logs and run the jobs that store it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revledger.functions.dates import run_time_for
from revledger.jobs.daily import Ledger, run_daily
from revledger.jobs.incremental import LiveSeries
from revledger.jobs.recovery import backfill, rebuild_history
from revledger.plans import gmv
from revledger.plans.purchases import consolidate_purchases
from revledger.queries.periods import (
    FIRST_LOAD,
    FIRST_QUARTER_CLOSE,
    HALF_YEAR_CLOSE,
    LAST_LOAD,
)
from revledger.schemas import RUN_ATTEMPTS, SERIES, SNAPSHOT
from revledger.session import new_scratch_path, get_shuffle_partitions
from revledger.sources.catalog import bucket_logs
from revledger.sources.snapshots import SnapshotTable
from revledger.sources.tables import ChangeLogs, table_in

_VERSION_COLUMNS = (
    *SERIES.columns,
    "snapshot_date",
    "valid_from",
    "valid_to",
    "is_current",
)


def gmv_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative GMV per subsidiary from all ingested data, without writing any output."""
    return gmv.subsidiary_series(ChangeLogs.in_folder(spark, data_dir))


def gmv_from_bucketed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GMV series from copies of the logs bucketed by key, avoiding the largest shuffles on each run."""
    prefix = f"bucketed_{uuid.uuid4().hex}_"
    location = new_scratch_path(spark, "bucketed")
    logs = bucket_logs(
        ChangeLogs.in_folder(spark, data_dir),
        prefix,
        location,
        buckets=get_shuffle_partitions(spark),
    )
    return gmv.subsidiary_series(logs)


def gmv_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GMV series as of the first-quarter close."""
    return gmv.snapshot_as_of(
        ChangeLogs.in_folder(spark, data_dir), FIRST_QUARTER_CLOSE
    )


def gmv_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily GMV using only released purchases with matching item and subsidiary records."""
    return gmv.matched_gmv(ChangeLogs.in_folder(spark, data_dir))


def producer_gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative GMV per producer."""
    return gmv.producer_series(ChangeLogs.in_folder(spark, data_dir))


def unreleased_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value excluded from GMV pending payment confirmation, per order month and subsidiary."""
    return gmv.backlog(consolidate_purchases(ChangeLogs.in_folder(spark, data_dir)))


def gmv_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the latest load date and return the saved snapshot with its metadata columns."""
    output_path = new_scratch_path(spark, "snapshots")
    run_daily(
        ChangeLogs.in_folder(spark, data_dir),
        output_path,
        run_time_for(LAST_LOAD),
        all_rows=True,
    )
    return SnapshotTable(spark, output_path).read()


def gmv_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history by running loads for the two quarter closes and the latest load date."""
    logs = ChangeLogs.in_folder(spark, data_dir)
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    for load_date in (FIRST_QUARTER_CLOSE, HALF_YEAR_CLOSE, LAST_LOAD):
        ledger.load(logs, run_time_for(load_date))
    return ledger.history.read().select(*_VERSION_COLUMNS)


def gmv_backfill_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots for all days on which the daily job failed or never ran."""
    logs = ChangeLogs.in_folder(spark, data_dir)
    attempts = table_in(spark, data_dir, RUN_ATTEMPTS)
    output_path = new_scratch_path(spark, "snapshots")
    backfill(logs, attempts, output_path, FIRST_LOAD, LAST_LOAD)
    return SnapshotTable(spark, output_path).read(SNAPSHOT.schema)


def gmv_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full history from the logs, with a snapshot for every day that had a successful run."""
    logs = ChangeLogs.in_folder(spark, data_dir)
    attempts = table_in(spark, data_dir, RUN_ATTEMPTS)
    return rebuild_history(logs, attempts, new_scratch_path(spark, "history")).select(
        *_VERSION_COLUMNS
    )


def gmv_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the series with rows ingested after the half-year close, and flag the changed rows."""
    logs = ChangeLogs.in_folder(spark, data_dir)
    series = LiveSeries(spark, new_scratch_path(spark, "series"))
    baseline = series.refresh(logs.filed_through(HALF_YEAR_CLOSE))
    series.refresh(logs.filed_after(HALF_YEAR_CLOSE))
    return series.compared_with(baseline)
