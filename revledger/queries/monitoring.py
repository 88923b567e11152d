"""Monitoring queries for ingestion and the daily job."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from revledger.functions.dates import run_time_for
from revledger.jobs.measured import run_daily_measured, stage_metrics
from revledger.plans import monitoring
from revledger.queries.periods import FIRST_LOAD, LAST_LOAD
from revledger.schemas import RUN_ATTEMPTS
from revledger.session import new_scratch_path
from revledger.sources.tables import ChangeLogs, table_in

DEADLINE = timedelta(hours=2)


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log's volume and how far it lags behind the latest load date."""
    return monitoring.freshness(ChangeLogs.in_folder(spark, data_dir), LAST_LOAD)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a log's volume deviates from the preceding week's mean by more than 50%."""
    return monitoring.volume_anomalies(ChangeLogs.in_folder(spark, data_dir))


def arrival_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of how many days before or after a purchase its item and subsidiary records arrive."""
    return monitoring.arrival_lags(ChangeLogs.in_folder(spark, data_dir))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts, failures, consecutive missed days, time to completion and new change rows per scheduled day."""
    attempts = table_in(spark, data_dir, RUN_ATTEMPTS)
    logs = ChangeLogs.in_folder(spark, data_dir)
    return monitoring.run_health(attempts, logs, FIRST_LOAD, LAST_LOAD)


def job_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and report each stage's duration, row count and whether it missed the deadline."""
    logs = ChangeLogs.in_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "measured")
    run_daily_measured(
        logs,
        f"{output_dir}/snapshots",
        run_time_for(LAST_LOAD),
        f"{output_dir}/metrics",
        DEADLINE,
    )
    return stage_metrics(spark, f"{output_dir}/metrics").read().orderBy("stage_number")
