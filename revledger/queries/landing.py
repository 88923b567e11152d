"""Queries that ingest raw CDC lines from the landing table into typed logs and compute GMV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revledger.jobs.ingest import IngestedLogs, ingest_and_total
from revledger.plans.landing import schema_drift
from revledger.schemas import LANDING
from revledger.session import new_scratch_path
from revledger.sources.tables import ChangeLogs, table_in


def cdc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending CDC lines into typed logs or quarantine, and return the outcome for each line."""
    ingested = IngestedLogs(spark, new_scratch_path(spark, "ingested"))
    ingested.ingest(table_in(spark, data_dir, LANDING))
    return ingested.lines()


def gmv_job_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GMV series after adding the valid pending CDC lines to the logs."""
    lines = table_in(spark, data_dir, LANDING)
    logs = ChangeLogs.in_folder(spark, data_dir)
    return ingest_and_total(lines, logs, new_scratch_path(spark, "ingested"))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields found in raw CDC lines and whether each is declared in its log's schema."""
    return schema_drift(table_in(spark, data_dir, LANDING))
