"""Data quality checks for the history table and the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revledger.operators.checks import interval_faults
from revledger.plans import quality
from revledger.queries.periods import FIRST_QUARTER_CLOSE
from revledger.schemas import HISTORY, SERIES
from revledger.sources.tables import ChangeLogs, table_in


def check_duplicate_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (date, subsidiary) keys with more than one current version."""
    return quality.duplicate_current(table_in(spark, data_dir, HISTORY))


def check_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in the history table."""
    return quality.repeated_surrogate_keys(table_in(spark, data_dir, HISTORY))


def check_scd2_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with empty or overlapping validity intervals, or current flags that contradict ``valid_to``."""
    return interval_faults(table_in(spark, data_dir, HISTORY), SERIES.keys)


def check_accumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current versions whose running total differs from the cumulative sum of current daily GMV."""
    return quality.wrong_running_totals(table_in(spark, data_dir, HISTORY))


def history_reconcile_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current versions with the change logs, flagging missing, unexpected, duplicate or mismatched rows."""
    return quality.reconciliation(
        table_in(spark, data_dir, HISTORY), ChangeLogs.in_folder(spark, data_dir)
    )


def check_log_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per change log and validation rule."""
    return quality.rule_failures(ChangeLogs.in_folder(spark, data_dir))


def check_subsidiary_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a subsidiary's GMV, with the number of purchases affected."""
    return quality.misspelt_subsidiaries(ChangeLogs.in_folder(spark, data_dir))


def cdc_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate, superseded and conflicting rows in each change log."""
    return quality.profile_duplicates(ChangeLogs.in_folder(spark, data_dir))


def pending_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose item or subsidiary record had not arrived by the Q1 close."""
    return quality.pending_arrivals(
        ChangeLogs.in_folder(spark, data_dir), FIRST_QUARTER_CLOSE
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item and subsidiary records that no purchase references."""
    return quality.find_orphan_records(ChangeLogs.in_folder(spark, data_dir))
