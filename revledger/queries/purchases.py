"""Queries for the current state and change history of individual purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revledger.jobs.maintenance import compact_change_log
from revledger.operators.changes import field_changes, version_history
from revledger.operators.latest import latest_by_key, get_latest_non_null
from revledger.operators.skew import find_hot_keys
from revledger.plans.purchases import (
    consolidate_purchases,
    compare_order_and_current_values,
    build_purchase_timeline,
)
from revledger.queries.periods import FIRST_LOAD
from revledger.schemas import PURCHASE
from revledger.session import new_scratch_path
from revledger.sources.tables import ChangeLogs, table_in


def cdc_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full row for each purchase, preserving nulls."""
    return latest_by_key(table_in(spark, data_dir, PURCHASE), [PURCHASE.key])


def cdc_latest_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each field for each purchase."""
    return get_latest_non_null(
        table_in(spark, data_dir, PURCHASE), [PURCHASE.key], PURCHASE.attributes
    )


def cdc_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level purchase changes with their timestamps and old and new values."""
    log_df = table_in(spark, data_dir, PURCHASE)
    return field_changes(
        log_df, find_hot_keys(log_df, [PURCHASE.key]), PURCHASE.attributes
    )


def cdc_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the purchase log, dropping duplicates and rows superseded before the first load."""
    log_df = table_in(spark, data_dir, PURCHASE)
    return compact_change_log(
        log_df, PURCHASE, FIRST_LOAD, new_scratch_path(spark, "compacted-log")
    )


def purchase_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of purchases, ignoring no-op updates."""
    log_df = table_in(spark, data_dir, PURCHASE)
    return version_history(
        log_df, find_hot_keys(log_df, [PURCHASE.key]), PURCHASE.attributes
    )


def purchase_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich purchases with value and subsidiary, keeping those whose related records have not arrived."""
    return consolidate_purchases(ChangeLogs.in_folder(spark, data_dir))


def purchase_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily state of each consolidated purchase as validity intervals."""
    return build_purchase_timeline(ChangeLogs.in_folder(spark, data_dir))


def item_value_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each released purchase's value as of its order date with its current value."""
    return compare_order_and_current_values(ChangeLogs.in_folder(spark, data_dir))
