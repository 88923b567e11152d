"""Reporting queries over the GMV history table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revledger.functions.dates import month_ends
from revledger.plans import reports
from revledger.queries.periods import (
    FIRST_LOAD,
    FIRST_QUARTER_CLOSE,
    HALF_YEAR_CLOSE,
    JANUARY,
)
from revledger.schemas import HISTORY
from revledger.sources.tables import table_in


def report_current_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: current daily and cumulative GMV per subsidiary."""
    return reports.current_daily(table_in(spark, data_dir, HISTORY))


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current GMV and purchase count per month and subsidiary."""
    return reports.monthly(table_in(spark, data_dir, HISTORY))


def report_monthly_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current monthly GMV and its running total per subsidiary."""
    return reports.monthly_running(table_in(spark, data_dir, HISTORY))


def report_subsidiary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current total GMV, purchase count and first and last sale dates per subsidiary."""
    return reports.subsidiary_totals(table_in(spark, data_dir, HISTORY))


def report_top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subsidiary's top ten days by current GMV."""
    return reports.top_days(table_in(spark, data_dir, HISTORY), n=10)


def report_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current GMV, purchase count and active days per subsidiary, plus a grand total."""
    return reports.executive_summary(table_in(spark, data_dir, HISTORY))


def report_period_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's GMV as of the Q1 close."""
    return reports.period_as_of(
        table_in(spark, data_dir, HISTORY), *JANUARY, FIRST_QUARTER_CLOSE
    )


def report_compare_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare January's GMV as of the Q1 close with the current values."""
    return reports.compare_views(
        table_in(spark, data_dir, HISTORY), *JANUARY, FIRST_QUARTER_CLOSE
    )


def report_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of the domestic subsidiary's GMV for 20 January 2023."""
    return reports.record_versions(
        table_in(spark, data_dir, HISTORY), date(2023, 1, 20), "nacional"
    )


def gmv_month_end_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly GMV per subsidiary as of each month end in the first half of the year."""
    return reports.compute_monthly_gmv_as_of(
        table_in(spark, data_dir, HISTORY), month_ends(FIRST_LOAD, HALF_YEAR_CLOSE)
    )


def gmv_first_vs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's version count and the drift between its first reported and current GMV."""
    return reports.drift(table_in(spark, data_dir, HISTORY))
