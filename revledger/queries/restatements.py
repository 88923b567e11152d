"""Queries for the amounts, causes and timing of GMV restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revledger.plans import bookings, restatements
from revledger.queries.periods import FIRST_QUARTER_CLOSE
from revledger.sources.tables import ChangeLogs


def gmv_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates reported at the Q1 close whose metrics were restated by late-arriving changes."""
    return restatements.restated_days(
        ChangeLogs.in_folder(spark, data_dir), FIRST_QUARTER_CLOSE
    )


def restatement_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose GMV contribution changed after the Q1 close and classify the cause."""
    return restatements.causes(
        ChangeLogs.in_folder(spark, data_dir), FIRST_QUARTER_CLOSE
    )


def gmv_restatement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's GMV change since the Q1 close into added, removed, moved and repriced amounts."""
    return restatements.bridge(
        ChangeLogs.in_folder(spark, data_dir), FIRST_QUARTER_CLOSE
    )


def gmv_monthly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-period GMV and prior-period adjustments booked at each month-end close."""
    return bookings.monthly_bookings(ChangeLogs.in_folder(spark, data_dir))


def gmv_settlement_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of current GMV recorded within N days of the order date."""
    return bookings.settlement_curve(ChangeLogs.in_folder(spark, data_dir))
