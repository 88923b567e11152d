"""Sketches, outliers and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.plans import sketches, trends
from revledger.plans.propensity import predict_release_probabilities
from revledger.queries.periods import FIRST_LOAD, LAST_LOAD
from revledger.schemas import PURCHASE, SNAPSHOT
from revledger.sources.tables import ChangeLogs, table_in


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying buyers per month and subsidiary, per subsidiary and overall."""
    return sketches.estimate_distinct_buyers(ChangeLogs.in_folder(spark, data_dir))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long purchases keep changing after the order date, to show when a day's GMV has settled."""
    return sketches.estimate_lateness_quantiles(table_in(spark, data_dir, PURCHASE))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the producers, items and buyers that each account for at least 0.2% of purchase log rows."""
    columns = ["producer_id", "prod_item_id", "buyer_id"]
    return sketches.find_heavy_hitters(
        table_in(spark, data_dir, PURCHASE), columns, share=0.002
    )


def gmv_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subsidiary's outlier days in the latest snapshot."""
    series, _ = _get_latest_snapshot(spark, data_dir)
    return trends.find_outlier_days(series)


def gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each subsidiary's daily GMV for the two weeks after the latest snapshot."""
    return trends.forecast_gmv(*_get_latest_snapshot(spark, data_dir))


def gmv_late_data_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final GMV of the last 90 days, adjusting for late-arriving releases."""
    return trends.late_data_estimate(ChangeLogs.in_folder(spark, data_dir), LAST_LOAD)


def release_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict release probability for initially unpaid purchases since the first load, training on earlier ones."""
    return predict_release_probabilities(
        table_in(spark, data_dir, PURCHASE), trained_before=FIRST_LOAD
    )


def _get_latest_snapshot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, date]:
    snapshots = table_in(spark, data_dir, SNAPSHOT)
    latest_date = snapshots.agg(F.max("snapshot_date")).first()[0] or LAST_LOAD
    return snapshots.filter(F.col("snapshot_date") == latest_date), latest_date
