"""Outlier detection, forecasting and late-data estimates for the daily GMV series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.money import coalesce_zero, sum_where
from revledger.operators.outliers import sigma_clip
from revledger.operators.ranking import running_total
from revledger.plans.purchases import (
    SALE_COLUMNS,
    get_latest_items,
    get_latest_purchases,
    filter_released,
)
from revledger.schemas import INGESTED_ON
from revledger.sources.tables import ChangeLogs

DAYS_PER_WEEK = 7


def find_outlier_days(series: DataFrame, sigmas: int = 3) -> DataFrame:
    """Find outlier days per subsidiary by iterative sigma clipping, so large spikes don't mask smaller ones."""
    daily_gmv = series.filter(F.isnotnull("reference_date")).select(
        "subsidiary", "reference_date", "gmv_daily"
    )
    return sigma_clip(daily_gmv, ["subsidiary"], "gmv_daily", sigmas)


def forecast_gmv(
    series: DataFrame, today: date, horizon: int = 14, min_training_days: int = 28
) -> DataFrame:
    """Forecast each subsidiary's daily GMV after ``today`` using a linear trend with an intercept per weekday.

    The model is fitted by least squares to every day since the subsidiary's first, with 0 for days without sales.
    It has a closed-form solution: center each weekday's values on their mean, then pool the slope across
    weekdays. Dates with the same weekday are evenly spaced, so all calendar sums can be derived from the length
    of the training period without filling in missing dates.
    """
    age_days = F.datediff(F.lit(today), "reference_date")
    gmv = F.col("gmv_daily")
    totals = (
        series.filter(age_days >= 0)
        .groupBy("subsidiary")
        .agg(
            (F.max(age_days) + 1).alias("training_days"),
            coalesce_zero(F.sum(gmv * (age_days / DAYS_PER_WEEK).cast("int"))).alias(
                "gmv_times_weeks_back"
            ),
            F.array(
                *[
                    sum_where(age_days % DAYS_PER_WEEK == weekday, gmv)
                    for weekday in range(DAYS_PER_WEEK)
                ]
            ).alias("weekday_sums"),
        )
        .filter(F.col("training_days") >= max(min_training_days, DAYS_PER_WEEK + 1))
    )
    # ``weekday`` is the offset back from today's weekday; it occurs ``num_weeks`` times in the training period.
    weekday = F.col("weekday")
    weekday_sum = F.col("weekday_sum")
    num_weeks = F.ceil((F.col("training_days") - weekday) / DAYS_PER_WEEK).cast("int")
    window = Window.partitionBy("subsidiary")
    ss_xy = (
        2 * F.col("gmv_times_weeks_back")
        - F.sum(weekday_sum * (num_weeks - 1)).over(window)
    ).cast("double") / 2
    ss_xx = F.sum((F.pow(num_weeks, 3) - num_weeks) / 12).over(window)
    model = totals.select(
        "*", F.posexplode("weekday_sums").alias("weekday", "weekday_sum")
    ).withColumns(
        {
            "slope": ss_xy / ss_xx,
            "level": weekday_sum.cast("double") / num_weeks,
            "middle": (num_weeks - 1) / 2,
        }
    )
    days_ahead = F.col("days_ahead")
    weeks_back = -(days_ahead + weekday) / DAYS_PER_WEEK
    return (
        model.withColumn(
            "days_ahead",
            F.explode(F.sequence(-weekday, F.lit(horizon), F.lit(DAYS_PER_WEEK))),
        )
        .filter(days_ahead > 0)
        .select(
            "subsidiary",
            F.date_add(F.lit(today), days_ahead).alias("forecast_date"),
            (F.col("level") + F.col("slope") * (weeks_back - F.col("middle"))).alias(
                "gmv_forecast"
            ),
            "training_days",
        )
    )


def late_data_estimate(
    logs: ChangeLogs, today: date, settled_after: int = 90
) -> DataFrame:
    """Estimate the final GMV of recent days from the ingestion lag of releases for settled days.

    A day's ``completeness`` is the fraction of settled purchases whose release had been ingested by the same age.
    """
    release_ingested_on = F.min(
        F.when(F.isnotnull("release_date"), F.col(INGESTED_ON))
    ).alias("release_filed")
    age_days = F.datediff(F.lit(today), "order_date")
    lag_days = F.least(
        F.greatest(F.datediff("release_filed", "order_date"), F.lit(0)),
        F.lit(settled_after),
    )
    is_recent, count = F.col("recent"), F.col("count")
    # ``days`` holds the age of recent purchases and the lag of settled ones, so one pass aggregates both.
    # Pre-aggregating limits each item to one row per day before the join, regardless of its sales volume.
    sales = (
        filter_released(
            get_latest_purchases(logs, *SALE_COLUMNS, summaries=[release_ingested_on])
        )
        .filter(age_days >= 0)
        .withColumn("recent", age_days < settled_after)
        .withColumn("days", F.when(is_recent, age_days).otherwise(lag_days))
        .withColumn("prod_item_id", F.when(is_recent, F.col("prod_item_id")))
        .groupBy("recent", "days", "prod_item_id")
        .count()
    )
    totals_by_day_offset = (
        sales.join(get_latest_items(logs), "prod_item_id", "left")
        .groupBy("days")
        .agg(
            F.bool_or(is_recent).alias("recent"),
            sum_where(is_recent, F.col("purchase_value") * count).alias("gmv_known"),
            F.sum(F.when(is_recent, 0).otherwise(count)).alias("settled"),
        )
    )
    # These unpartitioned windows are safe because their input has at most ``settled_after`` + 1 rows.
    completeness = F.try_divide(
        running_total("settled", [], "days"),
        F.sum("settled").over(Window.partitionBy()),
    )
    return (
        totals_by_day_offset.withColumn("completeness", completeness)
        .filter(is_recent)
        .select(
            F.date_sub(F.lit(today), "days").alias("reference_date"),
            "gmv_known",
            "completeness",
            F.try_divide(F.col("gmv_known").cast("double"), "completeness").alias(
                "gmv_estimate"
            ),
        )
    )
