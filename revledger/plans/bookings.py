"""GMV by ingestion date rather than order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.money import sum_amount, sum_where
from revledger.operators.ranking import running_total
from revledger.plans.replay import compute_series_deltas
from revledger.schemas import AMOUNT, INGESTED_ON
from revledger.sources.tables import ChangeLogs


def monthly_bookings(logs: ChangeLogs) -> DataFrame:
    """Compute the change in each subsidiary's GMV at each month-end close, without restating closed months.

    The change is split by order date into ``own_month``, adjustments to ``earlier_months``, and ``unassigned``
    for null or future dates. ``gmv_to_date`` equals the snapshot total on the close date.
    """
    order_month_end = F.last_day("reference_date")
    close_date = F.col("snapshot_date")
    amount = F.col("amount")
    categories = {
        "own_month": order_month_end == close_date,
        "earlier_months": order_month_end < close_date,
        "unassigned": order_month_end.isNull() | (order_month_end > close_date),
    }
    return (
        compute_series_deltas(logs, F.last_day(INGESTED_ON))
        .groupBy(close_date.alias("closed_on"), "subsidiary")
        .agg(
            *[
                sum_where(condition, amount).alias(name)
                for name, condition in categories.items()
            ]
        )
        .filter(F.greatest(*map(F.abs, categories)) > 0)
        .withColumn(
            "gmv_to_date",
            running_total(
                sum(map(F.col, categories)), ["subsidiary"], "closed_on"
            ).cast(AMOUNT),
        )
    )


def settlement_curve(logs: ChangeLogs) -> DataFrame:
    """Compute the net GMV change and the cumulative share of current GMV known, by days since the order.

    Unlike release lag alone, this includes reversals, reassignments and repricing, weighted by value.
    There is one row per age in days, so the date range bounds the size of the unpartitioned windows.
    """
    age_days = F.greatest(F.datediff("snapshot_date", "reference_date"), F.lit(0))
    total_gmv = F.sum("net_change").over(Window.partitionBy())
    return (
        compute_series_deltas(logs, F.col(INGESTED_ON))
        .filter(F.isnotnull("reference_date"))
        .groupBy(age_days.alias("days_after_order"))
        .agg(sum_amount("amount").alias("net_change"))
        .filter(F.col("net_change") != 0)
        .withColumn(
            "gmv_known",
            running_total("net_change", [], "days_after_order").cast(AMOUNT),
        )
        .withColumn(
            "known_share",
            F.try_divide(F.col("gmv_known").cast("double"), total_gmv.cast("double")),
        )
    )
