"""Gross merchandise value (GMV): the value of released purchases, attributed to their order date.

Quantity and status are ignored. A purchase with a null value is counted but adds nothing to the amount, so GMV
is null on days when all values are null. Days without sales have no row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.dates import year_month
from revledger.functions.money import coalesce_zero, sum_amount, sum_where
from revledger.operators.ranking import running_total
from revledger.plans.purchases import (
    SALE_COLUMNS,
    consolidate_purchases,
    get_latest_items,
    get_purchases_with_value,
    get_latest_purchases,
    filter_released,
    get_latest_subsidiaries,
    join_items,
)
from revledger.schemas import AMOUNT, SERIES
from revledger.sources.tables import ChangeLogs

# Additive measures from which the series is derived. The ``priced`` column counts purchases with a non-null value,
# which distinguishes zero GMV from unknown GMV.
ADDITIVE_MEASURES = ("amount", "priced", "purchases")


def daily_series(purchases: DataFrame, by: str = "subsidiary") -> DataFrame:
    """Compute daily GMV, cumulative GMV and the purchase count per order date and ``by`` column."""
    daily_df = (
        filter_released(purchases)
        .groupBy(F.col("order_date").alias("reference_date"), by)
        .agg(
            sum_amount("purchase_value").alias("gmv_daily"),
            F.count("*").alias("transaction_count"),
        )
    )
    return with_cumulative_gmv(daily_df, by).select(
        "reference_date", by, *SERIES.tracked
    )


def with_cumulative_gmv(daily_df: DataFrame, *by: str) -> DataFrame:
    """Add the running total ``gmv_accumulated``. Expects one row per group and day."""
    return daily_df.withColumn(
        "gmv_accumulated", running_total("gmv_daily", by, "reference_date").cast(AMOUNT)
    )


def subsidiary_series(logs: ChangeLogs) -> DataFrame:
    """Compute the daily GMV series for each subsidiary."""
    return daily_series(consolidate_purchases(logs))


def producer_series(logs: ChangeLogs) -> DataFrame:
    """Compute the daily GMV series for each producer."""
    series = daily_series(
        get_purchases_with_value(logs, "order_date", "release_date", "producer_id"),
        by="producer_id",
    )
    return series.select("producer_id", "reference_date", *SERIES.tracked)


def as_snapshot(series: DataFrame, day: date) -> DataFrame:
    """Prepend a ``snapshot_date`` column set to ``day``."""
    return series.select(F.lit(day).alias("snapshot_date"), "*")


def snapshot_as_of(logs: ChangeLogs, day: date) -> DataFrame:
    """Build the series snapshot from rows ingested on or before ``day``. Late-arriving data never changes it."""
    return as_snapshot(subsidiary_series(logs.filed_through(day)), day)


def aggregate_measures(weight: Column) -> list[Column]:
    """Build the ``ADDITIVE_MEASURES`` aggregates. Each row counts as ``weight`` purchases, negative for retractions."""
    purchase_value = F.col("purchase_value")
    return [
        coalesce_zero(F.sum(purchase_value * weight)).cast(AMOUNT).alias("amount"),
        F.sum(F.when(purchase_value.isNotNull(), weight).otherwise(0)).alias("priced"),
        F.sum(weight).alias("purchases"),
    ]


def amount_if_priced(amount: Column, priced_count: Column) -> Column:
    """Return the aggregated amount as GMV, or null if no purchase had a value."""
    return F.when(priced_count > 0, amount.cast(AMOUNT))


def series_from_measures(measures: DataFrame, *partition_columns: str) -> DataFrame:
    """Build a separate GMV series for each ``partition_columns`` group.

    Expects one row of ``ADDITIVE_MEASURES`` per day and subsidiary within each group.
    """
    daily_df = measures.filter(F.col("purchases") > 0).withColumns(
        {
            "gmv_daily": amount_if_priced(F.col("amount"), F.col("priced")),
            "transaction_count": F.col("purchases"),
        }
    )
    return with_cumulative_gmv(daily_df, *partition_columns, "subsidiary")


def matched_gmv(logs: ChangeLogs) -> DataFrame:
    """Compute daily GMV using only purchases with both a matching item and a matching subsidiary record."""
    purchases = filter_released(get_latest_purchases(logs, *SALE_COLUMNS)).join(
        get_latest_subsidiaries(logs), "purchase_id"
    )
    return (
        join_items(purchases, get_latest_items(logs), logs.hot_items, "inner")
        .groupBy(F.col("order_date").alias("reference_date"), "subsidiary")
        .agg(sum_amount("purchase_value").alias("gmv_daily"))
    )


def backlog(purchases: DataFrame) -> DataFrame:
    """Summarize unreleased (awaiting payment) and released purchases per order month and subsidiary."""
    is_unreleased = F.col("release_date").isNull()
    purchase_value = F.col("purchase_value")
    return purchases.groupBy(
        year_month("order_date").alias("year_month"), "subsidiary"
    ).agg(
        F.count("*").alias("purchases"),
        F.count_if(is_unreleased).alias("unreleased"),
        sum_where(is_unreleased, purchase_value).alias("unreleased_value"),
        sum_where(~is_unreleased, purchase_value).alias("released_value"),
    )
