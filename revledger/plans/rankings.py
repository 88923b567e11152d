"""Revenue rankings for producers and their products.

Ties are broken by the lowest ID, so rankings are deterministic and never exceed the requested size.
Null producer and product IDs are ranked like any other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import sum_amount, sum_where
from revledger.operators.frames import filter_date_range
from revledger.operators.joins import equi_join
from revledger.operators.ranking import ranking_order, top_n, top_n_per_group
from revledger.plans.purchases import (
    consolidate_purchases,
    get_latest_items,
    get_purchases_with_value,
    get_latest_purchases,
    filter_released,
    join_items,
)
from revledger.sources.tables import ChangeLogs


def top_producers(logs: ChangeLogs, year: int, n: int = 50) -> DataFrame:
    """Return the top ``n`` producers by revenue released in ``year``."""
    purchases = get_purchases_with_value(logs, "release_date", "producer_id")
    released_in_year = filter_date_range(
        purchases, "release_date", date(year, 1, 1), date(year, 12, 31)
    )
    return top_n(
        _aggregate_revenue(released_in_year, "producer_id"),
        n,
        ranking_order("total_revenue", "producer_id"),
    )


def top_products(logs: ChangeLogs, n: int = 2) -> DataFrame:
    """Return each producer's top ``n`` products by all-time revenue, including unreleased purchases."""
    purchases = get_latest_purchases(logs, "prod_item_id", "producer_id")
    sales = join_items(purchases, get_latest_items(logs, "product_id"), logs.hot_items)
    product_revenue = _aggregate_revenue(sales, "producer_id", "product_id")
    ranked = top_n_per_group(
        product_revenue,
        ["producer_id"],
        n,
        ranking_order("total_revenue", "product_id"),
    )
    return ranked.orderBy("producer_id", "ranking").drop("ranking")


def rank_producers_by_subsidiary(logs: ChangeLogs, n: int = 50) -> DataFrame:
    """Return the top ``n`` producers per subsidiary and release year, with their revenue share."""
    group_keys = ["release_year", "subsidiary"]
    sales = filter_released(consolidate_purchases(logs, "producer_id")).withColumn(
        "release_year", F.year("release_date")
    )
    producer_revenue = _aggregate_revenue(sales, *group_keys, "producer_id")
    ranked = top_n_per_group(
        producer_revenue, group_keys, n, ranking_order("total_revenue", "producer_id")
    )
    # Aggregate and join, since a window sum would shuffle all producers of the largest subsidiary into one task.
    totals = producer_revenue.groupBy(*group_keys).agg(
        F.sum("total_revenue").cast("double").alias("market_revenue")
    )
    share = F.try_divide(F.col("total_revenue").cast("double"), "market_revenue")
    return equi_join(ranked, totals, group_keys, "inner", nulls_match=True).select(
        *group_keys,
        "ranking",
        "producer_id",
        "total_revenue",
        share.alias("revenue_share"),
    )


def compute_revenue_by_rule(logs: ChangeLogs) -> DataFrame:
    """Compute revenue per producer and year under each recognition rule, to explain differences between reports.

    Producer rankings recognize revenue on the release date, GMV recognizes released purchases on the order
    date, and product rankings include every order.
    """
    order_year = F.year("order_date")
    release_year = F.year("release_date")
    calendar_year = F.col("calendar_year")
    value = F.col("purchase_value")
    return (
        get_purchases_with_value(logs, "order_date", "release_date", "producer_id")
        .withColumn(
            "calendar_year",
            F.explode(F.array(order_year, F.nullif(release_year, order_year))),
        )
        .filter(calendar_year.isNotNull())
        .groupBy("producer_id", calendar_year)
        .agg(
            sum_where(release_year == calendar_year, value).alias("released_revenue"),
            sum_where(
                (order_year == calendar_year) & release_year.isNotNull(), value
            ).alias("gmv"),
            sum_where(order_year == calendar_year, value).alias("ordered_revenue"),
        )
    )


def _aggregate_revenue(purchases: DataFrame, *group_keys: str) -> DataFrame:
    return purchases.groupBy(*group_keys).agg(
        sum_amount("purchase_value").alias("total_revenue")
    )
