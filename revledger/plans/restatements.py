"""Restatements: the effect of late-arriving changes on previously reported figures.

Each plan compares an as-of view of the logs (``then``) with the latest view (``now``). Both are computed in a
single pass over the logs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.dates import year_month
from revledger.functions.money import difference, sum_amount, sum_where
from revledger.operators.latest import get_as_of_and_latest
from revledger.operators.ranking import ranking_order, top_n_per_group
from revledger.plans.purchases import (
    SALE_COLUMNS,
    fill_unknown_subsidiary,
    filter_released,
    join_items,
)
from revledger.schemas import AMOUNT, INGESTED_ON
from revledger.sources.tables import ChangeLogs

VIEWS = ("then", "now")


def restated_days(logs: ChangeLogs, reported_on: date) -> DataFrame:
    """Return the days through ``reported_on`` whose GMV or purchase count has changed since that date."""
    order_date = F.col("order_date")
    daily_totals = (
        _get_sales_by_view(logs, _ingested_through(reported_on))
        .filter(order_date.isNull() | (order_date <= reported_on))
        .groupBy(order_date.alias("reference_date"), "subsidiary")
        .agg(
            *[
                sum_amount(_value_in_view(view, "purchase_value")).alias(f"gmv_{view}")
                for view in VIEWS
            ],
            *[
                F.count_if(F.col("view") == view).alias(f"count_{view}")
                for view in VIEWS
            ],
        )
    )
    restated = daily_totals.filter(
        _differs_between_views("gmv") | _differs_between_views("count")
    )
    return restated.withColumn("difference", difference("gmv_now", "gmv_then", AMOUNT))


def bridge(logs: ChangeLogs, reported_on: date) -> DataFrame:
    """Reconcile previously reported GMV with current GMV per month and subsidiary.

    ``gmv_now = gmv_then + added - removed + moved_in - moved_out + repriced``
    """
    purchases = _get_purchases_then_and_now(
        logs, _ingested_through(reported_on)
    ).withColumns(
        {f"month_{view}": F.trunc(f"order_date_{view}", "month") for view in VIEWS}
    )
    change_type = (
        F.when(F.isnull("release_date_then") | F.isnull("release_date_now"), "one view")
        .when(
            _differs_between_views("month") | _differs_between_views("subsidiary"),
            "moved",
        )
        .otherwise("stayed")
    )
    sales = _unpivot_released_purchases(
        purchases.withColumn("fate", change_type), ["month", "subsidiary"]
    )
    is_as_of = F.col("view") == "then"
    is_latest = F.col("view") == "now"
    value = F.col("purchase_value")
    in_one_view, moved, not_moved = (
        F.col("fate") == name for name in ("one view", "moved", "stayed")
    )
    return (
        _join_item_values(sales, logs, _ingested_through(reported_on))
        .groupBy(F.col("month").alias("year_month"), "subsidiary")
        .agg(
            sum_where(is_as_of, value).alias("gmv_then"),
            sum_where(is_latest & in_one_view, value).alias("added"),
            sum_where(is_as_of & in_one_view, value).alias("removed"),
            sum_where(is_latest & moved, value).alias("moved_in"),
            sum_where(is_as_of & moved, value).alias("moved_out"),
            sum_where(not_moved, F.when(is_latest, value).otherwise(-value)).alias(
                "repriced"
            ),
            sum_where(is_latest, value).alias("gmv_now"),
        )
        .withColumn("year_month", year_month("year_month"))
    )


def causes(logs: ChangeLogs, reported_on: date) -> DataFrame:
    """Return purchases whose GMV contribution changed after ``reported_on``, each with the first matching cause."""
    as_of_filter = _ingested_through(reported_on)
    purchases = _get_purchases_then_and_now(logs, as_of_filter)
    items = _get_item_values_then_and_now(logs, as_of_filter)
    purchases = purchases.filter(
        F.isnotnull("release_date_then") | F.isnotnull("release_date_now")
    )
    for view in VIEWS:
        keyed_purchases = purchases.withColumnRenamed(
            f"prod_item_id_{view}", "prod_item_id"
        )
        item_values = items.select("prod_item_id", f"purchase_value_{view}")
        purchases = join_items(keyed_purchases, item_values, logs.hot_items).drop(
            "prod_item_id"
        )
    contributions = {
        f"{name}_{view}": F.when(
            F.isnotnull(f"release_date_{view}"), F.col(f"{source}_{view}")
        )
        for name, source in (
            ("day", "order_date"),
            ("subsidiary", "subsidiary"),
            ("value", "purchase_value"),
        )
        for view in VIEWS
    }
    cause = (
        F.when(~F.col("seen_then"), "arrived")
        .when(F.isnull("release_date_then"), "released")
        .when(F.isnull("release_date_now"), "reversed")
        .when(_differs_between_views("day"), "day_changed")
        .when(_differs_between_views("subsidiary"), "subsidiary_changed")
        .when(_differs_between_views("value"), "value_changed")
    )
    classified = purchases.withColumns(contributions).select(
        "purchase_id", cause.alias("cause"), *contributions
    )
    return classified.filter(F.isnotnull("cause"))


def rank_shift(logs: ChangeLogs, year: int, n: int = 50) -> DataFrame:
    """Return the year's top ``n`` producers as of year end or now, with their rank and revenue in both views."""
    as_of_filter = _ingested_through(date(year, 12, 31))
    columns = ["prod_item_id", "release_date", "producer_id"]
    purchases = get_as_of_and_latest(
        logs.purchase, ["purchase_id"], columns, as_of_filter
    )
    sales = _unpivot_released_purchases(purchases, ["producer_id"]).filter(
        F.year("release_date") == year
    )
    producers = (
        _join_item_values(sales, logs, as_of_filter)
        .groupBy("producer_id")
        .agg(
            *[
                sum_amount(_value_in_view(view, "purchase_value")).alias(
                    f"revenue_{view}"
                )
                for view in VIEWS
            ],
            *[F.bool_or(F.col("view") == view).alias(f"sold_{view}") for view in VIEWS],
        )
    )
    producers_with_sales = producers.select(
        "*", _unpivot_views(["revenue", "sold"])
    ).filter("sold")
    return (
        top_n_per_group(
            producers_with_sales, ["view"], n, ranking_order("revenue", "producer_id")
        )
        .groupBy("producer_id")
        .agg(
            *[
                F.max(_value_in_view(view, "ranking")).alias(f"rank_{view}")
                for view in VIEWS
            ],
            *[F.max(f"revenue_{view}").alias(f"revenue_{view}") for view in VIEWS],
        )
    )


def _get_sales_by_view(logs: ChangeLogs, as_of_filter: Column) -> DataFrame:
    """Return one row per view and released purchase, with its order date, subsidiary and value in that view."""
    return _join_item_values(
        _unpivot_released_purchases(
            _get_purchases_then_and_now(logs, as_of_filter),
            ["order_date", "subsidiary"],
        ),
        logs,
        as_of_filter,
    )


def _get_purchases_then_and_now(logs: ChangeLogs, as_of_filter: Column) -> DataFrame:
    """Return one row per purchase with its item, dates and subsidiary in both views."""
    purchases = get_as_of_and_latest(
        logs.purchase, ["purchase_id"], SALE_COLUMNS, as_of_filter
    )
    subsidiaries = get_as_of_and_latest(
        logs.extra_info, ["purchase_id"], ["subsidiary"], as_of_filter
    ).drop("seen_then")
    defaults = {
        f"subsidiary_{view}": fill_unknown_subsidiary(f"subsidiary_{view}")
        for view in VIEWS
    }
    return purchases.join(subsidiaries, "purchase_id", "left").withColumns(defaults)


def _unpivot_released_purchases(
    purchases: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return filter_released(
        purchases.select(
            "*", _unpivot_views(["prod_item_id", "release_date", *columns])
        )
    )


def _unpivot_views(columns: Sequence[str]) -> Column:
    """Unpivot the ``_then`` and ``_now`` variants of ``columns`` into one row per ``view``."""
    view_structs = [
        F.struct(
            F.lit(view).alias("view"),
            *[F.col(f"{name}_{view}").alias(name) for name in columns],
        )
        for view in VIEWS
    ]
    return F.inline(F.array(*view_structs))


def _get_item_values_then_and_now(logs: ChangeLogs, as_of_filter: Column) -> DataFrame:
    return get_as_of_and_latest(
        logs.item, ["prod_item_id"], ["purchase_value"], as_of_filter
    ).drop("seen_then")


def _join_item_values(
    sales: DataFrame, logs: ChangeLogs, as_of_filter: Column
) -> DataFrame:
    value = F.coalesce(
        *[_value_in_view(view, f"purchase_value_{view}") for view in VIEWS]
    )
    return join_items(
        sales, _get_item_values_then_and_now(logs, as_of_filter), logs.hot_items
    ).withColumn("purchase_value", value)


def _ingested_through(cutoff_date: date) -> Column:
    return F.col(INGESTED_ON) <= cutoff_date


def _value_in_view(view: str, column: str) -> Column:
    return F.when(F.col("view") == view, F.col(column))


def _differs_between_views(column: str) -> Column:
    return ~F.col(f"{column}_then").eqNullSafe(F.col(f"{column}_now"))
