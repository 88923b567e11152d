"""Consolidate purchases from their three change logs.

The logs are ingested independently, so joins preserve purchases with a missing item or subsidiary record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.operators.joins import salted_join
from revledger.operators.latest import latest_by_key
from revledger.operators.skew import HotKeys
from revledger.operators.temporal import (
    as_of_join,
    build_state_intervals,
    overlap_join,
    to_intervals,
)
from revledger.schemas import AMOUNT, INGESTED_ON
from revledger.sources.tables import ChangeLogs

# Default for purchases with no known subsidiary: Portuguese for "not provided".
UNKNOWN_SUBSIDIARY = "nao_informado"

# Columns required for GMV, from the purchase log and from consolidated purchases respectively.
SALE_COLUMNS = ("prod_item_id", "order_date", "release_date")
CONSOLIDATED_COLUMNS = ("order_date", "release_date", "purchase_value", "subsidiary")


def filter_released(purchases: DataFrame) -> DataFrame:
    """Keep purchases with confirmed payment. Apply to resolved state: on a raw log it would keep superseded rows."""
    return purchases.filter(F.col("release_date").isNotNull())


def fill_unknown_subsidiary(subsidiary: Column | str) -> Column:
    """Replace null subsidiaries with ``UNKNOWN_SUBSIDIARY``."""
    return F.coalesce(subsidiary, F.lit(UNKNOWN_SUBSIDIARY))


def get_latest_purchases(
    logs: ChangeLogs, *columns: str, summaries: Sequence[Column] = ()
) -> DataFrame:
    """Return the given columns from the latest record for each purchase."""
    return latest_by_key(logs.purchase, ["purchase_id"], columns, summaries=summaries)


def get_latest_items(logs: ChangeLogs, *extra_columns: str) -> DataFrame:
    """Return the latest ``purchase_value`` and any extra columns for each item."""
    return latest_by_key(
        logs.item, ["prod_item_id"], ["purchase_value", *extra_columns]
    )


def get_latest_subsidiaries(logs: ChangeLogs) -> DataFrame:
    """Return the latest ``subsidiary`` for each purchase, which may be null."""
    return latest_by_key(logs.extra_info, ["purchase_id"], ["subsidiary"])


def join_subsidiaries(purchases: DataFrame, subsidiaries: DataFrame) -> DataFrame:
    """Left join subsidiaries. Call before ``join_items``, while both sides are still partitioned by ``purchase_id``."""
    return purchases.join(subsidiaries, "purchase_id", "left").withColumn(
        "subsidiary", fill_unknown_subsidiary("subsidiary")
    )


def join_items(
    purchases: DataFrame, items: DataFrame, hot_items: HotKeys, how: str = "left"
) -> DataFrame:
    """Join item columns to purchases, salting hot item keys to mitigate skew."""
    return salted_join(purchases, items, hot_items, ["purchase_id"], how)


def get_purchases_with_value(logs: ChangeLogs, *columns: str) -> DataFrame:
    """Return the given columns from each purchase's latest record, joined with its ``purchase_value``."""
    return join_items(
        get_latest_purchases(logs, "prod_item_id", *columns),
        get_latest_items(logs),
        logs.hot_items,
    )


def consolidate_purchases(logs: ChangeLogs, *extra_columns: str) -> DataFrame:
    """Return one row per purchase, released or not, with its dates, value and subsidiary."""
    purchases = join_subsidiaries(
        get_latest_purchases(logs, *SALE_COLUMNS, *extra_columns),
        get_latest_subsidiaries(logs),
    )
    purchases = join_items(purchases, get_latest_items(logs), logs.hot_items)
    return purchases.select("purchase_id", *CONSOLIDATED_COLUMNS, *extra_columns)


def build_purchase_intervals(logs: ChangeLogs, effective_date: Column) -> DataFrame:
    """Build validity intervals of each purchase's item, dates and subsidiary. Rows apply from ``effective_date``."""
    states = build_state_intervals(
        "purchase_id",
        effective_date,
        (logs.purchase, SALE_COLUMNS),
        (logs.extra_info, ["subsidiary"]),
    )
    return states.withColumn("subsidiary", fill_unknown_subsidiary("subsidiary"))


def build_item_value_intervals(logs: ChangeLogs, effective_date: Column) -> DataFrame:
    """Build validity intervals of each item's value. Rows apply from ``effective_date``."""
    states = build_state_intervals(
        "prod_item_id", effective_date, (logs.item, ["purchase_value"])
    )
    return to_intervals(states, ["prod_item_id"], ["purchase_value"])


def build_purchase_timeline(logs: ChangeLogs) -> DataFrame:
    """Return the point-in-time result of ``consolidate_purchases`` for every date, as contiguous intervals."""
    ingested_on = F.col(INGESTED_ON)
    purchases = build_purchase_intervals(logs, ingested_on)
    item_values = build_item_value_intervals(logs, ingested_on)
    joined_intervals = overlap_join(
        purchases, item_values, logs.hot_items, ["purchase_id"]
    )
    return to_intervals(joined_intervals, ["purchase_id"], CONSOLIDATED_COLUMNS)


def compare_order_and_current_values(logs: ChangeLogs) -> DataFrame:
    """Compare each released purchase's value as of its order date with its current value."""
    purchases = filter_released(get_latest_purchases(logs, *SALE_COLUMNS))
    joined = as_of_join(
        purchases,
        logs.item,
        logs.hot_items,
        ["purchase_id"],
        "order_date",
        ["purchase_value"],
    )
    value_at_order = F.col("purchase_value_then")
    current_value = F.col("purchase_value_now")
    return joined.select(
        "purchase_id",
        "prod_item_id",
        "order_date",
        value_at_order.alias("value_at_order"),
        current_value.alias("value_now"),
        (current_value - value_at_order).cast(AMOUNT).alias("repricing"),
    )
