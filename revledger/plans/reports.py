"""Reports on the SCD2 history: current metrics, point-in-time views and audit trails.

Reports use the history as stored. Duplicate and conflicting versions are included so that corruption stays
visible; ``plans.quality`` detects it and ``operators.scd2.repair_history`` fixes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.dates import date_array, year_month
from revledger.functions.money import difference, coalesce_zero
from revledger.operators.frames import filter_date_range, union_by_name
from revledger.operators.joins import skew_safe_full_join
from revledger.operators.ranking import (
    ranking_order,
    running_total,
    skew_safe_sort,
    top_n_per_group,
)
from revledger.operators.scd2 import (
    as_of,
    is_valid_on,
    get_current_versions,
    filter_by_key,
)
from revledger.schemas import SERIES
from revledger.session import checkpointed

# Row labels of the executive summary: Portuguese for "per subsidiary" and "grand total".
PER_SUBSIDIARY = "POR SUBSIDIÁRIA"
GRAND_TOTAL = "TOTAL GERAL"


def current_daily(history: DataFrame) -> DataFrame:
    """Return current daily and cumulative GMV per subsidiary, with the snapshot date of the last change."""
    return skew_safe_sort(
        get_current_versions(history).select(*SERIES.columns, "snapshot_date"),
        *SERIES.keys,
    )


def monthly(history: DataFrame) -> DataFrame:
    """Return current GMV and transaction count per month and subsidiary."""
    return _aggregate_by_month(get_current_versions(history)).orderBy(
        "year_month", "subsidiary"
    )


def monthly_running(history: DataFrame) -> DataFrame:
    """Return current monthly GMV per subsidiary with a running total that does not reset each year."""
    cumulative_gmv = running_total("gmv_monthly", ["subsidiary"], "year_month").alias(
        "gmv_running"
    )
    monthly_gmv = _aggregate_by_month(get_current_versions(history)).select(
        "subsidiary", "year_month", "gmv_monthly", cumulative_gmv
    )
    return monthly_gmv.orderBy("subsidiary", "year_month")


def subsidiary_totals(history: DataFrame) -> DataFrame:
    """Return each subsidiary's current totals and first and last sale dates, sorted by GMV descending."""
    date_bounds = [
        F.min("reference_date").alias("first_date"),
        F.max("reference_date").alias("last_date"),
    ]
    return (
        get_current_versions(history)
        .groupBy("subsidiary")
        .agg(*_gmv_aggregates("gmv_total"), *date_bounds)
        .orderBy(F.desc("gmv_total"))
    )


def top_days(history: DataFrame, n: int = 10) -> DataFrame:
    """Return each subsidiary's top ``n`` days by current GMV, breaking ties by earliest date."""
    daily_gmv = get_current_versions(history).select(
        *SERIES.keys, "gmv_daily", "transaction_count"
    )
    sort_order = [
        *ranking_order("gmv_daily", "reference_date"),
        F.desc("transaction_count"),
    ]
    ranked = top_n_per_group(daily_gmv, ["subsidiary"], n, sort_order)
    return ranked.select("ranking", *daily_gmv.columns).orderBy("subsidiary", "ranking")


def executive_summary(history: DataFrame) -> DataFrame:
    """Return current GMV, transaction count and active days per subsidiary. Always includes a grand total row."""
    metrics = [
        *_gmv_aggregates("gmv_total"),
        F.count_distinct("reference_date").alias("active_days"),
    ]
    per_subsidiary = (
        get_current_versions(history)
        .groupBy("subsidiary")
        .agg(*metrics)
        .select(F.lit(PER_SUBSIDIARY).alias("category"), "*")
    )
    grand_total = (
        get_current_versions(history)
        .agg(*metrics)
        .withColumn("category", F.lit(GRAND_TOTAL))
    )
    return union_by_name([per_subsidiary, grand_total]).orderBy(
        "category", F.desc("gmv_total")
    )


def period_as_of(
    history: DataFrame, first: date, last: date, seen_on: date
) -> DataFrame:
    """Return the daily series from ``first`` through ``last`` as of ``seen_on``."""
    versions = as_of(filter_date_range(history, "reference_date", first, last), seen_on)
    columns = [
        *SERIES.keys,
        "gmv_daily",
        "gmv_accumulated",
        "snapshot_date",
        "valid_from",
        "valid_to",
    ]
    return skew_safe_sort(versions.select(*columns), *SERIES.keys)


def compare_views(
    history: DataFrame, first: date, last: date, seen_on: date
) -> DataFrame:
    """Compare a period's daily GMV as of ``seen_on`` with its current values. A missing side counts as 0."""
    period = filter_date_range(history, "reference_date", first, last)
    # The join reads each side three times, so checkpoint both views from a single scan of the history.
    views = period.select(
        *SERIES.keys,
        "gmv_daily",
        is_valid_on(F.lit(seen_on)).alias("believed"),
        "is_current",
    )
    views = checkpointed(views.filter(F.col("believed") | F.col("is_current")))
    as_of_view = views.filter("believed").select(
        *SERIES.keys, F.col("gmv_daily").alias("gmv_then")
    )
    current_view = get_current_versions(views).select(
        *SERIES.keys, F.col("gmv_daily").alias("gmv_now")
    )
    compared = skew_safe_full_join(as_of_view, current_view, SERIES.keys).withColumn(
        "difference", difference("gmv_now", "gmv_then")
    )
    return skew_safe_sort(compared, *SERIES.keys)


def record_versions(history: DataFrame, day: date | None, subsidiary: str) -> DataFrame:
    """Return all stored versions for one date and subsidiary, oldest first."""
    versions = filter_by_key(history, reference_date=day, subsidiary=subsidiary)
    return skew_safe_sort(versions.drop("transaction_count"), "valid_from")


def compute_monthly_gmv_as_of(
    history: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute monthly GMV per subsidiary as of each given date, in a single scan."""
    versions = history.filter(F.col("snapshot_date") <= max(as_of_dates))
    views = versions.withColumn("view_date", F.explode(date_array(as_of_dates))).filter(
        is_valid_on(F.col("view_date"))
    )
    return _aggregate_by_month(views, "view_date")


def drift(history: DataFrame) -> DataFrame:
    """Return the version count and the change in GMV since first reported, per date and subsidiary."""
    version = F.struct("valid_from", "created_at", "gmv_daily")
    key_stats = history.groupBy(*SERIES.keys).agg(
        F.count_distinct("valid_from").alias("versions"),
        F.min("valid_from").alias("first_reported"),
        F.min(version)["gmv_daily"].alias("gmv_first"),
        F.max(F.when(F.col("is_current"), version))["gmv_daily"].alias("gmv_current"),
    )
    return key_stats.withColumn("drift", difference("gmv_current", "gmv_first"))


def preview_merge(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Dry-run a snapshot merge, returning each subsidiary's day counts by change type and GMV before and after.

    A high ``vanished`` count reveals a load from an incomplete log before it affects any report.
    """
    sides = [
        df.select(*SERIES.columns, F.lit(1).alias(side))
        for side, df in (("before", get_current_versions(history)), ("after", snapshot))
    ]
    before, after = F.col("before"), F.col("after")
    daily_changes = (
        union_by_name(sides)
        .groupBy(*SERIES.columns)
        .agg(F.count(before).alias("before"), F.count(after).alias("after"))
        .groupBy(*SERIES.keys)
        .agg(
            F.when(F.sum(before) == 0, "added")
            .when(F.sum(after) == 0, "vanished")
            .when(F.min(F.least(before, after)) == 0, "restated")
            .otherwise("unchanged")
            .alias("fate"),
            *[
                F.sum(F.col("gmv_daily") * F.col(side)).alias(f"gmv_{side}")
                for side in ("before", "after")
            ],
        )
    )
    return daily_changes.groupBy("subsidiary").agg(
        *[
            F.count_if(F.col("fate") == change_type).alias(change_type)
            for change_type in ("added", "restated", "vanished", "unchanged")
        ],
        *[
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("gmv_before", "gmv_after")
        ],
    )


def summarize_partitions(history: DataFrame) -> DataFrame:
    """Return summary statistics for each ``snapshot_date`` partition."""
    return history.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_current").alias("current_rows"),
        F.count_distinct("subsidiary").alias("subsidiaries"),
        F.sum("gmv_daily").alias("gmv_daily_sum"),
    )


def _aggregate_by_month(versions: DataFrame, *within: str) -> DataFrame:
    month = F.trunc("reference_date", "month").alias("year_month")
    monthly_gmv = versions.groupBy(*within, month, "subsidiary").agg(
        *_gmv_aggregates("gmv_monthly")
    )
    return monthly_gmv.withColumn("year_month", year_month("year_month"))


def _gmv_aggregates(gmv_alias: str) -> list[Column]:
    return [
        F.sum("gmv_daily").alias(gmv_alias),
        F.sum("transaction_count").alias("transaction_count"),
    ]
