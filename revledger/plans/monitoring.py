"""Monitoring metrics for data ingestion and pipeline runs.

Rows are aggregated by day first, so window functions process one row per day regardless of log size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.dates import (
    ONE_DAY,
    date_range,
    truncate_to_hour,
    seconds_between,
)
from revledger.functions.money import coalesce_zero
from revledger.operators.frames import (
    collect_distinct_dates,
    filter_date_range,
    union_by_name,
)
from revledger.operators.ranking import running_total
from revledger.plans.quality import get_related_record_arrivals
from revledger.schemas import CHANGED_AT, INGESTED_ON
from revledger.sources.tables import ChangeLogs, union_per_log


def freshness(logs: ChangeLogs, day: date) -> DataFrame:
    """Return each log's row counts, latest ingestion date and lag in days, as of ``day``."""
    metrics = [
        F.count("*").alias("row_count"),
        F.count_if(F.col(INGESTED_ON) == day).alias("rows_last_day"),
        F.max(INGESTED_ON).alias("newest_day"),
        F.datediff(F.lit(day), F.max(INGESTED_ON)).alias("days_behind"),
    ]
    return union_per_log(logs.filed_through(day), lambda _, log: log.agg(*metrics))


def volume_anomalies(
    logs: ChangeLogs, days: int = 7, tolerance: float = 0.5
) -> DataFrame:
    """Find dates where a log's row count deviates from its baseline by more than the relative ``tolerance``.

    The baseline is the mean of the preceding ``days`` days. Days without rows count as 0, so outages are detected.
    """
    ingested_on = F.col(INGESTED_ON)
    row_count = F.col("row_count")
    log_window = Window.partitionBy("log_name").orderBy(ingested_on)
    daily_counts = (
        _arrivals(logs)
        .groupBy("log_name", ingested_on)
        .count()
        .withColumn(
            "silent_until",
            F.coalesce(
                F.date_sub(F.lead(ingested_on).over(log_window), 1), ingested_on
            ),
        )
        .withColumn("day", F.explode(F.sequence(ingested_on, "silent_until")))
        .withColumns(
            {
                INGESTED_ON: F.col("day"),
                "row_count": F.when(
                    F.col("day") == ingested_on, F.col("count")
                ).otherwise(0),
            }
        )
    )
    trailing_sum = F.when(
        F.row_number().over(log_window) > days,
        F.sum(row_count).over(log_window.rowsBetween(-days, -1)),
    )
    # Compare sums, because floating-point error in a mean could misclassify a day exactly at the threshold.
    deviation = row_count * days - F.col("before")
    return (
        daily_counts.withColumn("before", trailing_sum)
        .filter(F.abs(deviation) > F.col("before") * tolerance)
        .select(
            "log_name",
            ingested_on,
            row_count,
            (F.col("before") / days).alias("baseline"),
            F.when(deviation > 0, "high").otherwise("low").alias("direction"),
        )
    )


def hourly_volume(logs: ChangeLogs) -> DataFrame:
    """Count changes and late arrivals (ingested on a later date) per log and hour. Also supports streaming."""
    is_late = F.col(INGESTED_ON) > F.col(CHANGED_AT).cast("date")
    by_hour = _arrivals(logs).groupBy(
        "log_name", truncate_to_hour(F.col(CHANGED_AT)).alias("hour_start")
    )
    return by_hour.agg(
        F.count("*").alias("row_count"), F.count_if(is_late).alias("late_rows")
    )


def arrival_lags(logs: ChangeLogs) -> DataFrame:
    """Return the distribution of ingestion lag between purchases and their item and subsidiary records.

    ``lag_days`` is null for missing records. ``arrived_share`` is the cumulative fraction of all purchases
    whose record arrived within that lag.
    """
    by_lag = get_related_record_arrivals(logs).groupBy(
        "log_name", F.datediff("partner_filed", "first_filed").alias("lag_days")
    )
    cumulative_arrivals = running_total(
        F.when(F.isnotnull("lag_days"), F.col("purchases")), ["log_name"], "lag_days"
    )
    total_purchases = F.sum("purchases").over(Window.partitionBy("log_name"))
    return by_lag.agg(F.count("*").alias("purchases")).withColumn(
        "arrived_share", cumulative_arrivals / total_purchases
    )


def get_loaded_dates(attempts: DataFrame) -> list[date]:
    """Return the successfully loaded snapshot dates in ascending order."""
    return collect_distinct_dates(attempts.filter("succeeded"), "snapshot_date")


def get_missed_dates(attempts: DataFrame, first: date, last: date) -> list[date]:
    """Return the dates from ``first`` through ``last`` with no successful run."""
    return sorted(set(date_range(first, last)).difference(get_loaded_dates(attempts)))


def run_health(
    attempts: DataFrame, logs: ChangeLogs, first: date, last: date
) -> DataFrame:
    """Return daily attempts, failures, consecutive missed days, duration and new rows, ``first`` through ``last``.

    A run processes all rows ingested since the last successfully loaded date.
    """
    snapshot_date = F.col("snapshot_date")
    is_loaded = F.col("loaded")
    date_spine = logs.spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("snapshot_date")
    )
    arrivals_by_date = _arrivals(logs.filed_through(last)).groupBy(
        F.greatest(INGESTED_ON, F.lit(first)).alias("snapshot_date")
    )
    first_success = F.min(F.when(F.col("succeeded"), F.col("finished_at")))
    daily_metrics = (
        union_by_name(
            [
                date_spine,
                filter_date_range(attempts, "snapshot_date", first, last),
                arrivals_by_date.count(),
            ]
        )
        .groupBy(snapshot_date)
        .agg(
            F.count("succeeded").alias("attempts"),
            F.count_if(~F.col("succeeded")).alias("failures"),
            (F.count_if("succeeded") > 0).alias("loaded"),
            seconds_between(F.min("started_at"), first_success).alias(
                "seconds_to_load"
            ),
            running_total(coalesce_zero(F.sum("count")), [], "snapshot_date").alias(
                "rows_so_far"
            ),
        )
    )
    preceding_window = Window.orderBy(snapshot_date).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_loaded_date = F.coalesce(
        F.max(F.when(is_loaded, snapshot_date)).over(preceding_window),
        F.lit(first - ONE_DAY),
    )
    rows_loaded = coalesce_zero(
        F.max(F.when(is_loaded, F.col("rows_so_far"))).over(preceding_window)
    )
    return daily_metrics.select(
        snapshot_date,
        "attempts",
        "failures",
        is_loaded,
        F.when(is_loaded, 0)
        .otherwise(F.datediff(snapshot_date, last_loaded_date))
        .alias("missed_streak"),
        "seconds_to_load",
        F.when(is_loaded, F.col("rows_so_far") - rows_loaded).alias("new_rows"),
    )


def _arrivals(logs: ChangeLogs) -> DataFrame:
    return union_per_log(logs, lambda _, log: log.select(CHANGED_AT, INGESTED_ON))
