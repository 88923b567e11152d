"""Compute the series for multiple snapshot dates in a single pass over the logs.

Running the daily job for each date would rescan the logs every time. Instead, each change becomes a signed
delta for one date and subsidiary, applied at the first snapshot that includes it. Deltas are aggregated up
front, and all later steps use those aggregates. Snapshots are the running totals of the deltas.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.dates import first_on_or_after
from revledger.functions.money import coalesce_zero
from revledger.operators.frames import union_by_name
from revledger.operators.ranking import running_total
from revledger.operators.temporal import (
    intervals_to_deltas,
    explode_intervals,
    overlap_join,
    to_intervals,
)
from revledger.plans.gmv import (
    ADDITIVE_MEASURES,
    amount_if_priced,
    series_from_measures,
    aggregate_measures,
)
from revledger.plans.purchases import (
    build_purchase_intervals,
    filter_released,
    build_item_value_intervals,
)
from revledger.schemas import INGESTED_ON, SERIES, SNAPSHOT
from revledger.session import checkpointed, get_shuffle_partitions
from revledger.sources.tables import ChangeLogs

_DATE_CHUNKS = 32


def compute_series_deltas(logs: ChangeLogs, effective_date: Column) -> DataFrame:
    """Compute non-zero measure deltas between consecutive snapshots for each date and subsidiary.

    ``effective_date`` is the date of the first snapshot that includes a log row, or null if none does.
    """
    group_keys = ["order_date", "subsidiary", "valid_from", "valid_to"]
    # Pre-aggregate purchases to limit join fan-out when a hot item is repriced.
    sales = (
        filter_released(build_purchase_intervals(logs, effective_date))
        .groupBy("prod_item_id", *group_keys)
        .count()
    )
    return (
        intervals_to_deltas(
            overlap_join(
                sales,
                build_item_value_intervals(logs, effective_date),
                logs.hot_items,
                group_keys,
            ),
            "snapshot_date",
        )
        .groupBy(
            F.col("order_date").alias("reference_date"), "subsidiary", "snapshot_date"
        )
        .agg(*aggregate_measures(F.col("sign") * F.col("count")))
        .filter(F.greatest(*map(F.abs, ADDITIVE_MEASURES)) > 0)
    )


def replay_snapshots(logs: ChangeLogs, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return the snapshot a daily run would produce for each of the sorted ``snapshot_dates``."""
    next_delta_date = F.lead("snapshot_date").over(
        Window.partitionBy(*SERIES.keys).orderBy("snapshot_date")
    )
    intervals = compute_series_deltas(
        logs, first_on_or_after(F.col(INGESTED_ON), snapshot_dates)
    ).select(
        *SERIES.keys,
        *[_cumulative_sum(name).alias(name) for name in ADDITIVE_MEASURES],
        F.col("snapshot_date").alias("valid_from"),
        next_delta_date.alias("valid_to"),
    )
    measures = explode_intervals(intervals, snapshot_dates, "snapshot_date")
    return series_from_measures(measures, "snapshot_date").select(*SNAPSHOT.columns)


def replay_versions(logs: ChangeLogs, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return the SCD2 intervals equivalent to sequentially merging snapshots for the sorted ``snapshot_dates``.

    The snapshots are never materialized, so the cost scales only with the number of versions.
    """
    partition_keys = ["subsidiary", "snapshot_date"]
    deltas = _propagate_to_later_days(
        compute_series_deltas(
            logs, first_on_or_after(F.col(INGESTED_ON), snapshot_dates)
        )
    ).withColumns(
        {
            f"{name}_to_date": running_total(name, partition_keys, "reference_date")
            for name in ("amount", "priced")
        }
    )
    totals = deltas.select(
        *SERIES.keys,
        F.col("snapshot_date").alias("valid_from"),
        *[
            _cumulative_sum(name).alias(name)
            for name in (*ADDITIVE_MEASURES, "amount_to_date", "priced_to_date")
        ],
    )
    tracked_columns = {
        "gmv_daily": amount_if_priced(F.col("amount"), F.col("priced")),
        "gmv_accumulated": amount_if_priced(
            F.col("amount_to_date"), F.col("priced_to_date")
        ),
        "transaction_count": F.col("purchases"),
    }
    return to_intervals(
        totals.withColumns(tracked_columns), SERIES.keys, SERIES.tracked
    ).filter("transaction_count > 0")


def _propagate_to_later_days(deltas: DataFrame) -> DataFrame:
    """Add zero deltas for dates after a snapshot's earliest changed date, since their running totals are affected.

    A small input can fan out to dates x snapshots rows per subsidiary, so both shuffles set an explicit partition
    count. Dates are hashed into buckets, and each bucket is joined to every snapshot's earliest changed date.
    """
    deltas, num_partitions = checkpointed(deltas), get_shuffle_partitions(
        deltas.sparkSession
    )
    # Wrap the date in a struct so that nulls sort first instead of being ignored.
    date_key = F.struct("reference_date")
    restatements = deltas.groupBy("subsidiary", "snapshot_date").agg(
        F.min(date_key).alias("_since")
    )
    restatements = restatements.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.lit(_DATE_CHUNKS - 1)))
    )
    bucketed_dates = deltas.select(
        *SERIES.keys,
        F.pmod(F.hash("reference_date"), F.lit(_DATE_CHUNKS)).alias("_piece"),
    )
    bucketed_dates = bucketed_dates.repartition(
        num_partitions, "subsidiary", "_piece"
    ).distinct()
    affected_dates = bucketed_dates.join(
        restatements.hint("merge"), ["subsidiary", "_piece"]
    ).filter(F.col("_since") < date_key)
    return (
        union_by_name([deltas, affected_dates.drop("_piece", "_since")])
        .repartition(num_partitions, "subsidiary", "snapshot_date")
        .groupBy(*SERIES.keys, "snapshot_date")
        .agg(*[coalesce_zero(F.max(name)).alias(name) for name in ADDITIVE_MEASURES])
    )


def _cumulative_sum(delta_column: str) -> Column:
    return running_total(delta_column, SERIES.keys, "snapshot_date")
