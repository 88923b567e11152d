"""Metrics computed with fixed-size sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.dates import seconds_between, year_month
from revledger.operators.frames import union_by_name
from revledger.plans.purchases import (
    get_latest_purchases,
    filter_released,
    get_latest_subsidiaries,
    join_subsidiaries,
)
from revledger.schemas import CHANGED_AT, INGESTED_ON
from revledger.session import get_shuffle_partitions
from revledger.sources.tables import ChangeLogs

# 2**14 registers take 8 KB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def estimate_distinct_buyers(logs: ChangeLogs) -> DataFrame:
    """Estimate distinct paying buyers at each ``grain``: per month and subsidiary, per subsidiary and overall.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable, so purchases are scanned only once.
    """
    purchases = filter_released(
        get_latest_purchases(logs, "buyer_id", "order_date", "release_date")
    )
    monthly_sketches = (
        join_subsidiaries(purchases, get_latest_subsidiaries(logs))
        .groupBy("subsidiary", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("purchases"),
            F.hll_sketch_agg("buyer_id", HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    # A rollup over empty input has no grand total row, so add a zero-count placeholder.
    placeholder_row = logs.spark.range(1).select(F.lit(0).alias("purchases"))
    grain = F.when(F.grouping("subsidiary") == 1, "total").when(
        F.grouping("month") == 1, "subsidiary"
    )
    return (
        union_by_name([monthly_sketches, placeholder_row])
        .rollup("subsidiary", "month")
        .agg(
            grain.otherwise("month").alias("grain"),
            F.sum("purchases").alias("purchases"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .filter((F.col("purchases") > 0) | (F.col("grain") == "total"))
        .select(
            "grain",
            year_month("month").alias("year_month"),
            "subsidiary",
            "purchases",
            "buyers",
        )
    )


def estimate_lateness_quantiles(
    purchase_log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the seconds from the start of the order date to each change, per ingestion month."""
    lateness = seconds_between(F.col("order_date"), F.col(CHANGED_AT))
    quantiles = F.percentile_approx(
        lateness, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        purchase_log.filter(F.isnotnull("order_date"))
        .groupBy(F.trunc(INGESTED_ON, "month").alias("year_month"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
        .withColumn("year_month", year_month("year_month"))
    )


def find_heavy_hitters(
    log: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the values in each ID column that account for at least ``share`` of the rows.

    The first scan builds a Misra-Gries summary, which has no false negatives and yields at most ``1 / share``
    candidates per column. The second scan counts only those candidates, so no other value is shuffled.
    """
    # A single task merges the summaries, so their number must scale with cluster size rather than log size.
    num_partitions = get_shuffle_partitions(log.sparkSession)
    candidates = (
        log.select(*columns)
        .coalesce(num_partitions)
        .freqItems(list(columns), share)
        .first()
    )
    candidate_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(name).isin(values), F.col(name)).alias("key_value"),
        )
        for name, values in zip(columns, candidates)
    ]
    counts = (
        log.select(F.inline(F.array(*candidate_structs)))
        .groupBy("column_name", "key_value")
        .count()
    )
    # Non-candidate values are grouped under null, so each column's counts sum to the total row count.
    counts = counts.withColumn(
        "part", F.col("count") / F.sum("count").over(Window.partitionBy("column_name"))
    )
    heavy_hitters = counts.filter(F.isnotnull("key_value") & (F.col("part") >= share))
    return heavy_hitters.select(
        "column_name", "key_value", F.col("count").alias("estimated_rows")
    )
