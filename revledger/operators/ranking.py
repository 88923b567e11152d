"""Sorting, top-N selection, running totals and previous-row comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ranking_order(measure: str, tiebreaker: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``tiebreaker`` ascending, both with nulls last."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(tiebreaker)]


def skew_safe_sort(df: DataFrame, *columns: str) -> DataFrame:
    """Sort by ``columns`` when the sort key may be heavily skewed.

    ``orderBy`` sends rows with equal keys to one task. Breaking ties by input partition ID lets Spark split them.
    """
    return df.orderBy(*columns, F.spark_partition_id())


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows. Each task keeps only its local top ``n``, which avoids a full sort."""
    return df.orderBy(*order_by).limit(n)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], n: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``ranking``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the limit before
    the shuffle, so even a very large group shuffles at most ``n`` rows per task.
    """
    ranking = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("ranking", ranking).filter(F.col("ranking") <= n)


def running_total(value: Column | str, by: Sequence[str], order_by: str) -> Column:
    """Return the cumulative sum of ``value`` within each group. A null period sorts first.

    Aggregate to one row per period first, so each window partition is bounded by the number of periods.
    """
    return F.sum(value).over(
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def equals_previous_row(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return whether a previous row exists and matches the current row on ``columns`` (null-safe)."""
    comparisons = [F.col(name).eqNullSafe(F.lag(name).over(window)) for name in columns]
    return reduce(and_, comparisons, F.row_number().over(window) > 1)
