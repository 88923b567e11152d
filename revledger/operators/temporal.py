"""Validity intervals for point-in-time record state, and temporal joins.

An interval runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null bound is unbounded. Hot keys
are aggregated to one row per day before windowing, so their window partitions are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.dates import date_array
from revledger.operators.frames import union_by_name
from revledger.operators.joins import salted_join
from revledger.operators.latest import row_version_struct, unpack_struct
from revledger.operators.ranking import equals_previous_row
from revledger.operators.skew import SALT, HotKeys, find_hot_keys
from revledger.schemas import INGESTED_ON


def to_intervals(
    states: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge consecutive states with equal ``columns`` into intervals. Expects one row per key and ``valid_from``."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        states.withColumn("_unchanged", equals_previous_row(columns, window))
        .filter(~F.col("_unchanged"))
        .select(
            *keys,
            *columns,
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )


def intervals_to_deltas(intervals: DataFrame, date_column: str) -> DataFrame:
    """Convert each interval to delta rows: ``sign`` 1 on its start date and -1 on its end date, if it has one."""
    start_delta = F.struct(
        F.col("valid_from").alias(date_column), F.lit(1).alias("sign")
    )
    end_delta = F.struct(F.col("valid_to").alias(date_column), F.lit(-1).alias("sign"))
    deltas = intervals.select("*", F.inline(F.array(start_delta, end_delta)))
    return deltas.filter(F.col(date_column).isNotNull()).drop("valid_from", "valid_to")


def explode_intervals(
    intervals: DataFrame, dates: Sequence[date], date_column: str
) -> DataFrame:
    """Explode each interval into one row for each of the ``dates`` it covers."""
    covered_dates = F.filter(
        date_array(dates),
        lambda d: (F.col("valid_from") <= d) & _starts_before_end(d, F.col("valid_to")),
    )
    return intervals.withColumn(date_column, F.explode(covered_dates)).drop(
        "valid_from", "valid_to"
    )


def build_state_intervals(
    key: str, effective_date: Column, *sources: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Build intervals of each record's latest known values across change logs that share a key.

    Each source is a ``(log, columns)`` pair. A row is visible from ``effective_date`` and is ignored if that is
    null. A record's intervals begin with its first row in the first source, and a new interval starts whenever
    another row becomes visible. Use ``to_intervals`` to merge adjacent intervals with equal values.
    """
    struct_names = [f"_source_{index}" for index in range(len(sources))]
    changes = union_by_name(
        log.select(
            key,
            effective_date.alias("valid_from"),
            row_version_struct(log, [key], columns).alias(name),
        )
        for name, (log, columns) in zip(struct_names, sources)
    )
    visible_changes = changes.filter(F.isnotnull("valid_from"))
    if find_hot_keys(changes, [key]):
        visible_changes = visible_changes.groupBy(key, "valid_from").agg(
            *[F.max(name).alias(name) for name in struct_names]
        )
    window = Window.partitionBy(key).orderBy("valid_from")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest_versions = {
        name: F.max(name).over(cumulative_window) for name in struct_names
    }
    value_columns = [
        column
        for name, (_, columns) in zip(struct_names, sources)
        for column in unpack_struct(name, columns)
    ]
    return (
        visible_changes.withColumns(
            {**latest_versions, "valid_to": F.lead("valid_from").over(window)}
        )
        .filter(
            F.isnotnull(struct_names[0])
            & _starts_before_end(F.col("valid_from"), F.col("valid_to"))
        )
        .select(key, *value_columns, "valid_from", "valid_to")
    )


def overlap_join(
    facts: DataFrame, dimension: DataFrame, hot_keys: HotKeys, salt_by: Sequence[str]
) -> DataFrame:
    """Join facts to overlapping dimension intervals, splitting each fact's interval at every dimension change.

    ``dimension`` comes from ``build_state_intervals``. Its values are null before a record's first interval.
    """
    value_columns = [
        name
        for name in dimension.columns
        if name not in (*hot_keys.columns, "valid_from", "valid_to")
    ]
    is_first = (
        F.row_number().over(Window.partitionBy(*hot_keys.columns).orderBy("valid_from"))
        == 1
    )
    is_known = F.col("_known")
    # Duplicate each key's first interval and turn the copy into a null placeholder for the preceding period.
    dimension_intervals = (
        dimension.withColumn("_first", is_first)
        .withColumn(
            "_known",
            F.explode(
                F.when(F.col("_first"), F.lit([False, True])).otherwise(F.lit([True]))
            ),
        )
        .select(
            *hot_keys.columns,
            *[F.when(is_known, F.col(name)).alias(name) for name in value_columns],
            F.when(is_known, F.col("valid_from")).alias("_from"),
            F.when(is_known, F.col("valid_to"))
            .otherwise(F.col("valid_from"))
            .alias("_to"),
        )
    )
    overlaps = _starts_before_end(
        F.col("_from"), F.col("valid_to")
    ) & _starts_before_end(F.col("valid_from"), F.col("_to"))
    return (
        salted_join(facts, dimension_intervals, hot_keys, salt_by, condition=overlaps)
        .withColumns(
            {
                "valid_from": F.greatest("valid_from", "_from"),
                "valid_to": F.least("valid_to", "_to"),
            }
        )
        .drop("_from", "_to")
    )


def as_of_join(
    facts: DataFrame,
    log: DataFrame,
    hot_keys: HotKeys,
    salt_by: Sequence[str],
    date_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the log as ingested by each fact's date (``_then``) and at their latest (``_now``).

    Facts and changes are unioned and sorted per key, so the cost grows with the sum of their row counts rather
    than the product.
    """
    daily_changes = log.groupBy(
        *hot_keys.columns, F.col(INGESTED_ON).alias(date_column)
    ).agg(F.max(row_version_struct(log, hot_keys.columns, columns)).alias("_change"))
    is_fact = F.col("_change").isNull()
    window = Window.partitionBy(*hot_keys.columns, SALT).orderBy(date_column, is_fact)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        union_by_name(
            [hot_keys.scatter(facts, salt_by), hot_keys.replicate(daily_changes)]
        )
        .withColumns(
            {
                "_then": F.max("_change").over(cumulative_window),
                "_now": F.max("_change").over(unbounded_window),
            }
        )
        .filter(is_fact)
        .select(
            *facts.columns,
            *unpack_struct("_then", columns, "_then"),
            *unpack_struct("_now", columns, "_now"),
        )
    )


def _starts_before_end(start: Column, end: Column) -> Column:
    """Return whether ``start`` precedes ``end``, treating null as unbounded."""
    return F.coalesce(start < end, F.lit(True))
