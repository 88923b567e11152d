"""Deduplicate a change log to the latest row per key.

Rows are ordered by change timestamp. Ties go to the greater values in the remaining columns, compared in the
log's column order with nulls lowest, so the result never depends on arrival order.

Deduplication is implemented as an aggregation. Spark runs a partial aggregate before the shuffle, so even a
key with many changes shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.schemas import CHANGED_AT


def row_version_struct(
    log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: str = CHANGED_AT,
) -> Column:
    """Build a sortable struct that contains ``columns`` and is greatest for a key's latest row.

    Columns after the last requested one are omitted so Spark can prune them. They would only break ties
    between rows that already match on every requested column.
    """
    sort_columns = [
        order_by,
        *(name for name in log.columns if name not in (*keys, order_by)),
    ]
    return F.struct(
        *sort_columns[: max(map(sort_columns.index, columns), default=0) + 1]
    )


def unpack_struct(
    struct_column: str, columns: Sequence[str], suffix: str = ""
) -> list[Column]:
    """Return the given struct fields as top-level columns."""
    return [F.col(f"{struct_column}.{name}").alias(name + suffix) for name in columns]


def latest_by_key(
    log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    order_by: str = CHANGED_AT,
    summaries: Sequence[Column] = (),
) -> DataFrame:
    """Return the keys and ``columns`` (default: all) of the latest row per key, preserving nulls.

    ``summaries`` are additional aliased aggregates over all rows of the key, computed in the same pass.
    """
    columns = (
        [name for name in log.columns if name not in keys]
        if columns is None
        else columns
    )
    latest_df = log.groupBy(*keys).agg(
        F.max(row_version_struct(log, keys, columns, order_by)).alias("_newest"),
        *summaries,
    )
    return latest_df.select(
        *keys, *unpack_struct("_newest", columns), *latest_df.columns[len(keys) + 1 :]
    )


def get_latest_non_null(
    log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: str = CHANGED_AT,
) -> DataFrame:
    """Return each column's latest non-null value per key, along with ``last_changed_at``."""
    latest_values = [
        F.max(
            F.when(
                F.col(name).isNotNull(), row_version_struct(log, keys, [name], order_by)
            )
        )[name].alias(name)
        for name in columns
    ]
    return log.groupBy(*keys).agg(
        *latest_values, F.max(order_by).alias("last_changed_at")
    )


def get_as_of_and_latest(
    log: DataFrame, keys: Sequence[str], columns: Sequence[str], as_of_condition: Column
) -> DataFrame:
    """Return each key's as-of state and latest state in a single pass.

    Columns suffixed ``_then`` come from the latest row matching ``as_of_condition``, and those suffixed ``_now``
    from the latest row overall. The ``seen_then`` column indicates whether any row matched the condition.
    """
    row_version = row_version_struct(log, keys, columns)
    states = log.groupBy(*keys).agg(
        F.max(F.when(as_of_condition, row_version)).alias("_then"),
        F.max(row_version).alias("_now"),
    )
    value_columns = [
        *unpack_struct("_then", columns, "_then"),
        *unpack_struct("_now", columns, "_now"),
    ]
    return states.select(*keys, *value_columns, F.isnotnull("_then").alias("seen_then"))


def compact_log(log: DataFrame, keys: Sequence[str], is_old: Column) -> DataFrame:
    """Keep the latest row per key among rows matching ``is_old``, and drop exact duplicates from the rest."""
    return (
        log.filter(~is_old)
        .distinct()
        .unionByName(latest_by_key(log.filter(is_old), keys))
    )
