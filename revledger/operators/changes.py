"""Derive chronological version histories and field-level changes from a change log.

Records are keyed by ``hot.columns``. Rows with the same key and timestamp are deduplicated to the greatest value.

Comparing adjacent rows requires a window partitioned by key, which would send all rows of a hot key to one task.
Hot keys are therefore split into hourly slices. Each slice is its own window partition and gets context from the
other slices through a summary with one row per hour. All other keys take a fast path with a single shuffle, and
the two results are unioned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revledger.functions.dates import truncate_to_hour
from revledger.functions.money import coalesce_zero
from revledger.operators.latest import unpack_struct
from revledger.operators.skew import HotKeys
from revledger.schemas import CHANGED_AT
from revledger.session import checkpointed

_SLICE = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def _isolate_hot_keys(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``plan`` to run separately on hot and non-hot keys and union the results."""

    @wraps(plan)
    def wrapper(log: DataFrame, hot: HotKeys, *args: object) -> DataFrame:
        if not hot:
            return plan(log, hot, *args)
        non_hot_result = plan(log.filter(~hot.is_hot), HotKeys(hot.columns), *args)
        return non_hot_result.unionByName(plan(log.filter(hot.is_hot), hot, *args))

    return wrapper


@_isolate_hot_keys
def version_history(log: DataFrame, hot: HotKeys, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per change. No-op updates do not create a version."""
    changes = _drop_noop_changes(log, hot, columns).drop("_before")
    version = F.row_number().over(_within_slice_window(hot))
    valid_to = F.lead(CHANGED_AT).over(_within_slice_window(hot))
    if hot:
        changes = _with_slice_summary(
            changes,
            hot,
            F.sum(F.count("*"))
            .over(_cross_slice_window(hot).rowsBetween(*_PRECEDING_ROWS))
            .alias("_earlier_versions"),
            F.lead(F.min(CHANGED_AT))
            .over(_cross_slice_window(hot))
            .alias("_next_opening"),
        )
        version = version + coalesce_zero("_earlier_versions")
        valid_to = F.coalesce(valid_to, "_next_opening")
    return changes.select(
        *hot.columns,
        *unpack_struct("_values", columns),
        version.cast("int").alias("version"),
        F.col(CHANGED_AT).alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


@_isolate_hot_keys
def mark_versions(
    log: DataFrame, hot: HotKeys, column: str, default: object
) -> DataFrame:
    """Return one row per key and timestamp with ``column``, an ``opens_version`` flag and ``valid_to``.

    ``valid_to`` is the start of the next version. Nulls are compared as ``default``. Unlike ``version_history``, this
    keeps no-op updates, which late-arriving rows could turn into changes, so the result can be reprocessed with them.
    """
    before, after = (
        F.coalesce(f"{side}.{column}", F.lit(default))
        for side in ("_before", "_values")
    )
    states = _with_previous_values(log, hot, [column]).withColumn(
        "opens_version", F.isnull("_before") | (before != after)
    )
    first_version_start = F.min(F.when(F.col("opens_version"), F.col(CHANGED_AT)))
    valid_to = first_version_start.over(
        _within_slice_window(hot)
        .orderBy(F.desc(CHANGED_AT))
        .rowsBetween(*_PRECEDING_ROWS)
    )
    if hot:
        later_slices = (
            _cross_slice_window(hot)
            .orderBy(F.desc(_SLICE))
            .rowsBetween(*_PRECEDING_ROWS)
        )
        states = _with_slice_summary(
            states,
            hot,
            F.min(first_version_start).over(later_slices).alias("_next_opening"),
        )
        valid_to = F.coalesce(valid_to, "_next_opening")
    values = unpack_struct("_values", [column])
    return states.select(
        *hot.columns, CHANGED_AT, *values, "opens_version", valid_to.alias("valid_to")
    )


@_isolate_hot_keys
def field_changes(log: DataFrame, hot: HotKeys, columns: Sequence[str]) -> DataFrame:
    """Return one row per key, timestamp and changed column, with the old and new values as strings."""

    def diff_column(name: str) -> Column:
        old = F.col(f"_before.{name}")
        new = F.col(f"_values.{name}")
        string_values = [
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        ]
        return F.when(
            ~old.eqNullSafe(new),
            F.struct(F.lit(name).alias("column_name"), *string_values),
        )

    return (
        _drop_noop_changes(log, hot, columns)
        .filter(F.isnotnull("_before"))
        .select(
            *hot.columns,
            F.col(CHANGED_AT).alias("changed_at"),
            F.inline(F.array(*map(diff_column, columns))),
        )
        .filter(F.isnotnull("column_name"))
    )


def _drop_noop_changes(
    log: DataFrame, hot: HotKeys, columns: Sequence[str]
) -> DataFrame:
    return _with_previous_values(log, hot, columns).filter(
        ~F.equal_null("_values", "_before")
    )


def _with_previous_values(
    log: DataFrame, hot: HotKeys, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and timestamp with ``_values`` and the previous values in ``_before`` (initially null)."""
    states = (
        hot.colocate(log)
        .groupBy(*hot.columns, CHANGED_AT)
        .agg(F.max(F.struct(*columns)).alias("_values"))
    )
    before = F.lag("_values").over(_within_slice_window(hot))
    if hot:
        states = states.withColumn(_SLICE, truncate_to_hour(F.col(CHANGED_AT)))
        previous_slice_values = F.lag(F.max_by("_values", CHANGED_AT)).over(
            _cross_slice_window(hot)
        )
        states = _with_slice_summary(
            states, hot, previous_slice_values.alias("_carried")
        )
        before = F.coalesce(before, "_carried")
    return states.withColumn("_before", before)


def _within_slice_window(hot: HotKeys) -> WindowSpec:
    return Window.partitionBy(*hot.columns, *([_SLICE] if hot else [])).orderBy(
        CHANGED_AT
    )


def _cross_slice_window(hot: HotKeys) -> WindowSpec:
    return Window.partitionBy(*hot.columns).orderBy(_SLICE)


def _with_slice_summary(
    df: DataFrame, hot: HotKeys, *aggregations: Column
) -> DataFrame:
    df = checkpointed(df)
    return df.join(
        df.groupBy(*hot.columns, _SLICE).agg(*aggregations),
        [*hot.columns, _SLICE],
        "left",
    )
