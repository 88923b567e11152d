"""Type 2 slowly changing dimensions (SCD2) built from full snapshots.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null while it is open.
Each snapshot is identified by ``snapshot_date`` and has one row per key. Snapshot dates are also passed as a
sorted list, because an empty snapshot closes every version but cannot be detected from the rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.dates import first_after, timestamp_ntz_lit, scheduled_run_time
from revledger.operators.frames import union_by_name
from revledger.operators.joins import equi_join, skew_safe_join
from revledger.operators.latest import latest_by_key
from revledger.operators.ranking import equals_previous_row
from revledger.operators.skew import find_hot_keys
from revledger.schemas import Dimension
from revledger.session import checkpointed


class Versioning(Enum):
    """Whether a key gets a new version only when its tracked columns change, or on every snapshot."""

    CHANGED = "changed"
    ALWAYS = "always"


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return history.filter("is_current")


def is_valid_on(as_of_date: Column) -> Column:
    """Return whether a version existed and was valid on a date. The ``snapshot_date`` predicate prunes partitions."""
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date)
    return (
        (F.col("snapshot_date") <= as_of_date)
        & (F.col("valid_from") <= as_of_date)
        & still_valid
    )


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions that were valid on ``as_of_date``."""
    return history.filter(is_valid_on(F.lit(as_of_date)))


def filter_by_key(history: DataFrame, **key_values: object) -> DataFrame:
    """Return all versions with the given column values. ``None`` matches null."""
    for name, value in key_values.items():
        history = history.filter(F.col(name).eqNullSafe(F.lit(value)))
    return history


def snapshot_to_history(
    snapshots: DataFrame, dimension: Dimension, now: datetime | None = None
) -> DataFrame:
    """Add SCD2 metadata columns to snapshot rows, making each an open version valid from its snapshot date."""
    open_versions = snapshots.withColumns(
        {"valid_from": F.col("snapshot_date"), "valid_to": F.lit(None).cast("date")}
    )
    return intervals_to_history(open_versions, dimension, now)


def intervals_to_history(
    versions: DataFrame, dimension: Dimension, now: datetime | None = None
) -> DataFrame:
    """Convert validity intervals to history rows. Audit timestamps use ``now`` or default to scheduled run times."""
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    key_parts = [F.col(name).cast("string") for name in (*dimension.keys, "valid_from")]
    return versions.select(
        F.concat_ws("_", *key_parts).alias(dimension.surrogate_key),
        *dimension.columns,
        valid_from.alias("snapshot_date"),
        valid_from,
        valid_to,
        valid_to.isNull().alias("is_current"),
        _audit_time(valid_from, now).alias("created_at"),
        _audit_time(F.coalesce(valid_to, valid_from), now).alias("updated_at"),
    )


def snapshots_to_intervals(
    snapshots: DataFrame,
    dates: Sequence[date],
    dimension: Dimension,
    versioning: Versioning = Versioning.CHANGED,
) -> DataFrame:
    """Collapse consecutive snapshots in ``dates`` with unchanged tracked values into validity intervals per key.

    A key that is missing from a snapshot and later reappears starts a new interval.
    """
    snapshot_date = F.col("snapshot_date")
    snapshots = snapshots.filter(snapshot_date.isin(list(dates)))
    last_seen_date = snapshot_date
    if versioning is Versioning.CHANGED and len(dates) > 1:
        window = Window.partitionBy(*dimension.keys).orderBy(snapshot_date)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        snapshots = snapshots.withColumns(
            {
                "_seen_before": F.lag(snapshot_date).over(window),
                "_same_figures": equals_previous_row(dimension.tracked, window),
                "_seen_last": F.max(snapshot_date).over(unbounded_window),
            }
        ).filter(
            ~(
                F.col("_same_figures")
                & (first_after(F.col("_seen_before"), dates) == snapshot_date)
            )
        )
        last_seen_date = F.coalesce(F.lead("_seen_before").over(window), "_seen_last")
    return (
        snapshots.withColumn("_last_day", last_seen_date)
        .select(
            *dimension.columns,
            snapshot_date.alias("valid_from"),
            first_after(F.col("_last_day"), dates).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def merge(
    history: DataFrame,
    snapshots: DataFrame,
    dates: Sequence[date],
    dimension: Dimension,
    versioning: Versioning = Versioning.CHANGED,
    now: datetime | None = None,
) -> DataFrame:
    """Merge the snapshots for ``dates`` into the history in a single pass, as if applied sequentially.

    A current version that is unchanged in the first snapshot stays valid until the matching snapshot interval
    ends. All other current versions are closed on the first date, and all other intervals become new versions.
    Closed versions bypass the join. Current versions that are heavily duplicated in a corrupt history are salted
    to avoid skew.
    """
    if not dates:
        return history
    first_date = F.lit(dates[0])
    intervals = snapshots_to_intervals(snapshots, dates, dimension, versioning)
    if versioning is Versioning.ALWAYS:
        open_versions = get_current_versions(history).withColumn(
            "_closes_on", first_date
        )
        new_versions = intervals
    else:
        if len(dates) > 1:
            # Checkpoint the intervals: they are read twice below and are much smaller than the snapshots.
            intervals = checkpointed(intervals)
        initial_intervals = intervals.filter(F.col("valid_from") == first_date).select(
            *dimension.columns, F.struct("valid_to").alias("_stretch")
        )
        close_date = F.when(F.col("_stretch").isNull(), first_date).otherwise(
            F.col("_stretch.valid_to")
        )
        joined_df = skew_safe_join(
            get_current_versions(history), initial_intervals, dimension.columns, "left"
        )
        open_versions = joined_df.withColumn("_closes_on", close_date)
        existing_df = (
            get_current_versions(history)
            .select(*dimension.columns)
            .distinct()
            .withColumn("valid_from", first_date)
        )
        new_versions = equi_join(
            intervals, existing_df, existing_df.columns, "left_anti", nulls_match=True
        )
    return union_by_name(
        [
            history.filter(~F.col("is_current")),
            _close_versions(open_versions, F.col("_closes_on"), now).select(
                *history.columns
            ),
            intervals_to_history(new_versions, dimension, now),
        ]
    )


def roll_back(history: DataFrame, target_date: date) -> DataFrame:
    """Undo the merges after ``target_date``: drop the versions they opened and reopen those they closed."""
    closed_later = F.col("valid_to") > target_date
    return history.filter(F.col("snapshot_date") <= target_date).withColumns(
        {
            "is_current": F.when(closed_later, True).otherwise(F.col("is_current")),
            "updated_at": F.when(closed_later, F.col("created_at")).otherwise(
                F.col("updated_at")
            ),
            "valid_to": F.when(~closed_later, F.col("valid_to")),
        }
    )


def apply_retention(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Drop versions closed on or before ``cutoff_date``. As-of queries from that date onward are unaffected."""
    return history.filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > cutoff_date)
    )


def repair_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Drop duplicate and empty versions, trim overlaps, and recompute ``is_current``.

    Among versions with the same key and ``valid_from``, the most recently updated is kept. Each version ends no
    later than the next one starts. Gaps are preserved, because a key may legitimately have been absent.

    Deduplication and trimming share one shuffle by key. Hot keys are detected by eager sampling and deduplicated
    before that shuffle, so each contributes at most one row per date.
    """

    def deduplicate_versions(versions: DataFrame) -> DataFrame:
        return latest_by_key(
            versions, [*dimension.keys, "valid_from"], order_by="updated_at"
        )

    non_empty_df = history.filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    )
    if hot_keys := find_hot_keys(non_empty_df, dimension.keys):
        non_empty_df = non_empty_df.filter(~hot_keys.is_hot).unionByName(
            deduplicate_versions(non_empty_df.filter(hot_keys.is_hot))
        )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*dimension.keys).orderBy("valid_from")
    )
    return (
        deduplicate_versions(non_empty_df.repartition(*dimension.keys))
        .withColumn("valid_to", F.least("valid_to", next_valid_from))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*history.columns)
    )


def build_change_feed(
    snapshots: DataFrame, dates: Sequence[date], dimension: Dimension
) -> DataFrame:
    """Return the inserts, updates and deletes for every snapshot after the first, using a single shuffle.

    ``before`` and ``after`` are structs of the tracked columns, null for inserts and deletes respectively.
    """
    snapshot_date = F.col("snapshot_date")
    tracked_values = F.struct(*dimension.tracked)
    window = Window.partitionBy(*dimension.keys).orderBy(snapshot_date)
    windowed_df = snapshots.withColumns(
        {
            "_seen_before": F.lag(snapshot_date).over(window),
            "_figures_before": F.struct(
                *[F.lag(name).over(window).alias(name) for name in dimension.tracked]
            ),
            "_seen_next": F.lead(snapshot_date).over(window),
            "_next_day": first_after(snapshot_date, dates),
        }
    )

    def build_event(change_date: Column, before: Column, after: Column) -> Column:
        return F.struct(
            change_date.alias("snapshot_date"),
            before.alias("before"),
            after.alias("after"),
        )

    in_previous_snapshot = first_after(F.col("_seen_before"), dates) == snapshot_date
    missing_from_next_snapshot = ~F.col("_next_day").eqNullSafe(F.col("_seen_next"))
    upsert_event = build_event(
        snapshot_date,
        F.when(in_previous_snapshot, F.col("_figures_before")),
        tracked_values,
    )
    delete_event = build_event(
        F.when(missing_from_next_snapshot, F.col("_next_day")),
        tracked_values,
        F.lit(None),
    )
    change_type = (
        F.when(F.isnull("before"), "insert")
        .when(F.isnull("after"), "delete")
        .otherwise("update")
    )
    return (
        windowed_df.select(
            *dimension.keys, F.inline(F.array(upsert_event, delete_event))
        )
        .filter(
            (snapshot_date > min(dates, default=date.max))
            & ~F.col("before").eqNullSafe(F.col("after"))
        )
        .select(
            snapshot_date,
            *dimension.keys,
            change_type.alias("change_type"),
            "before",
            "after",
        )
    )


def _close_versions(
    versions: DataFrame, close_date: Column, now: datetime | None
) -> DataFrame:
    """Close current versions on ``close_date``. Versions with a null ``close_date`` are left unchanged."""
    return versions.withColumns(
        {
            "valid_to": F.coalesce(close_date, "valid_to"),
            "is_current": close_date.isNull(),
            "updated_at": F.when(close_date.isNull(), F.col("updated_at")).otherwise(
                _audit_time(close_date, now)
            ),
        }
    )


def _audit_time(snapshot_date: Column, now: datetime | None) -> Column:
    return scheduled_run_time(snapshot_date) if now is None else timestamp_ntz_lit(now)
