"""Backfill and recovery jobs for failed or missed runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from revledger.operators.checks import require_unique
from revledger.operators.frames import collect_distinct_dates
from revledger.operators.scd2 import (
    Versioning,
    get_current_versions,
    snapshots_to_intervals,
    intervals_to_history,
)
from revledger.plans.monitoring import get_loaded_dates, get_missed_dates
from revledger.plans.replay import replay_snapshots, replay_versions
from revledger.schemas import SERIES, SNAPSHOT
from revledger.session import checkpointed
from revledger.sources.history import LiveHistory, write_history
from revledger.sources.snapshots import SnapshotTable, validate_snapshots
from revledger.sources.tables import ChangeLogs

# Only a SnapshotTable can represent an empty snapshot, which closes every open version.
Snapshots = SnapshotTable | DataFrame


def backfill(
    logs: ChangeLogs, attempts: DataFrame, output: str, first: date, last: date
) -> list[date]:
    """Write snapshots for the dates from ``first`` through ``last`` that no run has loaded, and return those dates.

    All snapshots are built in a single pass over the logs. The job is idempotent: a rerun overwrites the same
    partitions with the same rows, and other partitions of ``output`` are left untouched.
    """
    missed_dates = get_missed_dates(attempts, first, last)
    SnapshotTable(logs.spark, output).save(
        validate_snapshots(
            checkpointed(replay_snapshots(logs, missed_dates)), missed_dates
        )
    )
    return missed_dates


def rebuild_history(logs: ChangeLogs, attempts: DataFrame, target: str) -> DataFrame:
    """Rebuild the history in a new directory by replaying the successful runs, and return the written table.

    Raises ``DuplicateKeyError``, without creating the directory, if a key has more than one current version.
    """
    return _write_verified(replay_versions(logs, get_loaded_dates(attempts)), target)


def rebuild_from_snapshots(
    snapshots: Snapshots, target: str, versioning: Versioning = Versioning.CHANGED
) -> DataFrame:
    """Rebuild the history in a new directory from all snapshots, including backfilled and empty ones, and return it."""
    return _write_verified(
        snapshots_to_intervals(
            _read_snapshots(snapshots),
            _get_snapshot_dates(snapshots),
            SERIES,
            versioning,
        ),
        target,
    )


def get_pending_snapshot_dates(
    history: LiveHistory, snapshots: Snapshots
) -> list[date]:
    """Return the snapshot dates after the high-water mark of the history or its seed."""
    high_water_mark = history.reached()
    return [
        day
        for day in _get_snapshot_dates(snapshots)
        if high_water_mark is None or day > high_water_mark
    ]


def catch_up(
    history: LiveHistory,
    snapshots: Snapshots,
    days: Sequence[date] | None = None,
    versioning: Versioning = Versioning.CHANGED,
    days_per_commit: int = 31,
) -> None:
    """Merge the unmerged snapshots for ``days`` (default: all dates newer than the history), oldest first.

    Snapshots are merged and committed in batches, with the same result as merging them one at a time. An
    interrupted job resumes from the first uncommitted snapshot.
    """
    days = get_pending_snapshot_dates(history, snapshots) if days is None else days
    pending_dates = sorted(set(days).difference(history.runs()))
    for start in range(0, len(pending_dates), days_per_commit):
        history.merge(
            validate_snapshots(
                _read_snapshots(snapshots),
                pending_dates[start : start + days_per_commit],
            ),
            versioning,
        )


def _read_snapshots(snapshots: Snapshots) -> DataFrame:
    return (
        snapshots.read(SNAPSHOT.schema)
        if isinstance(snapshots, SnapshotTable)
        else snapshots
    )


def _get_snapshot_dates(snapshots: Snapshots) -> list[date]:
    return (
        snapshots.days()
        if isinstance(snapshots, SnapshotTable)
        else collect_distinct_dates(snapshots, "snapshot_date")
    )


def _write_verified(versions_df: DataFrame, target: str) -> DataFrame:
    def check_unique_current_versions(written_df: DataFrame) -> None:
        require_unique(get_current_versions(written_df), SERIES.keys)

    return write_history(
        intervals_to_history(versions_df, SERIES), target, check_unique_current_versions
    )
