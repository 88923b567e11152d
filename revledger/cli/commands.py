"""CLI command handlers. A function's parameters become its options, and its docstring becomes its help text."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revledger.jobs import maintenance, recovery
from revledger.jobs.daily import Ledger, run_daily
from revledger.jobs.incremental import LiveSeries
from revledger.jobs.ingest import IngestedLogs, ingest_and_total
from revledger.jobs.measured import run_daily_measured
from revledger.operators import scd2
from revledger.operators.checks import interval_faults
from revledger.operators.scd2 import Versioning
from revledger.plans import (
    bookings,
    gmv,
    landing,
    monitoring,
    quality,
    rankings,
    reports,
    restatements,
    trends,
)
from revledger.schemas import PURCHASE, SERIES
from revledger.sources import catalog
from revledger.sources.history import LiveHistory, write_history
from revledger.sources.published import VersionedStore
from revledger.sources.tables import ChangeLogs
from revledger.streaming import arrivals, lake, series, subsidiaries

Command = Callable[..., object]


def daily_measured(
    logs: ChangeLogs, output: str, run_time: datetime, metrics: str, deadline: int = 120
) -> None:
    """Run the daily job, record stage durations and row counts, and log an error if it misses its deadline."""
    run_daily_measured(logs, output, run_time, metrics, timedelta(minutes=deadline))


def load(
    logs: ChangeLogs,
    root: str,
    run_time: datetime,
    seed: DataFrame | None = None,
    versioning: Versioning = Versioning.CHANGED,
    view: str | None = None,
) -> None:
    """Write the snapshot for the day before the run time to ROOT/snapshots and merge it into ROOT/history."""
    Ledger(logs.spark, root, versioning, seed, view).load(logs, run_time)


def load_incrementally(
    logs: ChangeLogs,
    root: str,
    run_time: datetime,
    seed: DataFrame | None = None,
    view: str | None = None,
) -> None:
    """Like load, but persist the latest state in ROOT/series and read only rows ingested since the last run."""
    Ledger(logs.spark, root, seed=seed, view=view).load_incrementally(logs, run_time)


def merge(
    spark: SparkSession,
    snapshots: recovery.Snapshots,
    root: str,
    seed: DataFrame | None = None,
    versioning: Versioning = Versioning.CHANGED,
    view: str | None = None,
) -> None:
    """Merge the snapshots that are newer than the history at ROOT."""
    recovery.catch_up(
        LiveHistory(spark, root, seed, view), snapshots, versioning=versioning
    )


def point_view(spark: SparkSession, root: str, view: str) -> None:
    """Create or update a catalog view of the history at ROOT."""
    LiveHistory(spark, root, view=view).point_view()


def refresh(logs: ChangeLogs, root: str, filed_after: date | None = None) -> None:
    """Incrementally update the series at ROOT from new change log rows."""
    LiveSeries(logs.spark, root).refresh(
        logs.filed_after(filed_after) if filed_after else logs
    )


def ingest(lines: DataFrame, root: str) -> None:
    """Load raw landing lines into the typed change logs and the quarantine table under ROOT."""
    IngestedLogs(lines.sparkSession, root).ingest(lines)


def repair(history: DataFrame, target: str) -> None:
    """Write a copy of a history table without duplicate, empty or overlapping versions."""
    write_history(scd2.repair_history(history, SERIES), target)


def roll_back(history: DataFrame, day: date, target: str) -> None:
    """Write a copy of a history table with all merges after DAY rolled back."""
    write_history(scd2.roll_back(history, day), target)


def retain(history: DataFrame, day: date, target: str) -> None:
    """Write a copy of a history table without the versions that had expired by DAY."""
    write_history(scd2.apply_retention(history, day), target)


def compact_logs(logs: ChangeLogs, day: date, target: str) -> None:
    """Write copies of the change logs without duplicate deliveries and without superseded rows ingested before DAY."""
    for table, log_df in logs:
        maintenance.compact_change_log(
            log_df, table, day, f"{target}/{table.name}.parquet"
        )


def compact_in_place(spark: SparkSession, root: str) -> None:
    """Compact the small files of the history at ROOT without blocking jobs or reports."""
    LiveHistory(spark, root).compact()


def superseded(spark: SparkSession, root: str, keep: int = 7) -> list[str]:
    """List the directories under ROOT that the latest versions no longer reference."""
    return VersionedStore(spark, root).superseded(keep)


def register(history: DataFrame, name: str, location: str) -> list[date]:
    """Create the catalog table if it does not exist, and sync it with the given history."""
    catalog.create_history_table(history.sparkSession, name, location)
    return catalog.load_history_table(history, name)


def faulty_intervals(history: DataFrame) -> DataFrame:
    """Find keys with empty or overlapping validity intervals, or with inconsistent current flags."""
    return interval_faults(history, SERIES.keys)


def latest_purchases(
    changes: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table with the latest record for each purchase."""
    return lake.maintain_latest(changes, root, PURCHASE, interval)


JOBS: dict[str, Command] = {
    "daily": run_daily,
    "daily-measured": daily_measured,
    "load": load,
    "load-incrementally": load_incrementally,
    "backfill": recovery.backfill,
    "rebuild": recovery.rebuild_history,
    "rebuild-from-snapshots": recovery.rebuild_from_snapshots,
    "merge": merge,
    "refresh": refresh,
    "ingest": ingest,
    "ingest-and-total": ingest_and_total,
    "repair": repair,
    "roll-back": roll_back,
    "retain": retain,
    "compact": maintenance.compact_files,
    "compact-in-place": compact_in_place,
    "compact-logs": compact_logs,
    "cluster": maintenance.cluster_history,
    "bucket": catalog.bucket_logs,
    "superseded": superseded,
    "register": register,
    "point-view": point_view,
}

REPORTS: dict[str, Command] = {
    "current-daily": reports.current_daily,
    "monthly": reports.monthly,
    "monthly-running": reports.monthly_running,
    "subsidiary-totals": reports.subsidiary_totals,
    "top-days": reports.top_days,
    "executive-summary": reports.executive_summary,
    "period-as-of": reports.period_as_of,
    "compare-views": reports.compare_views,
    "record-versions": reports.record_versions,
    "drift": reports.drift,
    "series": gmv.subsidiary_series,
    "series-as-of": gmv.snapshot_as_of,
    "top-producers": rankings.top_producers,
    "top-products": rankings.top_products,
    "rank-shift": restatements.rank_shift,
    "restated-days": restatements.restated_days,
    "restatement-causes": restatements.causes,
    "restatement-bridge": restatements.bridge,
    "monthly-bookings": bookings.monthly_bookings,
    "settlement-curve": bookings.settlement_curve,
    "late-data-estimate": trends.late_data_estimate,
    "duplicate-current": quality.duplicate_current,
    "repeated-keys": quality.repeated_surrogate_keys,
    "faulty-intervals": faulty_intervals,
    "wrong-running-totals": quality.wrong_running_totals,
    "reconciliation": quality.reconciliation,
    "rule-failures": quality.rule_failures,
    "misspelt-subsidiaries": quality.misspelt_subsidiaries,
    "pending-arrivals": quality.pending_arrivals,
    "schema-drift": landing.schema_drift,
    "freshness": monitoring.freshness,
    "volume-anomalies": monitoring.volume_anomalies,
    "run-health": monitoring.run_health,
}

STREAMS: dict[str, Command] = {
    "series": series.refresh_series,
    "ingest": lake.ingest_lines,
    "append": lake.append_changes,
    "latest": latest_purchases,
    "arrivals": arrivals.match_arrivals,
    "volume": arrivals.count_volume,
    "subsidiaries": subsidiaries.maintain_subsidiary_history,
}
