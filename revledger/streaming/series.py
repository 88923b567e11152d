"""Streaming job that refreshes the GMV series as change files arrive instead of once a day."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from revledger.jobs.incremental import LiveSeries, as_records
from revledger.sources.tables import ChangeLogs
from revledger.streaming.batches import start_exactly_once


def refresh_series(
    logs: ChangeLogs, root: str, interval: str | None = None
) -> StreamingQuery:
    """Keep the ``LiveSeries`` at ``root`` up to date.

    The three streams run as one query, so a single checkpoint tracks which files have been processed.
    """
    series = LiveSeries(logs.spark, root)
    return start_exactly_once(
        as_records(logs), series.store, series.refresh_records, interval
    )
