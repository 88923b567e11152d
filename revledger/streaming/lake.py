"""Streaming ingestion into the data lake: deduplicated logs, validated input and latest-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from revledger.jobs.ingest import IngestedLogs
from revledger.operators.frames import collect_distinct_dates, get_new_rows
from revledger.schemas import INGESTED_ON, ChangeLog
from revledger.sources.appended import AppendOnlyTable
from revledger.sources.published import VersionedStore
from revledger.sources.state import StateTable
from revledger.streaming.batches import start_foreach_batch, start_exactly_once


def append_changes(
    changes: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Append a change stream to a log table, dropping duplicates no matter how late they arrive.

    Duplicates share an ingestion date, so each batch is deduplicated only against stored rows for its own dates.
    """
    log_table = _open_log_table(changes.sparkSession, root, changes.schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        log_table.append(
            get_new_rows(
                batch_df,
                log_table.read_around(collect_distinct_dates(batch_df, INGESTED_ON)),
            )
        )

    return start_foreach_batch(changes, root, process_batch, interval)


def read_appended_changes(spark: SparkSession, root: str, log: ChangeLog) -> DataFrame:
    """Read the log table written by ``append_changes``."""
    return _open_log_table(spark, root, log.schema).read()


def ingest_lines(
    lines: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Route raw input lines to the typed logs or the quarantine of the ``IngestedLogs`` at ``root``."""
    return start_foreach_batch(
        lines,
        root,
        lambda batch_df, _: IngestedLogs(batch_df.sparkSession, root).ingest(batch_df),
        interval,
    )


def maintain_latest(
    changes: DataFrame, root: str, log: ChangeLog, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest row for each key. A late-arriving older row never overwrites a newer one."""
    table = StateTable.latest_of(VersionedStore(changes.sparkSession, root), log)
    return start_exactly_once(changes, table.store, table.upsert, interval)


def read_latest_states(spark: SparkSession, root: str, log: ChangeLog) -> DataFrame:
    """Read the state table written by ``maintain_latest``, as of its last committed batch."""
    return StateTable.latest_of(VersionedStore(spark, root), log).read()


def _open_log_table(
    spark: SparkSession, root: str, schema: StructType
) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{root}/log", schema, dated_by=INGESTED_ON)
