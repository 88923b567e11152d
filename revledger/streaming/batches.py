"""Helpers for streaming change files and processing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revledger.errors import OutOfOrderError
from revledger.schemas import Table
from revledger.sources.published import VersionedStore


def read_stream(
    spark: SparkSession, path: str, table: Table, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path).selectExpr(*table.columns)


def start_foreach_batch(
    stream_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{root}/_checkpoint")


def start_exactly_once(
    stream_df: DataFrame,
    store: VersionedStore,
    publish: Callable[..., object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each batch to ``store`` via ``publish(batch_df, **metadata)``, skipping replays.

    The batch ID is committed atomically with the data, so a failure cannot leave the two out of sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.latest().notes.get("batch", -1)
        if batch_id < last_batch_id:
            raise OutOfOrderError(
                f"{store.root} has reached batch {last_batch_id}, but its checkpoint only {batch_id}"
            )
        if batch_id > last_batch_id:
            publish(batch_df, batch=batch_id)

    return start_foreach_batch(stream_df, store.root, process_batch, interval)
