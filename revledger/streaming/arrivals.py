"""Streaming jobs that monitor change log arrival times and volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from revledger.operators.frames import union_by_name
from revledger.plans.monitoring import hourly_volume
from revledger.schemas import CHANGED_AT, Table, build_schema
from revledger.sources.published import VersionedStore
from revledger.sources.state import StateTable
from revledger.sources.tables import ChangeLogs
from revledger.streaming.batches import start_foreach_batch, start_exactly_once

_FIRST_SEEN = Table(
    "first_seen",
    build_schema(
        purchase_id=LongType(),
        purchase_at=TimestampNTZType(),
        info_at=TimestampNTZType(),
    ),
)
_VOLUME = Table(
    "hourly_volume",
    build_schema(
        log_name=StringType(),
        hour_start=TimestampNTZType(),
        row_count=LongType(),
        late_rows=LongType(),
    ),
)


def match_arrivals(
    purchases: DataFrame, extra_info: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Track the earliest change timestamp per purchase in each of the two streams.

    A stream-stream join would have to evict unmatched rows after some delay. Rows in the state table never
    expire, and are updated when the matching record or an earlier change arrives.
    """
    timestamp_streams = (
        stream_df.select("purchase_id", F.col(CHANGED_AT).alias(name))
        for name, stream_df in (("purchase_at", purchases), ("info_at", extra_info))
    )
    table = _open_first_seen_table(purchases.sparkSession, root)
    return start_exactly_once(
        union_by_name(timestamp_streams), table.store, table.upsert, interval
    )


def read_arrival_matches(
    spark: SparkSession, root: str, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Read the output of ``match_arrivals``, classifying each pair as within ``tolerance``, outside it or unmatched."""
    match_state = (
        F.when(F.isnull("info_at"), "no_info")
        .when(F.isnull("purchase_at"), "no_purchase")
        .when(F.abs(F.col("info_at") - F.col("purchase_at")) <= tolerance, "together")
        .otherwise("apart")
    )
    return (
        _open_first_seen_table(spark, root)
        .read()
        .withColumn("match_state", match_state)
    )


def count_volume(
    logs: ChangeLogs, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of total and late-arriving rows for each log.

    State is limited to one row per log and hour, so it stays in Spark's state store and each batch publishes it in full.
    """
    store = VersionedStore(logs.spark, root)
    return start_foreach_batch(
        hourly_volume(logs),
        root,
        lambda counts_df, _: store.replace(_VOLUME, counts_df),
        interval,
        "complete",
    )


def read_volume_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the hourly counts written by ``count_volume``."""
    return VersionedStore(spark, root).read_table(_VOLUME)


def _open_first_seen_table(spark: SparkSession, root: str) -> StateTable:
    def get_earliest_timestamps(df: DataFrame) -> DataFrame:
        return df.groupBy("purchase_id").agg(
            *[F.min(name).alias(name) for name in ("purchase_at", "info_at")]
        )

    return StateTable(
        VersionedStore(spark, root),
        _FIRST_SEEN,
        ["purchase_id"],
        get_earliest_timestamps,
    )
