"""SCD Type 2 history of each purchase's subsidiary, built from a stream of out-of-order changes.

The state table keeps a row for every change timestamp of a purchase, even if the subsidiary is unchanged.
Such a row does not start a version, but will if a late-arriving subsidiary change is inserted before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from revledger.operators.changes import mark_versions
from revledger.operators.skew import find_hot_keys
from revledger.plans.purchases import UNKNOWN_SUBSIDIARY, fill_unknown_subsidiary
from revledger.schemas import CHANGED_AT, Table, build_schema
from revledger.sources.published import VersionedStore
from revledger.sources.state import StateTable
from revledger.streaming.batches import start_exactly_once

_SUBSIDIARY_CHANGES = Table(
    "subsidiary_history",
    build_schema(
        purchase_id=LongType(),
        transaction_datetime=TimestampNTZType(),
        subsidiary=StringType(),
        opens_version=BooleanType(),
        valid_to=TimestampNTZType(),
    ),
)


def maintain_subsidiary_history(
    extra_info: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into the history table. Late-arriving changes may split or merge existing versions."""
    table = _table(extra_info.sparkSession, root)
    return start_exactly_once(extra_info, table.store, table.upsert, interval)


def read_subsidiary_history(spark: SparkSession, root: str) -> DataFrame:
    """Read the SCD Type 2 versions written by ``maintain_subsidiary_history``."""
    versions_df = _table(spark, root).read().filter("opens_version")
    return versions_df.select(
        "purchase_id",
        fill_unknown_subsidiary("subsidiary").alias("subsidiary"),
        F.col(CHANGED_AT).alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def _table(spark: SparkSession, root: str) -> StateTable:
    def recompute_versions(df: DataFrame) -> DataFrame:
        return mark_versions(
            df, find_hot_keys(df, ["purchase_id"]), "subsidiary", UNKNOWN_SUBSIDIARY
        )

    return StateTable(
        VersionedStore(spark, root),
        _SUBSIDIARY_CHANGES,
        ["purchase_id"],
        recompute_versions,
    )
