"""Keyed state tables, maintained by upserting batches of changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.operators.frames import union_by_name
from revledger.operators.latest import latest_by_key
from revledger.schemas import ChangeLog, Table
from revledger.session import get_shuffle_partitions, tuned
from revledger.sources.published import VersionedStore, Version

_MERGE_SETTINGS = {
    # Each task writes to only a few partitions. Keeping a writer open for each avoids a second sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The next batch may rewrite these files, so the space saved by dictionary encoding isn't worth the time.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class StateTable:
    """A Parquet table hash-partitioned by ``keys``, in which ``combine`` reduces all rows received for each key.

    ``combine`` must be commutative and associative, like max or sum.

    Upserts are copy-on-write: buckets containing a key from the batch are rewritten, and the others keep
    their files. Reading is therefore a plain scan of the published files. The bucket count is fixed to the
    session's number of shuffle partitions at the first batch.
    """

    store: VersionedStore
    table: Table
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()

    @classmethod
    def latest_of(cls, store: VersionedStore, log: ChangeLog) -> StateTable:
        """Return a table of the latest row per key of a change log. Stale and duplicate rows are ignored."""
        return cls(store, log, [log.key], partial(latest_by_key, keys=[log.key]))

    def read(self) -> DataFrame:
        """Read the latest published version of the table."""
        return self.store.read_table(self.table)

    def upsert(self, changes_df: DataFrame, **metadata: Any) -> None:
        """Atomically upsert a batch, publishing ``metadata`` in the same commit."""
        base = self.store.latest()
        self.publish(base, self.stage(base, changes_df), {}, metadata)

    def stage(self, base: Version, changes_df: DataFrame) -> list[str]:
        """Rewrite the buckets affected by ``changes_df`` without publishing, and return all bucket directories."""
        num_buckets = self._bucket_count(base)
        bucket_expr = F.pmod(F.hash(*self.keys), F.lit(num_buckets))
        bucket_dirs = {
            int(data_dir.rpartition("=")[2]): data_dir
            for data_dir in base.folders_of(self.table.name)
        }
        affected_buckets = (
            {
                bucket
                for (bucket,) in changes_df.select(bucket_expr).distinct().collect()
            }
            if bucket_dirs
            else set()
        )
        existing_df = self.store.read(
            [
                bucket_dirs.pop(bucket)
                for bucket in affected_buckets & bucket_dirs.keys()
            ],
            self.table.schema,
        )

        # Bucket IDs match the shuffle partition IDs for the keys, so each bucket gets one file from one task.
        with tuned(
            changes_df.sparkSession,
            {**_MERGE_SETTINGS, "spark.sql.shuffle.partitions": str(num_buckets)},
        ):
            merged_df = self.combine(
                union_by_name([changes_df, existing_df])
            ).withColumn("bucket", bucket_expr)
            staged_dir = self.store.write(
                base, merged_df, ["bucket", *self.partition_by]
            )
        return [
            *bucket_dirs.values(),
            *(
                f"{staged_dir}/{partition}"
                for partition in self.store.parts_of(staged_dir)
            ),
        ]

    def publish(
        self,
        base: Version,
        bucket_dirs: Sequence[str],
        other_datasets: Mapping[str, Sequence[str]],
        metadata: Mapping[str, Any],
    ) -> Version:
        """Publish staged buckets together with other datasets in the same store."""
        metadata = {"buckets": self._bucket_count(base), **metadata}
        return self.store.publish(
            base, {self.table.name: bucket_dirs, **other_datasets}, metadata
        )

    def _bucket_count(self, version: Version) -> int:
        return version.notes.get("buckets") or get_shuffle_partitions(self.store.spark)
