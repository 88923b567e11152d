"""Hot key detection and salting for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That excludes
joins against a just-deduplicated log, and window partitions are never split, so both need explicit skew handling.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.session import (
    broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)

SALT = "_salt"

# Fraction of rows to sample. It is raised for small inputs to reach the minimum sample size.
SAMPLE_FRACTION = 0.001
MIN_SAMPLE_BYTES = 256 * 2**10
# A key's frequency cannot be reliably estimated from fewer sampled rows than this.
MIN_SAMPLED_ROWS = 10
# A key outside the top 1000 accounts for less than 0.1% of the rows and is not salted.
MAX_HOT_KEYS = 1000
# The hot key threshold and the maximum salt bucket size, both as fractions of the average shuffle partition size.
# Across all hot keys, this yields at most a few dozen buckets per task.
HOT_KEY_PARTITION_RATIO = 1 / 4
SALT_BUCKET_PARTITION_RATIO = 1 / 16


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` to salt. ``pieces`` maps each salt bucket count to the key hashes that use it.

    Hot keys affect only partitioning. Results are the same for any set of keys, including an empty one.
    """

    columns: tuple[str, ...]
    pieces: Mapping[int, Sequence[int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @cached_property
    def piece_count(self) -> Column:
        """The number of salt buckets for a row's key."""
        key_hash = F.xxhash64(*self.columns)
        return F.coalesce(
            *[
                F.when(key_hash.isin(*hashes), count)
                for count, hashes in self.pieces.items()
            ],
            F.lit(1),
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        return self.piece_count > 1

    def scatter(self, rows: DataFrame, salt_by: Sequence[Column | str]) -> DataFrame:
        """Assign each row to a salt bucket. The salt is a hash, so it is deterministic across task retries."""
        return rows.withColumn(
            SALT, F.pmod(F.xxhash64(*salt_by), self.piece_count).cast("int")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return rows.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self.piece_count - 1))
        )

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Prepare ``rows`` for successively coarser aggregations that end at the key level.

        Without hot keys, repartition by key so all aggregations share one shuffle. With hot keys, keep the current
        partitioning so each step can partially aggregate them before its own shuffle.
        """
        return rows if self else rows.repartition(*self.columns)


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys would overload a task. Null is treated as a regular key.

    Triggers one Spark job that reads only ``columns`` and collects at most ``MAX_HOT_KEYS`` counts plus the grand
    total. Inputs within the broadcast threshold are too small to overload a task and are not sampled.
    """
    size_bytes = max(estimate_size_bytes(rows), 1)
    if size_bytes <= broadcast_threshold(rows.sparkSession):
        return HotKeys(tuple(columns))
    key_counts = dict(
        rows.select(*columns)
        .sample(min(max(SAMPLE_FRACTION, MIN_SAMPLE_BYTES / size_bytes), 1.0), seed=0)
        .select(F.xxhash64(*columns).alias("key"))
        .rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(MAX_HOT_KEYS + 1)
    )
    avg_partition_rows = key_counts.pop(None, 0) / get_shuffle_partitions(
        rows.sparkSession
    )
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, count in key_counts.items():
        if count > max(HOT_KEY_PARTITION_RATIO * avg_partition_rows, MIN_SAMPLED_ROWS):
            # Round bucket counts up to powers of two to limit the number of branches evaluated per row.
            hashes_by_bucket_count[
                2
                ** math.ceil(
                    math.log2(
                        count / (SALT_BUCKET_PARTITION_RATIO * avg_partition_rows)
                    )
                )
            ].append(key_hash)
    return HotKeys(tuple(columns), dict(hashes_by_bucket_count))
