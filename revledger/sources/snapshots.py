"""Validation and date-partitioned storage of snapshots. Each snapshot is the full GMV series from one run."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revledger.operators.checks import count_unique
from revledger.operators.frames import create_empty_df
from revledger.operators.scd2 import snapshot_to_history
from revledger.schemas import HISTORY, SERIES
from revledger.sources import files
from revledger.sources.parquet import (
    repartition_for_write,
    read_parquet,
    overwrite_partitions,
)

PARTITION_COLUMN = "snapshot_date"


@dataclass(frozen=True, eq=False)
class ValidatedSnapshots:
    """Snapshots with history columns and unique surrogate keys. ``row_counts`` includes empty snapshots."""

    rows: DataFrame
    row_counts: Mapping[date, int]
    stamped_at: datetime | None

    @property
    def days(self) -> list[date]:
        return sorted(self.row_counts)

    def only(self, snapshot_dates: Iterable[date]) -> ValidatedSnapshots:
        """Return only the snapshots for the given dates."""
        row_counts = {day: self.row_counts[day] for day in snapshot_dates}
        return ValidatedSnapshots(
            _filter_snapshot_dates(self.rows, list(row_counts)),
            row_counts,
            self.stamped_at,
        )


def validate_snapshots(
    series_df: DataFrame, snapshot_dates: Sequence[date], now: datetime | None = None
) -> ValidatedSnapshots:
    """Filter ``series_df`` to ``snapshot_dates``, add the history columns and count the rows per snapshot.

    Raises ``DuplicateKeyError`` on duplicate surrogate keys, since Parquet does not enforce uniqueness.
    """
    history_df = snapshot_to_history(
        _filter_snapshot_dates(series_df, snapshot_dates), SERIES, now
    )
    row_counts = count_unique(history_df, [SERIES.surrogate_key], per=PARTITION_COLUMN)
    return ValidatedSnapshots(
        history_df, {day: row_counts.get(day, 0) for day in snapshot_dates}, now
    )


def get_version_as_of(snapshot_dates: Sequence[date], as_of_date: date) -> int:
    """Return the zero-based version of the latest snapshot on or before ``as_of_date``, or -1 if there is none."""
    return bisect_right(snapshot_dates, as_of_date) - 1


def get_snapshot_at_version(
    snapshots_df: DataFrame, snapshot_dates: Sequence[date], version: int
) -> DataFrame:
    """Return the snapshot at ``version``, or an empty DataFrame if it does not exist."""
    return _filter_snapshot_dates(
        snapshots_df, snapshot_dates[version : version + 1] if version >= 0 else []
    )


@dataclass(frozen=True)
class SnapshotTable:
    """A Snappy-compressed Parquet table with one partition per snapshot."""

    spark: SparkSession
    folder: str

    def write(self, df: DataFrame) -> None:
        """Overwrite only the snapshot partitions present in ``df``."""
        overwrite_partitions(
            repartition_for_write(df, [PARTITION_COLUMN], SERIES.keys),
            self.folder,
            [PARTITION_COLUMN],
        )

    def write_one(self, df: DataFrame) -> None:
        """Overwrite a single snapshot. All rows belong to one partition, so no shuffle is needed."""
        overwrite_partitions(df, self.folder, [PARTITION_COLUMN])

    def save(self, snapshots: ValidatedSnapshots) -> None:
        """Overwrite the partitions of validated snapshots. An empty snapshot gets an empty partition."""
        write = self.write_one if len(snapshots.days) == 1 else self.write
        write(snapshots.rows)
        for snapshot_date, row_count in snapshots.row_counts.items():
            if row_count == 0:
                self._save_empty(snapshot_date)

    def days(self) -> list[date]:
        """Return the stored snapshot dates in ascending order, parsed from the partition names."""
        parts = (
            name.partition("=") for name in files.list_dir(self.spark, self.folder)
        )
        return [
            date.fromisoformat(value)
            for column, _, value in parts
            if column == PARTITION_COLUMN
        ]

    def read(self, schema: StructType | None = HISTORY.schema) -> DataFrame:
        """Read all snapshots as one table. A column is null in snapshots written before it was added.

        With ``schema=None`` the schema is inferred from the files.
        """
        return read_parquet(self.spark, schema, self.folder)

    def read_version(self, version: int) -> DataFrame:
        """Read the snapshot at the given zero-based version."""
        return get_snapshot_at_version(self.read(), self.days(), version)

    def read_as_of(self, as_of_date: date) -> DataFrame:
        """Read the latest snapshot on or before ``as_of_date``."""
        return self.read_version(get_version_as_of(self.days(), as_of_date))

    def _save_empty(self, snapshot_date: date) -> None:
        """Write an empty partition. Dynamic overwrite skips partitions with no rows, which would leave stale data."""
        partition_dir = f"{self.folder}/{PARTITION_COLUMN}={snapshot_date}"
        if files.list_dir(self.spark, partition_dir):
            create_empty_df(self.spark, HISTORY.schema).drop(
                PARTITION_COLUMN
            ).write.parquet(partition_dir, mode="overwrite")
        else:
            files.make_dir(self.spark, partition_dir)


def _filter_snapshot_dates(
    snapshots_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    return snapshots_df.filter(F.col(PARTITION_COLUMN).isin(list(snapshot_dates)))
