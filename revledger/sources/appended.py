"""Append-only Parquet tables.

    <folder>/month=<first day>/load=<id>/...

Each load is written to a hidden staging directory and then renamed. Spark's append mode is not safe to retry:
it commits the completed tasks of a killed job along with those of the retry.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revledger.operators.frames import create_empty_df
from revledger.sources import files
from revledger.sources.parquet import repartition_for_write, read_parquet, write_staged

_MONTH = "month"


def write_by_month(
    df: DataFrame, staging_dir: str, date_col: str, *table_cols: str
) -> None:
    """Stage a load partitioned by month. Pass ``table_cols`` to stage several tables at once, one per partition."""
    df = df.withColumn(_MONTH, F.trunc(date_col, "month"))
    partition_by = [*table_cols, _MONTH]
    write_staged(
        repartition_for_write(df, partition_by, [date_col]), staging_dir, partition_by
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by month on the date or timestamp column ``dated_by``."""

    spark: SparkSession
    folder: str
    schema: StructType
    dated_by: str

    def append(self, df: DataFrame) -> None:
        """Append rows, atomically per month. When retrying, exclude the rows that ``read_around`` returns."""
        with files.staging_for(self.spark, f"{self.folder}/load") as staging_dir:
            write_by_month(
                df.select(*self.schema.fieldNames()), staging_dir, self.dated_by
            )
            self.adopt(staging_dir)

    def adopt(self, staging_dir: str) -> None:
        """Append the month partitions staged by ``write_by_month`` by renaming them into the table."""
        load_partition = f"load=l{uuid.uuid4().hex}"
        for month in self._months_in(staging_dir):
            files.move_into_place(
                self.spark,
                f"{staging_dir}/{month}",
                f"{self.folder}/{month}/{load_partition}",
            )

    def read(self) -> DataFrame:
        """Read the full table, which is empty before the first append."""
        return self._read(self._months_in(self.folder))

    def read_around(self, dates: Sequence[date]) -> DataFrame:
        """Read a superset of the rows for ``dates``, however old. Other months are pruned before file listing."""
        target_months = {f"{_MONTH}={day.replace(day=1)}" for day in dates}
        months = [
            month for month in self._months_in(self.folder) if month in target_months
        ]
        if not months:
            return create_empty_df(self.spark, self.schema)
        date_col = F.col(self.dated_by)
        data_type = self.schema[self.dated_by].dataType
        start = F.lit(min(dates)).cast(data_type)
        end_exclusive = F.date_add(F.lit(max(dates)), 1).cast(data_type)
        return self._read(months).filter(
            (date_col >= start) & (date_col < end_exclusive)
        )

    def _months_in(self, path: str) -> list[str]:
        return [
            name
            for name in files.list_dir(self.spark, path)
            if name.startswith(f"{_MONTH}=")
        ]

    def _read(self, months: Sequence[str]) -> DataFrame:
        if not months:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.folder}/{month}" for month in months]
        return read_parquet(self.spark, self.schema, *paths, basePath=self.folder)
