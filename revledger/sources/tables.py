"""Readers that load input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.operators.frames import union_by_name
from revledger.operators.skew import HotKeys, find_hot_keys
from revledger.schemas import (
    CHANGE_LOGS,
    CHANGED_AT,
    INGESTED_ON,
    PRODUCT_ITEM,
    ChangeLog,
    Table,
)
from revledger.sources.parquet import read_parquet

# A DataFrame, a Parquet path (any string containing a slash) or a catalog table name.
Source = DataFrame | str


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read ``source`` with the table's declared columns, column order and types."""
    if isinstance(source, str) and "/" in source:
        return read_parquet(spark, table.schema, source)
    return conform_to_schema(
        spark.table(source) if isinstance(source, str) else source, table
    )


def table_in(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, f"{data_dir}/{table.name}.parquet", table)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast ``df`` to a table's schema. For change logs, missing attribute columns are filled with null.

    A value that cannot be cast fails the job, since a release date read as null would silently drop revenue.
    """
    required_cols = (
        [table.key, CHANGED_AT, INGESTED_ON]
        if isinstance(table, ChangeLog)
        else table.columns
    )
    if missing_cols := [name for name in required_cols if name not in df.columns]:
        raise ValueError(f"{table.name} needs the columns {missing_cols}")
    source_cols = {name: F.col(name) for name in df.columns}
    typed_cols = [
        source_cols.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in table.schema
    ]
    return df.select(*typed_cols)


@dataclass(frozen=True, eq=False)
class ChangeLogs:
    """The three change logs from which GMV is computed."""

    purchase: DataFrame
    item: DataFrame
    extra_info: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, purchase: Source, item: Source, extra_info: Source
    ) -> ChangeLogs:
        """Read each change log from its source."""
        return cls(
            *(
                read_table(spark, *pair)
                for pair in zip((purchase, item, extra_info), CHANGE_LOGS)
            )
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> ChangeLogs:
        """Read each change log from ``<data_dir>/<name>.parquet``."""
        return cls(*(table_in(spark, data_dir, table) for table in CHANGE_LOGS))

    def __iter__(self) -> Iterator[tuple[ChangeLog, DataFrame]]:
        return zip(CHANGE_LOGS, (self.purchase, self.item, self.extra_info))

    @property
    def spark(self) -> SparkSession:
        return self.purchase.sparkSession

    @cached_property
    def hot_items(self) -> HotKeys:
        """The skewed item keys in the purchase log, which require salted joins."""
        return find_hot_keys(self.purchase, [PRODUCT_ITEM.key])

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> ChangeLogs:
        """Apply ``transform`` to each log."""
        return ChangeLogs(*(transform(df) for _, df in self))

    def union(self, other: ChangeLogs) -> ChangeLogs:
        """Union each log with the corresponding log in ``other``."""
        return ChangeLogs(
            *(df.unionByName(other_df) for (_, df), (_, other_df) in zip(self, other))
        )

    def filed_through(self, cutoff_date: date | None) -> ChangeLogs:
        """Keep rows ingested on or before ``cutoff_date``, as seen by the run loading it. None gives empty logs."""
        return self.map(lambda df: df.filter(F.col(INGESTED_ON) <= cutoff_date))

    def filed_after(self, cutoff_date: date) -> ChangeLogs:
        """Keep rows ingested after ``cutoff_date``."""
        return self.map(lambda df: df.filter(F.col(INGESTED_ON) > cutoff_date))


def union_per_log(
    logs: ChangeLogs, transform: Callable[[ChangeLog, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each log and union the results, tagging each row with its ``log_name``."""
    return union_by_name(
        transform(table, df).select(F.lit(table.name).alias("log_name"), "*")
        for table, df in logs
    )
