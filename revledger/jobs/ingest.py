"""Ingestion of raw CDC lines into typed change logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revledger.operators.frames import collect_distinct_dates, union_by_name
from revledger.plans.gmv import subsidiary_series
from revledger.plans.landing import ACCEPTED, LOG_FIELDS, validate_lines
from revledger.schemas import CHANGE_LOGS, DAILY_SERIES, LANDING
from revledger.sources import files
from revledger.sources.appended import AppendOnlyTable, write_by_month
from revledger.sources.published import VersionedStore
from revledger.sources.tables import ChangeLogs, union_per_log

_QUARANTINE = "quarantine"
_DELIVERY_FIELDS = [LANDING.schema["line_id"], LANDING.schema["received_at"]]
_DESTINATION_SCHEMAS = {
    **{log.name: StructType([*log.schema, *_DELIVERY_FIELDS]) for log in CHANGE_LOGS},
    _QUARANTINE: StructType([*LANDING.schema, StructField("verdict", StringType())]),
}


@dataclass(frozen=True)
class IngestedLogs:
    """One typed table per change log, plus a quarantine table of rejected lines with their payload and verdict.

    Every stored row includes its ``line_id``, which provides lineage and makes ingestion idempotent.
    """

    spark: SparkSession
    root: str

    def ingest(self, lines: DataFrame) -> None:
        """Validate and store the lines that have not been ingested yet. Not safe to run concurrently.

        Each line is parsed and written once. All tables come from a single write, so each table's files also
        contain the other tables' columns as nulls.
        """
        destination = F.when(F.col("verdict") == ACCEPTED, F.col("log_name")).otherwise(
            _QUARANTINE
        )
        routed_df = validate_lines(self._not_yet_stored(lines)).withColumn(
            "destination", destination
        )
        routed_df = routed_df.withColumns(
            {name: _null_unless_declared(name) for name in routed_df.columns[:-1]}
        )
        with files.staging_for(self.spark, f"{self.root}/load") as staging_dir:
            write_by_month(routed_df, staging_dir, "received_at", "destination")
            for name in _DESTINATION_SCHEMAS:
                self._folder(name).adopt(f"{staging_dir}/destination={name}")

    def logs(self) -> ChangeLogs:
        """Return the accepted rows in their change log schemas."""
        return self._accepted().map(
            lambda df: df.drop(*(field.name for field in _DELIVERY_FIELDS))
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines."""
        return self._folder(_QUARANTINE).read()

    def lines(self) -> DataFrame:
        """Return every ingested line with its verdict and, if it was accepted, its typed fields."""
        accepted_df = union_per_log(self._accepted(), lambda _, df: df).withColumn(
            "verdict", F.lit(ACCEPTED)
        )
        field_names = [field.name for field in LOG_FIELDS]
        return union_by_name([accepted_df, self.quarantine()]).select(
            "line_id", "log_name", "verdict", *field_names
        )

    def verdict_counts(self) -> DataFrame:
        """Count the stored lines by log and verdict."""
        return (
            self.lines()
            .groupBy("log_name", "verdict")
            .agg(F.count("*").alias("line_count"))
        )

    def _not_yet_stored(self, lines: DataFrame) -> DataFrame:
        if not files.exists(self.spark, self.root):
            return lines
        dates = collect_distinct_dates(lines, F.col("received_at").cast("date"))
        existing_ids_df = union_by_name(
            self._folder(name).read_around(dates).select("line_id")
            for name in _DESTINATION_SCHEMAS
        )
        return lines.join(existing_ids_df, "line_id", "left_anti")

    def _accepted(self) -> ChangeLogs:
        return ChangeLogs(*(self._folder(log.name).read() for log in CHANGE_LOGS))

    def _folder(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            f"{self.root}/{name}",
            _DESTINATION_SCHEMAS[name],
            dated_by="received_at",
        )


def ingest_and_total(lines: DataFrame, logs: ChangeLogs, root: str) -> DataFrame:
    """Ingest lines under ``root``, then publish there and return the series over ``logs`` plus all ingested rows."""
    ingested = IngestedLogs(logs.spark, root)
    series_store = VersionedStore(logs.spark, f"{root}/series")
    ingested.ingest(lines)
    series_store.replace(DAILY_SERIES, subsidiary_series(logs.union(ingested.logs())))
    return series_store.read_table(DAILY_SERIES)


def _null_unless_declared(column: str) -> Column:
    destinations = [
        name for name, schema in _DESTINATION_SCHEMAS.items() if column in schema.names
    ]
    return F.when(F.col("destination").isin(destinations), F.col(column))
