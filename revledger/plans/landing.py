"""Validate incoming JSON lines against the declared change log schemas."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from revledger.functions.json_text import (
    extract_raw_nested,
    parse_object_fields,
    strict_cast,
)
from revledger.operators.frames import repartition_if_small
from revledger.schemas import CHANGE_LOGS, CHANGED_AT, INGESTED_ON, ChangeLog

ACCEPTED = "accepted"

# The fields of all change logs, deduplicated by name, with the change timestamp and ingestion date last.
LOG_FIELDS = sorted(
    {field.name: field for log in CHANGE_LOGS for field in log.schema}.values(),
    key=lambda field: field.name in (CHANGED_AT, INGESTED_ON),
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a validation status (``verdict``) and one typed column per field, meaningful only for accepted lines.

    The status is the first of these that applies:

    - ``unknown_log``: the log name matches no known change log.
    - ``malformed``: the payload is not exactly one JSON object.
    - ``missing_field``: the key, change timestamp or ingestion date is missing or null.
    - ``bad_value``: a field cannot be cast to its column type. It is never loaded as null, which would lose revenue.
    - ``accepted``: all checks passed. Fields not declared in the log's schema are ignored.
    """
    validated_df = repartition_if_small(lines, "line_id")
    for columns in _build_validation_steps():
        validated_df = validated_df.withColumns(columns)
    return validated_df.drop("_fields")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report each field in well-formed lines: its count, first and last seen times, and whether its log declares it."""
    payload = F.col("payload")
    field_name = F.col("field_name")
    field_names = F.when(
        parse_object_fields(payload, []).isNotNull(),
        F.array_distinct(F.json_object_keys(payload)),
    )
    is_declared = reduce(
        or_,
        [
            (F.col("log_name") == log.name) & field_name.isin(log.columns)
            for log in CHANGE_LOGS
        ],
    )
    return (
        repartition_if_small(lines, "line_id")
        .select("log_name", "received_at", F.explode(field_names).alias("field_name"))
        .groupBy("log_name", field_name)
        .agg(
            F.count("*").alias("line_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("declared", is_declared)
    )


@cache
def _build_validation_steps() -> list[dict[str, Column]]:
    """Build the parse, cast and validation steps. Cached to avoid rebuilding large expressions per micro-batch."""
    status_exprs = [
        F.when(F.col("log_name") == log.name, _validation_status(log))
        for log in CHANGE_LOGS
    ]
    return [
        {
            "_fields": parse_object_fields(
                F.col("payload"), [field.name for field in LOG_FIELDS]
            )
        },
        {field.name: _cast_field(field) for field in LOG_FIELDS},
        {"verdict": F.coalesce(*status_exprs, F.lit("unknown_log"))},
    ]


def _raw_field(name: str) -> Column:
    return F.col(f"_fields.{name}")


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return extract_raw_nested(F.col("payload"), field.name, _raw_field(field.name))
    return strict_cast(_raw_field(field.name), field.dataType)


def _validation_status(log: ChangeLog) -> Column:
    has_missing_field = reduce(
        or_, [_raw_field(name).isNull() for name in (log.key, CHANGED_AT, INGESTED_ON)]
    )
    has_cast_failure = reduce(
        or_, [_raw_field(name).isNotNull() & F.isnull(name) for name in log.columns]
    )
    return (
        F.when(F.isnull("_fields"), "malformed")
        .when(has_missing_field, "missing_field")
        .when(has_cast_failure, "bad_value")
        .otherwise(ACCEPTED)
    )
