"""Exact decimal arithmetic on nullable amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revledger.schemas import AMOUNT, TOTAL


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def difference(
    after: Column | str, before: Column | str, result_type: DecimalType = TOTAL
) -> Column:
    """Return ``after`` minus ``before``, treating null as 0."""
    return (coalesce_zero(after) - coalesce_zero(before)).cast(result_type)


def sum_amount(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning null if there are none."""
    return F.sum(value).cast(AMOUNT)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows in a group that match ``condition``, returning 0 if there are none."""
    return coalesce_zero(F.sum(F.when(condition, value))).cast(AMOUNT)
