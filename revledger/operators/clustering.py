"""Multi-column clustering to enable file skipping with Parquet min/max statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED_ROWS_PER_QUANTILE = 40
MAX_RANK_BITS = 10


def z_order(
    df: DataFrame,
    columns: Sequence[str],
    partitions: int,
    row_count: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Range-partition ``df`` along a Z-order curve so that each partition covers a narrow range of every column.

    Values are mapped to quantile indices, which preserves their order, works for any sortable type and reduces
    skew. The Z-value interleaves the bits of those indices. Ties are broken by row hash, then by source partition
    for duplicate rows, so frequent value combinations are also spread across partitions.
    Rows with the same ``group_by`` values stay contiguous and are Z-ordered within their group.
    """
    bits = min(math.ceil(math.log2(partitions) / len(columns)) + 2, MAX_RANK_BITS)
    fraction = min(1.0, SAMPLED_ROWS_PER_QUANTILE * 2**bits / max(row_count, 1))
    sample = df.select(*columns).sample(fraction, seed=0).collect()
    ranks = {
        f"_rank_{name}": _rank(
            F.col(name), _compute_quantiles([row[name] for row in sample], 2**bits)
        )
        for name in columns
    }
    return (
        df.withColumns(ranks)
        .select(
            *df.columns,
            _interleave_bits([F.col(name) for name in ranks], bits).alias("_z"),
        )
        .repartitionByRange(
            partitions, *group_by, "_z", F.xxhash64(*df.columns), F.spark_partition_id()
        )
        .sortWithinPartitions(*group_by, "_z", *columns)
        .drop("_z")
    )


def _compute_quantiles(
    sample: Sequence[object], n_quantiles: int
) -> list[tuple[object, int]]:
    """Return the upper bound and index of each quantile. A bound shared by several quantiles gets the last index."""
    values = sorted(value for value in sample if value is not None)
    upper_bounds = {
        values[((i + 1) * len(values) - 1) // n_quantiles]: i
        for i in range(n_quantiles if values else 0)
    }
    return list(upper_bounds.items())


def _rank(value: Column, quantiles: Sequence[tuple[object, int]]) -> Column:
    """Find the index of the quantile containing ``value`` by binary search. Nulls map to the first quantile."""
    if len(quantiles) <= 1:
        return F.lit(quantiles[0][1] if quantiles else 0)
    middle = len(quantiles) // 2
    lower = quantiles[:middle]
    upper = quantiles[middle:]
    return F.when(value > F.lit(lower[-1][0]), _rank(value, upper)).otherwise(
        _rank(value, lower)
    )


def _interleave_bits(ranks: Sequence[Column], bits: int) -> Column:
    shifted_bits = [
        F.shiftleft(
            F.getbit(rank, F.lit(bit)).cast("long"), bit * len(ranks) + position
        )
        for position, rank in enumerate(ranks)
        for bit in range(bits)
    ]
    return reduce(lambda acc, shifted_bit: acc.bitwiseOR(shifted_bit), shifted_bits)
