"""Outlier detection using iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Relative tolerance around the threshold. Well above float64 rounding error once the minimum is subtracted.
_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame, by: Sequence[str], value_column: str, sigmas: int = 3
) -> DataFrame:
    """Return each group's outliers, with the iteration that removed them in ``removed_in_round``.

    Each iteration removes every row whose decimal ``value_column`` is more than ``sigmas`` population standard
    deviations from the mean of the remaining rows. Clipping stops when an iteration removes nothing.

    Each group is processed by one task, so its size must be bounded (for example, one row per day). Groups with
    no possible outlier in the first iteration are filtered out in the JVM. The rest are clipped as float64 arrays.
    Borderline values are rechecked with arbitrary-precision integers, since squaring overflows Spark's decimals.
    """
    scale_factor = 10 ** df.schema[value_column].dataType.scale

    def is_outlier(amounts: pa.ChunkedArray) -> np.ndarray:
        offsets = pc.subtract(amounts, pc.min(amounts)).cast(pa.float64()).to_numpy()
        deviations = np.abs(offsets - offsets.mean())
        threshold = sigmas * offsets.std()
        outlier_mask = deviations > threshold
        if len(
            borderline_indices := np.flatnonzero(
                np.abs(deviations - threshold) < _TOLERANCE * threshold
            )
        ):
            int_amounts = [
                num * scale_factor // denom
                for num, denom in (x.as_integer_ratio() for x in amounts.to_pylist())
            ]
            count, total = len(int_amounts), sum(int_amounts)
            exact_threshold = sigmas**2 * (
                count * sum(x**2 for x in int_amounts) - total**2
            )
            outlier_mask[borderline_indices] = [
                (count * int_amounts[i] - total) ** 2 > exact_threshold
                for i in borderline_indices
            ]
        return outlier_mask

    def clip_group(group: pa.Table) -> pa.Table:
        amounts = group[value_column].cast(
            pa.decimal256(38, group[value_column].type.scale)
        )
        removed_in_round = np.zeros(len(group), np.int32)
        remaining = np.arange(len(group))
        while (
            len(remaining)
            and (outlier_mask := is_outlier(amounts.take(remaining))).any()
        ):
            removed_in_round[remaining[outlier_mask]] = removed_in_round.max() + 1
            remaining = remaining[~outlier_mask]
        return group.append_column(
            "removed_in_round", pa.array(removed_in_round)
        ).filter(removed_in_round > 0)

    window = Window.partitionBy(*by)
    non_null_df = df.dropna(subset=value_column).withColumn(
        "_excess",
        (F.col(value_column) - F.min(value_column).over(window)).cast("double"),
    )
    mean, stddev, maximum = (
        agg_func("_excess").over(window) for agg_func in (F.avg, F.stddev_pop, F.max)
    )
    flagged_df = non_null_df.withColumn(
        "_suspect",
        F.greatest(mean, maximum - mean) > (1 - _TOLERANCE) * sigmas * stddev,
    )
    schema = StructType([*df.schema, StructField("removed_in_round", IntegerType())])
    return (
        flagged_df.filter("_suspect")
        .select(*df.columns)
        .groupBy(*by)
        .applyInArrow(clip_group, schema)
    )
