"""Equi-joins for nullable or skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.operators.frames import union_by_name
from revledger.operators.skew import SALT, HotKeys, find_hot_keys

MAX_BROADCAST_BYTES = 100 * 2**20
# Estimated hash table size of a row with a few fixed-width columns.
_BYTES_PER_ROW = 64


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``rows`` is small enough, and a sort-merge join otherwise.

    The size check scans ``rows``, so it should be narrow and cheap to read twice. Adaptive query execution
    makes the same choice, but only after it has also shuffled the large side of the join.
    """
    return rows.hint("broadcast" if fits_broadcast(rows) else "merge")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame's estimated hash table fits the broadcast limit. Triggers a Spark job."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    (size_bytes,) = rows.agg(F.sum(sum(string_sizes, F.lit(_BYTES_PER_ROW)))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns, keeping one copy of each join key.

    ``nulls_match`` enables null-safe equality. ``condition`` is an additional join predicate.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    predicates = [
        F.equal_null(name, alias) if nulls_match else F.col(name) == F.col(alias)
        for name, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(right_aliases), predicates, how).drop(
        *right_aliases.values()
    )


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe equality and salting hot keys.

    ``rows`` may contain any proportion of exact duplicates.
    """
    rows, lookup_df, salt_columns = _salt_join_sides(
        rows, lookup_df, find_hot_keys(rows, on), SALT
    )
    return equi_join(rows, lookup_df, [*on, *salt_columns], how, nulls_match=True).drop(
        *salt_columns
    )


def skew_safe_full_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a null-safe full outer join, salting the hot keys of both sides.

    Spark cannot split skewed keys in a native full outer join, so each side is padded with a row of nulls for
    every key it lacks and an inner join is used instead. A key that is hot on both sides is spread over the
    cross product of their salt buckets.
    """
    left_hot_keys = find_hot_keys(left, on)
    right_hot_keys = find_hot_keys(right, on)
    tagged_keys = union_by_name(
        [
            left.select(*on, F.lit(1).alias("_left")),
            right.select(*on, F.lit(1).alias("_right")),
        ]
    )
    key_presence = tagged_keys.groupBy(*on).agg(
        F.max("_left").alias("_left"), F.max("_right").alias("_right")
    )
    unmatched_keys = key_presence.filter(F.isnull("_left") != F.isnull("_right"))
    left, right = (
        union_by_name([df, unmatched_keys.filter(F.isnull(side)).select(*on)])
        for df, side in ((left, "_left"), (right, "_right"))
    )
    left, right, left_salts = _salt_join_sides(left, right, left_hot_keys, "_down")
    right, left, right_salts = _salt_join_sides(right, left, right_hot_keys, "_across")
    return equi_join(
        left, right, [*on, *left_salts, *right_salts], "inner", nulls_match=True
    ).drop(*left_salts, *right_salts)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys: HotKeys,
    salt_by: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Run ``equi_join`` on ``hot_keys.columns``, salting hot keys to spread their facts across tasks.

    The salt is a hash of the ``salt_by`` columns, which should vary within a key. Only the dimension rows of
    hot keys are replicated. The join keys must have the same types on both sides.
    """
    on = list(hot_keys.columns)
    if [facts.schema[name].dataType for name in on] != [
        dimension.schema[name].dataType for name in on
    ]:
        raise TypeError(f"the two sides differ in the types of {on}")
    if hot_keys:
        facts, dimension, on = (
            hot_keys.scatter(facts, salt_by),
            hot_keys.replicate(dimension),
            [*on, SALT],
        )
    return equi_join(facts, dimension, on, how, condition=condition).drop(SALT)


def _salt_join_sides(
    rows: DataFrame, other_df: DataFrame, hot_keys: HotKeys, salt_column: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``rows``, replicate them in ``other_df``, and return both with the extra join columns.

    The salt includes the input partition ID, because no column distinguishes exact duplicates.
    """
    if not hot_keys:
        return rows, other_df, []
    # Equal values of different types, such as decimals with different precisions, may hash differently.
    original_keys = {name: F.col(f"_original.{name}") for name in hot_keys.columns}
    cast_keys = {
        name: F.col(name).try_cast(rows.schema[name].dataType)
        for name in hot_keys.columns
    }
    replicated_df = hot_keys.replicate(
        other_df.withColumns({"_original": F.struct(*hot_keys.columns), **cast_keys})
    ).withColumns(original_keys)
    salted_df = hot_keys.scatter(rows, [*rows.columns, F.spark_partition_id()])
    return (
        salted_df.withColumnRenamed(SALT, salt_column),
        replicated_df.drop("_original").withColumnRenamed(SALT, salt_column),
        [salt_column],
    )
