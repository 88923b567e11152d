"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from revledger.functions.dates import first_on_or_after
from revledger.operators import joins, scd2
from revledger.operators.changes import version_history
from revledger.operators.clustering import z_order
from revledger.operators.joins import skew_safe_full_join, salted_join, skew_safe_join
from revledger.operators.ranking import skew_safe_sort
from revledger.operators.skew import HotKeys, find_hot_keys
from revledger.plans import gmv, quality, rankings, replay, reports
from revledger.plans.landing import validate_lines
from revledger.plans.sketches import find_heavy_hitters
from revledger.schemas import INGESTED_ON, HISTORY, LANDING, PURCHASE, SERIES
from revledger.session import tuned
from revledger.sources.tables import ChangeLogs, table_in
from tests.compare import (
    collect_multiset,
    capture_checkpointed_plans,
    collect_tuples,
    get_physical_plan,
)
from tests.made_up import day

# Disable automatic broadcast joins and partition coalescing so Spark plans as it would for large inputs.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
TINY_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with tuned(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def logs(spark, sample_tables):
    return ChangeLogs.in_folder(spark, sample_tables)


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


def count_shuffled_rows(df) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    with tuned(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()

    def get_shuffle_counts(node) -> list[int]:
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = node.children()
        return node_counts + [
            count
            for index in range(children.size())
            for count in get_shuffle_counts(children.apply(index))
        ]

    return get_shuffle_counts(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_detected_and_salted_across_partitions(spark, hot_key):
    row_count = 3_000_000
    facts_df = spark.range(row_count).withColumn(
        "key", F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5000)
    )
    with tuned(spark, {"spark.sql.shuffle.partitions": "16"}):
        hot_keys = find_hot_keys(facts_df, ["key"])
        joined_df = salted_join(
            facts_df, spark.range(5000).toDF("key"), hot_keys, ["id"]
        )
        assert sum(map(len, hot_keys.pieces.values())) == 1
        assert get_largest_partition_share(joined_df) < 0.15


parametrize_history_joins = pytest.mark.parametrize(
    "plan",
    [
        lambda history_df: scd2.merge(
            history_df, history_df.distinct(), [day("2023-03-31")], SERIES
        ),
        lambda history_df: reports.compare_views(
            history_df, day("2023-01-01"), day("2023-01-31"), day("2023-01-31")
        ),
        quality.wrong_running_totals,
    ],
    ids=["merge", "compare_views", "running_totals"],
)


def disable_hot_key_detection(monkeypatch) -> None:
    monkeypatch.setattr(
        joins, "find_hot_keys", lambda df, columns: HotKeys(tuple(columns))
    )


def test_full_join_handles_hot_keys_on_one_or_both_sides(spark):
    left_df = spark.range(300).select(
        F.when(F.col("id") >= 100, F.col("id") % 2).alias("key"), F.col("id").alias("a")
    )
    right_df = spark.range(90).select(
        F.when(F.col("id") >= 30, F.col("id") % 2 + 1).alias("key"), F.lit(1).alias("b")
    )
    assert find_hot_keys(left_df, ["key"]) and find_hot_keys(right_df, ["key"])
    expected_df = left_df.join(
        right_df.toDF("other", "b"), F.equal_null("key", "other"), "full"
    )
    assert collect_multiset(
        skew_safe_full_join(left_df, right_df, ["key"])
    ) == collect_multiset(expected_df.select(F.coalesce("key", "other"), "a", "b"))


def test_hot_join_keys_match_across_decimal_precisions(spark):
    facts_df = spark.range(400).select(
        (F.col("id") % 2).cast("decimal(28,2)").alias("amount"), "id"
    )
    lookup_df = spark.range(3).select(F.col("id").cast("decimal(10,2)").alias("amount"))
    assert find_hot_keys(facts_df, ["amount"]) and collect_multiset(
        skew_safe_join(facts_df, lookup_df, ["amount"], "inner")
    ) == collect_multiset(facts_df)


def test_sort_and_z_order_distribute_duplicates_across_partitions(spark):
    skewed_df = spark.range(0, 80_000, numPartitions=16).select(
        F.least("id", F.lit(20_000)).alias("value")
    )
    assert get_largest_partition_share(skew_safe_sort(skewed_df, "value")) < 0.4
    assert (
        get_largest_partition_share(
            z_order(skewed_df, ["value"], partitions=4, row_count=80_000)
        )
        < 0.4
    )


def test_series_prunes_scans_and_shuffles_each_log_once_by_purchase(logs):
    series_df = gmv.snapshot_as_of(logs, day("2023-03-31"))
    with tuned(logs.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(series_df)
    assert (
        plan.count("LessThanOrEqual(transaction_date,2023-03-31)")
        == plan.count("partial_max")
        == 3
    )
    assert "purchase_status" not in plan and "producer_id" not in plan
    assert get_shuffle_keys(series_df).count("purchase_id") == 2


def test_replay_scans_each_log_once_regardless_of_day_count(logs):
    days = [
        day(f"2023-{month:02}-{day_of_month:02}")
        for month in range(1, 7)
        for day_of_month in range(1, 29)
    ]
    plan = get_physical_plan(
        replay.compute_series_deltas(logs, first_on_or_after(F.col(INGESTED_ON), days))
    )
    plan += get_physical_plan(replay.replay_versions(logs, days))
    assert plan.count("FileScan") == 3
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "SinglePartition" not in plan
    )
    assert "collect_list" not in plan and not re.search(
        r"hashpartitioning\(subsidiary#\d+, \d+\)", plan
    )


def test_subsidiary_restated_in_every_run_does_not_skew_partitions(spark):
    run_date = F.date_add(F.lit(day("2020-01-01")), F.col("id").cast("int"))
    restated_date = F.lit(day("2019-01-01"))
    deltas_df = spark.range(800).select(
        run_date.alias("snapshot_date"),
        F.explode(F.array(restated_date, run_date)).alias("reference_date"),
    )
    deltas_df = deltas_df.withColumns(
        {
            "subsidiary": F.lit("nacional"),
            **dict.fromkeys(gmv.ADDITIVE_MEASURES, F.lit(1)),
        }
    )
    assert (
        get_largest_partition_share(replay._propagate_to_later_days(deltas_df)) < 0.35
    )


@pytest.mark.usefixtures("skew_handling")
def test_version_history_with_hot_keys_scans_log_once(spark, odd_tables):
    log_df = table_in(spark, odd_tables, PURCHASE)
    hot_keys = find_hot_keys(log_df, [PURCHASE.key])
    assert (
        hot_keys
        and get_physical_plan(
            version_history(log_df, hot_keys, PURCHASE.attributes)
        ).count("FileScan")
        == 1
    )


def test_heavy_hitters_are_counted_in_one_scan(logs):
    assert (
        get_physical_plan(
            find_heavy_hitters(logs.purchase, ["producer_id", "buyer_id"], 0.002)
        ).count("FileScan")
        == 1
    )


def test_compare_views_scans_history_once(spark, odd_tables, monkeypatch):
    plans = capture_checkpointed_plans(monkeypatch, reports)
    january = (day("2023-01-01"), day("2023-01-31"))
    plans.append(
        get_physical_plan(
            reports.compare_views(
                table_in(spark, odd_tables, HISTORY), *january, january[1]
            )
        )
    )
    assert "".join(plans).count("FileScan") == 1


def test_rankings_apply_limit_before_shuffle(logs):
    assert "TakeOrderedAndProject" in get_physical_plan(
        rankings.top_producers(logs, 2021)
    )
    for ranking_df in (
        rankings.top_products(logs),
        rankings.rank_producers_by_subsidiary(logs),
    ):
        assert re.search(r"WindowGroupLimit.*Partial", get_physical_plan(ranking_df))


def test_line_parsing_uses_no_python_udfs(spark, sample_tables):
    assert "Python" not in get_physical_plan(
        validate_lines(table_in(spark, sample_tables, LANDING))
    )


@pytest.mark.parametrize("first", ["2023-01-02", "1800-01-02"])
def test_calendar_lookup_handles_short_and_long_date_ranges(spark, first):
    calendar = [day(first), day("2023-01-05"), day("2023-01-06")]
    lookup_dates = [
        None,
        day("1700-01-01"),
        day(first),
        day("2023-01-03"),
        day("2023-01-06"),
        day("2023-01-07"),
    ]
    result_df = spark.range(1).select(
        *[
            first_on_or_after(F.lit(lookup_date).cast("date"), calendar)
            for lookup_date in lookup_dates
        ]
    )
    assert collect_tuples(result_df) == [
        (None, calendar[0], calendar[0], calendar[1], calendar[2], None)
    ]
