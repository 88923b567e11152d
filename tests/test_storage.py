"""Tests for reading sources and for the directories and tables that jobs write."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from itertools import pairwise
from random import Random
from statistics import fmean

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from revledger.errors import PublishConflictError
from revledger.jobs.maintenance import cluster_history, compact_files, get_file_stats
from revledger.schemas import HISTORY, PRODUCT_ITEM, SERIES, SNAPSHOT
from revledger.session import checkpointed, new_scratch_path, tuned
from revledger.sources import files
from revledger.sources.parquet import write_atomically
from revledger.sources.published import VersionedStore
from revledger.sources.snapshots import SnapshotTable, validate_snapshots
from revledger.sources.state import StateTable
from revledger.sources.tables import read_table, table_in
from tests import by_hand
from tests.compare import (
    collect_multiset,
    get_parquet_mtimes,
    collect_tuples,
    get_physical_plan,
)
from tests.made_up import parse_timestamp, day, make_df, item, make_edge_case_logs
from tests.stops import stopped_at


@pytest.fixture
def snapshots(spark, odd_tables):
    return table_in(spark, odd_tables, SNAPSHOT)


@pytest.fixture
def history(spark, odd_tables):
    return table_in(spark, odd_tables, HISTORY)


def loose_items(spark, ingestion_date: str):
    columns = f"'2023-01-20 21:00:00' transaction_datetime, '{ingestion_date}' transaction_date, 5 prod_item_id"
    return spark.sql(f"SELECT {columns}, 150.1D purchase_value, 'x' undeclared")


def test_read_table_conforms_source_to_declared_schema(spark):
    loose_items(spark, "2023-01-20").createOrReplaceTempView("loose_items")
    expected = (
        5,
        None,
        None,
        Decimal("150.10"),
        parse_timestamp("2023-01-20 21:00"),
        day("2023-01-20"),
    )
    assert collect_tuples(read_table(spark, "loose_items", PRODUCT_ITEM)) == [expected]


def test_read_table_raises_on_missing_key_column_or_invalid_value(spark):
    with pytest.raises(ValueError, match="prod_item_id"):
        read_table(
            spark, loose_items(spark, "2023-01-20").drop("prod_item_id"), PRODUCT_ITEM
        )
    with pytest.raises(DateTimeException):
        read_table(spark, loose_items(spark, "2023-02-30"), PRODUCT_ITEM).collect()


def test_scratch_data_and_checkpoints_use_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpointed(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "any").startswith(shared_dir)


def test_write_is_atomic_and_never_overwrites(spark, tmp_path):
    target = tmp_path / "below" / "target"
    with stopped_at(files, "move_into_place"):
        write_atomically(spark.range(5), str(target))
    assert not target.exists()
    write_atomically(spark.range(3), str(target))
    with pytest.raises(FileExistsError):
        write_atomically(spark.range(7), str(target))
    assert spark.read.parquet(str(target)).count() == 3


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with ThreadPoolExecutor(6) as pool:
        for version_number in range(1, 20):
            base_version = store.latest()
            futures = [
                pool.submit(store.publish, base_version, {}, {"writer": writer})
                for writer in range(6)
            ]
            committed = [
                future.result()
                for future in futures
                if not isinstance(future.exception(), PublishConflictError)
            ]
            assert (
                committed == [store.latest()] and committed[0].number == version_number
            )


def test_superseded_paths_exclude_retained_versions_and_pending_writes(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    df = spark.range(2).withColumn("part", F.col("id"))
    published_dir, orphaned_dir = (
        store.write(store.latest(), df, ["part"]) for _ in range(2)
    )
    for partitions in ((0, 1), (0,)):
        store.publish(
            store.latest(),
            {"rows": [f"{published_dir}/part={partition}" for partition in partitions]},
            {},
        )
    store.write(store.latest(), df)
    assert store.superseded(keep=2) == [store.path(orphaned_dir)]
    assert set(store.superseded(keep=1)) == {
        store.path(orphaned_dir),
        store.path(f"{published_dir}/part=1"),
    }


def test_snapshot_save_overwrites_only_its_partition_even_when_empty(
    spark, snapshots, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    days = [day("2023-07-01"), day("2023-07-02"), day("2023-07-04")]
    table.save(validate_snapshots(snapshots, days))
    original_mtimes = get_parquet_mtimes(tmp_path / "snapshot_date=2023-07-01")
    table.save(validate_snapshots(snapshots.limit(0), days[1:2]))
    assert get_parquet_mtimes(tmp_path / "snapshot_date=2023-07-01") == original_mtimes
    assert table.days() == days
    assert collect_multiset(table.read(SNAPSHOT.schema)) == collect_multiset(
        snapshots.filter(F.col("snapshot_date") == days[0])
    )


def test_time_travel_returns_single_snapshot_or_no_rows(spark, snapshots, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.save(
        validate_snapshots(
            snapshots, [day("2023-07-01"), day("2023-07-05"), day("2023-07-08")]
        )
    )

    def get_snapshot_dates(df):
        return {str(row.snapshot_date) for row in df.collect()}

    assert (
        get_snapshot_dates(table.read_as_of(day("2023-07-07")))
        == get_snapshot_dates(table.read_version(1))
        == {"2023-07-05"}
    )
    assert (
        get_snapshot_dates(table.read_as_of(day("2023-06-30")))
        == get_snapshot_dates(table.read_version(3))
        == set()
    )
    assert (
        get_snapshot_dates(table.read_as_of(day("2023-07-09"))) == set()
    ), "the snapshot of 8 July is empty"


def test_schema_evolution_reads_new_column_as_null_in_older_snapshots(
    spark, snapshots, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    is_old = F.col("snapshot_date") < day("2023-07-10")
    table.write(snapshots.filter(is_old))
    original_mtimes = get_parquet_mtimes(tmp_path)
    table.write(snapshots.filter(~is_old).withColumn("currency", F.lit("BRL")))
    expected_df = snapshots.withColumn("currency", F.when(~is_old, "BRL"))
    assert collect_multiset(
        table.read(schema=None).select(*expected_df.columns)
    ) == collect_multiset(expected_df)
    assert original_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_upsert_handles_any_batch_size_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    log = make_edge_case_logs(Random(4), size=900)[PRODUCT_ITEM.name]
    upserted_rows = []
    table = StateTable.latest_of(VersionedStore(spark, str(tmp_path)), PRODUCT_ITEM)
    file_sets = []
    for batch in (log[200:], [item(0, "2029-01-01", "2.00")], log[:200], [], log[:200]):
        # The table keeps its initial bucket count even when the shuffle partition count changes.
        with tuned(spark, {"spark.sql.shuffle.partitions": str(4 + len(file_sets))}):
            table.upsert(make_df(spark, PRODUCT_ITEM, batch))
        upserted_rows += batch
        file_sets.append(set(table.read().inputFiles()))
        stored_df = spark.read.parquet(*file_sets[-1]).select(*PRODUCT_ITEM.columns)
        assert collect_multiset(stored_df) == Counter(
            by_hand.get_latest_records(upserted_rows).values()
        )
    assert [len(after - before) for before, after in pairwise([set(), *file_sets])] == [
        4,
        1,
        4,
        0,
        4,
    ]
    assert "Exchange" not in get_physical_plan(table.read())

    with stopped_at(VersionedStore, "publish"):
        table.upsert(make_df(spark, PRODUCT_ITEM, [item(0, "2030-01-01", "1.00")]))
    assert collect_multiset(table.read()) == Counter(
        by_hand.get_latest_records(upserted_rows).values()
    )


def get_file_scan_fractions(history_df):
    """Yield, for the date and subsidiary columns, the fraction of files that a filter on each value must scan."""
    file_stats = get_file_stats(history_df).dropna().collect()
    for column, label in zip(SERIES.keys, ("date", "subsidiary")):
        values = {value for (value,) in history_df.select(column).dropna().collect()}
        yield [
            fmean(
                stats[f"first_{label}"] <= value <= stats[f"last_{label}"]
                for stats in file_stats
            )
            for value in values
        ]


def test_clustering_preserves_rows_and_enables_file_skipping_on_both_keys(
    spark, larger_tables, tmp_path
):
    history_df = table_in(spark, larger_tables, HISTORY)
    clustered_df = cluster_history(history_df, str(tmp_path / "clustered"))
    assert collect_multiset(clustered_df) == collect_multiset(history_df)
    for scan_fractions in get_file_scan_fractions(clustered_df):
        assert fmean(scan_fractions) < 1 / 3 and max(scan_fractions) < 1 / 2


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_clustering_handles_edge_case_and_empty_histories(
    spark, request, tables, tmp_path
):
    history_df = table_in(spark, request.getfixturevalue(tables), HISTORY)
    assert collect_multiset(
        cluster_history(history_df, str(tmp_path / "clustered"), min_files=8)
    ) == collect_multiset(history_df)


def test_partitioned_clustering_enables_file_skipping_in_each_partition(
    spark, larger_tables, tmp_path
):
    history_df = table_in(spark, larger_tables, HISTORY).withColumn(
        "snapshot_date", F.trunc("snapshot_date", "quarter")
    )
    clustered_df = cluster_history(
        history_df, str(tmp_path / "clustered"), keep_partitions=True
    )
    assert collect_multiset(clustered_df) == collect_multiset(history_df)
    partitions = {
        path.parent.name.removeprefix("snapshot_date=")
        for path in get_parquet_mtimes(tmp_path)
    }
    assert partitions == {"2023-01-01", "2023-04-01"}
    for partition in partitions:
        for scan_fractions in get_file_scan_fractions(
            clustered_df.filter(F.col("snapshot_date") == partition)
        ):
            assert fmean(scan_fractions) < 1 / 2


def test_session_config_is_restored_after_exception(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    original_values = [spark.conf.get(key) for key in (configured_key, unset_key)]
    with pytest.raises(KeyError), tuned(spark, {configured_key: "77", unset_key: "77"}):
        raise KeyError
    assert [
        spark.conf.get(key) for key in (configured_key, unset_key)
    ] == original_values
