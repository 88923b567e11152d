"""Streaming tests with synthetic out-of-order rows and crashes injected between the write and the checkpoint."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from revledger.jobs.ingest import IngestedLogs
from revledger.schemas import (
    CHANGE_LOGS,
    EXTRA_INFO,
    INGESTED_ON,
    LANDING,
    PURCHASE,
    Table,
)
from revledger.sources.appended import AppendOnlyTable
from revledger.sources.published import VersionedStore
from revledger.sources.tables import ChangeLogs
from revledger.streaming import arrivals, lake, series, subsidiaries
from revledger.streaming.batches import read_stream
from tests import by_hand
from tests.compare import collect_multiset, collect_tuples, fetch_sql_rows
from tests.made_up import (
    make_arrow_table,
    make_df,
    make_info_row,
    make_edge_case_logs,
    purchase,
)
from tests.stops import stopped_at

ROWS = make_edge_case_logs(Random(5))


class Inbox:
    """Streaming source directories that tests write input files to."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark, self.folder = spark, base_dir

    def deliver(self, table: Table, rows: list[tuple]) -> None:
        table_dir = self.folder / table.name
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def stream(self, table: Table):
        return read_stream(self.spark, str(self.folder / table.name), table)

    def logs(self) -> ChangeLogs:
        return ChangeLogs(*map(self.stream, CHANGE_LOGS))

    def run_with_a_stop(
        self,
        start_query: Callable[[], StreamingQuery],
        stores=(VersionedStore, "publish"),
    ) -> None:
        """Process a large batch, crash after a small batch is written but before it is checkpointed, then restart."""
        for log in CHANGE_LOGS:
            self.deliver(log, ROWS[log.name][10:])
        start_query().awaitTermination()
        for log in CHANGE_LOGS:
            self.deliver(log, ROWS[log.name][:10])
        with stopped_at(*stores, after=True):
            start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "root")


def test_append_changes_deduplicates_rows(spark, inbox, root):
    def start_query():
        return lake.append_changes(inbox.stream(PURCHASE), root)

    inbox.run_with_a_stop(start_query, stores=(AppendOnlyTable, "append"))
    inbox.deliver(PURCHASE, ROWS[PURCHASE.name])
    start_query().awaitTermination()
    assert collect_multiset(
        lake.read_appended_changes(spark, root, PURCHASE)
    ) == Counter(set(ROWS[PURCHASE.name]))


def test_latest_states_match_reference_after_restart(spark, inbox, root):
    inbox.run_with_a_stop(
        lambda: lake.maintain_latest(inbox.stream(PURCHASE), root, PURCHASE)
    )
    assert collect_multiset(lake.read_latest_states(spark, root, PURCHASE)) == Counter(
        by_hand.get_latest_records(ROWS[PURCHASE.name]).values()
    )


def test_volume_is_not_double_counted_after_restart(spark, inbox, root):
    inbox.run_with_a_stop(lambda: arrivals.count_volume(inbox.logs(), root))
    row_counts, late_counts = Counter(), Counter()
    for log_name, rows in ROWS.items():
        for *_, event_time, ingestion_date in rows:
            row_counts[log_name, event_time.replace(minute=0, second=0)] += 1
            late_counts[log_name, event_time.replace(minute=0, second=0)] += (
                ingestion_date > event_time.date()
            )
    assert collect_multiset(arrivals.read_volume_counts(spark, root)) == Counter(
        (*key, row_counts[key], late_counts[key]) for key in row_counts
    )


@pytest.mark.usefixtures("skew_handling")
def test_subsidiary_history_matches_reference_after_restart(spark, inbox, root):
    inbox.run_with_a_stop(
        lambda: subsidiaries.maintain_subsidiary_history(inbox.stream(EXTRA_INFO), root)
    )
    assert collect_multiset(
        subsidiaries.read_subsidiary_history(spark, root)
    ) == by_hand.compute_subsidiary_versions(ROWS[EXTRA_INFO.name])


def test_late_changes_split_and_merge_versions(spark, inbox, root):
    unrelated_rows = [
        make_info_row(key, "2023-01-01", "other") for key in range(2, 100)
    ]
    steps = [
        (
            [
                make_info_row(1, "2023-01-01", "b"),
                make_info_row(1, "2023-01-03", "b"),
                *unrelated_rows,
            ],
            ["b"],
        ),
        ([make_info_row(1, "2023-01-02", "a")], ["b", "a", "b"]),
        ([make_info_row(1, "2023-01-02", "b")], ["b"]),
    ]
    for rows, expected in steps:
        inbox.deliver(EXTRA_INFO, rows)
        subsidiaries.maintain_subsidiary_history(
            inbox.stream(EXTRA_INFO), root
        ).awaitTermination()
        versions_df = (
            subsidiaries.read_subsidiary_history(spark, root)
            .filter("purchase_id = 1")
            .orderBy("valid_from")
        )
        assert [version.subsidiary for version in versions_df.collect()] == expected
        stored_df = spark.read.parquet(*versions_df.inputFiles())
        assert (
            stored_df.filter(
                "purchase_id = 1 AND opens_version AND valid_to IS NULL"
            ).count()
            == 1
        )


def test_match_state_updates_when_counterpart_or_earlier_event_arrives(
    spark, inbox, root
):
    def process_batch(purchase_times, info_times):
        inbox.deliver(
            PURCHASE,
            [purchase(key, event_time) for key, event_time in purchase_times.items()],
        )
        inbox.deliver(
            EXTRA_INFO,
            [
                make_info_row(key, event_time, None)
                for key, event_time in info_times.items()
            ],
        )
        arrivals.match_arrivals(
            inbox.stream(PURCHASE), inbox.stream(EXTRA_INFO), root
        ).awaitTermination()
        return dict(
            collect_tuples(
                arrivals.read_arrival_matches(spark, root).select(
                    "purchase_id", "match_state"
                )
            )
        )

    initial_states = process_batch(
        {1: "2023-03-11 12:00", 2: "2023-03-11 12:00"},
        {2: "2023-03-11 13:00", 3: "2023-03-11"},
    )
    assert initial_states == {1: "no_info", 2: "together", 3: "no_purchase"}
    updated_states = process_batch(
        {3: "2023-03-12 00:00:01"}, {1: "2023-03-12 12:00", 2: "2020-01-01"}
    )
    assert updated_states == {1: "together", 2: "apart", 3: "apart"}


def test_lines_are_ingested_exactly_once(spark, inbox, root, sample_tables):
    lines = fetch_sql_rows(sample_tables, "FROM cdc_landing")
    inbox.deliver(LANDING, lines[::2])
    with stopped_at(AppendOnlyTable, "adopt", call=2):
        lake.ingest_lines(inbox.stream(LANDING), root).awaitTermination()
    inbox.deliver(LANDING, lines[1::2])
    lake.ingest_lines(inbox.stream(LANDING), root).awaitTermination()
    expected = Counter(
        (line_id, by_hand.parse_line(log_name, payload)[0])
        for line_id, log_name, _, payload in lines
    )
    assert (
        collect_multiset(IngestedLogs(spark, root).lines().select("line_id", "verdict"))
        == expected
    )


def test_running_stream_reads_rows_appended_by_another_job(spark, root, tmp_path):
    log = AppendOnlyTable(spark, str(tmp_path / "log"), PURCHASE.schema, INGESTED_ON)
    rows = ROWS[PURCHASE.name]
    log.append(make_df(spark, PURCHASE, rows[:5]))
    query = lake.maintain_latest(
        read_stream(spark, log.folder, PURCHASE), root, PURCHASE, interval="1 second"
    )
    try:
        query.processAllAvailable()
        log.append(make_df(spark, PURCHASE, rows[5:]))
        # A micro-batch may have listed the directory just before the append finished, so wait for one started after it.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(lake.read_latest_states(spark, root, PURCHASE)) == Counter(
        by_hand.get_latest_records(rows).values()
    )


def test_stale_checkpoint_is_rejected(spark, inbox, root):
    store = VersionedStore(spark, root)
    store.publish(store.latest(), {}, {"batch": 5})
    inbox.deliver(PURCHASE, ROWS[PURCHASE.name])
    with pytest.raises(StreamingQueryException, match="has reached batch 5"):
        lake.maintain_latest(inbox.stream(PURCHASE), root, PURCHASE).awaitTermination()
