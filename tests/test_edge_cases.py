"""Edge case tests for business rules, using small inputs and hand-computed expected results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from revledger.operators.latest import compact_log, latest_by_key, get_latest_non_null
from revledger.plans import gmv, monitoring, rankings
from revledger.plans.bookings import monthly_bookings
from revledger.plans.purchases import (
    compare_order_and_current_values,
    build_purchase_timeline,
)
from revledger.plans.restatements import bridge
from revledger.schemas import EXTRA_INFO, INGESTED_ON, PRODUCT_ITEM
from revledger.sources.tables import ChangeLogs
from tests.compare import collect_multiset, collect_tuples
from tests.made_up import (
    parse_timestamp,
    day,
    make_df,
    make_info_row,
    item,
    make_change_logs,
    purchase,
)


def test_latest_record_with_nulls_supersedes_late_arriving_older_record(spark):
    log = make_df(
        spark,
        EXTRA_INFO,
        [
            make_info_row(1, "2023-01-02", None),
            make_info_row(1, "2023-01-01", "old", filed="2023-06-01"),
        ],
    )
    assert collect_tuples(latest_by_key(log, ["purchase_id"], ["subsidiary"])) == [
        (1, None)
    ]
    assert collect_tuples(
        get_latest_non_null(log, ["purchase_id"], ["subsidiary"])
    ) == [(1, "old", parse_timestamp("2023-01-02"))]


def test_tie_break_uses_earlier_column_even_if_not_selected(spark):
    rows = [
        item(1, "2023-01-01", value, product)
        for value, product in (("9.00", None), ("1.00", 2), ("5.00", 1))
    ]
    assert collect_tuples(
        latest_by_key(
            make_df(spark, PRODUCT_ITEM, rows), ["prod_item_id"], ["purchase_value"]
        )
    ) == [(1, 1)]


def test_day_with_null_gmv_is_counted_and_carries_running_total_forward(spark):
    item_by_order_date = {None: 9, "2023-01-01": 1, "2023-01-02": 9}
    purchases = [
        purchase(key, "2023-01-05", item_id, order_date)
        for key, (order_date, item_id) in enumerate(item_by_order_date.items())
    ]
    series = gmv.subsidiary_series(
        make_change_logs(spark, purchases, [item(1, "2023-01-01", "4.00")])
    )
    assert collect_tuples(series.orderBy("reference_date").drop("subsidiary")) == [
        (None, None, None, 1),
        (day("2023-01-01"), 4, 4, 1),
        (day("2023-01-02"), None, 4, 1),
    ]


def test_ranking_includes_year_boundaries_and_breaks_ties_by_id(spark):
    release_dates = {
        None: "2021-06-01",
        3: "2021-01-01",
        2: "2021-12-31",
        1: "2022-01-01",
    }
    purchases = [
        purchase(key, "2022-02-01", released=release_date, producer=producer_id)
        for key, (producer_id, release_date) in enumerate(release_dates.items())
    ]
    logs = make_change_logs(spark, purchases, [item(1, "2021-01-01", "4.00")])
    assert collect_tuples(rankings.top_producers(logs, 2021, n=2)) == [(2, 4), (3, 4)]


def test_timeline_handles_late_arriving_item_and_ignores_no_op_item_change(spark):
    logs = make_change_logs(
        spark,
        [purchase(1, "2023-01-20", item=1), purchase(1, "2023-01-25", item=2)],
        [
            item(1, "2023-01-22", "4.00"),
            item(2, "2023-01-01", "4.00"),
            item(2, "2023-01-28", "5.00"),
        ],
        [make_info_row(1, "2023-01-10", "nacional")],
    )
    assert collect_tuples(
        build_purchase_timeline(logs)
        .orderBy("valid_from")
        .select("purchase_value", "valid_from", "valid_to")
    ) == [
        (None, day("2023-01-20"), day("2023-01-22")),
        (4, day("2023-01-22"), day("2023-01-28")),
        (5, day("2023-01-28"), None),
    ]
    assert collect_tuples(compare_order_and_current_values(logs)) == [
        (1, 2, day("2023-01-20"), 4, 5, 1)
    ]


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [
        ([2] * 7 + [3], []),
        ([2] * 7 + [0, 2], [(0, 2.0, "low")]),
        ([1] + [0] * 7 + [1], [(0, pytest.approx(1 / 7), "low"), (1, 0.0, "high")]),
    ],
    ids=["exactly half is normal", "a silent day", "rows after a silent week"],
)
def test_volume_anomaly_boundary_conditions(spark, volumes, expected):
    infos = [
        make_info_row(1, f"2023-01-{day_of_month:02}", "a")
        for day_of_month, row_count in enumerate(volumes, 1)
        for _ in range(row_count)
    ]
    anomalies = monitoring.volume_anomalies(
        make_change_logs(spark, infos=infos)
    ).orderBy(INGESTED_ON)
    assert (
        collect_tuples(anomalies.select("row_count", "baseline", "direction"))
        == expected
    )


def test_log_compaction_preserves_snapshots_from_horizon_onward(spark, odd_tables):
    logs = ChangeLogs.in_folder(spark, odd_tables)
    horizon = day("2023-01-01")
    compacted = ChangeLogs(
        *(
            compact_log(log, [table.key], F.col(INGESTED_ON) < horizon)
            for table, log in logs
        )
    )
    for as_of_date in (day("2022-12-31"), day("2023-03-31")):
        assert collect_multiset(
            gmv.snapshot_as_of(compacted, as_of_date)
        ) == collect_multiset(gmv.snapshot_as_of(logs, as_of_date))


def test_bridge_balances_and_reconciles_with_monthly_bookings(spark, odd_tables):
    logs = ChangeLogs.in_folder(spark, odd_tables)
    close_date = day("2023-03-31")
    bridge_rows = bridge(logs, close_date).collect()
    for row in bridge_rows:
        net_moved = row.moved_in - row.moved_out
        assert (
            row.gmv_now
            == row.gmv_then + row.added - row.removed + net_moved + row.repriced
        )
    later_bookings = (
        monthly_bookings(logs).filter(F.col("closed_on") > close_date).collect()
    )
    total_booked = sum(
        booking.own_month + booking.earlier_months + booking.unassigned
        for booking in later_bookings
    )
    assert total_booked == sum(row.gmv_now - row.gmv_then for row in bridge_rows)
