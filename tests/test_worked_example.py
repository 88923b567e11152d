"""End-to-end tests against a hand-calculated example of three purchases over six months.

One purchase stays unpaid, and another changes item, date and subsidiary.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from revledger.operators import scd2
from revledger.plans import rankings, reports
from revledger.plans.purchases import consolidate_purchases
from revledger.plans.replay import replay_snapshots, replay_versions
from revledger.schemas import SERIES
from revledger.session import checkpointed
from tests.compare import collect_multiset, collect_tuples
from tests.made_up import (
    parse_timestamp,
    day,
    make_info_row,
    item,
    make_change_logs,
    purchase,
)

RUN_DAYS = [
    day(f"2023-{month_day}")
    for month_day in "01-20 01-23 01-25 01-26 02-05 02-26 02-28 03-12 07-15".split()
]
FEBRUARY = day("2023-02-01"), day("2023-02-28")


@pytest.fixture(scope="module")
def logs(spark):
    return make_change_logs(
        spark,
        [
            purchase(
                55, "2023-01-20 22:00", 5, "2023-01-20", "2023-01-20", producer=852852
            ),
            purchase(
                56, "2023-01-26 00:01", 746520, "2023-01-25", None, producer=963963
            ),
            purchase(
                69, "2023-02-05 10:00", 5, "2023-01-20", "2023-01-20", producer=852852
            ),
            purchase(
                69, "2023-02-26 03:00", 18, "2023-02-26", "2023-02-28", producer=96967
            ),
            purchase(
                55, "2023-07-15 09:00", 5, "2023-01-20", "2023-03-01", producer=852852
            ),
        ],
        [
            item(5, "2023-01-20 21:00", "150.00", product=101),
            item(746520, "2023-01-25 20:00", "200.00", product=102),
            item(18, "2023-02-26 02:00", "350.00", product=103),
        ],
        [
            make_info_row(55, "2023-01-23 00:05", "nacional"),
            make_info_row(56, "2023-01-25 23:59", "internacional"),
            make_info_row(69, "2023-02-28 01:10", "nacional"),
            make_info_row(69, "2023-03-12 07:00", "internacional"),
        ],
    )


@pytest.fixture(scope="module")
def history(logs):
    return checkpointed(
        scd2.intervals_to_history(replay_versions(logs, RUN_DAYS), SERIES)
    )


def test_consolidation_keeps_the_unpaid_purchase(logs):
    assert sorted(collect_tuples(consolidate_purchases(logs))) == [
        (55, day("2023-01-20"), day("2023-03-01"), Decimal(150), "nacional"),
        (56, day("2023-01-25"), None, Decimal(200), "internacional"),
        (69, day("2023-02-26"), day("2023-02-28"), Decimal(350), "internacional"),
    ]


def test_each_restatement_creates_scd2_version(history):
    versions = history.orderBy("valid_from").select(
        *SERIES.keys, "gmv_accumulated", "valid_from", "valid_to"
    )
    assert collect_tuples(versions) == [
        (day("2023-01-20"), "nao_informado", 150, day("2023-01-20"), day("2023-01-23")),
        (day("2023-01-20"), "nacional", 150, day("2023-01-23"), None),
        (day("2023-01-20"), "nao_informado", 150, day("2023-02-05"), day("2023-02-26")),
        (day("2023-02-26"), "nao_informado", 350, day("2023-02-26"), day("2023-02-28")),
        (day("2023-02-26"), "nacional", 500, day("2023-02-28"), day("2023-03-12")),
        (day("2023-02-26"), "internacional", 350, day("2023-03-12"), None),
    ]


def test_snapshot_intervals_match_history_unless_versioning_every_run(logs, history):
    snapshots = checkpointed(replay_snapshots(logs, RUN_DAYS))
    on_change_intervals = scd2.snapshots_to_intervals(snapshots, RUN_DAYS, SERIES)
    assert collect_multiset(on_change_intervals) == collect_multiset(
        history.select(*on_change_intervals.columns)
    )
    assert (
        scd2.snapshots_to_intervals(
            snapshots, RUN_DAYS, SERIES, scd2.Versioning.ALWAYS
        ).count()
        == 14
    )


def test_period_as_of_treats_valid_to_as_exclusive(history):
    as_of_df = reports.period_as_of(history, *FEBRUARY, day("2023-02-28"))
    assert collect_tuples(as_of_df.select("subsidiary")) == [("nacional",)]


def test_compare_views_shows_subsidiary_change(history):
    assert collect_tuples(
        reports.compare_views(history, *FEBRUARY, day("2023-03-01"))
    ) == [
        (day("2023-02-26"), "internacional", None, 350, 350),
        (day("2023-02-26"), "nacional", 350, None, -350),
    ]


def test_summary_ends_with_grand_total(history):
    assert collect_tuples(reports.executive_summary(history)) == [
        ("POR SUBSIDIÁRIA", "internacional", 350, 1, 1),
        ("POR SUBSIDIÁRIA", "nacional", 150, 1, 1),
        ("TOTAL GERAL", None, 500, 2, 2),
    ]


def test_rankings_count_each_purchase_once(logs):
    assert collect_tuples(rankings.top_producers(logs, 2023)) == [
        (96967, 350),
        (852852, 150),
    ]
    assert collect_tuples(rankings.top_products(logs)) == [
        (96967, 103, 350),
        (852852, 101, 150),
        (963963, 102, 200),
    ]
