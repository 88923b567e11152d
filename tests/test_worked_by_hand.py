"""Check each analysis against hand-calculated results for six synthetic purchases.

purchase  ordered  scenario
1         10 Jan   unchanged, but its item is repriced from 100 to 110 on 9 Feb
2         10 Jan   value 50; its release is reversed on 9 Feb
3         20 Jan   value 30; not released until 9 Feb
4         20 Jan   value 50; its subsidiary record arrives late, on 9 Feb
5         30 Jan   its item record never arrives
6          9 Feb   value 30
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from revledger.plans import (
    bookings,
    gmv,
    monitoring,
    quality,
    reports,
    restatements,
    trends,
)
from revledger.schemas import DAILY_SERIES, RUN_ATTEMPTS
from tests.compare import collect_multiset
from tests.made_up import (
    parse_timestamp,
    day,
    make_df,
    make_info_row,
    item,
    make_change_logs,
    purchase,
)

JAN_10 = "2023-01-10"
JAN_20 = "2023-01-20"
JAN_30 = "2023-01-30"
CLOSE = "2023-01-31"
FEB_9 = "2023-02-09"
HOME = "nacional"
ABROAD = "internacional"
UNKNOWN = "nao_informado"


@pytest.fixture(scope="module")
def logs(spark):
    purchases = [
        purchase(1, JAN_10, item=1, ordered=JAN_10),
        purchase(2, JAN_10, item=2, ordered=JAN_10),
        purchase(2, FEB_9, item=2, ordered=JAN_10, released=None),
        purchase(3, JAN_20, item=3, ordered=JAN_20, released=None),
        purchase(3, FEB_9, item=3, ordered=JAN_20),
        purchase(4, JAN_20, item=2, ordered=JAN_20),
        purchase(5, JAN_30, item=9, ordered=JAN_30),
        purchase(6, FEB_9, item=3, ordered=FEB_9),
    ]
    items = [
        item(1, JAN_10, "100"),
        item(1, FEB_9, "110"),
        item(2, JAN_10, "50"),
        item(3, JAN_10, "30"),
    ]
    info_rows = [
        *(make_info_row(key, JAN_10, HOME) for key in (1, 2, 3, 5, 6)),
        make_info_row(4, FEB_9, ABROAD),
    ]
    return make_change_logs(spark, purchases, items, info_rows)


def test_matched_gmv_excludes_purchase_without_item(logs):
    expected = [
        (day(JAN_10), HOME, 110),
        (day(JAN_20), HOME, 30),
        (day(JAN_20), ABROAD, 50),
        (day(FEB_9), HOME, 30),
    ]
    assert collect_multiset(gmv.matched_gmv(logs)) == Counter(expected)


def test_restated_days(logs):
    assert collect_multiset(restatements.restated_days(logs, day(CLOSE))) == Counter(
        [
            (day(JAN_10), HOME, 150, 110, 2, 1, -40),
            (day(JAN_20), HOME, None, 30, 0, 1, 30),
            (day(JAN_20), UNKNOWN, 50, None, 1, 0, -50),
            (day(JAN_20), ABROAD, None, 50, 0, 1, 50),
        ]
    )


def test_restatement_causes(logs):
    causes_df = restatements.causes(logs, day(CLOSE)).select(
        "purchase_id", "cause", "value_then", "value_now"
    )
    assert collect_multiset(causes_df) == Counter(
        [
            (1, "value_changed", 100, 110),
            (2, "reversed", 50, None),
            (3, "released", None, 30),
            (4, "subsidiary_changed", 50, 50),
            (6, "arrived", None, 30),
        ]
    )


def test_pending_arrivals(logs):
    expected = [(4, "purchase_extra_info", True, 11), (5, "product_item", True, 1)]
    assert collect_multiset(quality.pending_arrivals(logs, day(CLOSE))) == Counter(
        expected
    )


def test_settlement_curve(logs):
    # Day 0: 100 + 50 + 50 + 30. Day 20: +30 (late release). Day 30: +10 (repricing) and -50 (reversal).
    expected = [(0, 230, 230, 230 / 220), (20, 30, 260, 260 / 220), (30, -40, 220, 1.0)]
    assert collect_multiset(bookings.settlement_curve(logs)) == Counter(expected)


def test_late_data_estimate(logs):
    # Two of the three settled purchases (1, 3 and 4) were known to be released on their order date.
    estimate_df = trends.late_data_estimate(logs, day(FEB_9), settled_after=15)
    assert collect_multiset(estimate_df) == Counter(
        [(day(FEB_9), 30, 2 / 3, 45.0), (day(JAN_30), 0, 2 / 3, 0.0)]
    )


def test_rank_shift_when_repricing_changes_top_producer(spark):
    purchases = [purchase(key, JAN_20, item=key, producer=key) for key in (1, 2, 3)]
    items = [
        item(1, JAN_20, "30"),
        item(2, JAN_20, "20"),
        item(3, JAN_20, "10"),
        item(2, "2024-01-01", "40"),
    ]
    shift_df = restatements.rank_shift(
        make_change_logs(spark, purchases, items), 2023, n=1
    )
    assert collect_multiset(shift_df) == Counter(
        [(1, 1, None, 30, 30), (2, None, 1, 20, 40)]
    )


def test_run_health_reports_failed_and_skipped_days(spark, logs):
    attempts = [
        (
            1,
            day("2023-01-19"),
            1,
            parse_timestamp("2023-01-20 06:00"),
            parse_timestamp("2023-01-20 06:10"),
            True,
            None,
        ),
        (2, day(JAN_20), 1, parse_timestamp("2023-01-21 06:00"), None, False, None),
        (
            3,
            day("2023-01-22"),
            1,
            parse_timestamp("2023-01-23 06:00"),
            parse_timestamp("2023-01-23 06:01"),
            False,
            None,
        ),
        (
            4,
            day("2023-01-22"),
            2,
            parse_timestamp("2023-01-23 06:05"),
            parse_timestamp("2023-01-23 06:20"),
            True,
            None,
        ),
    ]
    health_df = monitoring.run_health(
        make_df(spark, RUN_ATTEMPTS, attempts),
        logs,
        day("2023-01-19"),
        day("2023-01-22"),
    )
    assert collect_multiset(health_df) == Counter(
        [
            (day("2023-01-19"), 1, 0, True, 0, 600, 10),
            (day(JAN_20), 1, 1, False, 1, None, None),
            (day("2023-01-21"), 0, 0, False, 2, None, None),
            (day("2023-01-22"), 2, 1, True, 0, 1200, 2),
        ]
    )


def test_merge_preview(spark):
    def make_series_df(*daily_amounts):
        return make_df(
            spark,
            DAILY_SERIES,
            [
                (day(date), HOME, Decimal(amount), None, 1)
                for date, amount in daily_amounts
            ],
        )

    history_df = make_series_df((JAN_10, 1), (JAN_20, 2), (JAN_30, 4)).selectExpr(
        "*", "true AS is_current"
    )
    snapshot_df = make_series_df((JAN_10, 1), (JAN_20, 8), (CLOSE, 16), (FEB_9, 32))
    assert collect_multiset(reports.preview_merge(history_df, snapshot_df)) == Counter(
        [(HOME, 2, 1, 1, 1, 7, 57)]
    )


def test_reconciliation_reads_logs_as_of_latest_snapshot(spark, logs):
    stored_rows = [
        (day(JAN_10), HOME, Decimal(150), Decimal("150.01"), 2),
        (day(JAN_30), HOME, None, Decimal(150), 1),
        (day(FEB_9), HOME, Decimal(30), Decimal(180), 1),
    ]
    duplicates = [(day(JAN_20), UNKNOWN, Decimal(50), Decimal(50), 1)] * 2
    expected = [
        (day(JAN_10), 1, 150, "different"),
        (day(JAN_30), 1, None, "equal"),
        (day(FEB_9), 1, 30, "unexpected"),
    ]
    for rows, expected_jan_20 in (
        (stored_rows, (0, None, "missing")),
        (stored_rows + duplicates, (2, 100, "duplicated")),
    ):
        history_df = make_df(spark, DAILY_SERIES, rows).selectExpr(
            "*", "true is_current", f"DATE '{CLOSE}' snapshot_date"
        )
        result_df = quality.reconciliation(history_df, logs).select(
            "reference_date", "current_rows", "stored_daily", "status"
        )
        assert collect_multiset(result_df) == Counter(
            [*expected, (day(JAN_20), *expected_jan_20)]
        )


def test_detects_subsidiary_spellings_differing_in_whitespace_case_or_accents(spark):
    variants = ["são  paulo", "são paulo\t", "são paulo", " SAO PAULO", "sãopaulo"]
    names = ["são paulo", "são paulo", "são pedro", *variants]
    logs = make_change_logs(
        spark,
        infos=[make_info_row(key, JAN_10, name) for key, name in enumerate(names)],
    )
    assert collect_multiset(quality.misspelt_subsidiaries(logs)) == Counter(
        (name, "são paulo", 1) for name in variants
    )
