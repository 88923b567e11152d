"""Tests for sketches against their error bounds and models against brute-force results or held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random
from statistics import fmean

import numpy as np
import pytest

from revledger.plans import trends
from revledger.plans.propensity import predict_release_probabilities
from revledger.queries import common_sql, estimates
from revledger.schemas import DAILY_SERIES, PURCHASE
from tests import by_hand
from tests.compare import collect_multiset, collect_tuples, fetch_sql_rows
from tests.made_up import day, make_df, purchase

TODAY = day("2023-07-15")
LATEST_SERIES_SQL = "SELECT * EXCLUDE (snapshot_date) FROM gmv_snapshot WHERE snapshot_date = DATE '2023-07-15'"

parametrize_all_tables = pytest.mark.parametrize(
    "tables", ["larger_tables", "odd_tables", "empty_tables"], indirect=True
)


@pytest.fixture
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def make_series(**amounts: list) -> list[tuple]:
    """Build a daily series per subsidiary, assigning one amount per day backward from ``TODAY``."""
    return [
        (
            TODAY - timedelta(days=days_ago),
            subsidiary,
            None if amount is None else Decimal(amount),
            None,
            1,
        )
        for subsidiary, daily_amounts in amounts.items()
        for days_ago, amount in enumerate(daily_amounts)
    ]


def reference_outliers(series: list[tuple]) -> Counter:
    removed = Counter()
    for subsidiary in {row[1] for row in series}:
        gmv_by_date = {
            reference_date: gmv
            for reference_date, row_subsidiary, gmv, *_ in series
            if row_subsidiary == subsidiary
            and reference_date is not None
            and gmv is not None
        }
        for iteration in range(1, len(gmv_by_date) + 1):
            mean = sum(map(Fraction, gmv_by_date.values())) / len(gmv_by_date)
            variance = sum(
                (Fraction(gmv) - mean) ** 2 for gmv in gmv_by_date.values()
            ) / len(gmv_by_date)
            outliers = [
                reference_date
                for reference_date, gmv in gmv_by_date.items()
                if (Fraction(gmv) - mean) ** 2 > 9 * variance
            ]
            if not outliers:
                break
            removed.update(
                (subsidiary, reference_date, gmv_by_date.pop(reference_date), iteration)
                for reference_date in outliers
            )
    return removed


def reference_forecast(series: list[tuple]) -> list[tuple]:
    def build_design_matrix(offsets: range) -> np.ndarray:
        return np.array(
            [
                [offset, *(offset % 7 == weekday for weekday in range(7))]
                for offset in offsets
            ],
            float,
        )

    sales = defaultdict(dict)
    for reference_date, subsidiary, gmv, *_ in series:
        if reference_date is not None and reference_date <= TODAY:
            sales[subsidiary][(reference_date - TODAY).days] = float(gmv or 0)
    rows = []
    for subsidiary, gmv_by_offset in sorted(sales.items()):
        train_offsets, forecast_offsets = range(min(gmv_by_offset), 1), range(1, 15)
        if len(train_offsets) >= 28:
            weights = np.linalg.lstsq(
                build_design_matrix(train_offsets),
                [gmv_by_offset.get(offset, 0) for offset in train_offsets],
            )[0]
            rows += [
                (
                    subsidiary,
                    TODAY + timedelta(days=offset),
                    pytest.approx(value, abs=1e-4),
                    len(train_offsets),
                )
                for offset, value in zip(
                    forecast_offsets, build_design_matrix(forecast_offsets) @ weights
                )
            ]
    return rows


@parametrize_all_tables
def test_distinct_buyers_are_within_five_percent(spark, tables):
    exact = fetch_sql_rows(
        tables,
        f"""
        SELECT CASE grouping(subsidiary, ym) WHEN 0 THEN 'month' WHEN 1 THEN 'subsidiary' ELSE 'total' END,
               ym, subsidiary, count(*), count(DISTINCT buyer_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS ym FROM {common_sql.sales_as_of()}) GROUP BY ROLLUP (subsidiary, ym)
        """,
    )
    actual = collect_tuples(estimates.approx_distinct_buyers(spark, tables))
    assert len(actual) == len(exact)
    assert {row[:4]: row[4] for row in actual} == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact
    }


@parametrize_all_tables
def test_lateness_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    lateness = "date_sub('second', order_date::TIMESTAMP, transaction_datetime)"
    statement = f"SELECT strftime(transaction_date, '%Y-%m'), list({lateness} ORDER BY {lateness}) FROM purchase"
    lateness_by_month = dict(
        fetch_sql_rows(tables, f"{statement} WHERE order_date IS NOT NULL GROUP BY 1")
    )
    actual = collect_tuples(estimates.approx_lateness_quantiles(spark, tables))
    assert sorted(row[:2] for row in actual) == sorted(
        (month, len(values)) for month, values in lateness_by_month.items()
    )
    for month, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(lateness_by_month[month], value) + 1
            max_rank = bisect_right(lateness_by_month[month], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@parametrize_all_tables
def test_outliers_match_exact_arithmetic_reference(spark, tables):
    assert collect_multiset(
        estimates.gmv_outlier_days(spark, tables)
    ) == reference_outliers(fetch_sql_rows(tables, LATEST_SERIES_SQL))


def test_outlier_detection_handles_threshold_iterative_removal_and_large_amounts(spark):
    large_amount = "99999999999999999999999999"
    series = make_series(
        exactly_three=["0.10"] * 9 + ["0.70"],
        just_beyond=["0.10"] * 10 + ["0.70", None],
        constant=["5.00"] * 30,
        cascade=["1.00"] * 40
        + [str(10**power) for power in range(2, 20, 2)]
        + [str(-(10**18))],
        huge=[f"{large_amount}.98"] * 10 + [f"{large_amount}.99"],
    )
    actual = collect_multiset(
        trends.find_outlier_days(make_df(spark, DAILY_SERIES, series))
    )
    assert actual == reference_outliers(series)
    assert Counter(subsidiary for subsidiary, *_ in actual) == {
        "just_beyond": 1,
        "cascade": 10,
        "huge": 1,
    }


@parametrize_all_tables
def test_forecast_matches_least_squares_fit(spark, tables):
    assert sorted(
        collect_tuples(estimates.gmv_forecast(spark, tables))
    ) == reference_forecast(fetch_sql_rows(tables, LATEST_SERIES_SQL))


def test_forecast_handles_all_partial_week_lengths(spark):
    rng = Random(0)
    amounts = {
        f"days_{n}": [rng.choice([None, rng.randrange(10**8)]) for _ in range(n)]
        for n in range(27, 36)
    }
    series = make_series(**amounts) + [
        (reference_date, "days_30", Decimal(5), None, 1)
        for reference_date in (None, day("2023-07-16"))
    ]
    assert sorted(
        collect_tuples(trends.forecast_gmv(make_df(spark, DAILY_SERIES, series), TODAY))
    ) == reference_forecast(series)


def test_release_model_outperforms_per_status_baseline_on_held_out_purchases(
    spark, larger_tables
):
    log = sorted(
        fetch_sql_rows(larger_tables, "FROM purchase"),
        key=lambda row: by_hand.nulls_lowest((row[-2], *row)),
    )
    paid_ids = {row[0] for row in log if row[4]}
    initially_unpaid = [
        row for row in {row[0]: row for row in reversed(log)}.values() if not row[4]
    ]
    outcomes_by_status = defaultdict(list)
    held_out = {}
    for key, *_, status, _, ingestion_date in initially_unpaid:
        if ingestion_date < day("2023-01-01"):
            outcomes_by_status[status].append(key in paid_ids)
        else:
            held_out[key] = status
    rate_by_status = {
        status: fmean(outcomes) for status, outcomes in outcomes_by_status.items()
    }
    overall_rate = fmean(
        outcome for outcomes in outcomes_by_status.values() for outcome in outcomes
    )
    baseline_brier_score = fmean(
        (rate_by_status.get(status, overall_rate) - (key in paid_ids)) ** 2
        for key, status in held_out.items()
    )

    predictions = collect_tuples(estimates.release_propensity(spark, larger_tables))
    assert sorted(row[:2] for row in predictions) == sorted(
        (key, key in paid_ids) for key in held_out
    )
    assert all(0 < probability < 1 for *_, probability in predictions)
    assert (
        fmean((probability - released) ** 2 for _, released, probability in predictions)
        < baseline_brier_score
    )


def test_release_model_without_training_data_does_not_leak_labels(spark):
    log = [
        purchase(1, "2023-02-02"),
        *(purchase(key, "2023-02-01", released=None) for key in (1, 2)),
    ]
    predictions = predict_release_probabilities(
        make_df(spark, PURCHASE, log), day("2023-01-01")
    )
    assert sorted(collect_tuples(predictions)) == [(1, True, 0.5), (2, False, 0.5)]
