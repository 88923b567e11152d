"""Tests for the output of change log batch jobs after retries, interruptions or invalid input."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from revledger.functions.dates import run_time_for
from revledger.jobs import measured
from revledger.jobs.measured import run_daily_measured, stage_metrics
from revledger.jobs.recovery import backfill
from revledger.plans.replay import replay_versions
from revledger.schemas import SERIES
from revledger.session import checkpointed
from revledger.sources.snapshots import SnapshotTable
from tests import by_hand
from tests.compare import collect_multiset
from tests.made_up import day, item, make_change_logs, make_edge_case_logs, purchase
from tests.stops import stopped_at

FIRST = day("2023-03-31")
SECOND = day("2023-07-15")


@pytest.fixture(scope="module")
def rows():
    return list(make_edge_case_logs(Random(3)).values())


@pytest.fixture(scope="module")
def logs(spark, rows):
    return make_change_logs(spark, *rows)


def expected_series_as_of(rows, as_of_date) -> Counter:
    return by_hand.compute_series(
        *([row for row in log if row[-1] <= as_of_date] for log in rows)
    )


def test_measured_run_records_stage_metrics_and_alerts_on_missed_deadline(
    spark, rows, logs, tmp_path
):
    output_path = str(tmp_path / "snapshots")
    metrics_path = str(tmp_path / "metrics")
    alerts = []
    run_daily_measured(
        logs,
        output_path,
        run_time_for(SECOND),
        metrics_path,
        timedelta(milliseconds=1),
        alerts.append,
    )

    rows = [[row for row in log if row[-1] <= SECOND] for log in rows]
    series = by_hand.compute_series(*rows)
    assert (
        collect_multiset(
            SnapshotTable(spark, output_path).read().select(*SERIES.columns)
        )
        == series
    )
    input_count = sum(map(len, rows))
    deduplicated_counts = [len(by_hand.get_latest_records(log)) for log in rows]
    sales_count = sum(count for *_, count in series)
    stages = stage_metrics(spark, metrics_path).read().orderBy("stage_number").collect()
    assert [(stage.stage, stage.rows_in, stage.rows_out) for stage in stages] == [
        ("read", input_count, input_count),
        ("deduplicate", input_count, sum(deduplicated_counts)),
        ("consolidate", sum(deduplicated_counts), sales_count),
        ("aggregate", sales_count, len(series)),
        ("stamp_and_check", len(series), len(series)),
        ("write", len(series), len(series)),
    ]
    assert all(
        stage.succeeded and stage.deadline_missed and stage.seconds > 0
        for stage in stages
    )
    assert len(alerts) == 1


def test_measured_run_checkpoints_only_the_series(spark, logs, tmp_path, monkeypatch):
    checkpointed_columns = []
    monkeypatch.setattr(
        measured,
        "checkpointed",
        lambda rows: checkpointed_columns.append(rows.columns) or checkpointed(rows),
    )
    for run_index, input_logs in enumerate(
        [logs, replace(logs, purchase=logs.purchase.limit(0))]
    ):
        output_path = str(tmp_path / "snapshots")
        metrics_path = str(tmp_path / f"metrics-{run_index}")
        run_daily_measured(
            input_logs,
            output_path,
            run_time_for(SECOND),
            metrics_path,
            timedelta(hours=1),
        )
        rows_written = (
            stage_metrics(spark, metrics_path)
            .read()
            .filter("stage = 'write'")
            .first()
            .rows_out
        )
        assert rows_written == SnapshotTable(spark, output_path).read().count()
    assert checkpointed_columns == [list(SERIES.columns)] * 2


def test_measured_run_records_failed_stage(spark, logs, tmp_path):
    output_path = str(tmp_path / "snapshots")
    metrics_path = str(tmp_path / "metrics")
    alerts = []
    with stopped_at(SnapshotTable, "save"):
        run_daily_measured(
            logs,
            output_path,
            run_time_for(SECOND),
            metrics_path,
            timedelta(hours=1),
            alerts.append,
        )
    stages = stage_metrics(spark, metrics_path).read().collect()
    assert [stage.stage for stage in stages if not stage.succeeded] == ["write"]
    assert not alerts and not any(stage.deadline_missed for stage in stages)
