"""Tests for the command-line interface."""

from __future__ import annotations

import shutil

import pytest

from revledger.cli.arguments import main
from revledger.queries import gmv_sql, purchases_sql
from revledger.schemas import PURCHASE, SERIES
from revledger.streaming.lake import read_latest_states
from tests.compare import assert_matches_sql


def run_cli(command: str) -> None:
    main(command.split())


@pytest.fixture
def log_options(sample_tables) -> str:
    files = {
        "purchases": "purchase",
        "items": "product_item",
        "extra-info": "purchase_extra_info",
    }
    return " ".join(
        f"--{option} {sample_tables}/{name}.parquet" for option, name in files.items()
    )


def test_load_and_report(spark, sample_tables, log_options, tmp_path):
    run_cli(
        f"job load {log_options} --root {tmp_path} --run-time 2023-07-16T06:00 --versioning always"
    )
    run_cli(
        f"report current-daily --history {tmp_path}/history --save-to {tmp_path}/report"
    )
    report = spark.read.parquet(f"{tmp_path}/report").select(*SERIES.columns)
    assert_matches_sql(report, gmv_sql.DAILY_SERIES, sample_tables)


def test_stream_terminates_after_processing_available_data(
    spark, sample_tables, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{sample_tables}/purchase.parquet", tmp_path / "inbox" / "first.parquet"
    )
    run_cli(f"stream latest --changes {tmp_path}/inbox --root {tmp_path}/states")
    states = read_latest_states(spark, f"{tmp_path}/states", PURCHASE)
    assert_matches_sql(states, purchases_sql.LATEST_STATE, sample_tables)


@pytest.mark.usefixtures("spark")
def test_query_prints_results(sample_tables, capsys):
    run_cli(f"query report_executive_summary --data-dir {sample_tables}")
    assert "TOTAL GERAL" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_expect_none_fails_when_report_returns_rows(odd_tables, empty_tables):
    run_cli(
        f"report duplicate-current --history {empty_tables}/gmv_history.parquet --expect-none"
    )
    with pytest.raises(SystemExit, match="has found rows"):
        run_cli(
            f"report duplicate-current --history {odd_tables}/gmv_history.parquet --expect-none"
        )


@pytest.mark.parametrize("kind", ["job", "stream", "report", "query"])
def test_help_lists_commands(kind, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run_cli(f"{kind} --help")
    assert exc_info.value.code == 0 and "COMMAND" in capsys.readouterr().out


def test_reports_missing_required_option(log_options, capsys):
    with pytest.raises(SystemExit):
        run_cli(f"job daily {log_options}")
    assert "--output" in capsys.readouterr().err
