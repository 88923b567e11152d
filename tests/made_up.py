"""Synthetic test data with frequent nulls, ties, duplicates, boundary dates and hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from revledger.operators import skew
from revledger.schemas import (
    CHANGE_LOGS,
    EXTRA_INFO,
    HISTORY,
    LANDING,
    PRODUCT_ITEM,
    PURCHASE,
    RUN_ATTEMPTS,
    SNAPSHOT,
    Table,
)
from revledger.sources.tables import ChangeLogs

TABLES = (*CHANGE_LOGS, LANDING, HISTORY, SNAPSHOT, RUN_ATTEMPTS)

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat

# Dates on both sides of every cutoff used by the predefined queries, plus a DST transition date.
_EDGE_DAYS = [
    day(text)
    for text in (
        "2020-12-31 2021-01-01 2021-12-31 2022-01-01 2022-12-31 2023-01-01 2023-01-20 2023-01-31 2023-02-01 "
        "2023-03-12 2023-03-31 2023-04-01 2023-04-16 2023-04-17 2023-06-30 2023-07-01 2023-07-15 2023-07-16"
    ).split()
]
# The last two values sort differently by UTF-8 bytes than by UTF-16 code units.
_SUBSIDIARIES = [
    "nacional",
    "nacional",
    "nacional ",
    "Nacional",
    "",
    "nao_informado",
    "～",
    "\U0001f30e",
]
_PRICES = [
    None,
    *map(Decimal, ["0.00", "10.00", "-10.00", "0.01", "150.25", "9999999999999999.99"]),
]


def force_hot_key_detection(monkeypatch: pytest.MonkeyPatch) -> None:
    """Enable hot key detection regardless of input size."""
    monkeypatch.setattr(skew, "broadcast_threshold", lambda _: -1)


def make_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row)) for row in rows], to_arrow_schema(table.schema)
    )


def make_df(spark: SparkSession, table: Table, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_change_logs(
    spark: SparkSession, purchases=(), items=(), infos=()
) -> ChangeLogs:
    return ChangeLogs(
        *(
            make_df(spark, table, rows)
            for table, rows in zip(CHANGE_LOGS, (purchases, items, infos))
        )
    )


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def purchase(
    purchase_id,
    changed_at,
    item=1,
    ordered="2023-01-20",
    released="2023-01-20",
    producer=1,
    buyer=1,
    filed=None,
):
    dates = [text and day(text) for text in (ordered, released)]
    return (
        purchase_id,
        buyer,
        item,
        *dates,
        producer,
        None,
        None,
        *_parse_change_times(changed_at, filed),
    )


def item(item_id, changed_at, value, product=1, filed=None):
    return (
        item_id,
        product,
        1,
        value and Decimal(value),
        *_parse_change_times(changed_at, filed),
    )


def make_info_row(purchase_id, changed_at, subsidiary, filed=None):
    return (purchase_id, subsidiary, *_parse_change_times(changed_at, filed))


def make_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        **make_edge_case_logs(rng),
        **make_edge_case_history(rng),
        RUN_ATTEMPTS.name: _make_run_attempts(rng),
    }


def make_edge_case_logs(rng: Random, size: int = 300) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_skewed_key(upper_bound: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(-1, upper_bound)

    def make_change_times() -> tuple[datetime, date]:
        change_date = choice(_EDGE_DAYS)
        time_of_day = choice([time(0), time(2, 30), time(23, 59, 59)])
        return datetime.combine(change_date, time_of_day), choice(
            [change_date, change_date, choice(_EDGE_DAYS)]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def make_purchase_row() -> tuple:
        item_id = choice([None, *[make_skewed_key(size // 10)] * 6])
        dates = choice([None, *_EDGE_DAYS]), choice([None] * 6 + _EDGE_DAYS)
        other_fields = (
            choice([None, make_skewed_key(80), make_skewed_key(80)]),
            choice(_PRICES),
            choice([None, "", "paga", "PAGA", "em_análise"]),
        )
        return (
            make_skewed_key(size // 3),
            choice([None, 1, 2, 3]),
            item_id,
            *dates,
            *other_fields,
            *make_change_times(),
        )

    def make_item_row() -> tuple:
        return (
            make_skewed_key(size // 8),
            choice([None, 1, 2, 3]),
            choice([None, 0, 2]),
            choice(_PRICES),
            *make_change_times(),
        )

    infos = [
        (
            make_skewed_key(size // 2),
            choice([None, *_SUBSIDIARIES]),
            *make_change_times(),
        )
        for _ in range(size)
    ]
    return {
        PURCHASE.name: add_duplicates([make_purchase_row() for _ in range(size)]),
        PRODUCT_ITEM.name: add_duplicates([make_item_row() for _ in range(size // 3)]),
        EXTRA_INFO.name: add_duplicates(infos),
    }


def make_edge_case_history(rng: Random, size: int = 200) -> dict[str, list[tuple]]:
    """Generate a heavily corrupted history table and twelve later snapshots where keys disappear and reappear."""
    choice = rng.choice
    keys = [
        (reference_date, subsidiary)
        for reference_date in (None, *_EDGE_DAYS[4:9])
        for subsidiary in dict.fromkeys(_SUBSIDIARIES)
    ]
    load_dates = _EDGE_DAYS[7:12]

    def make_measures() -> tuple:
        return choice(_PRICES[:4]), choice(_PRICES[:2]), choice([1, 1, 2])

    def make_version() -> tuple:
        key = (day("2023-01-20"), "nacional") if rng.random() < 1 / 3 else choice(keys)
        load_date = choice(load_dates)
        valid_to = choice([None, None, *load_dates])
        valid_from = choice([load_date, load_date, choice(load_dates)])
        is_current = (valid_to is None) != (rng.random() < 0.1)
        audit_timestamps = [
            datetime.combine(load_date, time(choice([6, 7]))) for _ in range(2)
        ]
        return (
            f"{key[0]}_{key[1]}_{load_date}",
            *key,
            *make_measures(),
            load_date,
            valid_from,
            valid_to,
            is_current,
            *audit_timestamps,
        )

    versions = [make_version() for _ in range(size)]
    measures_by_key = {key: make_measures() for key in keys}
    snapshots = []
    for day_of_month in (1, 2, 3, 5, 6, 7, 10, 11, 12, 13, 14, 15):
        measures_by_key.update({key: make_measures() for key in rng.sample(keys, 6)})
        snapshots += [
            (date(2023, 7, day_of_month), *key, *measures_by_key[key])
            for key in keys
            if rng.random() < 0.85
        ]
    return {HISTORY.name: versions + versions[:20], SNAPSHOT.name: snapshots}


def _make_run_attempts(rng: Random) -> list[tuple]:
    def make_attempt(attempt_id: int, load_date: date, succeeded: bool) -> tuple:
        started_at = datetime.combine(load_date, time(6)) + timedelta(
            days=1, seconds=rng.random() * 900
        )
        finished_at = rng.choice(
            [None, *[started_at + timedelta(seconds=rng.random() * 900)] * 4]
        )
        return (attempt_id, load_date, 1, started_at, finished_at, succeeded, None)

    calendar = [day("2022-12-31") + timedelta(days=offset) for offset in range(198)]
    missed_dates = {*_EDGE_DAYS[5:7], *_EDGE_DAYS[10:12], _EDGE_DAYS[16]}
    outcomes = [
        (load_date, True) for load_date in calendar if load_date not in missed_dates
    ]
    outcomes += [(load_date, False) for load_date in _EDGE_DAYS[6:]] + rng.sample(
        outcomes, 5
    )
    return [
        make_attempt(attempt_id, *outcome)
        for attempt_id, outcome in enumerate(outcomes)
    ]


def _parse_change_times(changed_at: str, filed: str | None) -> tuple[datetime, date]:
    return parse_timestamp(changed_at), (
        day(filed) if filed else parse_timestamp(changed_at).date()
    )
