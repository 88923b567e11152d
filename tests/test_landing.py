"""Tests for validating and ingesting landing lines. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import time
from collections import Counter
from random import Random

import pytest

from revledger.jobs.ingest import IngestedLogs
from revledger.plans.landing import LOG_FIELDS, schema_drift, validate_lines
from revledger.queries.landing import (
    cdc_ingest,
    gmv_job_from_landing,
    landing_schema_drift,
)
from revledger.schemas import CHANGE_LOGS, LANDING
from revledger.sources.appended import AppendOnlyTable
from tests import by_hand
from tests.compare import collect_multiset, collect_tuples, fetch_sql_rows
from tests.made_up import parse_timestamp, make_df
from tests.stops import stopped_at

TIME_FIELDS_JSON = (
    '"transaction_datetime":"2023-07-16 10:00:00","transaction_date":"2023-07-16"'
)
LONG_TEXT = r"a \" 1, " * 30_000

NUMBER_CASES = """
    0 -0 7 -7 "7" "007" "+7" 007 7.0 7. .5 1e2 1E-2 1.5 1.50 1.500 "1,50" "1.5" -0.01 --1 0x10 "٣" NaN Infinity
    2147483647 2147483648 -2147483648 9223372036854775807 9223372036854775808 -9223372036854775808
    9999999999999999.99 10000000000000000.00 "00000000000000000000000000000000000000001.5"
""".split()
DATE_CASES = '"2024-02-29" "2023-02-29" "2023-7-1" "2023-13-01" "0000-01-01" "0001-01-01" "9999-12-31" 20230716'.split()
TIME_SUFFIXES = (
    " 02:30:00",
    " 23:59:60",
    " 24:00:00",
    " 10:60:00",
    "T10:00:00",
    " 10:00",
    " 10:00:00Z",
    " 10:00:00.5",
)
TIMESTAMP_CASES = [f'"2023-03-12{suffix}"' for suffix in TIME_SUFFIXES]
OTHER_VALUE_CASES = [
    *(
        "null",
        "true",
        '""',
        '" 7"',
        '"7 "',
        r'"7\n"',
        '"null"',
        "'a'",
        '"a\tb"',
        r'"\x"',
        '"{ 1.50 }"',
        '"[1"',
    ),
    *(
        r'"a\"b\\"',
        r'"\u00e9\ud83c\udf0e 1.50,"',
        "[]",
        "{}",
        '[1.50, "a]",\n{"b": 1e2}]',
        r'{ "a" : "\u00e9\"" }',
    ),
]
PAYLOAD_CASES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '""',
        '"text"',
        "plain text",
        "[]",
        "{}",
        " { } ",
        "{",
        "}",
        '{"a":1,}',
        "{a:1}",
    ),
    *(
        '{"a":1}{"a":1}',
        '{"a":1},{"a":1}',
        '{"a":1} x',
        '{"a":1}]}',
        '{"a":1},',
        '\ufeff{"a":1}',
        '{"a":1}//',
    ),
    '{"a":1},{"_seal":"0"}]}',
]


def make_edge_case_lines() -> list[tuple[str, str | None]]:
    """Build lines with every edge-case value in every column, including as the last value of a duplicate JSON key."""
    lines = [
        (log_name, payload)
        for payload in PAYLOAD_CASES
        for log_name in ("purchase", "Purchase")
    ]
    for log in CHANGE_LOGS:
        body = f'"{log.key}":1,{TIME_FIELDS_JSON}'
        values = NUMBER_CASES + DATE_CASES + TIMESTAMP_CASES + OTHER_VALUE_CASES
        lines += [
            (log.name, f'{{{body},"{field.name}": {value} }}')
            for field in LOG_FIELDS
            for value in values
        ]
        lines += [
            (log.name, f"[{{{body}}}]"),
            (log.name, f"\r\n\t {{{body}}} \n"),
            (log.name, f'{{"{log.key.upper()}":1,{TIME_FIELDS_JSON}}}'),
            (log.name, f'{{"inner":{{{body}}}}}'),
            (
                log.name,
                f'{{{body},"error":1,"values":2,"_seal":3,"note":"{LONG_TEXT}"}}',
            ),
        ]
    return lines


def make_fuzzed_lines(count: int) -> list[tuple[str, str]]:
    """Fuzz valid lines by randomly deleting, replacing or inserting a few characters."""
    rng = Random(0)
    valid_lines = [
        (
            "product_item",
            f'{{"prod_item_id":12,"item_quantity":"3","purchase_value":10.50,{TIME_FIELDS_JSON}}}',
        ),
        (
            "purchase_extra_info",
            f'{{"purchase_id":12,"subsidiary":{{"a":[1.50,"b\\"c",-2e3]}},{TIME_FIELDS_JSON}}}',
        ),
    ]

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(["", *'{}[]",:\\ .-e01'])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    return [
        (log_name, mutate(payload))
        for log_name, payload in rng.choices(valid_lines, k=count)
    ]


def make_landing_df(spark, lines):
    received_times = [
        parse_timestamp("2023-07-31 23:59:59"),
        parse_timestamp("2023-08-01 00:00"),
    ]
    return make_df(
        spark,
        LANDING,
        [
            (line_id, log_name, received_times[line_id % 2], payload)
            for line_id, (log_name, payload) in enumerate(lines)
        ],
    )


def collect_parse_results(lines_df) -> list[tuple[str, dict]]:
    def get_non_null_fields(row) -> dict:
        return {
            field.name: row[field.name]
            for field in LOG_FIELDS
            if row[field.name] is not None
        }

    return [
        (row["verdict"], get_non_null_fields(row))
        for row in lines_df.toArrow().sort_by("line_id").to_pylist()
    ]


@pytest.fixture(scope="module")
def lines():
    return make_edge_case_lines() + make_fuzzed_lines(5000)


def test_validation_results_match_strict_parser(spark, lines, tmp_path):
    ingested = IngestedLogs(spark, str(tmp_path))
    ingested.ingest(make_landing_df(spark, lines))
    results = collect_parse_results(ingested.lines())
    assert [
        (line, actual)
        for line, actual in zip(lines, results, strict=True)
        if actual != by_hand.parse_line(*line)
    ] == []
    rejected = Counter(
        line for line, (verdict, _) in zip(lines, results) if verdict != "accepted"
    )
    assert (
        collect_multiset(ingested.quarantine().select("log_name", "payload"))
        == rejected
    )


def test_schema_drift_counts_each_field_once_per_well_formed_line(spark, lines):
    expected = Counter(
        (log_name, field)
        for log_name, payload in lines
        for field in by_hand.parse_json_fields(payload) or ()
    )
    declared_fields = {
        (log.name, column) for log in CHANGE_LOGS for column in log.columns
    }
    drift_rows = schema_drift(make_landing_df(spark, lines)).collect()
    assert {row[:2]: row.line_count for row in drift_rows} == expected
    assert {row[:2] for row in drift_rows if row.declared} == declared_fields


def test_ingest_retry_after_crash_creates_no_duplicates(spark, tmp_path):
    ingested = IngestedLogs(spark, str(tmp_path))
    sample_lines = make_edge_case_lines()[::7]
    with stopped_at(AppendOnlyTable, "adopt", call=3):
        ingested.ingest(make_landing_df(spark, sample_lines))
    assert 0 < ingested.lines().count() < len(sample_lines)
    ingested.ingest(make_landing_df(spark, sample_lines))
    assert collect_parse_results(ingested.lines()) == [
        by_hand.parse_line(*line) for line in sample_lines
    ]


def test_parses_nested_value_in_long_line_in_linear_time(spark):
    def measure_parse_seconds(num_elements: int) -> float:
        note = ",".join(['"abcde"'] * num_elements)
        line = (
            "purchase_extra_info",
            f'{{"purchase_id":1,"note":[{note}],"subsidiar\\u0079" :[ "x" ],{TIME_FIELDS_JSON}}}',
        )
        start_time = time.perf_counter()
        assert validate_lines(make_landing_df(spark, [line])).select(
            "subsidiary"
        ).collect() == [('[ "x" ]',)]
        return time.perf_counter() - start_time

    assert measure_parse_seconds(10_000) * 16 > measure_parse_seconds(160_000)


def test_cdc_ingest_matches_reference_on_sample_tables(spark, larger_tables):
    lines = fetch_sql_rows(
        larger_tables, "SELECT log_name, payload FROM cdc_landing ORDER BY line_id"
    )
    assert collect_parse_results(cdc_ingest(spark, larger_tables)) == [
        by_hand.parse_line(*line) for line in lines
    ]


def test_schema_drift_matches_reference_on_sample_tables(spark, larger_tables):
    times_by_field = {}
    for log_name, received_at, payload in fetch_sql_rows(
        larger_tables, "SELECT log_name, received_at, payload FROM cdc_landing"
    ):
        for field in by_hand.parse_json_fields(payload) or ():
            times_by_field.setdefault((log_name, field), []).append(received_at)
    expected = [
        (*key, len(times), min(times), max(times))
        for key, times in times_by_field.items()
    ]
    assert sorted(
        collect_tuples(landing_schema_drift(spark, larger_tables).drop("declared"))
    ) == sorted(expected)


def test_gmv_series_includes_accepted_lines(spark, larger_tables):
    logs = {
        log.name: fetch_sql_rows(larger_tables, f"FROM {log.name}")
        for log in CHANGE_LOGS
    }
    for log in CHANGE_LOGS:
        for (payload,) in fetch_sql_rows(
            larger_tables,
            f"SELECT payload FROM cdc_landing WHERE log_name = '{log.name}'",
        ):
            if fields := by_hand.parse_line(log.name, payload)[1]:
                logs[log.name].append(tuple(map(fields.get, log.columns)))
    assert collect_multiset(
        gmv_job_from_landing(spark, larger_tables)
    ) == by_hand.compute_series(*logs.values())


@pytest.mark.parametrize(
    "query", [cdc_ingest, gmv_job_from_landing, landing_schema_drift]
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
