"""Row-by-row Python reference implementations of the business rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal

from revledger.schemas import CHANGE_LOGS, CHANGED_AT, INGESTED_ON


def nulls_lowest(values: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in values]


def get_latest_records(change_log: Iterable[tuple]) -> dict[int, tuple]:
    """Return the latest row per key. Each row ends with its change timestamp and ingestion date."""
    return {
        row[0]: row
        for row in sorted(change_log, key=lambda row: nulls_lowest((row[-2], *row)))
    }


def compute_series(
    purchases: Iterable[tuple], items: Iterable[tuple], infos: Iterable[tuple]
) -> Counter:
    item_values = {key: row[3] for key, row in get_latest_records(items).items()}
    subsidiaries = {
        key: row[1]
        for key, row in get_latest_records(infos).items()
        if row[1] is not None
    }
    daily_sales = defaultdict(list)
    for key, _, item_id, order_date, release_date, *_ in get_latest_records(
        purchases
    ).values():
        if release_date:
            daily_sales[order_date, subsidiaries.get(key, "nao_informado")].append(
                item_values.get(item_id)
            )
    rows, running_totals = Counter(), {}
    for order_date, subsidiary in sorted(daily_sales, key=nulls_lowest):
        amounts = [
            value for value in daily_sales[order_date, subsidiary] if value is not None
        ]
        if amounts:
            running_totals[subsidiary] = running_totals.get(subsidiary, 0) + sum(
                amounts
            )
        rows[
            order_date,
            subsidiary,
            sum(amounts) if amounts else None,
            running_totals.get(subsidiary),
            len(daily_sales[order_date, subsidiary]),
        ] += 1
    return rows


def compute_subsidiary_versions(infos: Sequence[tuple]) -> Counter:
    changes = {
        (key, changed_at): subsidiary
        for key, subsidiary, changed_at, _ in sorted(infos, key=nulls_lowest)
    }
    versions = defaultdict(list)
    for (key, changed_at), subsidiary in sorted(changes.items()):
        subsidiary = "nao_informado" if subsidiary is None else subsidiary
        if not versions[key] or versions[key][-1][0] != subsidiary:
            versions[key].append((subsidiary, changed_at))
    return Counter(
        (key, subsidiary, valid_from, valid_to, valid_to is None)
        for key, history in versions.items()
        for (subsidiary, valid_from), (_, valid_to) in zip(
            history, [*history[1:], (None, None)]
        )
    )


def parse_json_fields(payload: str | None) -> dict[str, str | None] | None:
    """Parse exactly one JSON object, decoding strings and nulls and keeping other values as raw JSON text."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    try:
        if not isinstance(decoder.decode(payload or ""), dict):
            return None
    except ValueError:
        return None
    fields = {}
    remaining = payload.strip()[1:].lstrip()
    while not remaining.startswith("}"):
        name, end = decoder.raw_decode(remaining)
        remaining = remaining[end:].lstrip(" \t\r\n:")
        value, end = decoder.raw_decode(remaining)
        fields[name] = (
            value if value is None or isinstance(value, str) else remaining[:end]
        )
        remaining = remaining[end:].lstrip(" \t\r\n,")
    return fields


def parse_line(log_name: str, payload: str | None) -> tuple[str, dict[str, object]]:
    """Return an input line's validation status and its non-null typed fields."""
    log = next((log for log in CHANGE_LOGS if log.name == log_name), None)
    fields = parse_json_fields(payload)
    if log is None:
        return "unknown_log", {}
    if fields is None:
        return "malformed", {}
    if any(fields.get(name) is None for name in (log.key, CHANGED_AT, INGESTED_ON)):
        return "missing_field", {}
    try:
        non_null_columns = [
            column for column in log.schema if fields.get(column.name) is not None
        ]
        return "accepted", {
            column.name: _parse_value(fields[column.name], column.dataType.typeName())
            for column in non_null_columns
        }
    except ValueError:
        return "bad_value", {}


def _parse_value(text: str, type_name: str) -> object:
    pattern, convert, is_valid = {
        "long": (r"-?\d+", int, lambda value: -(2**63) <= value < 2**63),
        "integer": (r"-?\d+", int, lambda value: -(2**31) <= value < 2**31),
        "decimal": (r"-?\d+(\.\d\d?)?", Decimal, lambda value: abs(value) < 10**16),
        "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat, bool),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
            datetime.fromisoformat,
            bool,
        ),
        "string": (r"(?s).*", str, lambda _: True),
    }[type_name]
    if not re.fullmatch(pattern, text, re.ASCII) or not is_valid(convert(text)):
        raise ValueError(text)
    return convert(text)
