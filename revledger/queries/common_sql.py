"""Shared DuckDB SQL fragments. Table expressions are enclosed in parentheses."""

from __future__ import annotations

from revledger.schemas import CHANGED_AT, EXTRA_INFO, PRODUCT_ITEM, PURCHASE, ChangeLog

FIRST_QUARTER_CLOSE = "DATE '2023-03-31'"
NO_CUTOFF = "DATE 'infinity'"

CURRENT_VERSIONS = "(SELECT * FROM gmv_history WHERE is_current)"

ALL_ARRIVALS = """(
    SELECT 'purchase' AS log_name, transaction_datetime, transaction_date FROM purchase
    UNION ALL SELECT 'product_item', transaction_datetime, transaction_date FROM product_item
    UNION ALL SELECT 'purchase_extra_info', transaction_datetime, transaction_date FROM purchase_extra_info
)"""


def latest_first_order(log: ChangeLog) -> str:
    """Build the ORDER BY list that sorts a key's latest row first, using the other columns as tie-breakers."""
    columns = [CHANGED_AT, *(name for name in log.columns[1:] if name != CHANGED_AT)]
    return ", ".join(f"{log.name}.{name} DESC NULLS LAST" for name in columns)


def latest(log: ChangeLog, cutoff: str = NO_CUTOFF) -> str:
    """Select the latest row per key among those ingested on or before ``cutoff``."""
    return f"""(
        SELECT * FROM {log.name} WHERE transaction_date <= {cutoff}
        QUALIFY row_number() OVER (PARTITION BY {log.key} ORDER BY {latest_first_order(log)}) = 1
    )"""


def purchases_as_of(cutoff: str = NO_CUTOFF) -> str:
    """Join each purchase to its item and subsidiary, using rows ingested on or before ``cutoff``."""
    return f"""(
        SELECT p.*, i.product_id, i.purchase_value, coalesce(e.subsidiary, 'nao_informado') AS subsidiary
        FROM {latest(PURCHASE, cutoff)} p
        LEFT JOIN {latest(PRODUCT_ITEM, cutoff)} i ON i.prod_item_id = p.prod_item_id
        LEFT JOIN {latest(EXTRA_INFO, cutoff)} e ON e.purchase_id = p.purchase_id
    )"""


def sales_as_of(cutoff: str = NO_CUTOFF) -> str:
    """Filter ``purchases_as_of`` to released purchases."""
    return f"(SELECT * FROM {purchases_as_of(cutoff)} WHERE release_date IS NOT NULL)"


def series_as_of(cutoff: str = NO_CUTOFF, by: str = "subsidiary") -> str:
    """Compute the daily GMV series from rows ingested on or before ``cutoff``."""
    return f"""(
        SELECT order_date AS reference_date, {by},
               sum(purchase_value)::DECIMAL(28, 2) AS gmv_daily,
               (sum(sum(purchase_value)) OVER (PARTITION BY {by} ORDER BY order_date NULLS FIRST))::DECIMAL(28, 2)
                   AS gmv_accumulated,
               count(*) AS transaction_count
        FROM {sales_as_of(cutoff)} GROUP BY order_date, {by}
    )"""


def recompute_snapshots(dates_table: str) -> str:
    """Recompute the series for each ``snapshot_date`` in ``dates_table``."""
    return f"(SELECT d.snapshot_date, s.* FROM {dates_table} d, LATERAL {series_as_of('d.snapshot_date')} s)"


def number_snapshot_dates(dates_table: str) -> str:
    """Select each distinct ``snapshot_date`` with its zero-based position and the next snapshot date."""
    return f"""(
        SELECT snapshot_date, row_number() OVER w - 1 AS position, lead(snapshot_date) OVER w AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM {dates_table}) WINDOW w AS (ORDER BY snapshot_date)
    )"""


def collapse_snapshots(snapshots_table: str, dates_table: str) -> str:
    """Collapse each key's consecutive snapshots with identical values into one SCD2 version (gaps and islands)."""
    series_columns = (
        "reference_date, subsidiary, gmv_daily, gmv_accumulated, transaction_count"
    )
    return f"""(
        SELECT {series_columns}, min(snapshot_date) AS snapshot_date, min(snapshot_date) AS valid_from,
               arg_max_null(next_date, position) AS valid_to, bool_or(next_date IS NULL) AS is_current
        FROM (
            SELECT *, position - row_number() OVER (PARTITION BY {series_columns} ORDER BY position) AS stretch
            FROM {snapshots_table} JOIN {number_snapshot_dates(dates_table)} USING (snapshot_date)
        ) GROUP BY {series_columns}, stretch
    )"""


def run_time(snapshot_date: str) -> str:
    """Build the timestamp expression for 06:00 on the day after ``snapshot_date``."""
    return f"({snapshot_date}::TIMESTAMP + INTERVAL 30 HOUR)"


def valid_as_of(as_of: str) -> str:
    """Build a predicate matching versions that were already written and valid on the ``as_of`` date."""
    return f"snapshot_date <= {as_of} AND valid_from <= {as_of} AND (valid_to IS NULL OR valid_to > {as_of})"
