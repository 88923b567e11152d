"""DuckDB SQL equivalents of the queries in ``queries.restatements``."""

from revledger.queries.common_sql import (
    ALL_ARRIVALS,
    FIRST_QUARTER_CLOSE,
    number_snapshot_dates,
    sales_as_of,
    series_as_of,
    recompute_snapshots,
)
from revledger.queries.purchases_sql import TIMELINE

RESTATED_DAYS = f"""
SELECT *, (coalesce(gmv_now, 0) - coalesce(gmv_then, 0))::DECIMAL(28, 2) AS difference
FROM (
    SELECT coalesce(t.reference_date, n.reference_date) AS reference_date,
           coalesce(t.subsidiary, n.subsidiary) AS subsidiary, t.gmv_daily AS gmv_then, n.gmv_daily AS gmv_now,
           coalesce(t.transaction_count, 0) AS count_then, coalesce(n.transaction_count, 0) AS count_now
    FROM {series_as_of(FIRST_QUARTER_CLOSE)} t
    FULL JOIN {series_as_of()} n ON t.reference_date IS NOT DISTINCT FROM n.reference_date AND t.subsidiary = n.subsidiary
)
WHERE (reference_date IS NULL OR reference_date <= {FIRST_QUARTER_CLOSE})
  AND (gmv_then IS DISTINCT FROM gmv_now OR count_then <> count_now)
"""

RESTATEMENT_CAUSES = f"""
SELECT purchase_id,
       CASE WHEN purchase_id NOT IN (SELECT purchase_id FROM purchase WHERE transaction_date <= {FIRST_QUARTER_CLOSE})
                THEN 'arrived'
            WHEN t.release_date IS NULL THEN 'released'
            WHEN n.release_date IS NULL THEN 'reversed'
            WHEN t.order_date IS DISTINCT FROM n.order_date THEN 'day_changed'
            WHEN t.subsidiary <> n.subsidiary THEN 'subsidiary_changed'
            ELSE 'value_changed' END AS cause,
       t.order_date AS day_then, n.order_date AS day_now, t.subsidiary AS subsidiary_then,
       n.subsidiary AS subsidiary_now, t.purchase_value AS value_then, n.purchase_value AS value_now
FROM {sales_as_of(FIRST_QUARTER_CLOSE)} t FULL JOIN {sales_as_of()} n USING (purchase_id)
WHERE t.order_date IS DISTINCT FROM n.order_date OR t.subsidiary IS DISTINCT FROM n.subsidiary
   OR t.purchase_value IS DISTINCT FROM n.purchase_value
"""

_BRIDGE_SELECT = "SELECT purchase_id, strftime(order_date, '%Y-%m') AS year_month, subsidiary, purchase_value AS amount"
_SAME_MONTH_AND_SUBSIDIARY = "(t.year_month IS NOT DISTINCT FROM n.year_month AND t.subsidiary IS NOT DISTINCT FROM n.subsidiary)"
_BRIDGE_SUMS = ", ".join(
    f"coalesce(sum({column}), 0)::DECIMAL(28, 2) AS {column}"
    for column in (
        "gmv_then",
        "added",
        "removed",
        "moved_in",
        "moved_out",
        "repriced",
        "gmv_now",
    )
)

BRIDGE = f"""
WITH t AS ({_BRIDGE_SELECT} FROM {sales_as_of(FIRST_QUARTER_CLOSE)}), n AS ({_BRIDGE_SELECT} FROM {sales_as_of()})
SELECT year_month, subsidiary, {_BRIDGE_SUMS}
FROM (
    SELECT t.year_month, t.subsidiary, t.amount AS gmv_then,
           CASE WHEN n.purchase_id IS NULL THEN t.amount END AS removed,
           CASE WHEN n.purchase_id IS NOT NULL AND NOT {_SAME_MONTH_AND_SUBSIDIARY} THEN t.amount END AS moved_out,
           CASE WHEN {_SAME_MONTH_AND_SUBSIDIARY} THEN -t.amount END AS repriced
    FROM t LEFT JOIN n ON t.purchase_id = n.purchase_id
    UNION ALL BY NAME
    SELECT n.year_month, n.subsidiary, n.amount AS gmv_now,
           CASE WHEN t.purchase_id IS NULL THEN n.amount END AS added,
           CASE WHEN t.purchase_id IS NOT NULL AND NOT {_SAME_MONTH_AND_SUBSIDIARY} THEN n.amount END AS moved_in,
           CASE WHEN {_SAME_MONTH_AND_SUBSIDIARY} THEN n.amount END AS repriced
    FROM n LEFT JOIN t ON t.purchase_id = n.purchase_id
) GROUP BY 1, 2
"""

_MONTH_END_DATES = (
    f"(SELECT DISTINCT last_day(transaction_date) AS snapshot_date FROM {ALL_ARRIVALS})"
)

MONTHLY_BOOKINGS = f"""
WITH s AS (FROM {recompute_snapshots(_MONTH_END_DATES)} JOIN {number_snapshot_dates(_MONTH_END_DATES)} USING (snapshot_date)), moves AS (
    SELECT snapshot_date AS closed_on, last_day(reference_date) AS due_on, subsidiary, gmv_daily AS amount FROM s
    UNION ALL SELECT next_date, last_day(reference_date), subsidiary, -gmv_daily FROM s WHERE next_date IS NOT NULL
), closes AS (
    SELECT closed_on, subsidiary, coalesce(sum(amount) FILTER (due_on = closed_on), 0)::DECIMAL(28, 2) AS own_month,
           coalesce(sum(amount) FILTER (due_on < closed_on), 0)::DECIMAL(28, 2) AS earlier_months,
           coalesce(sum(amount) FILTER (due_on > closed_on OR due_on IS NULL), 0)::DECIMAL(28, 2) AS unassigned
    FROM moves GROUP BY 1, 2
)
SELECT *, (sum(own_month + earlier_months + unassigned) OVER w)::DECIMAL(28, 2) AS gmv_to_date
FROM closes WHERE own_month <> 0 OR earlier_months <> 0 OR unassigned <> 0
WINDOW w AS (PARTITION BY subsidiary ORDER BY closed_on)
"""

SETTLEMENT_CURVE = f"""
WITH t AS (FROM ({TIMELINE}) WHERE release_date IS NOT NULL), moves AS (
    SELECT valid_from - order_date AS age, purchase_value AS amount FROM t
    UNION ALL SELECT valid_to - order_date, -purchase_value FROM t
)
SELECT greatest(age, 0)::INT AS days_after_order, sum(amount)::DECIMAL(28, 2) AS net_change,
       (sum(sum(amount)) OVER (ORDER BY days_after_order))::DECIMAL(28, 2) AS gmv_known,
       gmv_known::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS known_share
FROM moves WHERE age IS NOT NULL GROUP BY 1 HAVING sum(amount) <> 0
"""
