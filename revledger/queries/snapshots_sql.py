"""DuckDB SQL equivalents of the queries in ``queries.snapshots``."""

from revledger.queries.common_sql import (
    number_snapshot_dates,
    run_time,
    collapse_snapshots,
)

_VERSIONS = f"(FROM gmv_snapshot JOIN {number_snapshot_dates('gmv_snapshot')} USING (snapshot_date))"

INTERVALS = f"SELECT * EXCLUDE (snapshot_date) FROM {collapse_snapshots('gmv_snapshot', 'gmv_snapshot')}"

CHANGE_FEED = f"""
SELECT coalesce(a.snapshot_date, b.next_date) AS snapshot_date,
       coalesce(a.reference_date, b.reference_date) AS reference_date,
       coalesce(a.subsidiary, b.subsidiary) AS subsidiary,
       CASE WHEN b.position IS NULL THEN 'insert' WHEN a.position IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       b.gmv_daily AS daily_before, a.gmv_daily AS daily_after,
       b.gmv_accumulated AS accumulated_before, a.gmv_accumulated AS accumulated_after,
       b.transaction_count AS count_before, a.transaction_count AS count_after
FROM (FROM {_VERSIONS} WHERE next_date IS NOT NULL) b
FULL JOIN (FROM {_VERSIONS} WHERE position > 0) a
    ON a.snapshot_date = b.next_date AND a.subsidiary = b.subsidiary
    AND a.reference_date IS NOT DISTINCT FROM b.reference_date
WHERE daily_before IS DISTINCT FROM daily_after OR accumulated_before IS DISTINCT FROM accumulated_after
   OR count_before IS DISTINCT FROM count_after
"""

TIME_TRAVEL = f"""
SELECT request, position::INT AS version, v.* EXCLUDE (position, next_date)
FROM (
    SELECT 'as_of' AS request, max(position) AS position FROM {_VERSIONS} WHERE snapshot_date <= DATE '2023-07-09'
    UNION ALL SELECT 'version', 10
) JOIN {_VERSIONS} v USING (position)
"""

SAVED_AFTER_RETRY = f"""
SELECT concat_ws('_', reference_date, subsidiary, snapshot_date) AS sk_gmv, * EXCLUDE (snapshot_date), snapshot_date,
       snapshot_date AS valid_from, NULL::DATE AS valid_to, true AS is_current,
       {run_time("snapshot_date")} + to_minutes(if(snapshot_date = max(snapshot_date) OVER (), 5, 0)) AS created_at,
       created_at AS updated_at
FROM gmv_snapshot
"""
