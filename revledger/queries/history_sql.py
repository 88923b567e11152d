"""DuckDB reference SQL for ``queries.history``."""

from revledger.queries.common_sql import (
    CURRENT_VERSIONS,
    FIRST_QUARTER_CLOSE,
    run_time,
    collapse_snapshots,
)
from revledger.schemas import HISTORY, SERIES

_NEXT_SNAPSHOT = "(FROM gmv_snapshot WHERE snapshot_date = (SELECT min(snapshot_date) FROM gmv_snapshot))"
_UNCHANGED_CONDITION = " AND ".join(
    f"h.{name} IS NOT DISTINCT FROM s.{name}" for name in SERIES.columns
)


def _build_merge_sql(snapshots: str, match_condition: str) -> str:
    """Build the SCD2 merge query. A current version stays open until a snapshot fails ``match_condition``."""
    return f"""
    WITH s AS {collapse_snapshots(snapshots, snapshots)}, first_day AS (SELECT min(valid_from) FROM s), fates AS (
        SELECT h.*, CASE WHEN NOT h.is_current THEN NULL WHEN s.valid_from IS NULL THEN (FROM first_day)
                         ELSE s.valid_to END AS closed_on
        FROM gmv_history h LEFT JOIN (FROM s WHERE valid_from = (FROM first_day)) s ON {match_condition}
    )
    SELECT * EXCLUDE (closed_on) REPLACE (
        coalesce(closed_on, valid_to) AS valid_to, is_current AND closed_on IS NULL AS is_current,
        coalesce({run_time("closed_on")}, updated_at) AS updated_at
    ) FROM fates
    UNION ALL
    SELECT concat_ws('_', reference_date, subsidiary, valid_from), *,
           {run_time("valid_from")}, {run_time("coalesce(valid_to, valid_from)")}
    FROM s WHERE valid_from > (FROM first_day) OR NOT EXISTS (FROM gmv_history h WHERE h.is_current AND {match_condition})
    """


MERGE_PREVIEW = f"""
SELECT subsidiary, count(*) FILTER (NOT was_there) AS added,
       count(*) FILTER (was_there AND is_there AND NOT same) AS restated, count(*) FILTER (NOT is_there) AS vanished,
       count(*) FILTER (same) AS unchanged, coalesce(sum(gmv_before), 0) AS gmv_before,
       coalesce(sum(gmv_after), 0) AS gmv_after
FROM (
    SELECT coalesce(h.subsidiary, s.subsidiary) AS subsidiary, coalesce(h.reference_date, s.reference_date),
           count(h.subsidiary) > 0 AS was_there, count(s.subsidiary) > 0 AS is_there, bool_and({_UNCHANGED_CONDITION}) AS same,
           sum(h.gmv_daily) AS gmv_before, max(s.gmv_daily) AS gmv_after
    FROM {CURRENT_VERSIONS} h
    FULL JOIN (FROM gmv_snapshot WHERE snapshot_date = (SELECT max(snapshot_date) FROM gmv_snapshot)) s
        ON h.subsidiary = s.subsidiary AND h.reference_date IS NOT DISTINCT FROM s.reference_date
    GROUP BY 1, 2
) GROUP BY 1
"""

MERGED_WHERE_CHANGED = _build_merge_sql(_NEXT_SNAPSHOT, _UNCHANGED_CONDITION)

MERGED_ALWAYS = _build_merge_sql(_NEXT_SNAPSHOT, "false")

CATCH_UP_HISTORY = _build_merge_sql("gmv_snapshot", _UNCHANGED_CONDITION)

_LATEST_UPDATE_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("updated_at", *HISTORY.columns)
)

REPAIRED_HISTORY = f"""
WITH kept AS (
    FROM gmv_history WHERE valid_to IS NULL OR valid_to > valid_from
    QUALIFY row_number() OVER (PARTITION BY reference_date, subsidiary, valid_from ORDER BY {_LATEST_UPDATE_ORDER}) = 1
), cut AS (
    SELECT * REPLACE (
        least(valid_to, lead(valid_from) OVER (PARTITION BY reference_date, subsidiary ORDER BY valid_from)) AS valid_to
    ) FROM kept
)
SELECT * REPLACE (valid_to IS NULL AS is_current) FROM cut
"""

ROLLED_BACK_HISTORY = f"""
SELECT * REPLACE (NULL::DATE AS valid_to, true AS is_current, created_at AS updated_at) FROM gmv_history
WHERE snapshot_date <= {FIRST_QUARTER_CLOSE} AND valid_to > {FIRST_QUARTER_CLOSE}
UNION ALL
FROM gmv_history WHERE snapshot_date <= {FIRST_QUARTER_CLOSE} AND (valid_to > {FIRST_QUARTER_CLOSE}) IS NOT TRUE
"""

RETAINED_HISTORY = (
    f"FROM gmv_history WHERE valid_to IS NULL OR valid_to > {FIRST_QUARTER_CLOSE}"
)

PARTITION_SUMMARY = """
SELECT snapshot_date, count(*) AS row_count, count(*) FILTER (is_current) AS current_rows,
       count(DISTINCT subsidiary) AS subsidiaries, sum(gmv_daily) AS gmv_daily_sum
FROM gmv_history GROUP BY 1
"""

FULL_HISTORY = "FROM gmv_history"
