"""DuckDB reference SQL for ``queries.gmv``."""

from revledger.queries.common_sql import (
    FIRST_QUARTER_CLOSE,
    latest,
    purchases_as_of,
    series_as_of,
    recompute_snapshots,
    collapse_snapshots,
)
from revledger.schemas import EXTRA_INFO, PRODUCT_ITEM, PURCHASE

_THREE_LOADS = "(SELECT unnest([DATE '2023-03-31', DATE '2023-06-30', DATE '2023-07-15']) AS snapshot_date)"
_LOADED_DAYS = "(SELECT DISTINCT snapshot_date FROM etl_run WHERE succeeded)"
_BACKFILL_DAYS = f"""(
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-07-15', INTERVAL 1 DAY))::DATE AS snapshot_date
    EXCEPT FROM {_LOADED_DAYS}
)"""

DAILY_SERIES = f"FROM {series_as_of()}"

SNAPSHOT_AS_OF = f"SELECT {FIRST_QUARTER_CLOSE} AS snapshot_date, * FROM {series_as_of(FIRST_QUARTER_CLOSE)}"

MATCHED_GMV = f"""
SELECT order_date AS reference_date, subsidiary, sum(purchase_value)::DECIMAL(28, 2) AS gmv_daily
FROM {latest(PURCHASE)} JOIN {latest(PRODUCT_ITEM)} USING (prod_item_id) JOIN {latest(EXTRA_INFO)} USING (purchase_id)
WHERE release_date IS NOT NULL GROUP BY ALL
"""

PRODUCER_SERIES = (
    f"SELECT producer_id, * EXCLUDE (producer_id) FROM {series_as_of(by='producer_id')}"
)

UNRELEASED_BACKLOG = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, subsidiary, count(*) AS purchases,
       count(*) FILTER (release_date IS NULL) AS unreleased,
       coalesce(sum(purchase_value) FILTER (release_date IS NULL), 0)::DECIMAL(28, 2) AS unreleased_value,
       coalesce(sum(purchase_value) FILTER (release_date IS NOT NULL), 0)::DECIMAL(28, 2) AS released_value
FROM {purchases_as_of()} GROUP BY ALL
"""

SNAPSHOT_WITH_METADATA = f"""
SELECT concat_ws('_', reference_date, subsidiary, '2023-07-15') AS sk_gmv, *,
       DATE '2023-07-15' AS snapshot_date, DATE '2023-07-15' AS valid_from, NULL::DATE AS valid_to, true AS is_current,
       TIMESTAMP '2023-07-16 06:00:00' AS created_at, TIMESTAMP '2023-07-16 06:00:00' AS updated_at
FROM {series_as_of()}
"""

HISTORY_OF_THREE_LOADS = (
    f"FROM {collapse_snapshots(recompute_snapshots(_THREE_LOADS), _THREE_LOADS)}"
)

BACKFILLED_SNAPSHOTS = f"FROM {recompute_snapshots(_BACKFILL_DAYS)}"

REBUILT_HISTORY = (
    f"FROM {collapse_snapshots(recompute_snapshots(_LOADED_DAYS), _LOADED_DAYS)}"
)

REFRESHED_SERIES = f"""
WITH earlier AS {series_as_of("DATE '2023-06-30'")}, later AS {series_as_of()}
SELECT *, true AS changed FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, false FROM (FROM later INTERSECT FROM earlier)
"""
