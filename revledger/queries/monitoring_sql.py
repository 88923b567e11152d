"""DuckDB SQL equivalents of the queries in ``queries.monitoring``."""

from revledger.queries.common_sql import ALL_ARRIVALS, latest
from revledger.schemas import CHANGE_LOGS, EXTRA_INFO, PRODUCT_ITEM, PURCHASE

FRESHNESS = " UNION ALL ".join(f"""
    SELECT '{log.name}' AS log_name, count(*) AS row_count,
           count(*) FILTER (transaction_date = DATE '2023-07-15') AS rows_last_day, max(transaction_date) AS newest_day,
           (DATE '2023-07-15' - max(transaction_date))::INT AS days_behind
    FROM {log.name} WHERE transaction_date <= DATE '2023-07-15'
    """ for log in CHANGE_LOGS)

VOLUME_ANOMALIES = f"""
WITH calendar AS (
    SELECT log_name, unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
               AS transaction_date
    FROM {ALL_ARRIVALS} GROUP BY log_name
), days AS (
    SELECT log_name, transaction_date, count(transaction_datetime) AS row_count
    FROM calendar LEFT JOIN {ALL_ARRIVALS} USING (log_name, transaction_date) GROUP BY ALL
)
SELECT *, avg(row_count) OVER past AS baseline,
       if(7 * row_count > sum(row_count) OVER past, 'high', 'low') AS direction
FROM days WINDOW past AS (PARTITION BY log_name ORDER BY transaction_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 7 AND 2 * abs(7 * row_count - sum(row_count) OVER past) > sum(row_count) OVER past
"""

ARRIVAL_LAGS = " UNION ALL ".join(f"""
    SELECT '{log.name}' AS log_name, lag_days, count(*) AS purchases,
           CASE WHEN lag_days IS NOT NULL
                THEN sum(count(*)) OVER (ORDER BY lag_days NULLS LAST) / sum(count(*)) OVER () END AS arrived_share
    FROM (
        SELECT ((SELECT min(transaction_date) FROM {log.name} WHERE {log.key} = p.{log.key})
                - (SELECT min(transaction_date) FROM purchase WHERE purchase_id = p.purchase_id))::INT AS lag_days
        FROM {latest(PURCHASE)} p
    ) GROUP BY lag_days
    """ for log in (PRODUCT_ITEM, EXTRA_INFO))

RUN_HEALTH = f"""
WITH days AS (
    SELECT snapshot_date, count(run_id) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
           count(*) FILTER (succeeded) > 0 AS loaded,
           date_sub('second', min(started_at), min(finished_at) FILTER (succeeded)) AS seconds_to_load
    FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-07-15', INTERVAL 1 DAY))::DATE AS snapshot_date)
    LEFT JOIN etl_run USING (snapshot_date) GROUP BY snapshot_date
), linked AS (
    SELECT *, (SELECT max(snapshot_date) FROM days WHERE loaded AND snapshot_date < d.snapshot_date) AS loaded_before
    FROM days d
)
SELECT snapshot_date, attempts, failures, loaded,
       if(loaded, 0, snapshot_date - coalesce(loaded_before, DATE '2022-12-31'))::INT AS missed_streak, seconds_to_load,
       CASE WHEN loaded THEN (
           SELECT count(*) FROM {ALL_ARRIVALS}
           WHERE transaction_date <= snapshot_date AND transaction_date > coalesce(loaded_before, DATE '-infinity')
       ) END AS new_rows
FROM linked
"""
