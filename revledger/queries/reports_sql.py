"""DuckDB SQL equivalents of the queries in ``queries.reports``."""

from revledger.queries.common_sql import (
    CURRENT_VERSIONS,
    FIRST_QUARTER_CLOSE,
    valid_as_of,
)

_MONTH = "strftime(reference_date, '%Y-%m') AS year_month"
_TRANSACTION_COUNT = "sum(transaction_count)::BIGINT AS transaction_count"
_JANUARY = "(SELECT * FROM gmv_history WHERE reference_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31')"

CURRENT_DAILY = f"""
SELECT reference_date, subsidiary, gmv_daily, gmv_accumulated, transaction_count, snapshot_date
FROM {CURRENT_VERSIONS} ORDER BY reference_date NULLS FIRST, subsidiary
"""

MONTHLY = f"""
SELECT {_MONTH}, subsidiary, sum(gmv_daily) AS gmv_monthly, {_TRANSACTION_COUNT}
FROM {CURRENT_VERSIONS} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

MONTHLY_RUNNING = f"""
SELECT subsidiary, year_month, gmv_monthly,
       sum(gmv_monthly) OVER (PARTITION BY subsidiary ORDER BY year_month NULLS FIRST) AS gmv_running
FROM ({MONTHLY}) ORDER BY 1, 2 NULLS FIRST
"""

SUBSIDIARY_TOTALS = f"""
SELECT subsidiary, sum(gmv_daily) AS gmv_total, {_TRANSACTION_COUNT},
       min(reference_date) AS first_date, max(reference_date) AS last_date
FROM {CURRENT_VERSIONS} GROUP BY 1 ORDER BY 2 DESC NULLS LAST
"""

TOP_DAYS = f"""
SELECT (row_number() OVER best)::INT AS ranking, reference_date, subsidiary, gmv_daily, transaction_count
FROM {CURRENT_VERSIONS}
WINDOW best AS (
    PARTITION BY subsidiary ORDER BY gmv_daily DESC NULLS LAST, reference_date NULLS LAST, transaction_count DESC
)
QUALIFY ranking <= 10 ORDER BY subsidiary, ranking
"""

EXECUTIVE_SUMMARY = f"""
SELECT if(grouping(subsidiary) = 1, 'TOTAL GERAL', 'POR SUBSIDIÁRIA') AS category, subsidiary,
       sum(gmv_daily) AS gmv_total, {_TRANSACTION_COUNT}, count(DISTINCT reference_date) AS active_days
FROM {CURRENT_VERSIONS} GROUP BY ROLLUP (subsidiary) ORDER BY 1, 3 DESC NULLS LAST
"""

PERIOD_AS_OF = f"""
SELECT reference_date, subsidiary, gmv_daily, gmv_accumulated, snapshot_date, valid_from, valid_to
FROM {_JANUARY} WHERE {valid_as_of(FIRST_QUARTER_CLOSE)} ORDER BY 1, 2
"""

COMPARED_VIEWS = f"""
SELECT reference_date, subsidiary, t.gmv_daily AS gmv_then, n.gmv_daily AS gmv_now,
       (coalesce(gmv_now, 0) - coalesce(gmv_then, 0))::DECIMAL(38, 2) AS difference
FROM ({PERIOD_AS_OF}) t FULL JOIN (FROM {_JANUARY} WHERE is_current) n USING (reference_date, subsidiary)
ORDER BY 1, 2
"""

RECORD_VERSIONS = """
SELECT * EXCLUDE (transaction_count) FROM gmv_history
WHERE reference_date = DATE '2023-01-20' AND subsidiary = 'nacional' ORDER BY valid_from
"""

MONTH_END_VIEWS = f"""
SELECT view_date, {_MONTH}, subsidiary, sum(gmv_daily) AS gmv_monthly, {_TRANSACTION_COUNT}
FROM (SELECT last_day(make_date(2023, m, 1)) AS view_date FROM range(1, 7) months(m))
JOIN gmv_history ON {valid_as_of("view_date")} GROUP BY 1, 2, 3
"""

FIRST_AND_CURRENT = """
SELECT *, (coalesce(gmv_current, 0) - coalesce(gmv_first, 0))::DECIMAL(38, 2) AS drift
FROM (
    SELECT reference_date, subsidiary, count(DISTINCT valid_from) AS versions, min(valid_from) AS first_reported,
           first(gmv_daily ORDER BY valid_from, created_at, gmv_daily NULLS FIRST) AS gmv_first,
           last(gmv_daily ORDER BY valid_from, created_at, gmv_daily NULLS FIRST) FILTER (is_current) AS gmv_current
    FROM gmv_history GROUP BY 1, 2
)
"""
