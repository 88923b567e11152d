"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from revledger.queries.common_sql import (
    CURRENT_VERSIONS,
    FIRST_QUARTER_CLOSE,
    latest,
    series_as_of,
)
from revledger.schemas import CHANGE_LOGS, EXTRA_INFO, PRODUCT_ITEM, PURCHASE

DUPLICATE_CURRENT = f"""
SELECT reference_date, subsidiary, count(*) AS current_versions FROM {CURRENT_VERSIONS} GROUP BY ALL HAVING current_versions > 1
"""

DUPLICATE_SURROGATE_KEYS = """
SELECT sk_gmv, count(*) AS row_count, count(DISTINCT h) AS distinct_rows FROM gmv_history h
GROUP BY sk_gmv HAVING row_count > 1
"""

INTERVAL_VIOLATIONS = """
WITH h AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM gmv_history), compared AS (
    SELECT *, EXISTS (
        FROM h o WHERE o.id <> h.id AND o.subsidiary = h.subsidiary
        AND o.reference_date IS NOT DISTINCT FROM h.reference_date
        AND greatest(o.valid_from, h.valid_from) < least(o.valid_to, h.valid_to, DATE 'infinity')
    ) AS shares_a_day FROM h
)
SELECT reference_date, subsidiary, count(*) AS versions, count(*) FILTER (valid_to <= valid_from) AS empty_intervals,
       count(*) FILTER (is_current <> (valid_to IS NULL)) AS wrong_flags, count(*) FILTER (shares_a_day) AS overlapping
FROM compared GROUP BY 1, 2 HAVING empty_intervals + wrong_flags + overlapping > 0
"""

RUNNING_TOTAL_MISMATCHES = f"""
SELECT reference_date, subsidiary, snapshot_date, gmv_accumulated,
       sum(gmv_daily) OVER (PARTITION BY subsidiary ORDER BY reference_date NULLS FIRST) AS expected_accumulated,
       (coalesce(gmv_accumulated, 0) - coalesce(expected_accumulated, 0))::DECIMAL(38, 2) AS difference
FROM {CURRENT_VERSIONS} QUALIFY gmv_accumulated IS DISTINCT FROM expected_accumulated
"""

_RULES = [
    ("purchase", "order_date_present", "order_date IS NOT NULL"),
    ("purchase", "item_present", "prod_item_id IS NOT NULL"),
    ("purchase", "producer_present", "producer_id IS NOT NULL"),
    (
        "purchase",
        "release_not_before_order",
        "release_date IS NULL OR release_date >= order_date",
    ),
    ("product_item", "value_not_negative", "purchase_value >= 0"),
    ("product_item", "quantity_positive", "item_quantity > 0"),
    ("purchase_extra_info", "subsidiary_present", "subsidiary <> ''"),
    *(
        (log.name, "filed_same_day", "transaction_date = transaction_datetime::DATE")
        for log in CHANGE_LOGS
    ),
]

RULE_FAILURES = " UNION ALL ".join(f"""
    SELECT '{log_name}' AS log_name, '{rule_name}' AS rule_name, count(*) AS rows_checked,
           count(*) FILTER (({predicate}) IS NOT TRUE) AS rows_failed FROM {log_name}
    """ for log_name, rule_name, predicate in _RULES)

RECONCILIATION = f"""
WITH computed AS {series_as_of("(SELECT max(snapshot_date) FROM gmv_history)")}
SELECT coalesce(c.reference_date, h.reference_date) AS reference_date,
       coalesce(c.subsidiary, h.subsidiary) AS subsidiary, c.gmv_daily, c.gmv_accumulated, c.transaction_count,
       count(h.subsidiary) AS current_rows, sum(h.gmv_daily) AS stored_daily,
       CASE WHEN current_rows = 0 THEN 'missing' WHEN c.transaction_count IS NULL THEN 'unexpected'
            WHEN current_rows > 1 THEN 'duplicated'
            WHEN bool_or(c.gmv_daily IS DISTINCT FROM h.gmv_daily OR c.transaction_count <> h.transaction_count
                         OR c.gmv_accumulated IS DISTINCT FROM h.gmv_accumulated) THEN 'different'
            ELSE 'equal' END AS status
FROM computed c FULL JOIN {CURRENT_VERSIONS} h
ON c.reference_date IS NOT DISTINCT FROM h.reference_date AND c.subsidiary = h.subsidiary
GROUP BY 1, 2, 3, 4, 5
"""

MISSPELT_SUBSIDIARIES = rf"""
SELECT subsidiary, first(subsidiary) OVER alike AS usual_spelling, count(*) AS purchases
FROM {latest(EXTRA_INFO)} GROUP BY subsidiary
WINDOW alike AS (
    PARTITION BY lower(strip_accents(regexp_replace(subsidiary, '[\s\pZ\x0B\x85]', '', 'g')))
    ORDER BY count(*) DESC, subsidiary)
QUALIFY subsidiary <> usual_spelling
"""

DUPLICATE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{log.name}' AS log_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
           coalesce(sum(images), 0)::BIGINT AS distinct_rows, count(DISTINCT {log.key}) AS key_count,
           count(*) FILTER (images > 1) AS conflicts, count(*) FILTER (images > 1 AND is_last) AS ambiguous_keys,
           coalesce(max(rows_of_key), 0)::BIGINT AS max_rows_per_key
    FROM (
        SELECT {log.key}, count(*) AS copies, count(DISTINCT l) AS images,
               sum(count(*)) OVER (PARTITION BY {log.key}) AS rows_of_key,
               transaction_datetime = max(transaction_datetime) OVER (PARTITION BY {log.key}) AS is_last
        FROM {log.name} l GROUP BY {log.key}, transaction_datetime
    )
    """ for log in CHANGE_LOGS)

PENDING_ARRIVALS = " UNION ALL ".join(f"""
    SELECT purchase_id, '{log.name}' AS missing_log, release_date IS NOT NULL AS released,
           ({FIRST_QUARTER_CLOSE} - (SELECT min(transaction_date) FROM purchase WHERE purchase_id = p.purchase_id))::INT
               AS days_waiting
    FROM {latest(PURCHASE, FIRST_QUARTER_CLOSE)} p
    WHERE NOT EXISTS (FROM {log.name} WHERE {log.key} = p.{log.key} AND transaction_date <= {FIRST_QUARTER_CLOSE})
    """ for log in (PRODUCT_ITEM, EXTRA_INFO))

ORPHAN_RECORDS = " UNION ALL ".join(f"""
    SELECT '{log.name}' AS log_name, {log.key} AS record_key, count(*) AS row_count,
           min(transaction_date) AS first_filed
    FROM {log.name} ANTI JOIN purchase USING ({log.key}) GROUP BY {log.key}
    """ for log in (PRODUCT_ITEM, EXTRA_INFO))
