"""DuckDB reference SQL for the queries in ``queries.estimates`` that have an exact SQL equivalent."""

from revledger.queries.common_sql import sales_as_of

HEAVY_HITTERS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS key_value, count(*) AS estimated_rows FROM purchase
    WHERE {name} IS NOT NULL GROUP BY {name} HAVING 500 * count(*) >= (SELECT count(*) FROM purchase)
    """ for name in ("producer_id", "prod_item_id", "buyer_id"))

LATE_DATA_ESTIMATE = f"""
WITH aged AS (
    SELECT order_date, purchase_value, DATE '2023-07-15' - order_date AS age,
           (SELECT min(transaction_date) FROM purchase WHERE purchase_id = s.purchase_id AND release_date IS NOT NULL)
               - order_date AS lag_days
    FROM {sales_as_of()} s
), recent AS (
    SELECT order_date AS reference_date, coalesce(sum(purchase_value), 0)::DECIMAL(28, 2) AS gmv_known,
           (SELECT avg((lag_days <= r.age)::INT) FROM aged WHERE age >= 90) AS completeness
    FROM aged r WHERE age BETWEEN 0 AND 89 GROUP BY order_date, age
)
SELECT *, gmv_known::DOUBLE / nullif(completeness, 0) AS gmv_estimate FROM recent
"""
