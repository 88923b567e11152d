"""DuckDB SQL equivalents of the queries in ``queries.rankings``."""

from revledger.queries.common_sql import NO_CUTOFF, purchases_as_of, sales_as_of


def _ranked_producers(cutoff: str = NO_CUTOFF) -> str:
    return f"""(
        SELECT producer_id, sum(purchase_value)::DECIMAL(28, 2) AS total_revenue,
               (row_number() OVER (ORDER BY sum(purchase_value) DESC NULLS LAST, producer_id NULLS LAST))::INT AS place
        FROM {sales_as_of(cutoff)} WHERE year(release_date) = 2021 GROUP BY producer_id
    )"""


TOP_PRODUCERS = (
    f"SELECT producer_id, total_revenue FROM {_ranked_producers()} WHERE place <= 50"
)

TOP_PRODUCTS = f"""
SELECT producer_id, product_id, sum(purchase_value)::DECIMAL(28, 2) AS total_revenue
FROM {purchases_as_of()} GROUP BY producer_id, product_id
QUALIFY row_number() OVER (PARTITION BY producer_id ORDER BY total_revenue DESC NULLS LAST, product_id NULLS LAST) <= 2
ORDER BY producer_id NULLS FIRST, total_revenue DESC NULLS LAST
"""

TOP_PRODUCERS_BY_SUBSIDIARY = f"""
SELECT release_year, subsidiary,
       (row_number() OVER (market ORDER BY total_revenue DESC NULLS LAST, producer_id NULLS LAST))::INT AS ranking,
       producer_id, total_revenue,
       total_revenue::DOUBLE / nullif(sum(total_revenue) OVER market, 0)::DOUBLE AS revenue_share
FROM (
    SELECT year(release_date)::INT AS release_year, subsidiary, producer_id,
           sum(purchase_value)::DECIMAL(28, 2) AS total_revenue
    FROM {sales_as_of()} GROUP BY ALL
) WINDOW market AS (PARTITION BY release_year, subsidiary) QUALIFY ranking <= 50
"""

RANK_SHIFT = f"""
SELECT coalesce(t.producer_id, n.producer_id) AS producer_id,
       CASE WHEN t.place <= 50 THEN t.place END AS rank_then, CASE WHEN n.place <= 50 THEN n.place END AS rank_now,
       t.total_revenue AS revenue_then, n.total_revenue AS revenue_now
FROM {_ranked_producers("DATE '2021-12-31'")} t
FULL JOIN {_ranked_producers()} n ON t.producer_id IS NOT DISTINCT FROM n.producer_id
WHERE t.place <= 50 OR n.place <= 50
"""

REVENUE_BY_RULE = f"""
WITH p AS {purchases_as_of()}, bookings AS (
    SELECT producer_id, release_date AS booked_on, purchase_value AS released_revenue FROM p
    UNION ALL BY NAME SELECT producer_id, order_date AS booked_on, purchase_value AS ordered_revenue FROM p
    UNION ALL BY NAME SELECT producer_id, order_date AS booked_on, purchase_value AS gmv FROM p
    WHERE release_date IS NOT NULL
)
SELECT producer_id, year(booked_on)::INT AS calendar_year,
       coalesce(sum(released_revenue), 0)::DECIMAL(28, 2) AS released_revenue,
       coalesce(sum(gmv), 0)::DECIMAL(28, 2) AS gmv,
       coalesce(sum(ordered_revenue), 0)::DECIMAL(28, 2) AS ordered_revenue
FROM bookings WHERE booked_on IS NOT NULL GROUP BY 1, 2
"""
