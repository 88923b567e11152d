"""DuckDB SQL equivalents of the queries in ``queries.purchases``."""

from revledger.queries.common_sql import (
    latest,
    latest_first_order,
    purchases_as_of,
    sales_as_of,
)
from revledger.schemas import EXTRA_INFO, PRODUCT_ITEM, PURCHASE, ChangeLog

_ATTRIBUTES = ", ".join(PURCHASE.attributes)

_DEDUPLICATED_CHANGES = f"""(
    SELECT * FROM purchase
    QUALIFY row_number() OVER (PARTITION BY purchase_id, transaction_datetime ORDER BY {latest_first_order(PURCHASE)}) = 1
)"""

_CHANGE_TIME_WINDOW = (
    "WINDOW w AS (PARTITION BY purchase_id ORDER BY transaction_datetime)"
)


def _state_by_ingestion_date(log: ChangeLog) -> str:
    return f"""(
        SELECT d.known_on, {log.name}.*
        FROM (SELECT DISTINCT {log.key}, transaction_date AS known_on FROM {log.name}) d
        JOIN {log.name} ON {log.name}.{log.key} = d.{log.key} AND transaction_date <= known_on
        QUALIFY row_number() OVER (PARTITION BY d.{log.key}, known_on ORDER BY {latest_first_order(log)}) = 1
    )"""


LATEST_STATE = f"FROM {latest(PURCHASE)}"

_LATEST_NON_NULL_COLUMNS = ", ".join(
    f"first({column} ORDER BY {latest_first_order(PURCHASE)}) FILTER ({column} IS NOT NULL) AS {column}"
    for column in PURCHASE.attributes
)

LATEST_NON_NULL = f"""
SELECT purchase_id, {_LATEST_NON_NULL_COLUMNS}, max(transaction_datetime) AS last_changed_at FROM purchase GROUP BY purchase_id
"""

FIELD_CHANGES = " UNION ALL ".join(f"""
    SELECT purchase_id, transaction_datetime AS changed_at, '{column}' AS column_name,
           (lag({column}) OVER w)::VARCHAR AS old_value, {column}::VARCHAR AS new_value
    FROM {_DEDUPLICATED_CHANGES} {_CHANGE_TIME_WINDOW}
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
    """ for column in PURCHASE.attributes)

COMPACTED_LOG = f"""
FROM {latest(PURCHASE, "DATE '2022-12-31'")}
UNION ALL SELECT DISTINCT * FROM purchase WHERE transaction_date >= DATE '2023-01-01'
"""

VERSION_HISTORY = f"""
SELECT purchase_id, {_ATTRIBUTES}, (row_number() OVER w)::INT AS version, transaction_datetime AS valid_from,
       lead(transaction_datetime) OVER w AS valid_to, lead(transaction_datetime) OVER w IS NULL AS is_current
FROM (
    SELECT * FROM {_DEDUPLICATED_CHANGES} {_CHANGE_TIME_WINDOW}
    QUALIFY row_number() OVER w = 1 OR row({_ATTRIBUTES}) IS DISTINCT FROM lag(row({_ATTRIBUTES})) OVER w
) {_CHANGE_TIME_WINDOW}
"""

CONSOLIDATED = f"SELECT purchase_id, order_date, release_date, purchase_value, subsidiary FROM {purchases_as_of()}"

TIMELINE = f"""
WITH eventful_days AS (
    SELECT purchase_id, transaction_date AS valid_from FROM purchase
    UNION SELECT purchase_id, transaction_date FROM purchase_extra_info
    UNION SELECT purchase_id, i.transaction_date FROM purchase JOIN product_item i USING (prod_item_id)
), looks AS (
    SELECT d.purchase_id, order_date, release_date, purchase_value,
           coalesce(subsidiary, 'nao_informado') AS subsidiary, valid_from
    FROM eventful_days d
    ASOF JOIN {_state_by_ingestion_date(PURCHASE)} p ON p.purchase_id = d.purchase_id AND valid_from >= p.known_on
    ASOF LEFT JOIN {_state_by_ingestion_date(EXTRA_INFO)} e ON e.purchase_id = d.purchase_id AND valid_from >= e.known_on
    ASOF LEFT JOIN {_state_by_ingestion_date(PRODUCT_ITEM)} i
        ON i.prod_item_id = p.prod_item_id AND valid_from >= i.known_on
), new_looks AS (
    SELECT *, row(order_date, release_date, purchase_value, subsidiary) AS look FROM looks
    QUALIFY look IS DISTINCT FROM lag(look) OVER (PARTITION BY purchase_id ORDER BY valid_from)
)
SELECT * EXCLUDE (look), lead(valid_from) OVER (PARTITION BY purchase_id ORDER BY valid_from) AS valid_to
FROM new_looks
"""

VALUE_AT_ORDER = f"""
SELECT purchase_id, s.prod_item_id, order_date, i.purchase_value AS value_at_order, s.purchase_value AS value_now,
       (s.purchase_value::DECIMAL(28, 2) - i.purchase_value)::DECIMAL(28, 2) AS repricing
FROM {sales_as_of()} s
ASOF LEFT JOIN {_state_by_ingestion_date(PRODUCT_ITEM)} i ON i.prod_item_id = s.prod_item_id AND order_date >= known_on
"""
