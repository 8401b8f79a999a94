"""DuckDB SQL equivalents of the orders table queries.

Queries that return pseudorandom values, wall-clock timestamps or file names have no SQL
equivalent. ``DATED_ORDERS`` and ``ORDER_VERSIONS`` cover their deterministic parts.
"""

DATED_ORDERS = "SELECT *, order_timestamp::DATE AS order_date FROM web_orders"

_MARK_PAID = "* REPLACE (if(status = 'CREATED', 'PAID', status) AS status)"
_MARK_CANCELLED = (
    "* REPLACE (if(amount BETWEEN 50 AND 200, 'CANCELLED', status) AS status)"
)
_MIN_AMOUNT_FILTER = "amount IS NULL OR amount >= 210"

UPDATE_STATUS = (
    f"SELECT {_MARK_CANCELLED} FROM (SELECT {_MARK_PAID} FROM ({DATED_ORDERS}))"
)
DELETE_SMALL = f"{DATED_ORDERS} WHERE {_MIN_AMOUNT_FILTER}"

ORDER_VERSIONS = f"""
WITH v0 AS (SELECT *, NULL::VARCHAR AS coupon_code FROM ({DATED_ORDERS})),
v1 AS (SELECT {_MARK_PAID} FROM v0),
v2 AS (
    SELECT * FROM v1 UNION ALL
    SELECT * REPLACE (
        CASE WHEN amount >= 3000 THEN 'SAVE300' WHEN amount >= 1500 THEN 'SAVE150'
             WHEN amount >= 500 THEN 'FLAT50' END AS coupon_code) FROM v0
),
v3 AS (SELECT {_MARK_CANCELLED} FROM v2),
v4 AS (SELECT * FROM v3 WHERE {_MIN_AMOUNT_FILTER})
SELECT 0 AS version, * FROM v0 UNION ALL SELECT 1, * FROM v1 UNION ALL SELECT 2, * FROM v2
UNION ALL SELECT 3, * FROM v3 UNION ALL SELECT 4, * FROM v4"""

TIME_TRAVEL = f"""
SELECT version, status, count(*) AS row_count, sum(amount) AS total_amount,
    count(coupon_code) AS coupon_rows
FROM ({ORDER_VERSIONS}) GROUP BY ALL"""

PARTITIONED_WRITE = f"""
SELECT country, order_date, count(*) AS row_count, sum(amount) AS total_amount
FROM ({DATED_ORDERS}) GROUP BY ALL"""

PARTITION_LOOKUPS = f"""
WITH dated AS ({DATED_ORDERS})
SELECT 'country' AS lookup, * FROM dated WHERE country = 'IN'
UNION ALL SELECT 'day', * FROM dated WHERE order_date = '2024-01-15'
UNION ALL SELECT 'country_day', * FROM dated WHERE country = 'US' AND order_date = '2024-01-20'"""

PARTITION_LISTING = f"SELECT DISTINCT country, order_date FROM ({DATED_ORDERS})"
COUNTRY_PARTITIONS = f"SELECT * FROM ({PARTITIONED_WRITE}) WHERE country = 'UK'"

VERSION_DIFF = f"""
WITH created AS ({DATED_ORDERS} WHERE status = 'CREATED')
SELECT *, -1::BIGINT AS copies_gained FROM created UNION ALL SELECT {_MARK_PAID}, 1 FROM created"""
