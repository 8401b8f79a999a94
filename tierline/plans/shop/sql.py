"""DuckDB SQL equivalents of the shop queries."""

from tierline.plans.shop.staging import FEEDS, MAX_COLUMN_LENGTHS

_LATEST_FIRST_ORDER = """
    order_timestamp DESC NULLS FIRST, customer_id DESC, product_id DESC, quantity DESC,
    total_amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST,
    file_date DESC"""
_FACT_COLUMNS = """
    order_id, order_timestamp AS order_timestamp_utc, customer_id, product_id, quantity,
    total_amount, CASE WHEN currency <> 'USD' THEN 1 ELSE 0 END AS currency_mismatch_flag, status"""

_STAR_CTES = f"""
WITH valid_orders AS (
    SELECT * FROM shop_orders
    WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
), facts AS (
    SELECT file_date, {_FACT_COLUMNS} FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY file_date, order_id ORDER BY {_LATEST_FIRST_ORDER}) = 1
), customers AS (
    SELECT DISTINCT file_date, * EXCLUDE (file_date) FROM shop_customers
), products AS (
    SELECT DISTINCT file_date, * EXCLUDE (file_date) FROM shop_products
), days AS (
    SELECT file_date AS day FROM shop_customers
    UNION SELECT file_date FROM shop_products UNION SELECT file_date FROM shop_orders
)"""

DIM_CUSTOMERS = f"{_STAR_CTES} SELECT * FROM customers"
DIM_PRODUCTS = f"{_STAR_CTES} SELECT * FROM products"
FACT_ORDERS = f"{_STAR_CTES} SELECT * FROM facts"

CURRENT_ORDERS = f"""{_STAR_CTES}
SELECT {_FACT_COLUMNS}, file_date FROM valid_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_LATEST_FIRST_ORDER}) = 1"""

STAR_REVENUE = f"""{_STAR_CTES}
SELECT file_date, country, category, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    sum(currency_mismatch_flag)::BIGINT AS mismatch_orders,
    sum(total_amount) FILTER (currency_mismatch_flag = 0) AS usd_amount
FROM facts
JOIN (SELECT * FROM customers QUALIFY count(*) OVER (PARTITION BY file_date, customer_id) = 1)
    USING (file_date, customer_id)
JOIN (SELECT * FROM products QUALIFY count(*) OVER (PARTITION BY file_date, product_id) = 1)
    USING (file_date, product_id)
GROUP BY ALL"""

OVERSIZE_VALUES = " UNION ALL ".join(
    f"""
SELECT file_date, '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    max(length({column}))::INT AS max_length
FROM shop_{feed.name} WHERE length({column}) > {MAX_COLUMN_LENGTHS[column]} GROUP BY file_date"""
    for table, feed in FEEDS.items()
    for column in feed.columns
    if column in MAX_COLUMN_LENGTHS
)

PRIMARY_KEY_VIOLATIONS = f"""{_STAR_CTES}
SELECT file_date, table_name, key_value, count(*) AS row_count
FROM (
    SELECT file_date, 'dim_customers' AS table_name, customer_id AS key_value FROM customers
    UNION ALL SELECT file_date, 'dim_products', product_id FROM products
    UNION ALL SELECT file_date, 'fact_orders', order_id FROM facts
) GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1"""

FOREIGN_KEY_ORPHANS = f"""{_STAR_CTES}
SELECT file_date, 'customer_id' AS column_name, customer_id AS key_value, count(*) AS fact_rows
FROM facts ANTI JOIN customers USING (file_date, customer_id) GROUP BY ALL
UNION ALL
SELECT file_date, 'product_id', product_id, count(*)
FROM facts ANTI JOIN products USING (file_date, product_id) GROUP BY ALL"""

_NULL_KEY = "(customer_id IS NULL OR product_id IS NULL)"

QUALITY_GATES = _STAR_CTES + " UNION ALL ".join(
    f"""
SELECT day AS file_date, '{table}' AS table_name, '{check}' AS check_name, observed,
    observed {pass_condition} AS passed
FROM (SELECT day, (SELECT count(*) FROM {source} WHERE file_date = day AND {predicate}) AS observed
      FROM days)"""
    for table, check, source, predicate, pass_condition in (
        ("dim_customers", "min_rows", "customers", "true", ">= 1"),
        ("dim_products", "min_rows", "products", "true", ">= 1"),
        ("fact_orders", "min_rows", "facts", "true", ">= 1"),
        ("fact_orders", "null_keys", "facts", _NULL_KEY, "= 0"),
        ("stg_orders", "null_keys", "shop_orders", _NULL_KEY, "= 0"),
    )
)

CATALOG_SETUP = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, column_name, ordinal_position::INT AS position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
    (SELECT count(*) FROM shop_{feed.name}) AS row_count
FROM information_schema.columns c
WHERE c.table_name = 'shop_{feed.name}' AND column_name <> 'file_date'"""
    for table, feed in FEEDS.items()
)

DATABASE_ROUNDTRIP = f"""
SELECT file_date, count(*) AS row_count, count(*) FILTER {_NULL_KEY} AS null_key_rows,
    sum(total_amount) AS total_amount, max(order_timestamp) AS latest_order
FROM shop_orders GROUP BY file_date"""
