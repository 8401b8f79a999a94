"""DuckDB SQL equivalents of the point-of-sale queries."""

from tierline.plans.pos.transactions import TRANSACTION_SCHEMA

_CLEANING_CTE = r"""
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date NOT LIKE '0000%'
             THEN try_cast(sale_date AS DATE) END AS sale_date)
    FROM pos_transactions
), complete AS (
    SELECT * FROM dated
    WHERE sale_date IS NOT NULL AND quantity IS NOT NULL AND product_id IS NOT NULL
), cleaned AS (
    SELECT DISTINCT * REPLACE (coalesce(promo_code, (
        SELECT promo_code FROM complete WHERE promo_code IS NOT NULL
        GROUP BY promo_code ORDER BY count(*) DESC, promo_code LIMIT 1)) AS promo_code)
    FROM complete
)"""

CLEAN_TRANSACTIONS = f"""{_CLEANING_CTE}
SELECT *, (total * 0.90)::DECIMAL(15, 4) AS discounted_price,
    (total * 0.30)::DECIMAL(15, 4) AS profit
FROM cleaned"""

HIGH_VALUE_TRANSACTIONS = """
SELECT transaction_id, total, store_id, store_name FROM pos_transactions WHERE total > 50"""

DATE_RANGE_TOTAL = f"""{_CLEANING_CTE}
SELECT count(*) AS transaction_count, coalesce(sum(total), 0) AS range_total
FROM dated WHERE sale_date BETWEEN '2025-10-10' AND '2025-11-10'"""

TOP_PRODUCTS = f"""{_CLEANING_CTE}
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, product_name))::INT AS position,
    product_name, sum(quantity)::BIGINT AS total_quantity
FROM cleaned WHERE product_name IS NOT NULL GROUP BY product_name QUALIFY position <= 5"""

QUALITY_COUNTS = f"""{_CLEANING_CTE}
SELECT 'rows' AS measure, NULL::VARCHAR AS column_name, count(*) AS row_count FROM dated
UNION ALL
SELECT 'duplicate_rows', NULL, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dated))
FROM dated""" + "".join(
    f" UNION ALL SELECT 'missing', '{name}', count(*) - count({name}) FROM dated"
    for name in TRANSACTION_SCHEMA
)

ROW_SLICES = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY {", ".join(TRANSACTION_SCHEMA)}) - 1 AS position, *
    FROM pos_transactions
), size AS (SELECT count(*) AS n FROM pos_transactions)
SELECT 'head' AS slice_name, * FROM numbered WHERE position < 5
UNION ALL SELECT 'all_but_last_5', * FROM numbered WHERE position < (SELECT n - 5 FROM size)
UNION ALL SELECT 'last', * FROM numbered WHERE position = (SELECT n - 1 FROM size)
UNION ALL SELECT 'row_501', * FROM numbered WHERE position = 501"""

SALES_SUMMARY = f"""{_CLEANING_CTE}
SELECT 'high_value_transactions' AS section, NULL::VARCHAR AS entry_key, count(*)::DOUBLE AS value
FROM dated WHERE total > 50""" + "".join(
    f"""
UNION ALL SELECT '{section}', {key}::VARCHAR, {agg_expr}::DOUBLE
FROM {cte_name} WHERE {key} IS NOT NULL GROUP BY {key}"""
    for section, cte_name, key, agg_expr in (
        ("store_sales", "dated", "store_id", "coalesce(sum(total), 0)"),
        ("average_quantity_per_product", "dated", "product_id", "avg(quantity)"),
        ("product_sales", "complete", "product_name", "coalesce(sum(total), 0)"),
        ("daily_total_sales", "dated", "sale_date", "coalesce(sum(total), 0)"),
        ("total_by_store", "dated", "store_id", "coalesce(sum(total), 0)"),
        ("total_by_product", "dated", "product_id", "coalesce(sum(total), 0)"),
    )
)

NULL_MASK = rf"""{_CLEANING_CTE}
SELECT transaction_id, COLUMNS(* EXCLUDE (transaction_id)) IS NULL AS "\0_missing" FROM dated"""
