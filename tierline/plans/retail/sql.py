"""DuckDB SQL equivalents of the retail queries."""

_TIMESTAMP_REGEX = (
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
)
_TIE_BREAK_ORDER = """
    transaction_timestamp DESC NULLS LAST, store_id DESC NULLS LAST, product_id DESC NULLS LAST,
    quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount DESC NULLS LAST,
    currency DESC NULLS LAST"""
_SILVER_COLUMNS = """
    transaction_id, transaction_ts_utc, store_id, product_id, quantity, unit_price, discount,
    currency, exchange_rate, total_amount_corrected, total_amount_usd,
    arrived_at AS bronze_ingestion_timestamp"""
_REVENUE = "round(sum(total_amount_usd), 2)::DECIMAL(38, 2) AS total_revenue_usd"

_LAYER_CTES = f"""
WITH calibrated AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_timestamp, '{_TIMESTAMP_REGEX}')
              AND transaction_timestamp NOT LIKE '0000%'
             THEN try_cast(transaction_timestamp[:19] AS TIMESTAMP) - to_minutes(coalesce(
                 (60 * try_cast(transaction_timestamp[21:22] AS INT)
                     + try_cast(transaction_timestamp[24:25] AS INT))
                 * CASE transaction_timestamp[20] WHEN '-' THEN -1 ELSE 1 END, 0))
        END AS transaction_ts_utc,
        (CASE currency WHEN 'USD' THEN 1 WHEN 'INR' THEN 0.012 WHEN 'EUR' THEN 1.1 END)
            ::DECIMAL(4, 3) AS exchange_rate,
        (quantity * unit_price::DECIMAL(24, 2) - discount)::DECIMAL(24, 2)
            AS total_amount_corrected,
        (total_amount_corrected * exchange_rate)::DECIMAL(29, 5) AS total_amount_usd,
        coalesce(quantity > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL
                 AND exchange_rate IS NOT NULL, false) AS is_valid
    FROM retail_sales
), ranked AS MATERIALIZED (
    SELECT *,
        row_number() OVER (
            PARTITION BY transaction_id ORDER BY arrived_at DESC, {_TIE_BREAK_ORDER}) = 1 AS kept,
        row_number() OVER (
            PARTITION BY transaction_id, arrived_at ORDER BY {_TIE_BREAK_ORDER}) = 1
            AS kept_in_delivery
    FROM calibrated
), silver AS (
    SELECT {_SILVER_COLUMNS} FROM ranked WHERE kept AND is_valid
), quarantine AS (
    SELECT {_SILVER_COLUMNS} FROM ranked WHERE kept AND NOT is_valid
), upserts AS (
    SELECT {_SILVER_COLUMNS},
        CASE WHEN transaction_id IS NOT NULL THEN lag(arrived_at) OVER versions END AS replaces,
        CASE WHEN transaction_id IS NOT NULL THEN lead(arrived_at) OVER versions END AS replaced_at
    FROM ranked WHERE kept_in_delivery AND is_valid
    WINDOW versions AS (PARTITION BY transaction_id ORDER BY arrived_at)
), upserted AS (
    SELECT * EXCLUDE (replaces, replaced_at) FROM upserts WHERE replaced_at IS NULL
), deliveries AS (
    SELECT arrived_at AS mark, lag(arrived_at) OVER (ORDER BY arrived_at) AS previous_mark
    FROM (SELECT DISTINCT arrived_at FROM retail_sales)
), products AS (
    SELECT * FROM retail_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST,
        brand DESC NULLS LAST, standard_price DESC NULLS LAST) = 1
), stores AS (
    SELECT * FROM retail_stores WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id ORDER BY store_name DESC NULLS LAST, region DESC NULLS LAST,
        country DESC NULLS LAST) = 1
)"""

_REVENUE_BY_STORE = f"""
SELECT store_id, store_name, region, country, {_REVENUE},
    count(DISTINCT transaction_id) AS total_transactions"""

SILVER_SALES = f"{_LAYER_CTES} SELECT * FROM silver"
SALES_QUARANTINE = f"{_LAYER_CTES} SELECT * FROM quarantine"
SILVER_PRODUCTS = f"{_LAYER_CTES} SELECT * FROM products"
SILVER_STORES = f"{_LAYER_CTES} SELECT * FROM stores"
INCREMENTAL_UPSERT = f"{_LAYER_CTES} SELECT * FROM upserted"

QUARANTINE_REASONS = f"""{_LAYER_CTES}
SELECT bronze_ingestion_timestamp, reason, count(*) AS row_count
FROM (
    SELECT *, 'no_positive_quantity' AS reason FROM quarantine WHERE coalesce(quantity, 0) <= 0
    UNION ALL SELECT *, 'no_store' FROM quarantine WHERE store_id IS NULL
    UNION ALL SELECT *, 'no_product' FROM quarantine WHERE product_id IS NULL
    UNION ALL SELECT *, 'unknown_currency' FROM quarantine WHERE exchange_rate IS NULL
) GROUP BY ALL"""

DAILY_SALES = f"""{_LAYER_CTES}
SELECT transaction_ts_utc::DATE AS sales_date, count(DISTINCT transaction_id) AS total_orders,
    {_REVENUE}
FROM silver GROUP BY ALL"""

MONTHLY_REVENUE = f"""{_LAYER_CTES}
SELECT year(transaction_ts_utc)::INT AS year, month(transaction_ts_utc)::INT AS month, {_REVENUE}
FROM silver GROUP BY ALL"""

PRODUCT_PERFORMANCE = f"""{_LAYER_CTES}
SELECT product_id, product_name, category, brand, sum(quantity)::BIGINT AS total_quantity_sold,
    {_REVENUE}
FROM silver JOIN products USING (product_id) GROUP BY ALL"""

STORE_REVENUE = f"""{_LAYER_CTES} {_REVENUE_BY_STORE}
FROM silver JOIN stores USING (store_id) GROUP BY ALL"""

UPSERTED_STORE_REVENUE = f"""{_LAYER_CTES} {_REVENUE_BY_STORE}
FROM upserted JOIN stores USING (store_id) GROUP BY ALL"""

INCREMENTAL_RESTART = f"""{_LAYER_CTES}
SELECT mark,
    (SELECT count(*) FROM retail_sales WHERE arrived_at = mark) AS new_rows,
    (SELECT count(*) - count(replaces) FROM upserts WHERE bronze_ingestion_timestamp = mark)
        AS inserted,
    (SELECT count(replaces) FROM upserts WHERE bronze_ingestion_timestamp = mark) AS updated,
    (SELECT count(*) FROM ranked WHERE arrived_at = mark AND kept_in_delivery AND NOT is_valid)
        AS quarantined,
    (SELECT count(*) FROM upserts WHERE bronze_ingestion_timestamp <= mark AND replaces IS NULL)
        AS silver_rows
FROM deliveries"""

INCREMENTAL_DAILY_SALES = f"""{_LAYER_CTES}
SELECT mark, transaction_ts_utc::DATE AS sales_date,
    count(DISTINCT transaction_id) AS total_orders, {_REVENUE}
FROM deliveries JOIN upserts
    ON bronze_ingestion_timestamp <= mark AND (replaced_at IS NULL OR replaced_at > mark)
GROUP BY ALL"""

_UPSERT_WITH_GBP_RATE = INCREMENTAL_UPSERT.replace(
    "WHEN 'EUR'", "WHEN 'GBP' THEN 1.25 WHEN 'EUR'"
)

QUARANTINE_REPLAY = f"""{_LAYER_CTES}
SELECT q.transaction_id, arrived_at AS bronze_ingestion_timestamp, q.currency,
    CASE WHEN s.currency IS NOT NULL THEN 'released'
         WHEN q.quantity > 0 AND q.store_id IS NOT NULL AND q.product_id IS NOT NULL
             AND q.currency = 'GBP' THEN 'superseded'
         ELSE 'still_invalid' END AS outcome,
    s.total_amount_usd
FROM ranked q LEFT JOIN ({_UPSERT_WITH_GBP_RATE}) s
    ON s.transaction_id IS NOT DISTINCT FROM q.transaction_id
    AND s.bronze_ingestion_timestamp = arrived_at
WHERE kept_in_delivery AND NOT is_valid"""

REBUILD_DRIFT = f"""{_LAYER_CTES}
SELECT transaction_id, bronze_ingestion_timestamp, store_id, product_id, quantity, total_amount_usd
FROM (SELECT * FROM upserted EXCEPT SELECT * FROM silver)"""

LATE_ARRIVALS = f"""{_LAYER_CTES}, dated AS (
    SELECT transaction_id, arrived_at, transaction_ts_utc::DATE AS sales_date,
        arrived_at = min(arrived_at) OVER (PARTITION BY transaction_id) AS is_new
    FROM calibrated
)
SELECT arrived_at, sales_date, count(*) AS late_rows,
    count(DISTINCT transaction_id) AS late_transactions,
    count(DISTINCT transaction_id) FILTER (is_new) AS first_seen,
    (arrived_at::DATE - sales_date)::INT AS days_late
FROM dated JOIN deliveries ON arrived_at = mark
WHERE sales_date < previous_mark::DATE GROUP BY arrived_at, sales_date"""

KEY_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS cnt,
    count(DISTINCT {table}) AS versions
FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in (
        ("retail_sales", "transaction_id"),
        ("retail_products", "product_id"),
        ("retail_stores", "store_id"),
    )
)

REVENUE_RECONCILIATION = f"""{_LAYER_CTES}
SELECT CASE WHEN NOT kept THEN 'superseded'
            WHEN NOT is_valid THEN 'quarantined'
            WHEN s.store_id IS NULL AND p.product_id IS NULL THEN 'unknown_both'
            WHEN s.store_id IS NULL THEN 'unknown_store'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            ELSE 'reported' END AS outcome,
    count(*) AS row_count,
    (sum(total_amount_usd) FILTER (kept AND is_valid))::DECIMAL(38, 5) AS revenue_usd
FROM ranked r
LEFT JOIN stores s ON r.store_id = s.store_id
LEFT JOIN products p ON r.product_id = p.product_id
GROUP BY ALL"""
