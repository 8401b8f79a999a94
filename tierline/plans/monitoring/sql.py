"""DuckDB reference SQL for the monitoring queries."""

from tierline.plans.taxi import sql as taxi

RUN_LOG_REPORT = """
SELECT *,
    row_number() OVER (ORDER BY processing_time DESC, run_id) AS overall_position,
    row_number() OVER (PARTITION BY table_name ORDER BY processing_time DESC, run_id)
        AS table_position
FROM run_logs"""

TABLE_HEALTH = """
SELECT table_name, count(*) AS runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
    max(processing_time) FILTER (status = 'SUCCESS') AS last_success,
    max(processing_time) FILTER (status = 'FAILED') AS last_failure,
    last_failure IS NOT NULL AND (last_success IS NULL OR last_success <= last_failure) AS failing
FROM run_logs GROUP BY table_name"""

CATALOG_INVENTORY = (
    "".join(
        f"""SELECT '{database}' AS database_name, '{table}' AS table_name, count(*) AS row_count
    FROM ({query}) UNION ALL """
        for database, table, query in (
            ("bronze", "sales_raw", "FROM retail_sales"),
            ("bronze", "products_raw", "FROM retail_products"),
            ("bronze", "stores_raw", "FROM retail_stores"),
            ("education", "cleaned_school_enrollment", "FROM school_enrollment"),
            ("taxi", "taxi_raw_records", taxi.VALID_RIDES),
            ("taxi", "flagged_rides", taxi.FLAGGED_RIDES),
            ("taxi", "weekly_stats", taxi.WEEKLY_STATS),
            ("taxi", "top_3", taxi.TOP_RIDES),
        )
    )
    + "SELECT 'silver', NULL, NULL"
)
