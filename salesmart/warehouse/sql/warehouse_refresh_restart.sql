WITH $current, $sales
SELECT *, row_count AS distinct_keys
FROM (
    SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM sales
    UNION ALL SELECT 'dim_date', count(DISTINCT order_date) FROM src_orders
    UNION ALL SELECT 'dim_customer', count(*) FROM current_customers WHERE segment_ok
    UNION ALL SELECT 'dim_product', count(unit_cost) FROM current_products
    UNION ALL SELECT 'dim_channel', 3
)
