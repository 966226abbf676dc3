WITH $current, $sales
SELECT 'extract' AS stage, 'customers' AS table_name, count(*) AS row_count FROM src_customers
UNION ALL SELECT 'extract', 'products', count(*) FROM src_products
UNION ALL SELECT 'extract', 'orders', count(*) FROM src_orders
UNION ALL SELECT 'extract', 'order_items', count(*) FROM src_order_items
UNION ALL SELECT 'transform', 'dim_date', count(DISTINCT order_date) FROM src_orders
UNION ALL SELECT 'transform', 'dim_customer', count(*) FROM src_customers
UNION ALL SELECT 'transform', 'dim_product', count(*) FROM src_products
UNION ALL SELECT 'transform', 'fact_sales', count(*)
    FROM src_order_items SEMI JOIN src_orders USING (order_id)
UNION ALL SELECT 'transform', 'skipped_items', count(*)
    FROM src_order_items ANTI JOIN src_orders USING (order_id)
UNION ALL SELECT 'load', 'dim_date', count(DISTINCT order_date) FROM src_orders
UNION ALL SELECT 'load', 'dim_customer', count(*) FROM current_customers WHERE segment_ok
UNION ALL SELECT 'load', 'dim_product', count(unit_cost) FROM current_products
UNION ALL SELECT 'load', 'dim_channel', 3
UNION ALL SELECT 'load', 'fact_sales', count(*) FROM sales
