WITH source_rows AS (
    SELECT 'src_customers' AS table_name, customer_id AS key_value, * FROM src_customers
    UNION ALL BY NAME
    SELECT 'src_products' AS table_name, product_id AS key_value, * FROM src_products
    UNION ALL BY NAME
    SELECT 'src_orders' AS table_name, order_id AS key_value, * FROM src_orders
    UNION ALL BY NAME
    SELECT 'src_order_items' AS table_name, order_item_id AS key_value, * FROM src_order_items
),
versions AS (
    SELECT table_name, key_value, count(*) AS distinct_versions
    FROM (SELECT DISTINCT * EXCLUDE (row_no, load_date) FROM source_rows)
    GROUP BY ALL
)
SELECT table_name, key_value, count(*) AS row_count, distinct_versions,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM source_rows JOIN versions USING (table_name, key_value)
GROUP BY ALL
HAVING row_count > 1
