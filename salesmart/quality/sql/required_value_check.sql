WITH required(table_name, column_name) AS (
    SELECT 'src_customers', unnest(['first_name', 'last_name'])
    UNION ALL SELECT 'src_products', unnest(['product_name', 'category', 'unit_cost'])
    UNION ALL SELECT 'src_orders', unnest(['customer_id', 'order_date', 'status'])
    UNION ALL SELECT 'src_order_items',
        unnest(['order_id', 'product_id', 'quantity', 'unit_price', 'discount'])
),
source_rows AS (
    SELECT 'src_customers' AS table_name, COLUMNS(*)::VARCHAR FROM src_customers
    UNION ALL BY NAME SELECT 'src_products' AS table_name, COLUMNS(*)::VARCHAR FROM src_products
    UNION ALL BY NAME SELECT 'src_orders' AS table_name, COLUMNS(*)::VARCHAR FROM src_orders
    UNION ALL BY NAME
    SELECT 'src_order_items' AS table_name, COLUMNS(*)::VARCHAR FROM src_order_items
),
cells AS (
    FROM source_rows
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no))))
)
SELECT table_name, column_name, count(row_no) AS rows_checked,
    count(row_no) FILTER (content IS NULL) AS null_rows,
    count(row_no) FILTER (trim(content, ' ') = '') AS blank_rows,
    min(row_no::BIGINT) FILTER (content IS NULL OR trim(content, ' ') = '') AS first_bad_row_no
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
