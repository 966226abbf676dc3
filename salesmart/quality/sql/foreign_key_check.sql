WITH $current,
candidates AS (
    SELECT order_id, order_date, customer_id, product_id, c.segment_ok, p.unit_cost,
        c.row_no IS NOT NULL AS customer_known, p.row_no IS NOT NULL AS product_known
    FROM src_order_items
    JOIN current_orders USING (order_id)
    LEFT JOIN current_customers c USING (customer_id)
    LEFT JOIN current_products p USING (product_id)
)
SELECT dimension, missing_key, count(*) AS fact_rows, count(DISTINCT order_id) AS total_orders,
    in_source
FROM (
    SELECT 'customer' AS dimension, customer_id AS missing_key, customer_known AS in_source,
        order_id
        FROM candidates WHERE segment_ok IS NOT TRUE
    UNION ALL SELECT 'product', product_id, product_known, order_id
        FROM candidates WHERE unit_cost IS NULL
    UNION ALL SELECT 'date', NULL, false, order_id FROM candidates WHERE order_date IS NULL
)
GROUP BY ALL
