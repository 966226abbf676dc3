WITH $current,
placed AS (SELECT i.*, o.customer_id FROM src_order_items i JOIN current_orders o USING (order_id))
SELECT *, violations > 0 AND rule != 'item_orphan' AS blocks_load
FROM (
    SELECT 'date_missing' AS rule, count(*) AS violations FROM src_orders WHERE order_date IS NULL
    UNION ALL SELECT 'cost_missing', count(*) FROM src_products WHERE unit_cost IS NULL
    UNION ALL SELECT 'segment_invalid', count(*)
        FROM src_customers WHERE segment NOT IN ('Retail', 'Wholesale', 'Online')
    UNION ALL SELECT 'order_id_missing', count(*) FROM src_order_items WHERE order_id IS NULL
    UNION ALL SELECT 'item_orphan', count(order_id)
        FROM src_order_items ANTI JOIN src_orders USING (order_id)
    UNION ALL SELECT 'value_missing', count(*) FROM placed
        WHERE product_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR discount IS NULL
    UNION ALL SELECT 'customer_unknown', count(*)
        FROM placed ANTI JOIN src_customers USING (customer_id)
    UNION ALL SELECT 'product_unknown', count(product_id)
        FROM placed ANTI JOIN src_products USING (product_id)
)
