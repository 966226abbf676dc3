WITH $current,
candidates AS (
    SELECT order_id, product_id, channel, channel_name,
        quantity::DECIMAL(20, 0) * unit_price AS gross
    FROM src_order_items JOIN current_orders USING (order_id)
)
SELECT lookup, source_value, count(*) AS item_rows, count(DISTINCT order_id) AS total_orders,
    coalesce(sum(gross), 0)::DECIMAL(38, 4) AS gross_revenue
FROM (
    SELECT 'channel' AS lookup, channel AS source_value, order_id, gross
        FROM candidates WHERE channel IS DISTINCT FROM channel_name
    UNION ALL SELECT 'unit_cost', product_id::VARCHAR, order_id, gross
        FROM candidates ANTI JOIN src_products USING (product_id)
)
GROUP BY ALL
