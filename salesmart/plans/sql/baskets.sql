-- The distinct products of each completed order.
baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM src_order_items JOIN current_orders USING (order_id)
    WHERE status = 'completed' AND product_id IS NOT NULL
)
