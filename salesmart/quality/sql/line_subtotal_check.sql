SELECT row_no, order_item_id, order_id, subtotal,
    (quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0)))::DECIMAL(28, 4)
        AS net_revenue,
    (subtotal - net_revenue)::DECIMAL(28, 4) AS difference
FROM src_order_items
WHERE net_revenue IS NOT NULL AND (subtotal IS NULL OR abs(difference) > 0.01)
