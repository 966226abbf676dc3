WITH $current
SELECT year(i.load_date)::INT AS year, month(i.load_date)::INT AS month,
    CASE
        WHEN o.row_no IS NULL THEN 'no_order'
        WHEN o.order_date IS NULL THEN 'no_date'
        WHEN c.row_no IS NULL THEN 'no_customer'
        WHEN NOT c.segment_ok THEN 'bad_segment'
        WHEN p.row_no IS NULL THEN 'no_product'
        WHEN p.unit_cost IS NULL THEN 'no_cost'
        WHEN i.quantity IS NULL THEN 'no_quantity'
        WHEN i.unit_price IS NULL THEN 'no_price'
        WHEN o.status = 'completed' THEN 'completed'
        ELSE 'not_completed'
    END AS outcome,
    count(*) AS item_rows,
    coalesce(sum(i.quantity::DECIMAL(20, 0) * i.unit_price * (1 - coalesce(i.discount, 0.00))), 0)
        AS net_revenue
FROM src_order_items i
LEFT JOIN current_orders o USING (order_id)
LEFT JOIN current_customers c USING (customer_id)
LEFT JOIN current_products p USING (product_id)
GROUP BY ALL
