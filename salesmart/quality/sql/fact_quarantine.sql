WITH $current
SELECT i.row_no, i.order_item_id, i.order_id, i.product_id,
    CASE
        WHEN o.row_no IS NULL THEN 'no_order'
        WHEN o.order_date IS NULL THEN 'no_date'
        WHEN c.row_no IS NULL THEN 'no_customer'
        WHEN NOT c.segment_ok THEN 'bad_segment'
        WHEN p.row_no IS NULL THEN 'no_product'
        WHEN p.unit_cost IS NULL THEN 'no_cost'
        WHEN i.quantity IS NULL THEN 'no_quantity'
        WHEN i.unit_price IS NULL THEN 'no_price'
    END AS reason
FROM src_order_items i
LEFT JOIN current_orders o USING (order_id)
LEFT JOIN current_customers c USING (customer_id)
LEFT JOIN current_products p USING (product_id)
WHERE reason IS NOT NULL
