SELECT row_no, order_item_id, order_id, product_id, load_date,
    (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(28, 4) AS gross_revenue
FROM src_order_items ANTI JOIN src_orders USING (order_id)
