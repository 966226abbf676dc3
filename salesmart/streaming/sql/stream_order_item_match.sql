SELECT i.row_no AS item_row_no, o.row_no AS order_row_no, i.order_id, o.status,
    (o.load_date - i.load_date)::INT AS wait_days
FROM src_order_items i
LEFT JOIN src_orders o ON o.order_id = i.order_id AND abs(o.load_date - i.load_date) <= 7
