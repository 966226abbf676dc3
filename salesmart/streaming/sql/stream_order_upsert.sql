SELECT order_id, row_no, customer_id, order_date, status, channel, order_total,
    count(*) OVER (PARTITION BY order_id) AS rows_seen
FROM src_orders
QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
