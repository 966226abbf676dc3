WITH $current, $sales
SELECT row_no, order_id, date_id, customer_id, product_id, channel_id, status, net AS net_revenue,
    margin AS gross_margin
FROM sales
