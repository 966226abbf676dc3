WITH $current, $sales
SELECT row_no, order_id, status, order_date AS full_date, isodow(order_date) >= 6 AS is_weekend,
    channel_name, channel_type, customer_id, full_name, city, segment, product_id, product_name,
    category, supplier, quantity, net AS net_revenue, margin AS gross_margin
FROM sales
