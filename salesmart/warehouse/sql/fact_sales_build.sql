WITH $current, $sales
SELECT row_number() OVER (ORDER BY row_no) AS sale_id, order_id, order_item_id, date_id,
    customer_id, product_id, channel_id, quantity, unit_price, unit_cost, discount,
    gross AS gross_revenue, net AS net_revenue, cogs, margin AS gross_margin, status
FROM sales
