WITH $current, $sales
SELECT if(isodow(order_date) >= 6, 'Weekend', 'Weekday') AS day_type,
    count(DISTINCT order_id) AS total_orders, sum(net)::DOUBLE AS net_revenue,
    round(avg(net)::DECIMAL(38, 9), 2)::DOUBLE AS avg_item_revenue
FROM completed_sales
GROUP BY day_type
