WITH $current, $sales
SELECT year, month, monthname(order_date) AS month_name, count(DISTINCT order_id) AS total_orders,
    sum(net)::DOUBLE AS net_revenue, sum(margin)::DOUBLE AS gross_margin,
    round(avg(net)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value
FROM completed_sales
GROUP BY ALL
ORDER BY year, month
