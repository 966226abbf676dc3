WITH $current, $sales
SELECT year, month, count(DISTINCT order_id) AS total_orders, sum(net) AS net_revenue,
    sum(margin) AS gross_margin
FROM completed_sales
GROUP BY ALL
