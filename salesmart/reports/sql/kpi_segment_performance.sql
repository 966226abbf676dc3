WITH $current, $sales
SELECT segment, count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT order_id) AS total_orders, sum(net)::DOUBLE AS net_revenue,
    round((net_revenue / total_customers)::DECIMAL(38, 9), 2)::DOUBLE AS revenue_per_customer
FROM completed_sales
GROUP BY segment
ORDER BY net_revenue DESC, segment NULLS FIRST
