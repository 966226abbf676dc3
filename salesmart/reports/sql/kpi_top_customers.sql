WITH $current, $sales
SELECT customer_id, full_name, city, segment, count(DISTINCT order_id) AS total_orders,
    sum(net)::DOUBLE AS lifetime_value, min(order_date) AS first_purchase,
    max(order_date) AS last_purchase
FROM completed_sales
GROUP BY customer_id, full_name, city, segment
ORDER BY sum(net) DESC, customer_id
LIMIT 10
