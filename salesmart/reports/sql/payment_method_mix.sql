WITH $current, $sales
SELECT payment_method, channel_name, count(DISTINCT order_id) AS total_orders,
    coalesce(sum(net) FILTER (status = 'completed'), 0) AS completed_net,
    count(DISTINCT order_id) FILTER (status = 'returned') / total_orders AS returned_share,
    count(DISTINCT order_id) FILTER (status = 'cancelled') / total_orders AS cancelled_share
FROM sales JOIN (SELECT order_id, payment_method FROM current_orders) USING (order_id)
GROUP BY payment_method, channel_name
