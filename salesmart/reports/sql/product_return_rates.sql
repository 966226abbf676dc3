WITH $current, $sales
SELECT product_id, category,
    count(DISTINCT order_id) FILTER (status = 'completed') AS completed_orders,
    count(DISTINCT order_id) FILTER (status = 'returned') AS returned_orders,
    count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders,
    coalesce(sum(net) FILTER (status = 'returned'), 0) AS returned_net,
    returned_orders / nullif(completed_orders + returned_orders, 0) AS return_rate,
    sum(returned_orders) OVER in_category
        / nullif(sum(completed_orders + returned_orders) OVER in_category, 0)
        AS category_return_rate
FROM sales
WHERE status IN ('completed', 'returned', 'cancelled')
GROUP BY product_id, category
WINDOW in_category AS (PARTITION BY category)
