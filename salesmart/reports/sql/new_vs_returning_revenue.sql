WITH $current, $sales,
purchases AS (
    SELECT year, month, channel_name, sum(net) AS net,
        row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1 AS is_first
    FROM completed_sales
    GROUP BY customer_id, order_date, order_id, year, month, channel_name
)
SELECT year, month, channel_name, count(*) FILTER (is_first) AS first_orders,
    count(*) FILTER (NOT is_first) AS repeat_orders, sum(if(is_first, net, 0)) AS first_net,
    sum(if(is_first, 0, net)) AS repeat_net
FROM purchases
GROUP BY ALL
