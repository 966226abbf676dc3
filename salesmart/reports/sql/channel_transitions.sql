WITH $current, $sales,
moves AS (
    SELECT customer_id, channel_name AS to_channel,
        lag(channel_name) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
            AS from_channel
    FROM (SELECT DISTINCT customer_id, order_date, order_id, channel_name FROM completed_sales)
)
SELECT from_channel, to_channel, count(*) AS transitions,
    count(DISTINCT customer_id) AS total_customers,
    transitions / sum(transitions) OVER (PARTITION BY from_channel) AS share
FROM moves
WHERE from_channel IS NOT NULL
GROUP BY from_channel, to_channel
