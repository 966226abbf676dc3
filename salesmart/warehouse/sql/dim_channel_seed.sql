WITH $current,
channels(channel_id, channel_name, channel_type) AS (
    VALUES (1, 'online', 'digital'), (2, 'mobile_app', 'digital'), (3, 'store', 'physical')
)
SELECT c.*, count(order_id) AS total_orders,
    count(order_id) FILTER (channel IS DISTINCT FROM c.channel_name) AS defaulted_orders
FROM channels c LEFT JOIN current_orders USING (channel_id)
GROUP BY ALL
