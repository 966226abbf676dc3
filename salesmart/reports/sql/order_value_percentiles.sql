WITH $current, $sales,
purchases AS (
    SELECT year, channel_name, order_id, sum(net) AS net, count(*) AS lines
    FROM completed_sales
    GROUP BY ALL
)
SELECT year, channel_name, count(*) AS total_orders, avg(net)::DOUBLE AS mean_value,
    avg(lines) AS mean_lines,
    list(net ORDER BY net)[(50 * count(*) + 99) // 100] AS p50,
    list(net ORDER BY net)[(90 * count(*) + 99) // 100] AS p90,
    list(net ORDER BY net)[(99 * count(*) + 99) // 100] AS p99
FROM purchases
GROUP BY ALL
