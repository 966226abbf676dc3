WITH $current, $sales
SELECT date_id, channel_id, status, count(*) AS sale_rows, count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS units_sold, sum(gross) AS gross_revenue, sum(net) AS net_revenue,
    sum(cogs) AS cogs, sum(margin) AS gross_margin
FROM sales
GROUP BY ALL
