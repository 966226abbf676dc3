WITH $current, $sales
SELECT channel_name, channel_type, count(DISTINCT order_id) AS total_orders,
    sum(net)::DOUBLE AS net_revenue,
    round((100 * net_revenue / nullif(sum(sum(net)) OVER (), 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS revenue_share_pct
FROM completed_sales
GROUP BY channel_name, channel_type
ORDER BY net_revenue DESC, channel_name
