WITH $current, $sales
SELECT category, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS units_sold,
    sum(net)::DOUBLE AS net_revenue, sum(margin)::DOUBLE AS gross_margin,
    round((100 * gross_margin / nullif(net_revenue, 0))::DECIMAL(38, 9), 2)::DOUBLE AS margin_pct
FROM completed_sales
GROUP BY category
ORDER BY net_revenue DESC, category
