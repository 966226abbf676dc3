WITH $current, $sales
SELECT product_name, category, sum(quantity)::BIGINT AS units_sold, sum(net)::DOUBLE AS net_revenue,
    sum(margin)::DOUBLE AS gross_margin,
    round((100 * gross_margin / nullif(net_revenue, 0))::DECIMAL(38, 9), 2)::DOUBLE AS margin_pct
FROM completed_sales
GROUP BY product_id, product_name, category
ORDER BY sum(net) DESC, product_id
LIMIT 10
