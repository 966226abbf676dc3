WITH $current, $sales,
years AS (
    SELECT year, sum(net)::DOUBLE / nullif(lag(sum(net)) OVER (ORDER BY year), 0) - 1 AS growth
    FROM completed_sales
    GROUP BY year
),
categories AS (
    SELECT category, sum(net) AS net, round(sum(margin)::DOUBLE / nullif(sum(net), 0), 14) AS rate
    FROM completed_sales
    GROUP BY category
)
SELECT sum(net)::DOUBLE AS total_net_revenue,
    round((100 * sum(margin)::DOUBLE / nullif(sum(net), 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS margin_pct,
    (SELECT round((100 * growth)::DECIMAL(38, 9), 2)::DOUBLE FROM years ORDER BY year DESC LIMIT 1)
        AS yoy_growth_pct,
    (SELECT category FROM categories ORDER BY net DESC, category LIMIT 1) AS top_category,
    (SELECT category FROM categories WHERE net != 0 ORDER BY rate DESC, category LIMIT 1)
        AS top_margin_category
FROM completed_sales
