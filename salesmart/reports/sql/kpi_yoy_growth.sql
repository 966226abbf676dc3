WITH $current, $sales
SELECT year, sum(net)::DOUBLE AS net_revenue,
    lag(net_revenue) OVER (ORDER BY year) AS prev_year_revenue,
    round((100 * (net_revenue / nullif(prev_year_revenue, 0) - 1))::DECIMAL(38, 9), 2)::DOUBLE
        AS yoy_growth_pct
FROM completed_sales
GROUP BY year
ORDER BY year
