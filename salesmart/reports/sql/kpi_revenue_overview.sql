WITH $current, $sales
SELECT sum(gross)::DOUBLE AS total_gross_revenue, sum(net)::DOUBLE AS total_net_revenue,
    sum(cogs)::DOUBLE AS total_cogs, sum(margin)::DOUBLE AS total_gross_margin,
    round((100 * total_gross_margin / nullif(total_net_revenue, 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS margin_pct
FROM completed_sales
