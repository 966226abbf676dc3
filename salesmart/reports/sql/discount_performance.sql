WITH $current, $sales
SELECT category, discount, count(*) AS sale_rows, avg(quantity) AS units_per_line,
    sum(gross * discount)::DECIMAL(38, 4) AS discount_given, sum(net) AS net_revenue,
    sum(margin) AS gross_margin, count(*) FILTER (margin < 0) AS loss_rows,
    units_per_line
        / nullif(max(if(discount = 0, units_per_line, NULL)) OVER (PARTITION BY category), 0)
        AS units_uplift
FROM completed_sales
GROUP BY category, discount
