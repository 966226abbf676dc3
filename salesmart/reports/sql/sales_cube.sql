WITH $current, $sales
SELECT grouping(year, channel_name, category, segment)::INT AS grouping_level,
    year, channel_name, category, segment, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers, sum(net) AS net_revenue,
    sum(margin) AS gross_margin
FROM completed_sales
GROUP BY CUBE (year, channel_name, category, segment)
HAVING count(*) > 0
