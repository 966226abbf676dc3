WITH $current, $sales
SELECT year, supplier,
    count(DISTINCT product_id) FILTER (status = 'completed') AS products_sold,
    count(DISTINCT order_id) FILTER (status = 'completed') AS total_orders,
    coalesce(sum(net) FILTER (status = 'completed'), 0) AS net_revenue,
    coalesce(sum(margin) FILTER (status = 'completed'), 0) AS gross_margin,
    coalesce(sum(net) FILTER (status = 'returned'), 0) AS returned_net,
    rank() OVER (PARTITION BY year ORDER BY gross_margin DESC) AS margin_rank
FROM sales
WHERE status IN ('completed', 'returned')
GROUP BY year, supplier
