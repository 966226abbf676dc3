WITH $current, $sales
SELECT year, month, category,
    (row_number() OVER (in_cell ORDER BY sum(net) DESC, product_id))::INT AS product_rank,
    product_id, sum(quantity)::BIGINT AS units_sold, sum(net) AS net_revenue,
    100 * net_revenue::DOUBLE / nullif(sum(net_revenue) OVER in_cell, 0) AS share_pct
FROM completed_sales
GROUP BY year, month, category, product_id
WINDOW in_cell AS (PARTITION BY year, month, category)
QUALIFY product_rank <= 3
