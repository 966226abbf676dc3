WITH $current, $sales,
catalogue AS (
    SELECT product_id, coalesce(sum(net), 0) AS net_revenue
    FROM current_products p LEFT JOIN completed_sales USING (product_id)
    WHERE p.unit_cost IS NOT NULL
    GROUP BY product_id
),
ranked AS (
    SELECT product_id, row_number() OVER best_first AS revenue_rank,
        sum(net_revenue) OVER best_first AS so_far, sum(net_revenue) OVER () AS overall
    FROM catalogue
    WHERE net_revenue > 0
    WINDOW best_first AS (ORDER BY net_revenue DESC, product_id)
)
SELECT product_id, net_revenue, revenue_rank, so_far::DOUBLE / overall AS cumulative_share,
    CASE
        WHEN revenue_rank IS NULL THEN 'none'
        WHEN (so_far - net_revenue) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - net_revenue) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM catalogue LEFT JOIN ranked USING (product_id)
