WITH $current, $sales,
recosted AS (
    SELECT DISTINCT ON (s.row_no) s.*, p.unit_cost AS historic_cost
    FROM completed_sales s JOIN src_products p USING (product_id)
    WHERE p.unit_cost IS NOT NULL
    ORDER BY p.load_date > s.order_date, abs(p.load_date - s.order_date), p.row_no DESC
)
SELECT year, category, sum(net) AS net_revenue, sum(margin) AS current_margin,
    sum(net - quantity::DECIMAL(20, 0) * historic_cost) AS historic_margin,
    count(*) FILTER (historic_cost != unit_cost) AS recosted_rows
FROM recosted
GROUP BY ALL
