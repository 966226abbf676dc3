WITH $current, $sales,
dated AS (
    SELECT *, (
        SELECT c.segment FROM src_customers c
        WHERE c.customer_id = completed_sales.customer_id
        ORDER BY c.load_date > order_date, abs(c.load_date - order_date), c.row_no DESC
        LIMIT 1
    ) AS segment_then
    FROM completed_sales
)
SELECT year, segment_then, segment AS segment_now, count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT order_id) AS total_orders, sum(net) AS net_revenue
FROM dated
GROUP BY ALL
